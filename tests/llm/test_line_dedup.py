"""Repeated lines against a plain version of the rule, on made-up texts."""
import random

import pytest
from pyspark.sql import functions as F

from sluice.llm.line_dedup import LineRuns, drop_repeated_lines

SPACE = " \t\n\x0b\f\r"
SCHEMA = "doc_id long, text string, line string, place int, id string"


def expected(rows, min_chars=10):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))

    first = {}
    for i, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < min_chars or first[key(line)] == i]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("batches, fanout", [(1, 2), (4, 2), (7, 2), (3, 5)])
def test_repeated_lines_match_the_rule(spark, batches, fanout):
    rng = random.Random(batches)
    pool = [f"made-up line {i} é" for i in range(25)] + ["short", "", "  Made-Up LINE 3 é\t", "x" * 9, "y" * 10, "É" * 10, "é" * 10]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randint(1, 12)))) for i in range(60)]
    rows += [(5, "made-up line 1 é\nonly here, once"), (5, rows[5][1]), (None, "made-up line 2 é"), (None, "new without an id\n\n"), (90, None), (91, ""), (92, "\n"), (93, rows[5][1])]
    docs = spark.createDataFrame([(i, t, "clash", 1, "x") for i, t in rows], SCHEMA)
    got = drop_repeated_lines(docs, batches=batches, fanout=fanout).collect()
    assert sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in got), key=str) == expected(rows)
    assert spark.sql("SHOW TABLES LIKE 'line_run_*'").isEmpty()


def test_no_documents_and_very_long_ones(spark):
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).isEmpty()
    many = "\n".join(f"numbered line {i}" for i in range(100_000))
    docs = spark.createDataFrame([(1, "numbered line 7"), (2, many), (3, many)], "doc_id long, text string")
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.n) for r in drop_repeated_lines(docs).withColumn("n", F.length("text")).collect()}
    assert got == {1: (1, 0, 15), 2: (100_000, 1, len(many) - 16), 3: (100_000, 100_000, 0)}


def test_runs_are_compacted_and_joined_without_a_shuffle(spark):
    runs = LineRuns(spark, fanout=2)
    for batch in range(6):
        lines = spark.range(batch * 5, batch * 5 + 10).select(F.struct(F.lit(batch).alias("id")).alias("doc"), F.col("id").alias("high"), F.col("id").alias("low"))
        new = runs.add(lines)
        assert new.count() == (10 if batch == 0 else 5)
    assert [len(level) for level in runs.levels] == [2, 0, 1]
    plan = spark.table(runs.levels[0][0]).join(spark.table(runs.levels[2][0]).hint("merge"), ["high", "low"], "left_anti")._jdf.queryExecution().executedPlan().toString()
    runs.close()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
