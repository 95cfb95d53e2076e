"""Lines that recur across documents, kept only in the document that had them first.

All lines met so far are held as runs: tables of line hashes, bucketed and sorted by hash.
Documents come in batches.  A batch's lines are merge-joined with the runs to tell which are
new, and the new ones are stored as one more run; the runs themselves are never shuffled
again.  Once a level holds ``fanout`` runs they are compacted into one run of the next
level, so a batch meets few runs however many batches there were.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.columns import bound
from sluice.llm.exact_dedup import WHITE_SPACE
from sluice.llm.storage import saved
from sluice.session import new_run_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A line is known by two hashes of 64 bits.
HASH = ("high", "low")


class LineRuns:
    """Every line met so far and the document that had it first, in levels of sorted runs.

    The runs are tables of the session's catalog whose files lie in the shared checkpoint
    folder; ``close`` takes them out of the catalog.
    """

    def __init__(self, spark: SparkSession, fanout: int = 4):
        self.spark, self.fanout = spark, fanout
        self.levels: list[list[str]] = [[]]
        # as many buckets as a shuffle has partitions, so that a batch's lines meet a run in place
        self.buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 100_000)

    def _store(self, lines: DataFrame) -> str:
        table = f"line_run_{uuid.uuid4().hex[:12]}"
        path = new_run_dir(self.spark, table)
        lines.write.bucketBy(self.buckets, *HASH).sortBy(*HASH).option("path", path).saveAsTable(table)
        return table

    def _compact(self) -> None:
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fanout:
                merged = self.spark.table(runs[0])
                for run in runs[1:]:
                    merged = merged.union(self.spark.table(run))
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._store(merged.repartition(self.buckets, *HASH)))
                self._drop(runs)
                self.levels[level] = []

    def _drop(self, runs: list[str]) -> None:
        for run in runs:
            self.spark.sql(f"DROP TABLE IF EXISTS {run}")

    def add(self, lines: DataFrame) -> DataFrame:
        """Adds a batch of lines (``doc``, ``high``, ``low``) and returns those that are new, each with its first document."""
        self._compact()
        new = lines.groupBy(*HASH).agg(F.min("doc").alias("doc"))
        for run in (run for runs in self.levels for run in runs):
            new = new.join(self.spark.table(run).select(*HASH).hint("merge"), list(HASH), "left_anti")
        self.levels[0].append(self._store(new))
        return self.spark.table(self.levels[0][-1])

    def close(self) -> None:
        for runs in self.levels:
            self._drop(runs)


def line_key(line: Column) -> Column:
    """The line without white space at its ends; expects lower-case text."""
    return F.btrim(line, F.lit(WHITE_SPACE))


def _without(text: Column, gone: Column) -> Column:
    """The text without its lines at the sorted places ``gone``, cut between them in one pass."""
    def between(lines: Column, ends: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(1), F.size(ends) - 1), lambda i: F.slice(lines, F.get(ends, i - 1) + 2, F.get(ends, i) - F.get(ends, i - 1) - 1))
        return F.array_join(F.flatten(parts), "\n")

    def joined(lines: Column) -> Column:
        return bound(F.concat(F.array(F.lit(-1)), gone, F.array(F.size(lines))), lambda ends: between(lines, ends))

    return F.when(gone.isNull(), text).otherwise(bound(F.split(text, "\n"), joined))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10, batches: int = 4, fanout: int = 2) -> DataFrame:
    """Every document without the lines that a document of smaller id already has.

    Lines are compared without white space at their ends and with A-Z in lower case; lines
    of fewer than ``min_chars`` characters then stay everywhere.  Returns a row for each
    input row: the id column, ``n_lines`` (of the input), ``n_dropped`` and ``text`` (the
    other lines, joined by a line break).  A line that recurs within one document only is
    kept each time.  A null or empty text is one empty line.  Rows that repeat an id count
    as one document; so do rows with a null id, which come after all others.  Other columns
    of ``docs`` are ignored.  Ids must be numbers: the documents are taken in ``batches``
    of ascending id.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    doc = F.struct(F.col("id").isNull().alias("no_id"), F.coalesce("id", F.lit(0)).alias("id"))
    same_text = F.xxhash64("text")
    cuts = rows.agg(F.percentile_approx("id", [i / batches for i in range(1, batches)], 10_000)).first()[0] or []
    batch = sum((F.when(F.col("id").isNull() | (F.col("id") > F.lit(cut)), 1).otherwise(0) for cut in cuts), F.lit(0))

    lines = rows.select(
        doc.alias("doc"), same_text.alias("same_text"), batch.alias("batch"), F.posexplode(F.split(F.translate("text", UPPER, LOWER), "\n")).alias("place", "line"),
    ).withColumn("line", line_key(F.col("line"))).where(F.length("line") >= min_chars)
    lines = saved(lines.select("batch", "doc", "same_text", "place", F.xxhash64("line").alias("high"), F.xxhash64(F.lit(1), "line").alias("low")), "lines")

    runs, dropped = LineRuns(docs.sparkSession, fanout), None
    for b in range(len(cuts) + 1):
        part = lines.where(F.col("batch") == b)
        new = runs.add(part)
        # every line that isn't new here, or that an earlier document of the batch has, goes
        gone = saved(part.join(new, [*HASH, "doc"], "left_anti").select("doc", "same_text", "place"), "repeated_lines")
        dropped = gone if dropped is None else dropped.union(gone)
    runs.close()
    places = dropped.groupBy("doc", "same_text").agg(F.sort_array(F.collect_set("place")).alias("gone"))
    return (
        rows.withColumn("doc", doc).withColumn("same_text", same_text)
        .join(places, ["doc", "same_text"], "left")
        .select(
            F.col("id").alias(id_col),
            (F.length("text") - F.length(F.translate("text", "\n", "")) + 1).cast("long").alias("n_lines"),
            F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
            _without(F.col("text"), F.col("gone")).alias("text"),
        )
    )
