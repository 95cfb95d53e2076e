"""Enclosed text with line breaks inside values, cut into many parts."""
import random
from collections import Counter

import pytest

from sluice.functions.text import TextDialect
from sluice.operators.sinks import write_delimited
from sluice.sources.enclosed import enclosed_scan

SCHEMA = "id long, name string, note string"


@pytest.fixture
def small_parts(spark):
    """Files are read in parts of 200 bytes, so that records and even values cross several of them."""
    settings = {"spark.sql.files.maxPartitionBytes": "200", "spark.sql.files.openCostInBytes": "0"}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k in settings:
        spark.conf.unset(k)


@pytest.mark.parametrize("quote, always", [('"', False), ('"', True), ("'", False)])
def test_records_survive_line_breaks_at_any_place(spark, tmp_path, small_parts, quote, always):
    rng = random.Random(3)
    pieces = ["a", "é", ",", "\n", "\n\n", quote, "\\", "\r\n", " ", f'\n5,{quote}x{quote},y\n', "null", "long words " * 30]  # the tenth looks like a record
    rows = [(rng.choice([i, None]), "".join(rng.choices(pieces, k=rng.randint(0, 5))), rng.choice([None, "", "x", "\n" * 300])) for i in range(300)]
    rows = [(i, None if n == "null" else n, t) for i, n, t in rows]
    df = spark.createDataFrame(rows, SCHEMA)
    dialect = TextDialect(enclose=quote, always_enclose=always, escape="\\")
    write_delimited(df.coalesce(1), str(tmp_path / "f"), dialect)
    got = enclosed_scan(spark, str(tmp_path / "f"), df.schema, dialect)
    assert Counter(map(tuple, got.collect())) == Counter(rows)
    assert spark.read.text(str(tmp_path / "f")).rdd.getNumPartitions() > 50


def test_only_a_bare_token_is_null(spark, tmp_path):
    (tmp_path / "f.csv").write_text('1,null,"null"\nnull,"",\n"3","a ""b","null "\n'.replace('""b', '\\"b'))
    dialect = TextDialect(enclose='"', escape="\\")
    got = enclosed_scan(spark, str(tmp_path / "f.csv"), spark.createDataFrame([], SCHEMA).schema, dialect)
    assert Counter(map(tuple, got.collect())) == Counter([(1, None, "null"), (None, "", ""), (3, 'a "b', "null ")])
