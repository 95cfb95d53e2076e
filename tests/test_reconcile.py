"""Content checks and repairs of copies, look-back loads, layered datasets and even splits of skewed columns."""
import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sluice.operators.layers import LayeredDataset
from sluice.operators.warehouse import BLOCK, create_blocked_table
from sluice.plans.warehouse import new_database
from sluice.sources import imports as I
from sluice.sources.hot_splits import plan_hot_splits
from sluice.streaming.loads import layer_stream

ITEMS = "id long, price double, note string"


def items(spark, rows):
    return spark.createDataFrame(rows, ITEMS)


def stored(spark, rows, key="id", block=100):
    db, run = new_database(spark)
    create_blocked_table(spark, f"{db}.copy", rows, key, block, f"{run}/copy")
    return f"{db}.copy", f"{run}/copy"


def contents(df):
    return Counter(tuple(r) for r in df.collect())


def test_loads_in_layers_equal_loads_one_by_one(spark, tmp_path):
    rng = random.Random(6)
    base = spark.createDataFrame([(i, 10, "base") for i in range(20)], "id long, at long, status string")
    changes = [(seq, rng.randrange(30), rng.randrange(30), f"s{seq}") for seq in range(80)]
    changes += changes[:5]  # delivered twice
    feed = spark.createDataFrame(changes, "seq long, id long, at long, status string")
    day = F.floor(F.col("at") / 5)

    def dataset(name):
        data = LayeredDataset(spark, str(tmp_path / name), "id", ["at", "seq"], base.schema)
        data.create(base)
        return data

    at_once, singly = dataset("a"), dataset("b")
    log = {tuple(r) for r in at_once.add(feed, day).collect()}
    single = set()
    for d in range(6):
        single |= {tuple(r) for r in singly.add(feed.where(day == d), day, name=f"day-{d}").collect()}
        assert contents(singly.read()) == contents(at_once.read(up_to=d))
    assert log == single and sum(r[1] for r in log) == len({c[1] for c in changes} - set(range(20)))
    newest = {i: (10, -1, "base") for i in range(20)}
    for seq, i, at, status in changes:
        newest[i] = max(newest.get(i, (-1, -1, "")), (at, seq, status))
    expected = Counter((i, at, status) for i, (at, _, status) in newest.items())
    singly.add(feed.where(day == 5), day, name="day-5")  # a repeated run changes nothing
    assert contents(at_once.read()) == contents(singly.read()) == expected
    at_once.compact()
    assert contents(at_once.read()) == expected
    with pytest.raises(FileExistsError):
        at_once.create(base)


def test_a_small_load_writes_one_small_file(spark, tmp_path):
    data = LayeredDataset(spark, str(tmp_path / "d"), "id", ["at"], spark.range(0).selectExpr("id", "id AS at").schema)
    data.create(spark.range(100_000).selectExpr("id", "0L AS at"))
    data.add(spark.range(7, 8).selectExpr("id", "1L AS at"), F.lit(1))
    assert len(list((tmp_path / "d").glob("load-*/load=*/*.parquet"))) == 1 and len(list((tmp_path / "d").glob("base-*"))) == 1
    assert data.read().where("at = 1").count() == 1 and data.read().count() == 100_000


@pytest.mark.parametrize("hot", [0, 700, 5000])
def test_hot_values_are_shared_among_parts(spark, tmp_path, hot):
    rng = random.Random(hot)
    rows = [(i, rng.randrange(200)) for i in range(5000)] + [(i % (hot // 2 + 1), 77) for i in range(hot)] + [(i, None) for i in range(40)] + [(None, 77)] * (hot // 100)
    df = spark.createDataFrame(rows, "item long, product long")
    I.import_split_hot(spark, I.FrameSource(df), "product", "item", 16, str(tmp_path / "parts"))
    got = spark.read.parquet(str(tmp_path / "parts")).collect()
    assert Counter((r.item, r.product) for r in got) == Counter(rows)
    sizes, together = Counter(r.split_index for r in got), Counter(rows).most_common(1)[0][1]
    assert max(sizes.values()) <= 1.5 * len(rows) / 16 + together
    parts = {}
    for r in got:
        parts.setdefault(r.product, set()).add(r.split_index)
        parts.setdefault((r.item, r.product), set()).add(r.split_index)
    counts = Counter(p for _, p in rows)
    assert all(len(parts[p]) == 1 for p, n in counts.items() if p is not None and n <= len(rows) / 32)
    assert all(len(s) == 1 for k, s in parts.items() if isinstance(k, tuple)) and (hot == 0 or len(parts[77]) > 1)


def test_no_rows_give_no_parts(spark):
    assert len(plan_hot_splits(spark.createDataFrame([], "a long, b long"), "a", "b", 4)) == 4


def test_streamed_changes_are_layered_and_folded_in(spark, tmp_path):
    base = spark.range(1000).selectExpr("id", "0L AS at", "'base' AS status")
    data = LayeredDataset(spark, str(tmp_path / "d"), "id", ["at"], base.schema)
    data.create(base)
    landing = str(tmp_path / "landing")
    for run in range(1, 5):
        spark.createDataFrame([(run, run, "changed"), (999, run, f"run {run}")], base.schema).coalesce(1).write.mode("append").parquet(landing)
        for _ in range(2):  # the second run has nothing new
            layer_stream(spark, landing, base.schema, data, str(tmp_path / "checkpoint"), compact_after=3)
        assert data.read().where("status <> 'base'").count() == run + 1 and data.loads() == run % 3
    assert data.read().where("id = 999").first().status == "run 4" and data.read().count() == 1000
