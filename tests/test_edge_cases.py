"""Small and odd inputs, file counts, plans and failure cases, with expected rows written by hand."""
import glob
import shutil

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, plans_of
from sluice.functions.text import month_text
from sluice.operators import relational
from sluice.operators import warehouse as W
from sluice.plans import imports, landing, operations, warehouse
from sluice.plans.revenue import daily_revenue_month
from sluice.session import new_run_dir
from sluice.sources import imports as I
from sluice.sources.tables import read_table


def _local(path):
    return path.replace("file:", "")


def test_the_last_of_many_ranges_holds_the_highest_key(spark):
    dest = f"{new_run_dir(spark, 'tiny')}/t"
    source = I.FrameSource(spark.createDataFrame([(1,), (2,), (3,)], "id long"), "t")
    I.import_by_key_range(spark, source, "id", 4, dest)
    assert sorted(tuple(r) for r in spark.read.parquet(dest).collect()) == [(1, 0), (2, 1), (3, 3)]


def test_tables_without_split_values_land_empty(spark):
    df = spark.createDataFrame([(None, None), (None, None)], "id long, name string")
    for rows, nulls in ((df, 2), (df.limit(0), 0)):
        source = I.FrameSource(rows, "t")
        run = new_run_dir(spark, "none")
        assert I.import_by_key_range(spark, source, "id", 4, f"{run}/range")["null_rows"] == nulls
        assert I.import_split_by(spark, source, "id", 4, f"{run}/by")["skipped_null_rows"] == nulls
        assert I.import_split_text(spark, source, "name", 4, f"{run}/text", allow_text_splitter=True)["null_rows"] == nulls
        for name in ("range", "by", "text"):
            assert I.read_split_dataset(spark, f"{run}/{name}", "parquet", df.schema).isEmpty()


def test_text_splits_report_rows_without_a_split_value(spark):
    source = I.FrameSource(spark.createDataFrame([("a",), ("m",), (None,), ("z",)], "name string"), "t")
    dest = f"{new_run_dir(spark, 'text')}/t"
    assert I.import_split_text(spark, source, "name", 2, dest, allow_text_splitter=True)["null_rows"] == 1
    assert sorted(r.name for r in spark.read.parquet(dest).collect()) == ["a", "m", "z"]


def test_large_splits_get_several_writers(spark):
    source = I.FrameSource(spark.range(200_000).withColumn("x", F.xxhash64("id")), "t")
    dest = f"{new_run_dir(spark, 'wide')}/t"
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        I.import_split_by(spark, source, "id", 2, dest)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(glob.glob(f"{_local(dest)}/*/part-*")) > 2
    assert spark.read.parquet(dest).count() == 200_000


def test_merges_leave_one_file_in_each_small_block(spark):
    root = new_run_dir(spark, "blocks")
    table = f"{W.create_database(spark, 'blocks_' + root[-8:].replace('-', '_'))}.t"
    W.create_blocked_table(spark, table, spark.range(1000).withColumn("v", F.lit(0)), "id", 100, root)
    W.merge_into_blocks(spark, table, spark.range(50, 250).repartition(8).withColumn("v", F.lit(1)), ["v"], root)
    table_files = spark.table(table).select(W.BLOCK, F.input_file_name().alias("f")).distinct().groupBy(W.BLOCK).count().collect()
    assert {r["count"] for r in table_files} == {1} and len(table_files) == 10
    assert spark.table(table).agg(F.sum("v")).first()[0] == 200


def test_balanced_bounds_of_equally_frequent_values(spark):
    df = spark.range(80).select((F.col("id") % 8 + 1).alias("p"))
    assert sorted(tuple(r) for r in relational.balanced_split_bounds(df, "p", 8).collect()) == [(i, i + 1, i + 1, 10) for i in range(8)]


def test_month_revenue_reduces_lines_before_aggregating(spark, sf0001):
    revenue = daily_revenue_month(read_table(spark, sf0001, "shop_orders"), read_table(spark, sf0001, "order_lines"), "2022-07")
    plan = revenue._jdf.queryExecution().optimizedPlan().toString()
    deepest = plan.splitlines()
    semi = next(i for i, line in enumerate(deepest) if "LeftSemi" in line)
    assert any("Aggregate" in line for line in deepest[:semi]) and not any("Aggregate" in line for line in deepest[semi:])


def test_month_filter_reaches_the_files(spark, sf0001):
    july = relational.filter_month(read_table(spark, sf0001, "shop_orders"), "order_date", "2022-07")
    assert "GreaterThanOrEqual(order_date" in july._jdf.queryExecution().executedPlan().toString()
    assert {r[0] for r in july.select(month_text(F.col("order_date"))).distinct().collect()} == {"2022-07"}


def test_hadoop_text_input_gives_offsets_and_lines(spark, sf0001):
    rows = landing.hadoop_format_read_job(spark, sf0001)
    assert rows.columns == ["offset", "line"] and rows.count() == read_table(spark, sf0001, "order_lines").count()
    assert not rows.where("offset = 0").isEmpty()


def test_preview_returns_orders_of_the_table(spark, sf0001):
    preview = operations.preview_orders_job(spark, sf0001)
    assert preview.count() == 10 and preview.exceptAll(read_table(spark, sf0001, "shop_orders")).isEmpty()


def test_custom_functions_see_every_row(spark, sf0001):
    orders = operations.map_rows_custom_job(spark, sf0001)
    statuses = {r.status_clean for r in orders.select("status_clean").distinct().collect()}
    assert statuses and all(s == s.strip().upper() for s in statuses)
    wanted = read_table(spark, sf0001, "shop_orders").where(F.upper(F.trim("order_status")).isin(list(statuses)))
    assert orders.count() == wanted.count()
    bands = operations.flat_map_groups_custom_job(spark, sf0001)
    products = operations.accepted_products(read_table(spark, sf0001, "product_lines"))
    assert bands.agg(F.sum("products")).first()[0] == products.where("product_price IS NOT NULL").count()
    assert bands.where("min_price > max_price OR (band = 'low' AND max_price >= 50) OR (band = 'high' AND min_price < 200)").isEmpty()


def test_file_profile_counts_every_row_once(spark, sf0001):
    profile = imports.order_lines_file_profile_job(spark, sf0001).collect()
    assert len(profile) == 4 and sum(r.row_count for r in profile) == read_table(spark, sf0001, "order_lines").count()
    assert all(r.file_bytes > 0 for r in profile)


def test_file_profile_has_the_rows_of_each_range_without_sorting_them(spark, sf0001):
    profiles = []
    plans = plans_of(spark, lambda: profiles.extend(imports.order_lines_file_profile_job(spark, sf0001).collect()))
    assert "WriteFiles" in plans and "Sort" not in plans
    ranges = duck(sf0001, f"SELECT COUNT(*) FROM ({imports.ORDER_LINES_BY_KEY_RANGE_SQL}) GROUP BY split_index")
    assert sorted(r.row_count for r in profiles) == sorted(n for n, in ranges)


def test_orders_without_a_date_stay_in_the_month_table(spark, sf0001, tmp_path):
    duckdb.sql(f"COPY (SELECT * REPLACE (CASE WHEN order_id % 7 > 0 THEN order_date END AS order_date) FROM '{sf0001}/shop_orders.parquet' ORDER BY order_id LIMIT 20) "
               f"TO '{tmp_path}/shop_orders.parquet' (FORMAT parquet)")
    assert_same_rows(warehouse.orders_month_partitions_job(spark, str(tmp_path)), duck(str(tmp_path), warehouse.ORDERS_MONTH_PARTITIONS_SQL))
