"""Rules, failures, restarts and round trips of the loaders, sinks and exports."""

import datetime as dt
import glob
import json
import os
from collections.abc import Iterator

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import plans_of
from sluice.functions.scalar import literal
from sluice.operators import incremental as inc
from sluice.operators import relational, sinks, udf
from sluice.operators import warehouse as W
from sluice.plans.landing import STAFF_CUSTOM_DELIMS
from sluice.session import new_run_dir, path_exists
from sluice.sources import imports as I
from sluice.sources import splits as S
from sluice.sources.tables import read_table


def lines_df(spark, sf0001):
    return read_table(spark, sf0001, "order_lines")


# ---- landing ----------------------------------------------------------------------------


def test_new_destination_is_refused_when_it_exists(spark, sf0001):
    orders = read_table(spark, sf0001, "shop_orders")
    dest = new_run_dir(spark, "t")
    sinks.land(orders.limit(5), dest)
    before = sorted(glob.glob(dest.replace("file:", "") + "/*"))
    with pytest.raises(FileExistsError):
        sinks.land(orders, dest)
    assert sorted(glob.glob(dest.replace("file:", "") + "/*")) == before
    assert spark.read.parquet(dest).count() == 5


def test_append_and_delete_target_exclude_each_other(spark, sf0001):
    with pytest.raises(ValueError):
        sinks.land(read_table(spark, sf0001, "shop_orders"), new_run_dir(spark, "t"), append=True, delete_target=True)


def test_k_appends_give_k_plus_one_copies(spark, sf0001):
    orders = read_table(spark, sf0001, "shop_orders")
    dest = new_run_dir(spark, "t")
    sinks.land(orders, dest)
    for _ in range(2):
        sinks.land(orders, dest, append=True)
    counts = spark.read.parquet(dest).groupBy("order_id").count().select("count").distinct().collect()
    assert [r[0] for r in counts] == [3]


def test_unquoted_text_refuses_separator_in_a_value(spark):
    # made-up employee whose name holds the record terminator
    df = spark.createDataFrame([(1, "A:B")], "empno long, ename string")
    with pytest.raises(Exception, match="separator"):
        sinks.write_delimited(df, new_run_dir(spark, "t"), STAFF_CUSTOM_DELIMS)


def test_compressed_text_uses_codec_extension_and_rejects_unknown(spark, sf0001):
    df = lines_df(spark, sf0001)
    dest = new_run_dir(spark, "t")
    sinks.write_compressed(df, dest)
    names = [os.path.basename(p) for p in glob.glob(dest.replace("file:", "") + "/part-*")]
    assert names and all(n.endswith(".gz") for n in names)
    with pytest.raises(ValueError):
        sinks.write_compressed(df, new_run_dir(spark, "t"), "zip9")


def test_parquet_codec_is_recorded(spark, sf0001):
    import pyarrow.parquet as pq

    dest = new_run_dir(spark, "t")
    sinks.write_parquet(lines_df(spark, sf0001), dest, "gzip")
    for p in glob.glob(dest.replace("file:", "") + "/part-*.parquet"):
        assert pq.ParquetFile(p).metadata.row_group(0).column(0).compression == "GZIP"


# ---- imports ----------------------------------------------------------------------------


def test_key_range_import_writes_one_file_per_range(spark, sf0001):
    src = I.FrameSource(lines_df(spark, sf0001), "order_lines")
    dest = new_run_dir(spark, "t")
    rep = I.import_by_key_range(spark, src, "order_item_id", 4, dest)
    files_per_split = {}
    for p in glob.glob(dest.replace("file:", "") + "/split_index=*/part-*"):
        files_per_split.setdefault(p.split("split_index=")[1].split("/")[0], []).append(p)
    assert len(files_per_split) == 4 and all(len(v) == 1 for v in files_per_split.values())
    assert rep["rows"] == src.df.count()


def test_each_range_has_a_task_of_its_own_that_does_not_sort(spark, sf0001):
    src = I.FrameSource(lines_df(spark, sf0001), "order_lines")
    dest = new_run_dir(spark, "t")
    setting = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    plans = plans_of(spark, lambda: I.import_by_key_range(spark, src, "order_item_id", 8, dest))
    assert "WriteFiles" in plans and "Sort" not in plans
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == setting
    tasks = [os.path.basename(p).split("-")[1] for p in glob.glob(dest.replace("file:", "") + "/split_index=*/part-*")]
    assert len(tasks) == len(set(tasks)) == 8
    I.import_by_key_range(spark, src, "order_item_id", 40, dest + "-many")  # more ranges than tasks
    assert len(glob.glob(dest.replace("file:", "") + "-many/split_index=*/part-*")) == 40
    got = I.read_split_dataset(spark, dest + "-many", "parquet", src.df.schema)
    assert got.drop("split_index").exceptAll(src.df).isEmpty() and got.count() == src.df.count()


def test_keyless_import_needs_fallback(spark, sf0001):
    src = I.FrameSource(lines_df(spark, sf0001), "order_lines")
    dest = new_run_dir(spark, "t")
    with pytest.raises(ValueError):
        I.import_keyless(spark, src, dest)
    assert not path_exists(spark, dest)


def test_text_split_needs_opt_in(spark, sf0001):
    src = I.FrameSource(read_table(spark, sf0001, "shop_orders"), "shop_orders")
    with pytest.raises(ValueError):
        I.import_split_text(spark, src, "order_status", 4, new_run_dir(spark, "t"))


def test_split_limit_must_be_positive(spark, sf0001):
    src = I.FrameSource(lines_df(spark, sf0001), "order_lines")
    with pytest.raises(ValueError):
        I.import_by_key_range(spark, src, "order_item_id", 4, new_run_dir(spark, "t"), split_limit=0)


def test_split_limit_caps_range_width(spark, sf0001):
    src = I.FrameSource(lines_df(spark, sf0001), "order_lines")
    dest = new_run_dir(spark, "t")
    I.import_by_key_range(spark, src, "order_item_id", 2, dest, split_limit=500)
    df = I.read_split_dataset(spark, dest, "parquet", src.df.schema)
    widths = df.groupBy("split_index").agg((F.max("order_item_id") - F.min("order_item_id")).alias("w")).collect()
    assert all(r["w"] < 500 for r in widths)
    assert df.count() == src.df.count()


def test_boundary_query_must_give_one_row_of_two_values(spark):
    with pytest.raises(ValueError):
        I.boundary_values(spark, spark.range(2).select("id", "id"))
    assert I.boundary_values(spark, spark.createDataFrame([(3, 9)], "a long, b long")) == (3, 9)


def test_import_all_tables_refuses_filters(spark, sf0001):
    with pytest.raises(ValueError):
        I.import_all_tables(spark, {}, new_run_dir(spark, "w"), where="x > 1")


def test_copy_validation_fails_on_a_difference():
    from sluice.operators.audit import ValidationError, validate_counts

    assert validate_counts(10, 10)["passed"]
    with pytest.raises(ValidationError):
        validate_counts(10, 11)


@settings(max_examples=40, deadline=None)
@given(st.integers(-1000, 1000), st.integers(0, 5000), st.integers(1, 40))
def test_integer_ranges_are_disjoint_and_complete(lo, span, n):
    hi = lo + span
    ranges = S.integer_ranges(lo, hi, n)
    covered = []
    for r in ranges:
        covered.extend(range(r.lower, r.upper + (1 if r.closed else 0)))
    assert covered == list(range(lo, hi + 1))


@settings(max_examples=60, deadline=None)
@given(st.text(min_size=0, max_size=6), st.text(min_size=1, max_size=6), st.integers(1, 8))
def test_text_cut_points_are_ordered_and_inside(a, b, n):
    lo, hi = min(a, b), max(a, b)
    pts = S.text_cut_points(lo, hi, n)
    assert pts == sorted(set(pts)) and all(lo < p <= hi for p in pts)


# ---- incremental ------------------------------------------------------------------------


def test_append_mark_and_text_check_column(spark, sf0001):
    orders = read_table(spark, sf0001, "shop_orders")
    rows, hi = inc.incremental_append(orders, "order_id", None)
    assert rows.count() == orders.count() and hi == orders.agg(F.max("order_id")).first()[0]
    empty, mark = inc.incremental_append(orders, "order_id", hi)
    assert empty.count() == 0 and mark == hi
    with pytest.raises(TypeError):
        inc.incremental_append(orders, "order_status", None)


@pytest.mark.parametrize("column", ["change_seq", "updated_at"])
def test_resume_survives_a_stop_and_a_growing_source(spark, sf0001, monkeypatch, column):
    changes = read_table(spark, sf0001, "order_changes").where(F.col(column).isNotNull())
    seqs = sorted(r[0] for r in changes.select(column).distinct().collect())
    cut = seqs[len(seqs) // 2]
    dest = new_run_dir(spark, "resume")
    first = changes.where(F.col(column) <= literal(cut))

    def stop(*_):
        raise RuntimeError("stopped before the mark was advanced")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(inc.MarkState, "set", stop)
        inc.incremental_resume(spark, first, column, dest)
    inc.incremental_resume(spark, first, column, dest)  # redo of the stopped run
    inc.incremental_resume(spark, changes, column, dest)
    rep = inc.incremental_resume(spark, changes, column, dest)  # nothing new
    assert rep["batch"] is None
    got = inc.read_batches(spark, dest, changes.schema)
    assert got.count() == changes.count()
    assert got.exceptAll(changes).count() == 0 and changes.exceptAll(got).count() == 0


def test_merge_is_idempotent_and_prefers_change_rows_on_ties(spark):
    base = spark.createDataFrame([(1, "A", dt.datetime(2020, 1, 2)), (2, "B", dt.datetime(2020, 1, 1))],
                                 "order_id long, order_status string, updated_at timestamp_ntz")
    delta = spark.createDataFrame(
        [(10, 1, "OLD", dt.datetime(2020, 1, 1)), (11, 2, "TIE", dt.datetime(2020, 1, 1)),
         (12, 3, "NEW1", dt.datetime(2020, 1, 5)), (13, 3, "NEW2", dt.datetime(2020, 1, 5)),
         (13, 3, "NEW2", dt.datetime(2020, 1, 5))],
        "change_seq long, order_id long, order_status string, updated_at timestamp_ntz",
    )
    once = inc.merge_by_key(base, delta, ["order_id"], ["updated_at", "change_seq"])
    got = sorted((r[0], r[1]) for r in once.collect())
    assert got == [(1, "A"), (2, "TIE"), (3, "NEW2")]
    twice = inc.merge_by_key(once, delta, ["order_id"], ["updated_at", "change_seq"])
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def test_stream_replay_and_restart_change_nothing(spark, sf0001):
    from sluice.streaming import loads

    lines = lines_df(spark, sf0001)
    run = new_run_dir(spark, "stream")
    lines.repartition(3).write.parquet(f"{run}/landing")
    for _ in range(2):  # the second run finds nothing new
        loads.append_stream(spark, f"{run}/landing", lines.schema, f"{run}/out", f"{run}/ck", max_files_per_trigger=1)
    assert spark.read.parquet(f"{run}/out").count() == lines.count()


# ---- warehouse and exports --------------------------------------------------------------


def _state(spark, target):
    return sorted((r[0], r[1]) for r in spark.table(target.table).collect())


def test_a_large_group_arrives_in_batches(spark):
    def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lengths = [len(batch) for batch in batches]
        yield pd.DataFrame({"rows": [sum(lengths)], "largest": [max(lengths)]})

    rows = spark.range(300_000).selectExpr("1 AS category", "id")
    assert tuple(udf.flat_map_groups(rows, ["category"], sizes, "rows long, largest long").first()) == (300_000, 10_000)


def test_create_only_and_overwrite_rules(spark, sf0001):
    db = W.create_database(spark, "w_" + os.urandom(4).hex())
    shoppers = read_table(spark, sf0001, "shoppers")
    W.table_create_only(spark, shoppers, f"{db}.s")
    with pytest.raises(FileExistsError):
        W.table_create_only(spark, shoppers, f"{db}.s")
    with pytest.raises(ValueError):
        W.table_overwrite(spark, shoppers, f"{db}.s", create_only=True)
    W.table_load(spark, shoppers, f"{db}.s")
    assert spark.table(f"{db}.s").count() == 2 * shoppers.count()


def test_partition_overwrite_touches_only_its_partition(spark, sf0001):
    db = W.create_database(spark, "w_" + os.urandom(4).hex())
    orders = read_table(spark, sf0001, "shop_orders").withColumn("m", F.date_format("order_date", "yyyy-MM"))
    for m in ("2022-01", "2022-02"):
        W.table_partition_load(spark, orders.where(F.col("m") == m).drop("m"), f"{db}.o", "order_month", m)
    before = spark.table(f"{db}.o").where("order_month = '2022-02'").count()
    W.table_partition_load(spark, orders.where(F.col("m") == "2022-01").drop("m").limit(3), f"{db}.o", "order_month",
                           "2022-01", overwrite=True)
    assert spark.table(f"{db}.o").where("order_month = '2022-01'").count() == 3
    assert spark.table(f"{db}.o").where("order_month = '2022-02'").count() == before


# ---- operators ---------------------------------------------------------------------------


def test_sample_size_and_repeatability(spark, sf0001):
    df = lines_df(spark, sf0001)
    a = relational.take_sample(df, 100, 7).collect()
    b = relational.take_sample(df, 100, 7).collect()
    c = relational.take_sample(df, 100, 8).collect()
    assert len(a) == 100 and sorted(a) == sorted(b) and sorted(a) != sorted(c)
    assert relational.take_sample(df.limit(5), 100, 7).count() == 5


def test_global_positions_are_contiguous(spark, sf0001):
    df = lines_df(spark, sf0001).repartition(5)
    out = relational.order_by_position(df, [F.col("order_item_order_id").asc_nulls_first(), F.col("order_item_id")])
    rows = out.orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r["order_item_order_id"] is not None, r["order_item_order_id"] or 0, r["order_item_id"]) for r in rows]
    assert keys == sorted(keys)


def test_balanced_bounds_cover_and_count(spark, sf0001):
    df = lines_df(spark, sf0001)
    b = relational.balanced_split_bounds(df, "order_item_product_id", 8).orderBy("split_index").collect()
    assert len(b) == 8 and sum(r["row_count"] for r in b) == df.count()
    for x, y in zip(b, b[1:]):
        assert y["lower"] == x["upper"] + 1


# ---- plans --------------------------------------------------------------------------------


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_reaches_the_scan(spark, sf0001):
    from sluice.plans import revenue

    df = revenue.daily_revenue_month_job(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in text


def test_top_n_uses_window_group_limit(spark, sf0001):
    from sluice.plans import people

    df = people.staff_top_salary_rank_job(spark, sf0001)
    df.collect()
    assert "WindowGroupLimit" in plan_text(df)


def test_flagship_runs_without_python(spark, sf0001):
    from sluice.plans import revenue

    text = plan_text(revenue.daily_revenue_job(spark, sf0001))
    assert "Python" not in text and "ArrowEval" not in text


@settings(max_examples=10, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, width=64), min_size=1, max_size=40))
def test_plain_double_text_reads_back(spark, values):
    from sluice.functions.text import plain_double_text

    df = spark.createDataFrame([(v,) for v in values], "d double")
    for v, text in zip(values, [r[0] for r in df.select(plain_double_text(F.col("d"))).collect()]):
        assert "E" not in text and "." in text and float(text) == v, (v, text)


def test_temporal_split_import(spark, sf0001):
    orders = read_table(spark, sf0001, "shop_orders")
    src = I.FrameSource(orders, "shop_orders")
    dest = new_run_dir(spark, "t")
    rep = I.import_by_key_range(spark, src, "order_date", 4, dest, split_limit=86400 * 200)
    df = I.read_split_dataset(spark, dest, "parquet", orders.schema)
    assert df.count() == orders.count() and rep["splits"] >= 4
    spans = df.groupBy("split_index").agg(F.min("order_date").alias("a"), F.max("order_date").alias("b")).orderBy("a").collect()
    for x, y in zip(spans, spans[1:]):
        assert x["b"] < y["a"]
    assert all((r["b"] - r["a"]).total_seconds() < 86400 * 200 for r in spans)


def test_comma_join_is_an_equi_join_and_refuses_cross_products(spark, sf0001):
    o, l = read_table(spark, sf0001, "shop_orders"), read_table(spark, sf0001, "order_lines")
    df = relational.join_implicit(spark, {"o": o, "l": l}, "o.order_id = l.order_item_order_id", "o.order_id")
    assert df.count() == o.join(l, o.order_id == l.order_item_order_id).count()
    with pytest.raises(ValueError):
        relational.join_implicit(spark, {"o": o, "l": l}, "o.order_id > 5")


def test_order_by_ordinals(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, "a")], "x int, y string")
    assert [tuple(r) for r in relational.order_by(df, [2, F.col("x").desc()]).collect()] == [(3, "a"), (2, "a"), (1, "b")]


def _orders_blocked(spark, sf0001):
    orders = read_table(spark, sf0001, "shop_orders")
    db = W.create_database(spark, "b_" + os.urandom(4).hex())
    root = new_run_dir(spark, "blocked")
    W.create_blocked_table(spark, f"{db}.orders", orders, "order_id", 100, root)
    return orders, f"{db}.orders", root


def test_blocked_merge_rewrites_only_touched_blocks_and_is_idempotent(spark, sf0001):
    orders, table, root = _orders_blocked(spark, sf0001)
    changes = read_table(spark, sf0001, "order_changes").where(F.col("order_id") < 250)
    before = {r["partition"]: r for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    files_before = set(spark.table(table).where(F.col(W.BLOCK) >= 3).inputFiles())
    touched = W.merge_into_blocks(spark, table, changes, ["updated_at", "change_seq"], root)
    assert touched and max(touched) <= 2
    assert set(spark.table(table).where(F.col(W.BLOCK) >= 3).inputFiles()) == files_before
    once = spark.table(table).collect()
    W.merge_into_blocks(spark, table, changes, ["updated_at", "change_seq"], root)
    assert sorted(map(tuple, spark.table(table).collect())) == sorted(map(tuple, once))
    expected = inc.merge_by_key(orders, changes, ["order_id"], ["updated_at", "change_seq"])
    got = spark.table(table).drop(W.BLOCK)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert len(before) <= len(spark.sql(f"SHOW PARTITIONS {table}").collect())


def test_merge_stream_restart_continues(spark, sf0001):
    from sluice.streaming import loads

    orders, table, root = _orders_blocked(spark, sf0001)
    changes = read_table(spark, sf0001, "order_changes")
    run = new_run_dir(spark, "ms")
    seqs = sorted(r[0] for r in changes.select("change_seq").distinct().collect())
    cut = seqs[len(seqs) // 2]
    changes.where(F.col("change_seq") <= cut).write.parquet(f"{run}/landing")
    args = (f"{run}/landing", changes.schema, table, root, f"{run}/ck", ["order_id"], ["updated_at", "change_seq"])
    loads.merge_stream(spark, *args, blocked=True, max_files_per_trigger=1)
    changes.where(F.col("change_seq") > cut).write.mode("append").parquet(f"{run}/landing")
    loads.merge_stream(spark, *args, blocked=True, max_files_per_trigger=1)
    loads.merge_stream(spark, *args, blocked=True)  # nothing new
    expected = inc.merge_by_key(orders, changes, ["order_id"], ["updated_at", "change_seq"])
    got = spark.table(table).drop(W.BLOCK)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_sorted_lists_lead_with_the_top_three(spark, sf0001):
    from sluice.functions.products import accepted_products
    from sluice.operators import ranking as R
    from sluice.plans import products

    lists = {r["category_id"]: [(p["product_id"], p["product_price"]) for p in r["products"][:3]]
             for r in products.products_sorted_within_category_job(spark, sf0001).collect()}
    priced = accepted_products(read_table(spark, sf0001, "product_lines")).where(F.col("product_price").isNotNull())
    top = R.top_n_per_group(priced, ["category_id"], [F.col("product_price").desc(), F.col("product_id")], 3).collect()
    expected = {}
    for r in sorted(top, key=lambda r: (r["category_id"], r["position"])):
        expected.setdefault(r["category_id"], []).append((r["product_id"], r["product_price"]))
    assert lists == expected


def _files(path):
    return {p: (os.path.getsize(p), os.path.getmtime(p)) for p in glob.glob(path.replace("file:", "") + "/part-*")}


def test_slices_are_separate_loads(spark, sf0001):
    orders = read_table(spark, sf0001, "shop_orders")
    dest = new_run_dir(spark, "slices")
    months = [relational.month_range(m) for m in ("2022-01", "2022-02", "2022-03")]
    preds = [(F.col("order_date") >= a) & (F.col("order_date") < b) for a, b in months]
    inc.incremental_slices(orders, preds, dest)
    # every load writes its own files, named by its own write job
    jobs = {os.path.basename(p).split("-", 2)[2][:36] for p in _files(dest)}
    assert len(jobs) == 3
    expected = orders.where(preds[0] | preds[1] | preds[2])
    got = spark.read.parquet(dest)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_recompress_leaves_source_and_lines(spark, sf0001):
    run = new_run_dir(spark, "rc")
    sinks.write_compressed(lines_df(spark, sf0001), f"{run}/gz")
    before = _files(f"{run}/gz")
    sinks.recompress(spark, f"{run}/gz", f"{run}/plain", None)
    sinks.recompress(spark, f"{run}/plain", f"{run}/gz2", "gzip")
    assert _files(f"{run}/gz") == before
    a = sinks.read_lines(spark, f"{run}/gz")
    b = sinks.read_lines(spark, f"{run}/gz2")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert all(not p.endswith(".gz") for p in _files(f"{run}/plain"))


def test_binary_containers_have_their_headers(spark, sf0001):
    run = new_run_dir(spark, "bin")
    df = lines_df(spark, sf0001)
    sinks.write_sequencefile(df, f"{run}/seq", "order_item_id")
    sinks.write_avro(df, f"{run}/avro")
    for p in _files(f"{run}/seq"):
        with open(p, "rb") as fh:
            assert fh.read(3) == b"SEQ"
    for p in _files(f"{run}/avro"):
        with open(p, "rb") as fh:
            assert fh.read(4) == b"Obj\x01"


def test_table_stats_are_true_counts(spark, sf0001):
    from sluice.operators.audit import table_stats

    db = W.create_database(spark, "s_" + os.urandom(4).hex())
    df = lines_df(spark, sf0001)
    W.table_create_only(spark, df, f"{db}.lines", W.PARQUET)
    W.table_load(spark, df, f"{db}.lines")
    r = table_stats(spark, f"{db}.lines").first()
    assert r["row_count"] == 2 * df.count() and r["file_count"] >= 2 and r["total_bytes"] > 0


def test_recommended_conf_scales_with_input():
    from sluice.session import recommended_conf

    small = recommended_conf(10 * 1024 ** 2, 8)
    big = recommended_conf(100 * 1024 ** 4, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 409600


def test_jdbc_split_predicates_match_the_frame_split(spark, sf0001, monkeypatch):
    """The JDBC path is checked without a database: a stand-in reader evaluates each
    generated WHERE predicate as its own partition over the same rows."""
    from sluice.sources.jdbc import JdbcConnection

    orders = read_table(spark, sf0001, "shop_orders")
    orders.createOrReplaceTempView("jdbc_orders")

    def fake_predicates(spark_, conn, table, predicates):
        parts = [spark_.table("jdbc_orders").where(p).coalesce(1) for p in predicates]
        out = parts[0]
        for p in parts[1:]:
            out = out.union(p)
        return out

    def fake_bounds(spark_, conn, table, column):
        r = orders.agg(F.min(column), F.max(column)).first()
        return r[0], r[1]

    monkeypatch.setattr(I, "read_jdbc_predicates", fake_predicates)
    monkeypatch.setattr(I, "jdbc_bounds", fake_bounds)
    monkeypatch.setattr(I, "jdbc_cuts", lambda *args: S.text_cut_points(*fake_bounds(*args[:4]), args[4]))
    monkeypatch.setattr(I, "read_jdbc", lambda spark_, conn, table: spark_.table("jdbc_orders"))
    src = I.JdbcTableSource(JdbcConnection("jdbc:none://h/db"), "orders")  # made up; never connected
    for column, n in (("order_id", 4), ("order_date", 3), ("order_status", 4)):
        a, b = new_run_dir(spark, "jdbc"), new_run_dir(spark, "frame")
        if column == "order_status":
            I.import_split_text(spark, src, column, n, a, allow_text_splitter=True)
            I.import_split_text(spark, I.FrameSource(orders), column, n, b, allow_text_splitter=True)
        else:
            I.import_by_key_range(spark, src, column, n, a)
            I.import_by_key_range(spark, I.FrameSource(orders), column, n, b)
        ja = I.read_split_dataset(spark, a, "parquet", orders.schema)
        fb = I.read_split_dataset(spark, b, "parquet", orders.schema)
        assert ja.count() == orders.count()
        assert ja.exceptAll(fb).count() == 0 and fb.exceptAll(ja).count() == 0, column


@pytest.mark.parametrize("collation", ["UNICODE_CI", "UNICODE", "UTF8_BINARY"])
def test_text_splits_follow_the_databases_collation(spark, monkeypatch, collation):
    """Spark SQL stands in for a database that sorts text by the collation."""
    from sluice.sources import jdbc

    names = ["b", "B", "a", "A", "é", "E", "f", "Z", "z", "_", "ab", "aB", "Ab", "", "ß", "c'd"] * 5
    spark.createDataFrame([(i, n) for i, n in enumerate([*names, None])], f"id long, name string collate {collation}").createOrReplaceTempView("jdbc_names")

    def asked(spark_, conn, table):
        return spark_.sql(f"SELECT * FROM {table}")

    def readers(spark_, conn, table, predicates):
        parts = [spark_.table(table).where(p).coalesce(1) for p in predicates]
        out = parts[0]
        for p in parts[1:]:
            out = out.union(p)
        return out

    monkeypatch.setattr(jdbc, "read_jdbc", asked)
    monkeypatch.setattr(I, "read_jdbc", asked)
    monkeypatch.setattr(I, "read_jdbc_predicates", readers)
    source, dest = I.JdbcTableSource(jdbc.JdbcConnection("jdbc:none://h/db"), "jdbc_names"), new_run_dir(spark, "names")  # made up; never connected
    report = I.import_split_text(spark, source, "name", 4, dest, allow_text_splitter=True)
    got = spark.read.parquet(dest).collect()
    assert sorted(r.id for r in got) == list(range(80)) and report["null_rows"] == 1
    assert {r.split_index for r in got} == {0, 1, 2, 3}
    one_split = {}
    for r in got:
        one_split.setdefault(r.name.lower() if collation == "UNICODE_CI" else r.name, set()).add(r.split_index)
    assert all(len(s) == 1 for s in one_split.values())


def test_parallel_split_write_keeps_ranges_apart(spark, sf0001):
    src = I.FrameSource(lines_df(spark, sf0001).repartition(3), "order_lines")
    dest = new_run_dir(spark, "t")
    I.import_by_key_range(spark, src, "order_item_id", 4, dest, one_file_per_split=False)
    df = I.read_split_dataset(spark, dest, "parquet", src.df.schema)
    assert df.count() == src.df.count()
    spans = df.groupBy("split_index").agg(F.min("order_item_id").alias("a"), F.max("order_item_id").alias("b")).orderBy("a").collect()
    assert len(spans) == 4 and all(x["b"] < y["a"] for x, y in zip(spans, spans[1:]))


def test_partitioned_update_and_delete_touch_only_matching_partitions(spark, sf0001):
    orders = read_table(spark, sf0001, "shop_orders").withColumn("m", F.date_format("order_date", "yyyy-MM"))
    orders = orders.where(F.col("m").isin("2022-01", "2022-02", "2022-03"))
    db = W.create_database(spark, "p_" + os.urandom(4).hex())
    table = f"{db}.o"
    for m in ("2022-01", "2022-02", "2022-03"):
        W.table_partition_load(spark, orders.where(F.col("m") == m).drop("m"), table, "order_month", m)
    root = new_run_dir(spark, "pv")
    feb = set(spark.table(table).where("order_month = '2022-02'").inputFiles())
    target = orders.where(F.col("m") == "2022-01").first()["order_id"]
    assert W.table_update(spark, table, {"order_status": F.lit("X")}, F.col("order_id") == target, root) == 1
    assert set(spark.table(table).where("order_month = '2022-02'").inputFiles()) == feb
    got = spark.table(table)
    assert got.where("order_status = 'X'").select("order_id").collect()[0][0] == target
    assert got.count() == orders.count()
    assert W.table_delete(spark, table, F.col("order_month") == "2022-03", root) == 1
    assert spark.table(table).where("order_month = '2022-03'").count() == 0
    assert spark.table(table).count() == orders.where(F.col("m") != "2022-03").count()
    with pytest.raises(ValueError):
        W.table_update(spark, table, {"order_month": F.lit("x")}, F.lit(True), root)


def test_partition_rewrite_with_escaped_values(spark):
    db = W.create_database(spark, "e_" + os.urandom(4).hex())
    table = f"{db}.t"
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, v string")
    for part in ("x:y z", "p/q"):
        W.table_partition_load(spark, df, table, "k", part)
    root = new_run_dir(spark, "esc")
    assert W.table_update(spark, table, {"v": F.lit("z")}, (F.col("k") == "x:y z") & (F.col("id") == 2), root) == 1
    rows = sorted(tuple(r) for r in spark.table(table).collect())
    assert len(rows) == 6 and (2, "z", "x:y z") in rows and (2, "b", "p/q") in rows


_text = st.text(alphabet=st.characters(blacklist_characters=",\n\r", blacklist_categories=("Cs",)), max_size=12)


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 6), st.sampled_from("ABC"), st.integers(0, 4)), max_size=8,
             unique_by=lambda r: r[0]),
    st.lists(st.tuples(st.integers(1, 20), st.integers(1, 8), st.sampled_from("XYZ"), st.integers(0, 4)), max_size=14),
)
def test_merge_matches_brute_force(spark, base_rows, change_rows):
    # identical change_seq means an identical (redelivered) row
    by_seq = {}
    for seq, oid, status, ts in change_rows:
        by_seq.setdefault(seq, (seq, oid, status, ts))
    changes = list(by_seq.values()) + list(by_seq.values())[:2]
    base = spark.createDataFrame(base_rows, "order_id int, order_status string, updated_at int")
    delta = spark.createDataFrame(changes, "change_seq int, order_id int, order_status string, updated_at int")
    got = sorted(tuple(r) for r in inc.merge_by_key(base, delta, ["order_id"], ["updated_at", "change_seq"]).collect())
    best = {}
    for oid, status, ts in base_rows:
        best[oid] = ((ts, 0, -1), (oid, status, ts))
    for seq, oid, status, ts in changes:
        cand = ((ts, 1, seq), (oid, status, ts))
        if oid not in best or cand[0] > best[oid][0]:
            best[oid] = cand
    assert got == sorted(v[1] for v in best.values())


def test_balanced_bounds_within_the_error_bound(spark, sf001):
    df = read_table(spark, sf001, "order_lines")
    col = "order_item_product_id"
    n_rows = df.count()
    m = df.groupBy(col).count().agg(F.max("count")).first()[0]
    splits = relational.balanced_split_bounds(df, col, 8).orderBy("split_index").collect()
    values = sorted(r[0] for r in df.select(col).collect())
    import bisect

    for i in range(1, 8):
        below = bisect.bisect_left(values, splits[i]["lower"])
        assert abs(below - i * n_rows / 8) <= 0.01 * n_rows + m


def _skewed_store(spark):
    """Made-up orders and lines where order 1 holds a third of all lines and some lines
    have no order id."""
    orders = [(i, dt.datetime(2023, 1, 1 + i % 28, 5 if i % 3 else 0), i % 5) for i in range(1, 301)]
    lines = []
    for j in range(1, 3001):
        oid = 1 if j % 3 == 0 else (None if j % 97 == 0 else 1 + j % 300)
        lines.append((j, oid, 7 if j % 2 else j % 40, 1 + j % 5, None if j % 211 == 0 else round(0.01 * (j % 5000) + 1, 2)))
    o = spark.createDataFrame(orders, "order_id long, order_date timestamp_ntz, order_customer_id long")
    l = spark.createDataFrame(lines, "order_item_id long, order_item_order_id long, order_item_product_id long, "
                                     "order_item_quantity int, order_item_subtotal double")
    return orders, lines, o, l


def test_daily_revenue_with_a_hot_order(spark):
    from decimal import Decimal

    from sluice.plans import revenue

    orders, lines, o, l = _skewed_store(spark)
    day = {oid: d.date() for oid, d, _ in orders}
    exp = {}
    for _, oid, _, _, sub in lines:
        if oid in day and sub is not None:
            exp[day[oid]] = exp.get(day[oid], Decimal(0)) + Decimal(str(sub))
    got = {r[0]: r[1] for r in revenue.daily_revenue(o, l).collect()}
    assert got == {k: float(v) for k, v in exp.items()}


def test_positions_and_sample_with_hot_keys(spark):
    _, lines, _, l = _skewed_store(spark)
    out = relational.order_by_position(l.repartition(4), [F.col("order_item_order_id").asc_nulls_first(),
                                                         F.col("order_item_id")])
    rows = out.orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, len(lines) + 1))
    exp = sorted(lines, key=lambda t: (t[1] is not None, t[1] or 0, t[0]))
    assert [r["order_item_id"] for r in rows] == [t[0] for t in exp]
    dup = l.union(l.where(F.col("order_item_order_id") == 1))  # hot rows twice
    s = relational.take_sample(dup, 500, 3)
    assert s.count() == 500 and s.exceptAll(dup).count() == 0


def test_marks_are_append_only(spark):
    folder = new_run_dir(spark, "marks")
    state = inc.MarkState(spark, folder)
    assert state.get() is None
    for m in (5, 9, 12):
        state.set(m)
    # a save that crashed before its rename leaves only a hidden temporary file
    with open(folder.replace("file:", "") + "/.mark-000000000004.json.tmp-dead", "w") as fh:
        fh.write('{"mark": 99}')
    assert inc.MarkState(spark, folder).get() == 12
    assert len(glob.glob(folder.replace("file:", "") + "/mark-*.json")) == 3


def test_split_by_reports_skipped_null_rows(spark, odd):
    lines = read_table(spark, odd, "order_lines")
    rep = I.import_split_by(spark, I.FrameSource(lines), "order_item_order_id", 4, new_run_dir(spark, "t"))
    nulls = lines.where(F.col("order_item_order_id").isNull()).count()
    assert rep["skipped_null_rows"] == nulls and rep["rows"] + nulls == lines.count()


def test_product_landing_reports_counts(spark, sf001):
    from sluice.functions.products import parse_product_lines
    from sluice.plans import products

    counts = products.land_products(spark, read_table(spark, sf001, "product_lines"), new_run_dir(spark, "prod"))
    p, q = parse_product_lines(read_table(spark, sf001, "product_lines"))
    assert counts == {"accepted": p.count(), "quarantined": q.count()}
