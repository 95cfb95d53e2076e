"""Operational helpers over the store's tables: previews, samples, a globally sorted
listing, balanced split planning, ad-hoc SQL, and caller-supplied row and group
functions."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.products import accepted_products
from sluice.functions.scalar import row_total
from sluice.operators import relational, udf
from sluice.sources.tables import read_table


def preview_orders_job(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """A handful of orders, without sorting or reading the whole table."""
    return relational.limit_rows(read_table(spark, tables_dir, "shop_orders"), n)


def sample_order_lines_job(spark: SparkSession, tables_dir: str, n: int = 100, seed: int = 7) -> DataFrame:
    """A fixed-size sample of order items, reproducible from the seed."""
    return relational.take_sample(read_table(spark, tables_dir, "order_lines"), n, seed)


def order_lines_sorted_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order item, sorted by order (NULLs first) then item, with its position."""
    lines = read_table(spark, tables_dir, "order_lines")
    order = [F.col("order_item_order_id").asc_nulls_first(), F.col("order_item_id").asc()]
    return relational.order_by_position(lines, order)


def balanced_split_bounds_job(spark: SparkSession, tables_dir: str, n: int = 8) -> DataFrame:
    """Eight balanced split ranges of the skewed product id of the order items."""
    return relational.balanced_split_bounds(read_table(spark, tables_dir, "order_lines"), "order_item_product_id", n)


ORDERS_BY_STATUS_SQL = "SELECT order_status, COUNT(*) AS orders FROM {orders} GROUP BY order_status"


def eval_sql_statement_job(spark: SparkSession, tables_dir: str, sql: str = ORDERS_BY_STATUS_SQL) -> DataFrame:
    """An ad-hoc statement over the source tables (orders per status by default)."""
    return udf.sql_query(spark, sql, {"orders": read_table(spark, tables_dir, "shop_orders")})


def _clean_status(s: pd.Series) -> pd.Series:
    return s.str.strip().str.upper()


def _is_settled(s: pd.Series) -> pd.Series:
    return s.str.strip().str.upper().isin(["COMPLETE", "CLOSED"])


def map_rows_custom_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A caller's function (status clean-up) and predicate (settled orders) applied to every order."""
    orders = read_table(spark, tables_dir, "shop_orders")
    settled = udf.filter_rows(orders, _is_settled, ["order_status"])
    return udf.map_rows(settled, _clean_status, "string", ["order_status"], "status_clean")


PRICE_BANDS_SCHEMA = "category_id int, band string, products long, min_price double, max_price double"


def _price_bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per price band of a category: below 50, 50 to 200, above 200; only the bands are kept between batches."""
    found = []
    for batch in batches:
        bands = pd.cut(batch["product_price"], [float("-inf"), 50, 200, float("inf")], labels=["low", "mid", "high"], right=False).astype(str)
        found.append(batch.assign(band=bands, products=1, min_price=batch["product_price"], max_price=batch["product_price"]).dropna(subset="product_price"))
        found = [pd.concat(found).groupby(["category_id", "band"], as_index=False).agg({"products": "sum", "min_price": "min", "max_price": "max"})]
    yield from found


def flat_map_groups_custom_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A caller's function turning each category's products into one row per price band."""
    products = accepted_products(read_table(spark, tables_dir, "product_lines"))
    return udf.flat_map_groups(products.select("category_id", "product_price"), ["category_id"], _price_bands,
                               PRICE_BANDS_SCHEMA)


def seeded_row_total_job(spark: SparkSession, tables_dir: str, seed: int = 5) -> DataFrame:
    """Seed plus a list (the salary) plus a map's values (the commission) per employee."""
    staff = read_table(spark, tables_dir, "staff")
    total = row_total(seed, F.array(F.col("sal")), F.create_map(F.lit("comm"), F.col("comm")))
    return staff.select("empno", "sal", "comm", total.alias("total"))


# ---- reference SQL (DuckDB) used by the tests ------------------------------------------

ORDER_LINES_SORTED_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY order_item_order_id NULLS FIRST, order_item_id) AS position, *
FROM order_lines
"""

EVAL_ORDERS_BY_STATUS_SQL = "SELECT order_status, COUNT(*) AS orders FROM shop_orders GROUP BY order_status"

SEEDED_ROW_TOTAL_SQL = """
SELECT empno, sal, comm, 5 + CAST(sal AS DOUBLE) + coalesce(CAST(comm AS DOUBLE), 0) AS total FROM staff
"""


def order_lines_repeated_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order item rows that occur more than once (a split loaded twice), with their copies.

    One aggregation over all columns, combined map-side; NULLs group together."""
    lines = read_table(spark, tables_dir, "order_lines")
    return lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


ORDER_LINES_REPEATED_ROWS_SQL = """
SELECT *, COUNT(*) AS copies FROM order_lines GROUP BY ALL HAVING COUNT(*) > 1
"""
