"""Warehouse jobs: the store's tables loaded into catalog tables (Ctrl-A text or
Parquet), created, appended, overwritten, partitioned by month, created from a query,
filled by typed inserts, updated and deleted by publishing new versions, and
profiled by computed statistics.

Every job works in a database of its own (under the session's shared folder), so
runs never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.scalar import drop_delimiters, parse_date, replace_delimiters
from sluice.functions.text import month_text, timestamp_text
from sluice.operators import audit
from sluice.operators import warehouse as W
from sluice.operators.column_stats import column_stats, load_with_stats
from sluice.operators.relational import filter_month
from sluice.plans.revenue import daily_revenue
from sluice.session import new_run_dir
from sluice.sources.tables import read_table

EMP_DDL = (
    "empno BIGINT, ename STRING, job STRING, mgr BIGINT, hiredate DATE, sal INT, "
    "comm DECIMAL(7,2), deptno DECIMAL(2,0)"
)


def new_database(spark: SparkSession, prefix: str = "store") -> tuple[str, str]:
    """A fresh database located in a fresh shared folder: ``(name, folder)``."""
    run = new_run_dir(spark, prefix)
    name = f"{prefix}_{uuid.uuid4().hex[:10]}"
    W.create_database(spark, name, f"{run}/{prefix}.db")
    return name, run


def warehouse_load_order_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order items loaded into a new Ctrl-A text table (created when absent, appended otherwise)."""
    db, _ = new_database(spark)
    W.table_load(spark, read_table(spark, tables_dir, "order_lines"), f"{db}.order_lines", W.CTRL_A_TEXT)
    return spark.table(f"{db}.order_lines")


def orders_as_text_timestamps(orders: DataFrame) -> DataFrame:
    """Orders with timestamps as warehouse text, ``yyyy-MM-dd HH:mm:ss.f``."""
    return orders.select(
        "order_id",
        timestamp_text(F.col("order_date")).alias("order_date"),
        "order_customer_id",
        "order_status",
        timestamp_text(F.col("updated_at")).alias("updated_at"),
    )


def warehouse_overwrite_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders loaded twice in overwrite mode into a Ctrl-A text table; the second load
    replaces the first."""
    db, _ = new_database(spark)
    orders = orders_as_text_timestamps(read_table(spark, tables_dir, "shop_orders"))
    for _ in range(2):
        W.table_overwrite(spark, orders, f"{db}.orders", W.CTRL_A_TEXT)
    return spark.table(f"{db}.orders")


def warehouse_create_shoppers_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers in a new Ctrl-A text table with line breaks and Ctrl-A removed from strings."""
    db, _ = new_database(spark)
    W.table_create_only(spark, drop_delimiters(read_table(spark, tables_dir, "shoppers")), f"{db}.shoppers", W.CTRL_A_TEXT)
    return spark.table(f"{db}.shoppers")


def warehouse_shoppers_replace_delims_job(spark: SparkSession, tables_dir: str, replacement: str = " ") -> DataFrame:
    """Customers in a Ctrl-A text table with line breaks and Ctrl-A replaced by a space."""
    db, _ = new_database(spark)
    shoppers = replace_delimiters(read_table(spark, tables_dir, "shoppers"), replacement)
    W.table_overwrite(spark, shoppers, f"{db}.shoppers", W.CTRL_A_TEXT)
    return spark.table(f"{db}.shoppers")


def daily_revenue_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily revenue report stored as a table created from the query."""
    db, _ = new_database(spark)
    df = daily_revenue(read_table(spark, tables_dir, "shop_orders"), read_table(spark, tables_dir, "order_lines"))
    W.table_from_query(spark, f"{db}.daily_revenue", df)
    return spark.table(f"{db}.daily_revenue")


def staff_table_insert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An HR database with an empty typed employee table, then the staff rows inserted."""
    db, _ = new_database(spark, "hr")
    staff = read_table(spark, tables_dir, "staff")
    rows = staff.select("empno", "ename", "job", "mgr", parse_date(F.col("hire_text")).alias("hiredate"),
                        "sal", "comm", "deptno")
    W.table_insert(spark, f"{db}.emp", EMP_DDL, rows)
    return spark.table(f"{db}.emp")


def _orders_table(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    db, run = new_database(spark)
    table = f"{db}.orders"
    W.publish_version(spark, table, read_table(spark, tables_dir, "shop_orders"), f"{run}/orders")
    return table, f"{run}/orders"


def table_update_order_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders flagged SUSPECTED_FRAUD set to CANCELED, published as a new table version."""
    table, root = _orders_table(spark, tables_dir)
    W.table_update(spark, table, {"order_status": F.lit("CANCELED")},
                   F.col("order_status") == "SUSPECTED_FRAUD", root)
    return spark.table(table)


def table_delete_customer_orders_job(spark: SparkSession, tables_dir: str, customer_id: int = 3) -> DataFrame:
    """One customer's orders deleted (rows with an unknown customer kept), as a new version."""
    table, root = _orders_table(spark, tables_dir)
    W.table_delete(spark, table, F.col("order_customer_id") == customer_id, root)
    return spark.table(table)


def table_stats_order_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True row count, file count and bytes of the order item table, as stored statistics."""
    db, _ = new_database(spark)
    W.table_create_only(spark, read_table(spark, tables_dir, "order_lines"), f"{db}.order_lines", W.PARQUET)
    return audit.table_stats(spark, f"{db}.order_lines")


def orders_month_partitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders loaded month by month into static partitions; the first month is reloaded
    in overwrite mode, which replaces only that partition.  Orders without a date go to
    the partition of the null month."""
    db, _ = new_database(spark)
    table = f"{db}.orders_by_month"
    orders = read_table(spark, tables_dir, "shop_orders")
    month = month_text(F.col("order_date"))
    # one small row per month of data
    found = {r[0] for r in orders.select(month.alias("m")).distinct().collect()}
    months = sorted(found - {None})
    for m in months:
        W.table_partition_load(spark, filter_month(orders, "order_date", m), table, "order_month", m)
    if months:
        W.table_partition_load(spark, filter_month(orders, "order_date", months[0]), table, "order_month", months[0], overwrite=True)
    if None in found:
        W.table_partition_load(spark, orders.where(F.col("order_date").isNull()), table, "order_month", None)
    return spark.table(table)


def order_lines_column_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every column of the order items, kept while they are loaded in two parts."""
    lines = read_table(spark, tables_dir, "order_lines")
    db, _ = new_database(spark)
    first = F.col("order_item_id") % 2 == 0
    load_with_stats(spark, lines.where(first), f"{db}.order_lines")
    load_with_stats(spark, lines.where(~F.coalesce(first, F.lit(False))), f"{db}.order_lines")
    return column_stats(spark, f"{db}.order_lines")


# ---- reference SQL (DuckDB) used by the tests ------------------------------------------

ORDERS_TEXT_TIMESTAMPS_SQL = """
SELECT order_id,
       strftime(order_date, '%Y-%m-%d %H:%M:%S') || '.' ||
         coalesce(nullif(rtrim(strftime(order_date, '%f'), '0'), ''), '0') AS order_date,
       order_customer_id, order_status,
       strftime(updated_at, '%Y-%m-%d %H:%M:%S') || '.' ||
         coalesce(nullif(rtrim(strftime(updated_at, '%f'), '0'), ''), '0') AS updated_at
FROM shop_orders
"""

SHOPPERS_CLEAN_SQL = r"""
SELECT customer_id,
       regexp_replace(customer_fname, '[\n\r\x01]', '', 'g') AS customer_fname,
       regexp_replace(customer_lname, '[\n\r\x01]', '', 'g') AS customer_lname,
       regexp_replace(customer_email, '[\n\r\x01]', '', 'g') AS customer_email,
       regexp_replace(customer_street, '[\n\r\x01]', '', 'g') AS customer_street,
       regexp_replace(customer_city, '[\n\r\x01]', '', 'g') AS customer_city,
       regexp_replace(customer_state, '[\n\r\x01]', '', 'g') AS customer_state,
       regexp_replace(customer_zipcode, '[\n\r\x01]', '', 'g') AS customer_zipcode
FROM shoppers
"""

SHOPPERS_SPACED_SQL = SHOPPERS_CLEAN_SQL.replace("'', 'g'", "' ', 'g'")

ORDERS_STATUS_UPDATE_SQL = """
SELECT order_id, order_date, order_customer_id,
       CASE WHEN order_status = 'SUSPECTED_FRAUD' THEN 'CANCELED' ELSE order_status END AS order_status,
       updated_at
FROM shop_orders
"""

ORDERS_DELETE_CUSTOMER_SQL = """
SELECT * FROM shop_orders WHERE NOT coalesce(order_customer_id = 3, false)
"""

ORDERS_MONTH_PARTITIONS_SQL = "SELECT *, strftime(order_date, '%Y-%m') AS order_month FROM shop_orders"
