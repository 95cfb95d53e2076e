"""Import jobs: copies of the store's tables into file datasets, whole, by key ranges,
by other split columns, bounded, keyless, as a vertical slice, with type overrides,
as a query result and as a whole database.

Each job lands its data in a fresh folder under the session's shared folder and
returns the landed dataset read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import audit
from sluice.operators.reconcile import repair_copy
from sluice.operators.relational import min_max, override_types
from sluice.operators.warehouse import create_blocked_table
from sluice.plans.warehouse import new_database
from sluice.session import new_run_dir
from sluice.sources import imports as I
from sluice.sources.tables import read_table

STORE_TABLES = [
    "shop_orders",
    "order_lines",
    "order_changes",
    "product_lines",
    "product_categories",
    "departments",
    "shoppers",
]

SOURCE_TABLES = STORE_TABLES + ["staff", "rep_sales", "revenue_published"]

# Every order with the summed subtotal of its items (lines are summed per order before
# the join); $CONDITIONS marks where a split's predicate may go.
ORDER_REVENUE_QUERY = """
SELECT o.order_id, o.order_date, o.order_customer_id, o.order_status, o.updated_at,
       CAST(l.revenue AS DOUBLE) AS order_revenue
FROM {orders} o
JOIN (SELECT order_item_order_id, SUM(CAST(order_item_subtotal AS DECIMAL(18,2))) AS revenue
      FROM {lines} WHERE order_item_order_id IS NOT NULL GROUP BY order_item_order_id) l
  ON l.order_item_order_id = o.order_id
WHERE $CONDITIONS
"""


def _lines_source(spark: SparkSession, tables_dir: str) -> I.FrameSource:
    return I.FrameSource(read_table(spark, tables_dir, "order_lines"), "order_lines", key="order_item_id")


def import_order_lines_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole order item table copied to a new dataset, row counts validated."""
    dest = new_run_dir(spark, "order_lines") + "/order_lines"
    I.import_table(spark, _lines_source(spark, tables_dir), dest)
    return spark.read.parquet(dest)


def validate_order_lines_copy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the order items to Parquet and report source and copy row counts."""
    dest = new_run_dir(spark, "order_lines_copy")
    source = _lines_source(spark, tables_dir)
    I.import_table(spark, source, dest, validate=False)
    return audit.validate_copy(spark, source.df, spark.read.parquet(dest))


def _key_range_dest(spark: SparkSession, tables_dir: str, n: int = 4) -> str:
    dest = new_run_dir(spark, "order_lines_by_key")
    I.import_by_key_range(spark, _lines_source(spark, tables_dir), "order_item_id", n, dest)
    return dest


def import_order_lines_by_key_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order items imported by four readers over disjoint ranges of the item key."""
    schema = read_table(spark, tables_dir, "order_lines").schema
    return I.read_split_dataset(spark, _key_range_dest(spark, tables_dir), "parquet", schema)


def order_lines_file_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and bytes of each file of a four-way key-range import."""
    return audit.file_profile(spark, _key_range_dest(spark, tables_dir))


def import_orders_split_by_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders imported by four readers split on the text column order_status."""
    dest = new_run_dir(spark, "orders_by_status")
    src = I.FrameSource(read_table(spark, tables_dir, "shop_orders"), "shop_orders", key="order_id")
    I.import_split_text(spark, src, "order_status", 4, dest, allow_text_splitter=True)
    return I.read_split_dataset(spark, dest, "parquet", src.df.schema)


def import_order_lines_split_by_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order items split on their order id; lines without an order id are skipped and counted."""
    dest = new_run_dir(spark, "order_lines_by_order")
    src = _lines_source(spark, tables_dir)
    I.import_split_by(spark, src, "order_item_order_id", 4, dest)
    return I.read_split_dataset(spark, dest, "parquet", src.df.schema)


def import_order_lines_bounded_job(
    spark: SparkSession, tables_dir: str, lower: int = 100000, upper: int = 172198
) -> DataFrame:
    """Only the order items whose key lies between two literal bounds."""
    dest = new_run_dir(spark, "order_lines_bounded")
    src = _lines_source(spark, tables_dir)
    I.import_bounded(spark, src, "order_item_id", (lower, upper), 4, dest)
    return I.read_split_dataset(spark, dest, "parquet", src.df.schema).drop(I.SPLIT)


def import_order_lines_keyless_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order items imported as a table without a key, by a single reader into one file."""
    dest = new_run_dir(spark, "order_lines_keyless")
    src = I.FrameSource(read_table(spark, tables_dir, "order_lines"), "order_lines", key=None)
    I.import_keyless(spark, src, dest, auto_single=True)
    return spark.read.parquet(dest)


def import_order_revenue_query_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result of an order-revenue query, imported by two readers split on order_id.

    The orders table tells the range of ids, so the query itself runs once."""
    dest = new_run_dir(spark, "order_revenue") + "/target"
    orders = read_table(spark, tables_dir, "shop_orders")
    I.import_query(
        spark,
        ORDER_REVENUE_QUERY,
        "order_id",
        2,
        dest,
        frames={
            "orders": orders,
            "lines": read_table(spark, tables_dir, "order_lines"),
        },
        boundary=min_max(orders, ["order_id"]),
    )
    return spark.read.parquet(dest).drop(I.SPLIT)


def import_all_store_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every store table but the change feed, each copied whole into its own folder."""
    tables = {n: I.FrameSource(read_table(spark, tables_dir, n), n) for n in STORE_TABLES}
    return I.import_all_tables(spark, tables, new_run_dir(spark, "warehouse"), exclude=["order_changes"])


def import_order_lines_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three named columns of the order items, in the given order."""
    dest = new_run_dir(spark, "order_lines_columns")
    cols = ["order_item_order_id", "order_item_id", "order_item_quantity"]
    I.import_columns(spark, _lines_source(spark, tables_dir), cols, dest)
    return spark.read.parquet(dest)


def import_order_lines_type_override_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order items with quantity as INT and money columns as DECIMAL(10,2)."""
    dest = new_run_dir(spark, "order_lines_typed")
    mapping = {
        "order_item_quantity": "int",
        "order_item_subtotal": "decimal(10,2)",
        "order_item_product_price": "decimal(10,2)",
    }
    typed = override_types(read_table(spark, tables_dir, "order_lines"), mapping)
    I.import_table(spark, I.FrameSource(typed, "order_lines"), dest)
    return spark.read.parquet(dest)


def import_order_lines_split_limit_job(spark: SparkSession, tables_dir: str, limit: int = 50000) -> DataFrame:
    """Order items in key ranges no wider than the split limit."""
    dest = new_run_dir(spark, "order_lines_split_limit")
    src = _lines_source(spark, tables_dir)
    I.import_by_key_range(spark, src, "order_item_id", 4, dest, split_limit=limit, folders=False)
    return I.read_split_dataset(spark, dest, "parquet", src.df.schema)


def source_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source's tables with their columns and row counts."""
    return audit.source_inventory(spark, {n: read_table(spark, tables_dir, n) for n in SOURCE_TABLES})


def import_order_lines_hot_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order items in sixteen even parts split on the product; a best seller is shared among several readers."""
    dest = new_run_dir(spark, "order_lines_by_product")
    source = _lines_source(spark, tables_dir)
    I.import_split_hot(spark, source, "order_item_product_id", "order_item_id", 16, dest)
    return I.read_split_dataset(spark, dest, "parquet", source.df.schema)


#: Item ids in one block of a repairable copy: what is rewritten for a single faulty item.
ITEMS_PER_BLOCK = 1_000_000


def repair_order_lines(spark: SparkSession, lines: DataFrame, copy: DataFrame) -> DataFrame:
    """Land ``copy`` as a table, check it by content against ``lines`` and import its faulty items again; returns the faults."""
    db, run = new_database(spark)
    create_blocked_table(spark, f"{db}.order_lines", copy, "order_item_id", ITEMS_PER_BLOCK, f"{run}/order_lines")
    return repair_copy(spark, lines, f"{db}.order_lines", "order_item_id", f"{run}/order_lines")


# ---- reference SQL (DuckDB) used by the tests ------------------------------------------

ORDER_LINES_SQL = "SELECT * FROM order_lines"

ORDER_LINES_BOUNDED_SQL = "SELECT * FROM order_lines WHERE order_item_id BETWEEN 100000 AND 172198"

ORDER_LINES_COLUMNS_SQL = "SELECT order_item_order_id, order_item_id, order_item_quantity FROM order_lines"

ORDER_LINES_TYPE_OVERRIDE_SQL = """
SELECT order_item_id, order_item_order_id, order_item_product_id,
       CAST(order_item_quantity AS INTEGER) AS order_item_quantity,
       CAST(order_item_subtotal AS DECIMAL(10,2)) AS order_item_subtotal,
       CAST(order_item_product_price AS DECIMAL(10,2)) AS order_item_product_price
FROM order_lines
"""

ORDER_LINES_BY_KEY_RANGE_SQL = """
WITH b AS (SELECT MIN(order_item_id) AS lo, MAX(order_item_id) AS hi FROM order_lines),
p AS (SELECT lo, hi, (hi - lo) // 4 AS w, (hi - lo) % 4 AS r FROM b)
SELECT l.*, CAST(LEAST(CASE WHEN l.order_item_id - lo < r * (w + 1) THEN (l.order_item_id - lo) // (w + 1)
                            ELSE r + (l.order_item_id - lo - r * (w + 1)) // w END, 3) AS INTEGER) AS split_index
FROM order_lines l, p
"""

ORDER_LINES_SPLIT_BY_ORDER_SQL = """
WITH b AS (SELECT MIN(order_item_order_id) AS lo, MAX(order_item_order_id) AS hi FROM order_lines),
p AS (SELECT lo, hi, (hi - lo) // 4 AS w, (hi - lo) % 4 AS r FROM b)
SELECT l.*, CAST(LEAST(CASE WHEN l.order_item_order_id - lo < r * (w + 1) THEN (l.order_item_order_id - lo) // (w + 1)
                            ELSE r + (l.order_item_order_id - lo - r * (w + 1)) // w END, 3) AS INTEGER) AS split_index
FROM order_lines l, p WHERE l.order_item_order_id IS NOT NULL
"""

ORDER_REVENUE_IMPORT_SQL = """
SELECT o.order_id, o.order_date, o.order_customer_id, o.order_status, o.updated_at,
       CAST(SUM(CAST(l.order_item_subtotal AS DECIMAL(18,2))) AS DOUBLE) AS order_revenue
FROM shop_orders o JOIN order_lines l ON l.order_item_order_id = o.order_id
GROUP BY ALL
"""

IMPORT_ALL_STORE_TABLES_SQL = """
SELECT 'shop_orders' AS table_name, COUNT(*) AS row_count, 5 AS column_count FROM shop_orders
UNION ALL SELECT 'order_lines', COUNT(*), 6 FROM order_lines
UNION ALL SELECT 'product_lines', COUNT(*), 1 FROM product_lines
UNION ALL SELECT 'product_categories', COUNT(*), 3 FROM product_categories
UNION ALL SELECT 'departments', COUNT(*), 2 FROM departments
UNION ALL SELECT 'shoppers', COUNT(*), 8 FROM shoppers
"""

COPY_VALIDATION_SQL = """
SELECT COUNT(*) AS source_rows, COUNT(*) AS copy_rows, 0 AS difference, true AS passed FROM order_lines
"""

SOURCE_INVENTORY_SQL = """
SELECT 'shop_orders' AS table_name, 5 AS column_count,
       'order_id,order_date,order_customer_id,order_status,updated_at' AS column_names, COUNT(*) AS row_count FROM shop_orders
UNION ALL SELECT 'order_lines', 6, 'order_item_id,order_item_order_id,order_item_product_id,order_item_quantity,order_item_subtotal,order_item_product_price', COUNT(*) FROM order_lines
UNION ALL SELECT 'order_changes', 6, 'change_seq,order_id,order_date,order_customer_id,order_status,updated_at', COUNT(*) FROM order_changes
UNION ALL SELECT 'product_lines', 1, 'line', COUNT(*) FROM product_lines
UNION ALL SELECT 'product_categories', 3, 'category_id,category_department_id,category_name', COUNT(*) FROM product_categories
UNION ALL SELECT 'departments', 2, 'department_id,department_name', COUNT(*) FROM departments
UNION ALL SELECT 'shoppers', 8, 'customer_id,customer_fname,customer_lname,customer_email,customer_street,customer_city,customer_state,customer_zipcode', COUNT(*) FROM shoppers
UNION ALL SELECT 'staff', 8, 'empno,ename,job,mgr,hire_text,sal,comm,deptno', COUNT(*) FROM staff
UNION ALL SELECT 'rep_sales', 3, 'employee,sale,sale_date', COUNT(*) FROM rep_sales
UNION ALL SELECT 'revenue_published', 3, 'order_date,revenue,description', COUNT(*) FROM revenue_published
"""
