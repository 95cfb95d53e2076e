"""Landing jobs: the store's tables written as text in several dialects, compressed,
as Parquet, ORC, Avro, JSON and SequenceFiles, into new, replaced or appended
destinations - and read back, which is how each job shows what it wrote."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.scalar import literal
from sluice.functions.text import DEFAULT_TEXT, MYSQL_DELIMITERS, TextDialect, record_text
from sluice.operators import sinks
from sluice.session import new_run_dir
from sluice.sources import files
from sluice.sources.enclosed import enclosed_scan
from sluice.sources.tables import read_table

# Employees with NUL between fields, ':' after each record and '-1' for a NULL number.
STAFF_CUSTOM_DELIMS = TextDialect(sep="\x00", line_sep=":", null_string="null", null_non_string="-1")
SHOPPERS_ENCLOSED = TextDialect(sep=",", line_sep="\n", enclose='"', escape="\\")

STAFF_TEXT_SCHEMA = T.StructType([
    T.StructField("empno", T.LongType()),
    T.StructField("ename", T.StringType()),
    T.StructField("job", T.StringType()),
    T.StructField("mgr", T.LongType()),
    T.StructField("hire_text", T.StringType()),
    T.StructField("sal", T.IntegerType()),
    T.StructField("comm", T.DecimalType(7, 2)),
    T.StructField("deptno", T.DecimalType(2, 0)),
])


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_lines")


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_orders")


def write_order_lines_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order items as comma-separated text lines in the default encoding."""
    dest = new_run_dir(spark, "order_lines_text")
    sinks.write_delimited(_lines(spark, tables_dir), dest)
    return sinks.read_lines(spark, dest).select(F.col("value").alias("line"))


def write_order_lines_compressed_job(spark: SparkSession, tables_dir: str, codec: str = "gzip") -> DataFrame:
    """Order items as compressed text (gzip unless another codec is named)."""
    dest = new_run_dir(spark, "order_lines_" + codec)
    sinks.write_compressed(_lines(spark, tables_dir), dest, codec)
    return sinks.read_lines(spark, dest).select(F.col("value").alias("line"))


def recompress_order_lines_job(spark: SparkSession, tables_dir: str, codec: str | None = None) -> DataFrame:
    """A gzip text landing of the order items rewritten uncompressed (or under ``codec``)."""
    run = new_run_dir(spark, "order_lines_recompress")
    sinks.write_compressed(_lines(spark, tables_dir), f"{run}/gzip", "gzip")
    sinks.recompress(spark, f"{run}/gzip", f"{run}/out", codec)
    return sinks.read_lines(spark, f"{run}/out").select(F.col("value").alias("line"))


def write_order_lines_parquet_job(spark: SparkSession, tables_dir: str, codec: str = "snappy") -> DataFrame:
    """Order items as Parquet files with the requested codec."""
    dest = new_run_dir(spark, "order_lines_parquet")
    sinks.write_parquet(_lines(spark, tables_dir), dest, codec)
    return files.parquet_scan(spark, dest)


def write_order_lines_avro_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order items as Avro container files."""
    dest = new_run_dir(spark, "order_lines_avro")
    sinks.write_avro(_lines(spark, tables_dir), dest)
    return sinks.read_avro(spark, dest)


def write_order_lines_sequencefile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order items as SequenceFiles keyed by item id, the value being the text record."""
    dest = new_run_dir(spark, "order_lines_seq")
    sinks.write_sequencefile(_lines(spark, tables_dir), dest, "order_item_id")
    return files.sequencefile_scan(spark, dest).select(
        F.col("record_key").cast("bigint"), F.col("record_value").cast("string")
    )


def read_order_lines_sequencefile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SequenceFiles of order items parsed back into typed columns."""
    lines = _lines(spark, tables_dir)
    dest = new_run_dir(spark, "order_lines_seq")
    sinks.write_sequencefile(lines, dest, "order_item_id")
    return files.sequencefile_scan(spark, dest, schema=lines.schema)


def read_order_lines_orc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order items stored as ORC, read with the schema stored in the files."""
    dest = new_run_dir(spark, "order_lines_orc")
    sinks.write_orc(_lines(spark, tables_dir), dest)
    return files.orc_scan(spark, dest)


def read_orders_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders stored as JSON lines, read with a declared schema."""
    orders = _orders(spark, tables_dir)
    dest = new_run_dir(spark, "orders_json")
    sinks.write_json(orders, dest)
    schema = "order_id BIGINT, order_date TIMESTAMP_NTZ, order_customer_id BIGINT, order_status STRING, updated_at TIMESTAMP_NTZ"
    return files.json_scan(spark, dest, schema)


def hadoop_format_read_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order item text read through Hadoop's TextInputFormat: byte offset and line."""
    dest = new_run_dir(spark, "order_lines_text")
    sinks.write_delimited(_lines(spark, tables_dir), dest)
    return files.hadoop_format_scan(spark, dest, names=("offset", "line"))


def land_orders_new_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders landed in ``<warehouse>/shop_orders``, refusing an existing destination."""
    dest = sinks.resolve_destination(warehouse_dir=new_run_dir(spark, "warehouse"), table="shop_orders")
    sinks.land(_orders(spark, tables_dir), dest)
    return spark.read.parquet(dest)


def land_orders_overwrite_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A destination holding the 2022 orders replaced by a fresh landing of all orders."""
    orders = _orders(spark, tables_dir)
    dest = new_run_dir(spark, "orders")
    y2022 = (F.col("order_date") >= literal(dt.datetime(2022, 1, 1))) & (F.col("order_date") < literal(dt.datetime(2023, 1, 1)))
    sinks.land(orders.where(y2022), dest)
    sinks.land(orders, dest, delete_target=True)
    return spark.read.parquet(dest)


def land_orders_append_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A second landing of the orders appended beside the first."""
    orders = _orders(spark, tables_dir)
    dest = new_run_dir(spark, "orders")
    sinks.land(orders, dest)
    sinks.land(orders, dest, append=True)
    return spark.read.parquet(dest)


def _records_back(spark: SparkSession, path: str, schema: T.StructType, dialect: TextDialect) -> DataFrame:
    parsed = files.quoted_scan(spark, path, schema, dialect)
    return parsed.select(record_text(parsed, dialect).alias("record"))


def write_shoppers_enclosed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers as comma text, fields quoted only when needed, quotes and backslashes escaped."""
    shoppers = read_table(spark, tables_dir, "shoppers")
    dest = new_run_dir(spark, "shoppers_enclosed")
    sinks.write_delimited(shoppers, dest, SHOPPERS_ENCLOSED)
    return _records_back(spark, dest, shoppers.schema, SHOPPERS_ENCLOSED)


def read_shoppers_enclosed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers read back by many tasks from a single file whose values hold line breaks."""
    shoppers = read_table(spark, tables_dir, "shoppers")
    dest = new_run_dir(spark, "shoppers_delivery")
    sinks.write_delimited(shoppers.coalesce(1), dest, SHOPPERS_ENCLOSED)
    return enclosed_scan(spark, dest, shoppers.schema, SHOPPERS_ENCLOSED)


def write_shoppers_mysql_dialect_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers in the MySQL delimiter preset."""
    shoppers = read_table(spark, tables_dir, "shoppers")
    dest = new_run_dir(spark, "shoppers_mysql")
    sinks.write_mysql_dialect(shoppers, dest)
    return _records_back(spark, dest, shoppers.schema, MYSQL_DELIMITERS)


def write_staff_custom_delims_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees with NUL field separators, ':' record ends and '-1' for NULL numbers."""
    dest = new_run_dir(spark, "staff_custom")
    sinks.write_delimited(read_table(spark, tables_dir, "staff"), dest, STAFF_CUSTOM_DELIMS)
    return sinks.read_lines(spark, dest, ":").select(F.col("value").alias("record"))


def read_staff_text_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees written with custom delimiters and read back, tokens turned into NULLs."""
    dest = new_run_dir(spark, "staff_custom")
    sinks.write_delimited(read_table(spark, tables_dir, "staff"), dest, STAFF_CUSTOM_DELIMS)
    return files.delimited_scan(spark, dest, STAFF_TEXT_SCHEMA, STAFF_CUSTOM_DELIMS)


def staff_default_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee records saved as default text lines."""
    dest = new_run_dir(spark, "staff_text")
    sinks.write_delimited(read_table(spark, tables_dir, "staff"), dest, DEFAULT_TEXT)
    return sinks.read_lines(spark, dest).select(F.col("value").alias("line"))


# ---- reference SQL (DuckDB) used by the tests ------------------------------------------

ORDER_LINES_TEXT_SQL = """
SELECT concat_ws(',', coalesce(CAST(order_item_id AS VARCHAR), 'null'),
                      coalesce(CAST(order_item_order_id AS VARCHAR), 'null'),
                      coalesce(CAST(order_item_product_id AS VARCHAR), 'null'),
                      coalesce(CAST(order_item_quantity AS VARCHAR), 'null'),
                      coalesce(CAST(order_item_subtotal AS VARCHAR), 'null'),
                      coalesce(CAST(order_item_product_price AS VARCHAR), 'null')) AS line
FROM order_lines
"""

STAFF_DEFAULT_TEXT_SQL = """
SELECT concat_ws(',', coalesce(CAST(empno AS VARCHAR), 'null'), coalesce(ename, 'null'),
                      coalesce(job, 'null'), coalesce(CAST(mgr AS VARCHAR), 'null'),
                      coalesce(hire_text, 'null'), coalesce(CAST(sal AS VARCHAR), 'null'),
                      coalesce(CAST(comm AS VARCHAR), 'null'), coalesce(CAST(deptno AS VARCHAR), 'null')) AS line
FROM staff
"""

STAFF_CUSTOM_DELIMS_SQL = """
SELECT concat_ws(chr(0), coalesce(CAST(empno AS VARCHAR), '-1'), coalesce(ename, 'null'),
                      coalesce(job, 'null'), coalesce(CAST(mgr AS VARCHAR), '-1'),
                      coalesce(hire_text, 'null'), coalesce(CAST(sal AS VARCHAR), '-1'),
                      coalesce(CAST(comm AS VARCHAR), '-1'), coalesce(CAST(deptno AS VARCHAR), '-1')) AS record
FROM staff
"""

STAFF_ROWS_SQL = "SELECT * FROM staff"
ORDERS_ROWS_SQL = "SELECT * FROM shop_orders"
ORDERS_TWICE_SQL = "SELECT * FROM shop_orders UNION ALL SELECT * FROM shop_orders"
ORDER_LINES_AVRO_SQL = """
SELECT order_item_id, order_item_order_id, order_item_product_id, CAST(order_item_quantity AS INTEGER) AS order_item_quantity,
       order_item_subtotal, order_item_product_price FROM order_lines
"""
ORDER_LINES_SEQUENCEFILE_SQL = (
    "SELECT order_item_id AS record_key, line AS record_value FROM (SELECT order_item_id, "
    + ORDER_LINES_TEXT_SQL.strip()[len("SELECT "):]
    + ")"
)



def _enclosed_field_sql(c: str, quote_sql: str, special_class: str, escape_class: str) -> str:
    esc = f"regexp_replace({c}, '({escape_class})', '\\\\\\1', 'g')"
    return (f"CASE WHEN {c} IS NULL THEN 'null' WHEN regexp_matches({c}, '{special_class}') "
            f"THEN {quote_sql} || {esc} || {quote_sql} ELSE {esc} END")


_SHOPPER_TEXT_COLUMNS = ["customer_fname", "customer_lname", "customer_email", "customer_street",
                         "customer_city", "customer_state", "customer_zipcode"]

SHOPPERS_ENCLOSED_SQL = (
    "SELECT concat_ws(',', CAST(customer_id AS VARCHAR), "
    + ", ".join(_enclosed_field_sql(c, "\'\"\'", r'[,"\n\r\\]', r'["\\]') for c in _SHOPPER_TEXT_COLUMNS)
    + ") AS record FROM shoppers"
)

SHOPPERS_MYSQL_SQL = (
    "SELECT concat_ws(',', CAST(customer_id AS VARCHAR), "
    + ", ".join(_enclosed_field_sql(c, "\'\'\'\'", r"[,''\n\r\\]", r"[''\\]") for c in _SHOPPER_TEXT_COLUMNS)
    + ") AS record FROM shoppers"
)

SHOPPERS_DELIVERED_SQL = (
    "SELECT customer_id, " + ", ".join(f"NULLIF({c}, 'null') AS {c}" for c in _SHOPPER_TEXT_COLUMNS) + " FROM shoppers"
)
