"""Checks of imported tables: references that point nowhere, and how evenly parallel
readers would share a table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.products import accepted_products
from sluice.operators.relational import min_max
from sluice.plans.products import ACCEPTED_PRODUCTS_SQL
from sluice.sources.splits import integer_split_index
from sluice.sources.tables import read_table

#: Child table and column, parent table and key.
REFERENCES = [
    ("order_lines", "order_item_order_id", "shop_orders", "order_id"),
    ("order_lines", "order_item_product_id", "product_lines", "product_id"),
    ("shop_orders", "order_customer_id", "shoppers", "customer_id"),
    ("product_lines", "category_id", "product_categories", "category_id"),
    ("product_categories", "category_department_id", "departments", "department_id"),
    ("staff", "mgr", "staff", "empno"),
]


def reference_faults(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """One row: the child's rows, those without a value, those whose value no parent has, and the distinct such values.

    Equal values are counted before the join, so a frequent one costs a row for each task.
    """
    held = child.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    known = parent.select(F.col(key).alias("known")).where("known IS NOT NULL").distinct()
    orphan = F.col("value").isNotNull() & F.col("known").isNull()

    def rows(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))

    return held.join(known, held["value"] == known["known"], "left").agg(
        rows(F.lit(True)).alias("row_count"), rows(F.col("value").isNull()).alias("null_rows"),
        rows(orphan).alias("orphan_rows"), F.count(F.when(orphan, 1)).alias("orphan_keys"))


def foreign_key_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reference between the store's tables, with the number of rows that point nowhere."""
    def table(name: str) -> DataFrame:
        rows = read_table(spark, tables_dir, name)
        return accepted_products(rows) if name == "product_lines" else rows

    audits = [
        reference_faults(table(child), column, table(parent), key)
        .select(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"), F.lit(parent).alias("parent_table"), "*")
        for child, column, parent, key in REFERENCES
    ]
    return reduce(DataFrame.union, audits)


def split_profile(rows: DataFrame, column: str, lo: int | None, hi: int | None, n: int) -> DataFrame:
    """How ``n`` readers over equal ranges of the column would share the rows."""
    held = rows.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    split = F.lit(None).cast("int") if lo is None else integer_split_index(F.col("value"), lo, hi, n)
    shares = [F.coalesce(F.sum(F.when(F.col("split") == i, F.col("n"))), F.lit(0)) for i in range(n)]
    return held.withColumn("split", split).agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_rows"),
        F.least(*shares).alias("smallest_split"), F.greatest(*shares).alias("largest_split"),
        F.coalesce(F.max(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("top_value_rows"))


def split_column_profile_job(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """Each whole-number column of the order tables as a candidate for splitting an import among ``n`` readers."""
    profiles = []
    for name in ("shop_orders", "order_lines", "order_changes"):
        rows = read_table(spark, tables_dir, name)
        columns = [c for c, kind in rows.dtypes if kind == "bigint"]
        bounds = min_max(rows, columns).first()
        profiles += [
            split_profile(rows, c, bounds[f"min_{c}"], bounds[f"max_{c}"], n).select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), "*")
            for c in columns
        ]
    return reduce(DataFrame.union, profiles)


# ---- reference SQL (DuckDB) used by the tests ------------------------------------------

FOREIGN_KEY_AUDIT_SQL = f"WITH accepted AS ({ACCEPTED_PRODUCTS_SQL}) " + " UNION ALL ".join(
    f"""SELECT '{child}', '{column}', '{parent}', COUNT(*), COUNT(*) FILTER ({column} IS NULL),
    COUNT(*) FILTER ({column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {parent.replace('product_lines', 'accepted')} WHERE {key} IS NOT NULL)),
    COUNT(DISTINCT {column}) FILTER ({column} NOT IN (SELECT {key} FROM {parent.replace('product_lines', 'accepted')} WHERE {key} IS NOT NULL))
    FROM {child.replace('product_lines', 'accepted')}"""
    for child, column, parent, key in REFERENCES)

SPLIT_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}', '{column}', (SELECT COUNT(*) FROM {table} WHERE {column} IS NULL),
    CASE WHEN COUNT(DISTINCT s) < 4 THEN 0 ELSE MIN(rows) END, coalesce(MAX(rows), 0),
    coalesce((SELECT MAX(c) FROM (SELECT COUNT(*) AS c FROM {table} WHERE {column} IS NOT NULL GROUP BY {column})), 0)
    FROM (SELECT s, COUNT(*) AS rows FROM (
      SELECT CASE WHEN {column} = hi THEN 3 WHEN {column} - lo < r * (w + 1) THEN ({column} - lo) // (w + 1)
                  ELSE r + ({column} - lo - r * (w + 1)) // w END AS s
      FROM {table}, (SELECT MIN({column}) AS lo, MAX({column}) AS hi, (hi - lo) // 4 AS w, (hi - lo) % 4 AS r FROM {table})
      WHERE {column} IS NOT NULL) GROUP BY s)"""
    for table, column in [
        ("shop_orders", "order_id"), ("shop_orders", "order_customer_id"), ("order_lines", "order_item_id"), ("order_lines", "order_item_order_id"),
        ("order_lines", "order_item_product_id"), ("order_changes", "change_seq"), ("order_changes", "order_id"), ("order_changes", "order_customer_id")])
