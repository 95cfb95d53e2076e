"""Validation and profiling: copy checks, per-file profiles, table statistics and a
source inventory.

All of them reduce data to a handful of numbers inside Spark; only those numbers
reach the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ValidationError(RuntimeError):
    """A copy did not pass its row-count check."""


def validate_counts(source_rows: int, copy_rows: int, threshold: int = 0, on_failure: str = "raise") -> dict:
    """Compare two row counts; ``threshold`` is the allowed absolute difference."""
    diff = int(copy_rows) - int(source_rows)
    report = {
        "source_rows": int(source_rows),
        "copy_rows": int(copy_rows),
        "difference": diff,
        "passed": abs(diff) <= threshold,
    }
    if not report["passed"] and on_failure == "raise":
        raise ValidationError(
            f"copy holds {copy_rows} rows, source {source_rows} (difference {diff}, threshold {threshold})"
        )
    return report


def validation_report(spark: SparkSession, report: dict) -> DataFrame:
    """A count check as a one-row DataFrame."""
    row = [(report["source_rows"], report["copy_rows"], report["difference"], report["passed"])]
    return spark.createDataFrame(row, "source_rows bigint, copy_rows bigint, difference bigint, passed boolean")


def validate_copy(
    spark: SparkSession, source: DataFrame, copy: DataFrame, threshold: int = 0, on_failure: str = "raise"
) -> DataFrame:
    """Row counts of a source and its copy, as a one-row report; raises on a mismatch
    unless ``on_failure='report'``."""
    return validation_report(spark, validate_counts(source.count(), copy.count(), threshold, on_failure))


def file_profile(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Rows and bytes per data file of a dataset, which exposes skew between splits.

    Rows are counted by grouping on the hidden ``_metadata`` columns, so the files
    are read in parallel and only one row per file comes back.
    """
    df = spark.read.format(fmt).load(path)
    return df.groupBy(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_size").alias("file_bytes")
    ).agg(F.count(F.lit(1)).alias("row_count"))


def table_stats(spark: SparkSession, table: str) -> DataFrame:
    """True row count, data file count and bytes of a catalog table.

    Statistics are computed and stored with the table (``ANALYZE TABLE``) and read
    back from the catalog, so they are never stale.
    """
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS")
    desc = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Statistics").collect()
    stats_text = desc[0]["data_type"] if desc else ""
    rows = bytes_ = None
    for part in stats_text.split(","):
        part = part.strip()
        if part.endswith("rows"):
            rows = int(part.split()[0])
        elif part.endswith("bytes"):
            bytes_ = int(part.split()[0])
    files = spark.table(table).inputFiles()
    data_files = [f for f in files if not os.path.basename(f).startswith(("_", "."))]
    return spark.createDataFrame(
        [(rows, len(data_files), bytes_)], "row_count bigint, file_count int, total_bytes bigint"
    )


def source_inventory(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: name, column count, column names and row count.

    A single job: the per-table counts are a union of one-row aggregates, so all
    tables are scanned in parallel (Parquet answers counts from its footers)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
            F.lit(",".join(df.columns)).alias("column_names"),
            "row_count",
        )
        for name, df in tables.items()
    ]
    if not parts:
        return spark.createDataFrame([], "table_name string, column_count int, column_names string, row_count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
