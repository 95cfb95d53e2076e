"""Named Parquet tables in one folder, the form in which the store's extracts arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``folder/name.parquet`` as a DataFrame; columns are pruned and filters pushed lazily."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Several named tables of one folder."""
    return [read_table(spark, folder, n) for n in names]
