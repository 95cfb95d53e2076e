"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sluice.session import new_run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh folder of the shared checkpoint folder, and read again.

    Later steps start from the files, so a lost executor costs no work before them.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
