"""Caller-supplied Python logic, run as vectorized pandas functions.

Built-in column expressions are always preferred; these are for logic that has no
built-in form.  Values travel to Python in Arrow batches, not row by row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_rows(df: DataFrame, fn: Callable[..., pd.Series], return_type: T.DataType | str,
             columns: Sequence[str], name: str) -> DataFrame:
    """Add column ``name`` = ``fn(*columns)``, with ``fn`` taking and returning pandas Series."""
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(name, udf(*[F.col(c) for c in columns]))


def filter_rows(df: DataFrame, predicate: Callable[..., pd.Series], columns: Sequence[str]) -> DataFrame:
    """Keep rows where ``predicate(*columns)`` (pandas Series of booleans) is true."""
    udf = F.pandas_udf(predicate, T.BooleanType())
    return df.where(udf(*[F.col(c) for c in columns]))


def flat_map_groups(df: DataFrame, keys: Sequence[str], fn: Callable, schema: T.StructType | str) -> DataFrame:
    """Turn each group's rows into any number of output rows with ``fn``.

    ``fn`` takes an ``Iterator[pd.DataFrame]`` and yields DataFrames, and its annotations have to
    say so.  A group then arrives in batches and may be larger than a worker's memory, as long as
    ``fn`` keeps only totals between batches.  A function from one DataFrame to another works
    too, for groups that are known to be small.
    """
    return df.groupBy(*keys).applyInPandas(fn, schema)


def sql_query(spark, sql: str, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """An ad-hoc SELECT; ``{name}`` in the text refers to ``tables[name]``, other names
    to the session's tables and views."""
    return spark.sql(sql, **(tables or {}))
