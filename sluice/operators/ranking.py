"""Window aggregates, rankings and per-group top-n.

Top-n filters on ``row_number``, ``rank`` and ``dense_rank`` are planned by Spark
with a WindowGroupLimit below the shuffle, so each task keeps only its local
candidates per group before the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _window(keys: Sequence[str], order: Sequence[Column] | None = None):
    w = Window.partitionBy(*[F.col(f"`{k}`") for k in keys])
    return w.orderBy(*order) if order else w


def _join_back(df: DataFrame, per_key: DataFrame, on: Sequence[str]) -> DataFrame:
    """Attach per-key results to every row with a null-safe equi-join on ``on``.

    ``per_key`` has one row per distinct key, far fewer than ``df``; Spark broadcasts
    it when its measured size is under the broadcast threshold and otherwise uses a
    shuffle join, whose skewed partitions adaptive execution splits.
    """
    cond = None
    for k in on:
        c = df[k].eqNullSafe(per_key[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return df.join(per_key, cond, "left").drop(*[f"_k_{k}" for k in on])


def window_avg(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Each row with the mean of ``value`` over its group.

    Computed as an aggregation (combined map-side, so a group holding a large share
    of the rows costs one partial value per task) joined back to the rows, rather
    than a window that would sort a whole group in one task.
    """
    per_key = df.groupBy(*[F.col(f"`{k}`").alias(f"_k_{k}") for k in keys]).agg(
        F.avg(F.col(value).cast("double")).alias(name)
    )
    return _join_back(df, per_key, keys)


def window_running_sum(df: DataFrame, keys: Sequence[str], order: str, value: Column, name: str) -> DataFrame:
    """Running total of ``value`` by ascending ``order`` within each group; rows tied
    on ``order`` share one total (a RANGE frame).  NULL values are ignored, and the
    total is NULL while every value so far is NULL.

    The rows are first reduced to one sum per (group, order value), the running total
    is taken over those few rows, and the totals are joined back, so a group holding
    a large share of all rows never has to be sorted in one task.
    """
    kcols = [F.col(f"`{k}`").alias(f"_k_{k}") for k in keys]
    per_step = df.groupBy(*kcols, F.col(f"`{order}`").alias(f"_k_{order}")).agg(
        F.sum(value).alias("_step"), F.count(value).alias("_n")
    )
    w = Window.partitionBy(*[F.col(f"_k_{k}") for k in keys]).orderBy(F.col(f"_k_{order}")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = per_step.select(
        *[F.col(f"_k_{k}") for k in keys], F.col(f"_k_{order}"),
        F.when(F.sum("_n").over(w) > 0, F.sum("_step").over(w)).alias(name),
    )
    return _join_back(df, totals, [*keys, order])


def window_value_ranks(df: DataFrame, keys: Sequence[str], value: str, descending: bool = False,
                       rank_name: str | None = "rank", dense_name: str | None = None) -> DataFrame:
    """``rank`` (1 + rows with a better value) and ``dense_rank`` (1 + distinct better
    values) of every row within its group, ranking on one column.

    Rows are reduced to counts per (group, value) before the window, so the window
    sorts distinct values, not rows; the ranks are joined back.
    """
    kcols = [F.col(f"`{k}`").alias(f"_k_{k}") for k in keys]
    counts = df.groupBy(*kcols, F.col(f"`{value}`").alias(f"_k_{value}")).agg(F.count(F.lit(1)).alias("_n"))
    v = F.col(f"_k_{value}")
    order = v.desc() if descending else v.asc()
    w = Window.partitionBy(*[F.col(f"_k_{k}") for k in keys]).orderBy(order)
    before = F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1))
    out = [*[F.col(f"_k_{k}") for k in keys], v]
    if rank_name:
        out.append((F.coalesce(before, F.lit(0)) + 1).cast("int").alias(rank_name))
    if dense_name:
        out.append(F.row_number().over(w).cast("int").alias(dense_name))
    return _join_back(df, counts.select(*out), [*keys, value])


def window_rank(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Rank with gaps over any ordering (a plain window: each group sorts in one task)."""
    return df.withColumn(name, F.rank().over(_window(keys, order)))


def window_dense_rank(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Rank without gaps over any ordering (a plain window)."""
    return df.withColumn(name, F.dense_rank().over(_window(keys, order)))


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, name: str = "position") -> DataFrame:
    """At most ``n`` rows per group; ``order`` must end in a unique tie-breaker."""
    return df.withColumn(name, F.row_number().over(_window(keys, order))).where(F.col(name) <= n)


def top_n_rank(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, name: str = "rank") -> DataFrame:
    """Rows ranked ``<= n`` with gaps after ties, so ties can exceed ``n`` rows."""
    return window_rank(df, keys, order, name).where(F.col(name) <= n)


def top_n_dense_rank(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, name: str = "dense_rank") -> DataFrame:
    """All rows holding one of the first ``n`` distinct values."""
    return window_dense_rank(df, keys, order, name).where(F.col(name) <= n)


def sort_within_group(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str], desc_field: str, tie_field: str, name: str
) -> DataFrame:
    """One row per group holding its records as an array ordered by ``desc_field``
    descending, then ``tie_field`` ascending.

    The array of a group is assembled in one task, so groups must be small enough to
    be one value (such as the products of a category); ``top_n_per_group`` handles
    unbounded groups.
    """
    rec = F.struct(
        (-F.col(desc_field)).alias("_k1"),
        F.col(tie_field).alias("_k2"),
        *[F.col(f) for f in fields],
    )
    arr = F.array_sort(F.collect_list(rec))
    return df.groupBy(*keys).agg(
        F.transform(arr, lambda r: F.struct(*[r[f].alias(f) for f in fields])).alias(name)
    )
