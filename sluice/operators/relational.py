"""Projections, filters, joins, aggregations, sorts and samples over DataFrames.

These are thin on purpose: each one states the relational intent and leaves
pushdown, pruning, join strategy and partial aggregation to Catalyst.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.scalar import literal, str_split_field


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select and reorder columns; an unknown name is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.select(*[F.col(f"`{c}`") for c in columns])


def project_expressions(df: DataFrame, alias: str, exprs: dict[str, Column]) -> DataFrame:
    """``alias.*`` plus named expressions (a qualified star with aliased columns)."""
    t = df.alias(alias)
    return t.select(F.col(f"{alias}.*"), *[e.alias(n) for n, e in exprs.items()])


def override_types(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Cast the named columns to new types, keeping column order; unknown names are errors.

    Decimal targets round half up, as a database's column mapping does.
    """
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"type override names unknown columns: {missing}")
    return df.select(
        *[(F.col(f"`{c}`").cast(mapping[c]) if c in mapping else F.col(f"`{c}`")).alias(c) for c in df.columns]
    )


def key_by_field(lines: DataFrame, sep: str, index: int, dtype: str, column: str = "value") -> DataFrame:
    """Pair each line with a typed key taken from field ``index``."""
    return lines.withColumn("key", str_split_field(F.col(column), sep, index).try_cast(dtype))


def filter_where(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows satisfying a predicate (pushed to the source where possible)."""
    return df.where(predicate)


def month_range(month: str) -> tuple[dt.datetime, dt.datetime]:
    """Half-open timestamp range of a ``yyyy-MM`` month."""
    y, m = (int(x) for x in month.split("-"))
    start = dt.datetime(y, m, 1)
    end = dt.datetime(y + (m == 12), m % 12 + 1, 1)
    return start, end


def filter_month(df: DataFrame, column: str, month: str) -> DataFrame:
    """Rows whose timestamp falls in the month; same as a ``LIKE 'yyyy-MM%'`` on its text
    but stated as a range, so Parquet statistics and JDBC sources can skip data."""
    start, end = month_range(month)
    c = F.col(column)
    return df.where((c >= literal(start)) & (c < literal(end)))


def has_field(line: Column, sep: str, index: int) -> Column:
    """Whether a line has field ``index`` and the field is not empty."""
    return F.coalesce(str_split_field(line, sep, index) != "", F.lit(False))


def join_inner(left: DataFrame, right: DataFrame, on: Column | str | list[str]) -> DataFrame:
    """Inner equi-join; Spark picks broadcast or shuffle by measured size."""
    return left.join(right, on, "inner")


def join_implicit(spark, tables: dict[str, DataFrame], where: str, select: str = "*") -> DataFrame:
    """``SELECT ... FROM a, b, ... WHERE ...``: tables listed with commas and joined by
    equalities in WHERE.  Catalyst turns the equalities into equi-joins; a WHERE that
    leaves two tables unconnected would multiply them, and is refused."""
    names = ", ".join(f"{{{n}}} AS {n}" for n in tables)
    df = spark.sql(f"SELECT {select} FROM {names} WHERE {where}", **tables)
    plan = df._jdf.queryExecution().executedPlan().toString()
    if "CartesianProduct" in plan or "BroadcastNestedLoopJoin" in plan:
        raise ValueError("the WHERE clause does not connect every table; refusing a cross product")
    return df


def order_by(df: DataFrame, keys: Sequence[str | int | Column]) -> DataFrame:
    """Global sort by column names, Columns or 1-based ordinals (``ORDER BY 2, 4``)."""
    cols = [F.col(f"`{df.columns[k - 1]}`") if isinstance(k, int) else k for k in keys]
    return df.orderBy(*cols)


def count_rows(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row holding the number of rows, repeats and NULLs included."""
    return df.agg(F.count(F.lit(1)).alias(name))


def group_collect(df: DataFrame, keys: Sequence[str], value: Column, name: str = "values") -> DataFrame:
    """Gather each key's values into one array.

    The array of one key is built in one task, so this is for groups known to be small
    (such as products of a category); use a window for unbounded groups.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"), F.collect_list(value).alias(name))


def count_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number of distinct non-NULL keys, plus the rows whose key is NULL."""
    any_null = F.lit(False)
    for c in keys:
        any_null = any_null | F.col(c).isNull()
    return df.agg(
        F.count_distinct(*[F.col(c) for c in keys]).alias("group_count"),
        F.sum(F.when(any_null, 1).otherwise(0)).cast("bigint").alias("null_group_rows"),
    )


def min_max(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Both extremes of each column in one pass (NULLs ignored)."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.agg(*aggs)


def group_having(
    df: DataFrame,
    keys: Sequence[str],
    aggs: dict[str, Column],
    having: Column,
    select: Sequence[str],
) -> DataFrame:
    """Aggregate, filter on an aggregate and return only the selected outputs."""
    return df.groupBy(*keys).agg(*[e.alias(n) for n, e in aggs.items()]).where(having).select(*select)


def order_by_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Global sort with a 1-based position column, so the order survives any comparison.

    ``row_number`` over a global window would pull every row into one task; instead
    the data is range-partitioned by the sort keys, each partition is numbered
    locally, and partition offsets (one small count per partition) turn local
    numbers into global positions.
    """
    from sluice.session import shared_root

    shared_root(df.sparkSession)  # makes sure a reliable checkpoint folder exists
    sorted_df = df.orderBy(*order)
    # The numbered, sorted rows are checkpointed so that the per-partition counts and
    # the final join see the very same partitioning (no second sort).
    with_local = (
        sorted_df.withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # monotonically_increasing_id puts the partition id in the upper 31 bits and the
    # row's index within the partition in the lower 33 bits.
    local = (F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)) + 1
    counts = with_local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # one row per partition: small by construction
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    return with_local.join(F.broadcast(offsets), "_pid").select(
        (F.coalesce(F.col("_off"), F.lit(0)) + local).cast("bigint").alias(name),
        *[F.col(f"`{c}`") for c in df.columns],
    )


def limit_rows(df: DataFrame, n: int) -> DataFrame:
    """A preview of ``n`` rows: no sort, and Spark stops reading once it has them."""
    return df.limit(n)


def take_ordered(df: DataFrame, order: Sequence[Column], n: int, name: str = "position") -> DataFrame:
    """Global top-k with positions 1..k.  ``orderBy().limit()`` plans as a TakeOrdered
    operator: each task keeps its own k best and only those reach the final merge."""
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias(name), *[F.col(f"`{c}`") for c in df.columns])


def take_sample(df: DataFrame, n: int, seed: int, columns: Sequence[str] | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` rows drawn without replacement, reproducible from ``seed``.

    Every row gets a pseudo-random rank from a hash of the seed and its content and
    the ``n`` smallest ranks win, so each row has the same chance and the draw is
    repeatable on the same data.  Identical rows share a rank; they may be drawn
    together but never more often than they occur.  ``orderBy().limit()`` plans as
    TakeOrdered, so only ``n`` rows per task travel.
    """
    cols = list(columns or df.columns)
    ref = [F.col(f"`{c}`") for c in cols]
    rank = F.xxhash64(F.lit(seed), *ref)
    return df.select(*ref).withColumn("_r", rank).orderBy("_r", *ref).limit(n).select(*ref)


def balanced_split_bounds(df: DataFrame, column: str, n: int, accuracy: int = 100000) -> DataFrame:
    """Split bounds on a skewed integer column that give ``n`` readers similar row counts.

    Cut points are approximate quantiles (one aggregation with bounded memory per
    task), and each split starts just above one; the rows of each split are then
    counted exactly.  A value holding more
    than ``1/n`` of all rows can leave a split empty (its lower bound above its
    upper bound).  Returns ``split_index, lower, upper, row_count`` with inclusive
    bounds that together cover the column's minimum to maximum.
    """
    c = F.col(column)
    probs = [i / n for i in range(1, n)]
    stats = df.agg(
        F.min(c).alias("lo"), F.max(c).alias("hi"),
        F.percentile_approx(c, probs, accuracy).alias("q"),
    ).first()
    lo, hi = stats["lo"], stats["hi"]
    if lo is None:
        return df.sparkSession.createDataFrame([], "split_index int, lower bigint, upper bigint, row_count bigint")
    cuts = [int(lo)]
    for q in stats["q"]:
        cuts.append(max(int(q) + 1, cuts[-1]))
    cuts.append(int(hi) + 1)
    bounds = [(i, cuts[i], cuts[i + 1] - 1) for i in range(n)]
    index = F.lit(0)
    for b in cuts[1:-1]:
        index = index + F.when(c >= F.lit(b), 1).otherwise(0)
    counts = df.where(c.isNotNull()).groupBy(index.cast("int").alias("split_index")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    splits = df.sparkSession.createDataFrame(bounds, "split_index int, lower bigint, upper bigint")
    return splits.join(F.broadcast(counts), "split_index", "left").select(
        "split_index", "lower", "upper", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count")
    )
