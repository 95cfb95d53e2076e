"""Imports: copy a table (or a query result) from a source into a file dataset.

A *source* is anything that can produce the table as a DataFrame:

* :class:`FrameSource` wraps a DataFrame (files, catalog tables, other jobs);
* :class:`JdbcTableSource` reads a database table through Spark's JDBC source.

Parallel imports plan their splits from the split column's extremes only (see
:mod:`sluice.sources.splits`).  A JDBC source reads each split with its own
predicate; a DataFrame source reads in parallel and routes each split to one writer.
Every split lands as its own file under ``split_index=i``, so the dataset records
which range each row came from.

Destinations are written with Spark's commit protocol: files become visible and the
``_SUCCESS`` marker appears only after every task has committed.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.text import is_string_type
from sluice.operators.audit import ValidationError, validate_counts
from sluice.operators.relational import project_columns
from sluice.session import path_exists
from sluice.sources import splits as S
from sluice.sources.hot_splits import plan_hot_splits
from sluice.sources.jdbc import JdbcConnection, jdbc_bounds, jdbc_cuts, read_jdbc, read_jdbc_predicates

log = logging.getLogger(__name__)

SPLIT = "split_index"


def _condition_met(conditions: list[str]) -> Column:
    return F.expr("CASE " + " ".join(f"WHEN {c} THEN {i}" for i, c in enumerate(conditions)) + " END")


@dataclass(frozen=True)
class FrameSource:
    """A table given as a DataFrame, optionally with its primary key."""

    df: DataFrame
    name: str = "table"
    key: str | None = None

    def frame(self, spark: SparkSession) -> DataFrame:
        return self.df

    def bounds(self, spark: SparkSession, column: str, where: Column | None = None) -> tuple:
        df = self.df if where is None else self.df.where(where)
        row = df.agg(F.min(column), F.max(column)).first()
        return row[0], row[1]

    def split_frame(self, spark: SparkSession, ranges: list[S.KeyRange], column: str, index: Column,
                    nulls: Observation | None = None) -> DataFrame:
        # the bounds filter reaches the scan; the index is NULL for anything outside
        c = F.col(column)
        base = self.df
        if nulls is not None:  # rows with a NULL split value, counted during the same scan
            base = base.observe(nulls, F.count(F.when(c.isNull(), 1)).alias("null_rows"))
        within = (c >= S.typed_literal(ranges[0].lower)) & (c <= S.typed_literal(ranges[-1].upper))
        return base.where(within).withColumn(SPLIT, index).where(F.col(SPLIT).isNotNull())

    def parts(self, spark: SparkSession, conditions: list[str]) -> DataFrame:
        """The rows with the number of the condition that each meets."""
        return self.df.withColumn(SPLIT, _condition_met(conditions))

    def count(self, spark: SparkSession) -> int:
        return self.df.count()


@dataclass(frozen=True)
class JdbcTableSource:
    """A database table (or ``(SELECT ...) alias``) read through JDBC."""

    conn: JdbcConnection
    table: str
    key: str | None = None

    @property
    def name(self) -> str:
        return self.table

    def frame(self, spark: SparkSession) -> DataFrame:
        return read_jdbc(spark, self.conn, self.table)

    def bounds(self, spark: SparkSession, column: str, where: Column | None = None) -> tuple:
        return jdbc_bounds(spark, self.conn, self.table, column)

    def split_frame(self, spark: SparkSession, ranges: list[S.KeyRange], column: str, index: Column,
                    nulls: Observation | None = None) -> DataFrame:
        # one reader per predicate; the split index is a function of the split value,
        # so it does not depend on how Spark numbers the partitions
        df = read_jdbc_predicates(spark, self.conn, self.table, [r.sql(column) for r in ranges])
        return df.withColumn(SPLIT, index)

    def parts(self, spark: SparkSession, conditions: list[str]) -> DataFrame:
        """One reader for each condition.

        The database alone judges the conditions, by its own collation.
        """
        parts = [read_jdbc_predicates(spark, self.conn, self.table, [c]).withColumn(SPLIT, F.lit(i)) for i, c in enumerate(conditions)]
        return reduce(DataFrame.union, parts)

    def count(self, spark: SparkSession) -> int:
        q = f"(SELECT COUNT(*) AS n FROM {self.table} c0) c1"
        return int(read_jdbc(spark, self.conn, q).first()[0])


Source = FrameSource | JdbcTableSource


def _require_new(spark: SparkSession, dest: str) -> None:
    if path_exists(spark, dest):
        raise FileExistsError(f"destination already exists: {dest}")


def _land_without_range(spark: SparkSession, source: Source, column: str, dest: str, fmt: str) -> dict:
    """Land a table that has no split value at all: an empty dataset, its NULL rows counted."""
    df = source.frame(spark)
    _write(df.limit(0).withColumn(SPLIT, F.lit(0)), dest, fmt)
    return {"lower": None, "upper": None, "splits": 0, "rows": 0, "ranges": [], "null_rows": df.where(F.col(column).isNull()).count()}


@contextmanager
def _unsorted_folders(spark: SparkSession) -> Iterator[None]:
    """Let tasks write folders in the order of their rows.

    Spark otherwise sorts each task's rows by folder first, which holds a whole split in
    memory.  With two files open at a time, only a task that meets a second folder sorts
    the rest of its rows.  A session that sets the number of open files itself keeps it.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    if int(before) > 0:
        yield
        return
    spark.conf.set(setting, "2")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _write(df: DataFrame, dest: str, fmt: str, partition_by: str | None = None, mode: str = "errorifexists") -> None:
    w = df.write.format(fmt).mode(mode)
    if partition_by:
        with _unsorted_folders(df.sparkSession):
            w.partitionBy(partition_by).save(dest)
    else:
        w.save(dest)


def read_split_dataset(spark: SparkSession, dest: str, fmt: str, schema: T.StructType) -> DataFrame:
    """A landed split dataset with its data columns first and ``split_index`` last.

    The schema is given, so a split import that matched no rows reads back empty.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(SPLIT, T.IntegerType())])
    df = spark.read.format(fmt).schema(full).load(dest)
    return df.select(*[F.col(f"`{f.name}`") for f in schema.fields], F.col(SPLIT).cast("int"))


# ---- whole tables -----------------------------------------------------------------------


def import_table(
    spark: SparkSession,
    source: Source,
    dest: str,
    fmt: str = "parquet",
    validate: bool = True,
    threshold: int = 0,
) -> dict:
    """Copy a whole table into a new dataset and check the copy's row count.

    The copy is counted while it is written (an observed metric, no second pass);
    the source is counted by the source itself.  A difference beyond ``threshold``
    raises :class:`ValidationError` after the files are written, leaving them for
    inspection.
    """
    _require_new(spark, dest)
    obs = Observation("copy")
    df = source.frame(spark).observe(obs, F.count(F.lit(1)).alias("rows"))
    _write(df, dest, fmt)
    copied = int(obs.get["rows"])
    report = {"table": source.name, "dest": dest, "copy_rows": copied}
    if validate:
        report.update(validate_counts(source.count(spark), copied, threshold))
    return report


def import_columns(spark: SparkSession, source: Source, columns: list[str], dest: str, fmt: str = "parquet") -> None:
    """Import a vertical slice: exactly ``columns``, in that order."""
    df = project_columns(source.frame(spark), columns)
    _require_new(spark, dest)
    _write(df, dest, fmt)


def import_keyless(
    spark: SparkSession,
    source: Source,
    dest: str,
    split_by: str | None = None,
    n: int | None = None,
    auto_single: bool = False,
    fmt: str = "parquet",
) -> None:
    """Import a table without a primary key.

    Without a split column the import needs one reader: either ``n == 1`` or the
    automatic fallback.  The single reader writes a single file.
    """
    if split_by is not None:
        import_split_by(spark, source, split_by, n or 4, dest, fmt=fmt)
        return
    if not (n == 1 or auto_single):
        raise ValueError("a table without a key needs a split column, one reader, or the single-reader fallback")
    _require_new(spark, dest)
    # parallel read, one writer: the file is written by one task
    _write(source.frame(spark).repartition(1), dest, fmt)


# ---- parallel imports -------------------------------------------------------------------


def _split_kind(df: DataFrame, column: str) -> str:
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "integer"
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "temporal"
    raise TypeError(f"split column {column} must be an integer or temporal column, not {dtype.simpleString()}")


def import_by_key_range(
    spark: SparkSession,
    source: Source,
    column: str,
    n: int,
    dest: str,
    fmt: str = "parquet",
    bounds: tuple[int, int] | None = None,
    split_limit: int | None = None,
    one_file_per_split: bool = True,
    folders: bool = True,
) -> dict:
    """Import with ``n`` readers over disjoint ranges of an integer or temporal column.

    The column's minimum and maximum are fetched first (or taken from ``bounds``,
    which then also filter: rows beyond them are left out).  Temporal columns are
    split in whole seconds (timestamps) or days (dates).  With ``split_limit`` the
    number of splits grows until no split covers more than that many values (or
    seconds, or days).

    A JDBC source reads each split with its own reader, so each split is one file.
    A DataFrame source is read in parallel and, with ``one_file_per_split``, each
    split is routed to one writer task; without it a split gets more writers, and
    more files, the more data it holds.  Without ``folders`` the split is an ordinary
    column instead of a folder, which suits splits of a limited width: there may be
    millions of them, and rows stay in the tasks and files that read them.
    Rows whose split value is NULL are not imported; the count is reported.  A table
    without any split value lands as an empty dataset.
    """
    df = source.frame(spark)
    kind = _split_kind(df, column)
    _require_new(spark, dest)
    if bounds is None:
        lo, hi = source.bounds(spark, column)
    else:
        lo, hi = bounds
    if lo is None or hi is None:
        return _land_without_range(spark, source, column, dest, fmt)
    if kind == "integer":
        lo, hi = int(lo), int(hi)
    if hi < lo:
        raise ValueError(f"lower bound {lo} is above upper bound {hi}")
    span_lo, span_hi = (lo, hi) if kind == "integer" else (0, S.temporal_span(lo, hi))
    if split_limit is not None:
        n = S.splits_for_limit(span_lo, span_hi, n, split_limit)
    if kind == "integer":
        ranges = S.integer_ranges(lo, hi, n)
        index = S.integer_split_index(F.col(column), lo, hi, n)
    else:
        ranges = S.temporal_ranges(lo, hi, n)
        c = F.col(column)
        index = F.when((c >= S.typed_literal(lo)) & (c <= S.typed_literal(hi)),
                       S.integer_split_index(S.temporal_offset(c, lo), span_lo, span_hi, n))
    obs = Observation("split-import")
    nulls = Observation("split-nulls") if isinstance(source, FrameSource) else None
    split_df = source.split_frame(spark, ranges, column, index, nulls)
    if isinstance(source, FrameSource) and folders:
        # one task for each split, or tasks of even size that hold few splits each
        tasks = min(n, int(spark.conf.get("spark.sql.shuffle.partitions")))
        split_df = split_df.repartitionById(tasks, F.col(SPLIT)) if one_file_per_split else split_df.hint("rebalance", SPLIT)
    split_df = split_df.observe(obs, F.count(F.lit(1)).alias("rows"))
    _write(split_df, dest, fmt, partition_by=SPLIT if folders else None)
    report = {"lower": lo, "upper": hi, "splits": n, "rows": int(obs.get["rows"]),
              "ranges": [(r.lower, r.upper, r.closed) for r in ranges]}
    if nulls is not None:
        report["null_rows"] = int(nulls.get["null_rows"])
    return report


def import_split_by(
    spark: SparkSession,
    source: Source,
    column: str,
    n: int,
    dest: str,
    keep_nulls: bool = False,
    fmt: str = "parquet",
) -> dict:
    """Split on a non-key integer column.  Rows with a NULL split value are skipped
    (their number is reported) unless ``keep_nulls``, which reads them as one more
    split.  Duplicate split values stay together in one split."""
    report = import_by_key_range(spark, source, column, n, dest, fmt=fmt, one_file_per_split=False)
    if "null_rows" in report:
        null_rows = report.pop("null_rows")
    else:  # a database counts its own NULL rows
        null_rows = source.frame(spark).where(F.col(column).isNull()).count()
    report["skipped_null_rows"] = null_rows
    if keep_nulls and null_rows:
        nulls = source.frame(spark).where(F.col(column).isNull()).withColumn(SPLIT, F.lit(n)).repartition(1)
        _write(nulls, dest, fmt, partition_by=SPLIT, mode="append")
        report["skipped_null_rows"] = 0
    log.info("split import of %s: %s", column, report)
    return report


def import_split_text(
    spark: SparkSession,
    source: Source,
    column: str,
    n: int,
    dest: str,
    allow_text_splitter: bool = False,
    fmt: str = "parquet",
) -> dict:
    """Split on a text column; must be enabled explicitly, since it costs the database a sort.

    A database orders text by its collation, so it chooses the cut points itself and every
    row lands in exactly one split.  A DataFrame is cut evenly between its extremes.  Rows
    whose split value is NULL are not imported; the count is reported."""
    if not allow_text_splitter:
        raise ValueError("splitting on a text column must be enabled explicitly (allow_text_splitter=True)")
    df = source.frame(spark)
    if not is_string_type(df.schema[column].dataType):
        raise TypeError(f"{column} is not a text column")
    _require_new(spark, dest)
    lo, hi = source.bounds(spark, column)
    if lo is None:
        return _land_without_range(spark, source, column, dest, fmt)
    if isinstance(source, JdbcTableSource):
        points = jdbc_cuts(spark, source.conn, source.table, column, n)
        _write(source.parts(spark, S.cut_conditions(column, points)), dest, fmt, partition_by=SPLIT)
        return {"lower": lo, "upper": hi, "cut_points": points, "null_rows": df.where(F.col(column).isNull()).count()}
    ranges = S.text_ranges(lo, hi, n)
    points = [r.lower for r in ranges[1:]]
    index = S.text_split_index(F.col(column), points)
    nulls = Observation("split-nulls")
    _write(source.split_frame(spark, ranges, column, index, nulls).hint("rebalance", SPLIT), dest, fmt, partition_by=SPLIT)
    return {"lower": lo, "upper": hi, "cut_points": points, "null_rows": int(nulls.get["null_rows"])}


def import_split_hot(spark: SparkSession, source: Source, column: str, second: str, n: int, dest: str, fmt: str = "parquet") -> list[str]:
    """Split on a skewed column into ``n`` parts of similar size; very frequent values are
    split further by the ``second`` column (see :mod:`sluice.sources.hot_splits`).

    Every row is imported, also those without a value.  Each part is written to files of
    its own.  Returns the condition that each part's reader used.
    """
    _require_new(spark, dest)
    conditions = plan_hot_splits(source.frame(spark).select(column, second), column, second, n)
    parts = source.parts(spark, conditions)
    _write(parts.hint("rebalance", SPLIT) if isinstance(source, FrameSource) else parts, dest, fmt, partition_by=SPLIT)
    return conditions


def boundary_values(spark: SparkSession, boundary) -> tuple:
    """Bounds from literals ``(lo, hi)`` or from a boundary DataFrame, which must hold
    exactly one row of two values."""
    if isinstance(boundary, DataFrame):
        rows = boundary.limit(2).collect()
        if len(rows) != 1 or len(rows[0]) != 2:
            raise ValueError("a boundary query must return exactly one row of two values")
        return rows[0][0], rows[0][1]
    lo, hi = boundary
    return lo, hi


def import_bounded(spark: SparkSession, source: Source, column: str, boundary, n: int, dest: str, fmt: str = "parquet") -> dict:
    """Import only rows with ``lo <= column <= hi``; the bounds come from literals or a
    boundary query, and rows beyond them are left out."""
    lo, hi = boundary_values(spark, boundary)
    return import_by_key_range(spark, source, column, n, dest, fmt=fmt, bounds=(lo, hi))


def import_query(
    spark: SparkSession,
    query: str,
    split_by: str | None,
    n: int,
    target_dir: str | None,
    conn: JdbcConnection | None = None,
    fmt: str = "parquet",
    frames: dict[str, DataFrame] | None = None,
    boundary=None,
) -> dict:
    """Import the result of a free-form query.

    ``$CONDITIONS`` in the query is optional and stands for ``1=1``; splits are
    applied outside the query, so a group computed by the query is never split
    across readers.  The query needs an exact target directory and either a split
    column or a single reader.  Without ``conn`` the query runs in Spark SQL over
    the session's tables and views, and over ``frames`` named as ``{name}`` in it.

    Without a ``boundary`` (literals or a boundary query, see ``import_bounded``) the
    query runs once more to find the range of the split column.
    """
    if target_dir is None:
        raise ValueError("a query import needs an exact target directory")
    if split_by is None and n != 1:
        raise ValueError("a query import needs a split column or a single reader")
    sql = query.replace("$CONDITIONS", "1=1")
    if conn is not None:
        source: Source = JdbcTableSource(conn, f"({sql}) q")
    else:
        source = FrameSource(spark.sql(sql, **(frames or {})), "query")
    if split_by is None:
        _require_new(spark, target_dir)
        _write(source.frame(spark).repartition(1), target_dir, fmt)
        return {"splits": 1}
    if boundary is None:
        return import_by_key_range(spark, source, split_by, n, target_dir, fmt=fmt, one_file_per_split=False)
    lo, hi = boundary_values(spark, boundary)
    return import_by_key_range(spark, source, split_by, n, target_dir, fmt=fmt, bounds=(lo, hi), one_file_per_split=False)


def import_all_tables(
    spark: SparkSession,
    tables: dict[str, Source],
    warehouse_dir: str,
    exclude: list[str] | None = None,
    fmt: str = "parquet",
    where: str | None = None,
    split_by: str | None = None,
    incremental: str | None = None,
    parallelism: int = 4,
) -> DataFrame:
    """Copy every table except ``exclude`` whole into ``warehouse_dir/<table>``.

    Returns a manifest (one small row per copied table).  Filters, split columns and
    incremental options do not apply to a whole-database import and are refused.
    """
    if where is not None or split_by is not None or incremental is not None:
        raise ValueError("importing all tables allows no filter, split column or incremental option")
    if not warehouse_dir:
        raise ValueError("importing all tables needs a warehouse directory")
    skip = set(exclude or [])
    todo = [(n, s) for n, s in tables.items() if n not in skip]

    def copy(item):
        name, source = item
        rep = import_table(spark, source, f"{warehouse_dir.rstrip('/')}/{name}", fmt=fmt, validate=True)
        return (name, rep["copy_rows"], len(source.frame(spark).columns))

    # tables are copied concurrently: each copy is its own Spark job sharing the cluster
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(todo) or 1))) as pool:
        manifest = list(pool.map(copy, todo))
    schema = "table_name string, row_count bigint, column_count int"
    return spark.createDataFrame(manifest, schema)


__all__ = [
    "FrameSource",
    "JdbcTableSource",
    "ValidationError",
    "import_table",
    "import_columns",
    "import_keyless",
    "import_by_key_range",
    "import_split_by",
    "import_split_text",
    "import_bounded",
    "import_query",
    "import_all_tables",
    "read_split_dataset",
]
