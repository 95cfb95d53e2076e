"""Incremental loads: hand-picked slices, append by a check column, last-modified
imports folded in by key, and a recurring load that keeps its own mark.

Marks are fixed before reading: the upper mark ``hi`` is the check column's maximum
at the start of a run, and a run takes ``last < c <= hi``.  Rows arriving while the
run reads are left for the next run instead of being half taken.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import re
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.scalar import literal
from sluice.functions.text import is_string_type
from sluice.operators.relational import filter_where
from sluice.session import list_files, path_exists, read_small_text, write_small_text

log = logging.getLogger(__name__)

#: How a saved mark becomes a value again, by the type saved with it.
MARK_TYPES = {"number": lambda v: v, "decimal": Decimal, "timestamp": dt.datetime.fromisoformat, "date": dt.date.fromisoformat}


def _mark_record(mark) -> dict:
    """The JSON form of a mark."""
    if isinstance(mark, dt.datetime):
        return {"mark": mark.isoformat(), "type": "timestamp"}
    if isinstance(mark, dt.date):
        return {"mark": mark.isoformat(), "type": "date"}
    if isinstance(mark, Decimal):
        return {"mark": str(mark), "type": "decimal"}
    return {"mark": mark, "type": "number"}


def incremental_slices(df: DataFrame, predicates: Sequence[Column], dest: str, fmt: str = "parquet") -> None:
    """A baseline load of the first slice, then one appended load per further slice.
    Each load adds its own files; earlier files are never rewritten.  Like every
    append load, repeating a slice adds its rows again; :func:`incremental_resume`
    is the load to use when runs must be repeatable."""
    for i, p in enumerate(predicates):
        filter_where(df, p).write.format(fmt).mode("errorifexists" if i == 0 else "append").save(dest)


def _check_column(df: DataFrame, column: str) -> T.DataType:
    dtype = df.schema[column].dataType
    if is_string_type(dtype):
        raise TypeError(f"check column {column} must not be a character column")
    return dtype


def upper_mark(df: DataFrame, column: str, last_value=None):
    """The check column's maximum now (above ``last_value``), or None."""
    c = F.col(column)
    src = df if last_value is None else df.where(c > literal(last_value))
    return src.agg(F.max(c)).first()[0]


def incremental_append(df: DataFrame, column: str, last_value=None) -> tuple[DataFrame, object]:
    """Rows with ``last_value < column <= hi`` and the next mark ``hi``.

    ``last_value`` None means no earlier load (every row is taken).  When nothing
    qualifies the result is empty and the mark stays ``last_value``.
    """
    _check_column(df, column)
    hi = upper_mark(df, column, last_value)
    if hi is None:
        return df.limit(0), last_value
    c = F.col(column)
    cond = c <= literal(hi)
    if last_value is not None:
        cond = (c > literal(last_value)) & cond
    return df.where(cond), hi


def latest_by_key(
    base: DataFrame | None,
    delta: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Fold ``delta`` into ``base``: per key, the candidate with the greatest
    ``order_by`` values wins; on a tie a delta row beats the base row, and the delta
    columns listed after the first ``order_by`` column break ties among delta rows.

    Implemented as one aggregation of ``max(struct(order..., source, tiebreak..., row))``,
    which Spark combines map-side: a key with millions of versions costs one value
    per task before the shuffle.  Identical redelivered rows collapse naturally.
    Merging the same delta again changes nothing.
    """
    cols = list(columns or (base.columns if base is not None else delta.columns))
    primary, *tie = order_by
    def ranked(df: DataFrame, src: int) -> DataFrame:
        tie_cols = [F.col(t) if t in df.columns else F.lit(None).cast(delta.schema[t].dataType) for t in tie]
        rec = F.struct(
            F.col(primary).alias("_o"),
            F.lit(src).alias("_src"),
            *[c.alias(f"_t{i}") for i, c in enumerate(tie_cols)],
            F.struct(*[F.col(f"`{c}`") for c in cols]).alias("_row"),
        )
        return df.select(*[F.col(k) for k in keys], rec.alias("_rec"))
    parts = ranked(delta, 1)
    if base is not None:
        parts = ranked(base, 0).unionByName(parts)
    best = parts.groupBy(*keys).agg(F.max("_rec").alias("_rec"))
    return best.select(*[F.col(f"_rec._row.`{c}`").alias(c) for c in cols])


def merge_by_key(base: DataFrame, delta: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Base rows without a newer version stay; changed and new keys take the latest delta row."""
    return latest_by_key(base, delta, keys, order_by, base.columns)


def incremental_lastmodified(
    base: DataFrame,
    source: DataFrame,
    column: str,
    last_value,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> tuple[DataFrame, object]:
    """Rows changed after ``last_value`` (up to the mark fixed at run start), folded
    into ``base`` by key.  Returns the merged rows and the next mark."""
    changed, hi = incremental_append(source, column, last_value)
    return merge_by_key(base, changed, keys, order_by), hi


class MarkState:
    """The mark of a recurring load, kept as numbered JSON files in a state folder.

    Every save adds ``mark-<n>.json`` (written under a temporary name, then renamed)
    and the highest number is the current mark, so a crash at any moment leaves
    either the old mark or the new one - never none.  A mark is saved only after the
    batch it describes is committed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _latest(self) -> tuple[int, str | None]:
        if not path_exists(self.spark, self.folder):
            return 0, None
        best = (0, None)
        for path, _ in list_files(self.spark, self.folder):
            name = path.rsplit("/", 1)[-1]
            if name.startswith("mark-") and name.endswith(".json"):
                n = int(name[len("mark-"):-len(".json")])
                if n > best[0]:
                    best = (n, path)
        return best

    def get(self):
        _, path = self._latest()
        if path is None:
            return None
        saved = json.loads(read_small_text(self.spark, path))
        return MARK_TYPES[saved.get("type", "number")](saved["mark"])

    def set(self, mark) -> None:
        n, _ = self._latest()
        write_small_text(self.spark, f"{self.folder}/mark-{n + 1:012d}.json", json.dumps(_mark_record(mark)))


def incremental_resume(
    spark: SparkSession,
    source: DataFrame,
    column: str,
    dest: str,
    fmt: str = "parquet",
) -> dict:
    """One run of a recurring load that remembers its own mark.

    The run takes ``mark < column <= hi`` (``hi`` fixed first), overwrites the batch
    folder named by its starting mark, then advances the mark (kept in
    ``dest/_state``).  A run stopped before
    the mark moved is redone by the next run and replaces its own batch, so no row
    is lost or doubled.  An empty run writes nothing and leaves the mark.
    """
    _check_column(source, column)
    state = MarkState(spark, f"{dest.rstrip('/')}/_state")
    mark = state.get()
    batch, hi = incremental_append(source, column, mark)
    if hi == mark or hi is None:
        return {"mark": mark, "batch": None}
    name = "initial" if mark is None else re.sub(r"[^0-9A-Za-z.-]", "-", str(mark))
    batch_dir = f"{dest.rstrip('/')}/batch={name}"
    batch.write.format(fmt).mode("overwrite").save(batch_dir)
    state.set(hi)
    log.info("incremental batch %s written, mark %s -> %s", batch_dir, mark, hi)
    return {"mark": hi, "batch": batch_dir}


def read_batches(spark: SparkSession, dest: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Every committed batch of a recurring load."""
    if not path_exists(spark, dest):
        return spark.createDataFrame([], schema)
    df = spark.read.format(fmt).option("basePath", dest).load(f"{dest.rstrip('/')}/batch=*")
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType) for f in schema.fields])
