"""A dataset that takes small loads without being rewritten.

The rows live in a base and in the loads that came after it.  A load stores only the rows that it
inserts or replaces; readers see them at once, since reading puts the latest loaded row of a key in
place of its row in the base.  From time to time the loads are folded into a new base.  What
belongs to the dataset is named by one small state file, so every change shows at once or not at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators.incremental import MarkState

LOAD = "load"


class LayeredDataset:
    """Rows by ``key``; of two versions of a row the one with the greater ``order_by`` values holds.

    Columns of ``order_by`` that the base lacks count as NULL there, so a loaded row beats a base row of the same time.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, order_by: Sequence[str], schema: T.StructType):
        self.spark, self.root, self.key, self.order_by, self.schema = spark, root.rstrip("/"), key, list(order_by), schema
        self.state = MarkState(spark, f"{self.root}/_state")

    def _files(self) -> dict:
        return self.state.get() or {"base": None, "loads": [], "bases": 0}

    def create(self, rows: DataFrame) -> None:
        """Start the dataset with ``rows``, one for each key."""
        if self.state.get() is not None:
            raise FileExistsError(f"{self.root} already holds a dataset")
        self._new_base(rows)

    def _new_base(self, rows: DataFrame) -> None:
        files = self._files()
        number = files["bases"] + 1
        path = f"{self.root}/base-{number}"
        rows.select(*self.schema.names).write.mode("overwrite").parquet(path)
        self.state.set({**files, "base": path, "loads": [], "bases": number})

    def _loaded(self) -> DataFrame | None:
        """All rows of all loads, with the load that each came in."""
        parts = [self.spark.read.parquet(load) for load in self._files()["loads"]]
        out = None
        for part in parts:
            out = part if out is None else out.unionByName(part)
        return out

    def _rows(self, up_to=None) -> DataFrame:
        base = self.spark.read.schema(self.schema).parquet(self._files()["base"])
        missing = [c for c in self.order_by if c not in self.schema.names]
        loaded = self._loaded()
        if loaded is None:
            return base.select("*", *[F.lit(None).cast("long").alias(c) for c in missing])
        if up_to is not None:
            loaded = loaded.where(F.col(LOAD) <= F.lit(up_to))
        base = base.select("*", *[F.lit(None).cast(loaded.schema[c].dataType).alias(c) for c in missing])
        row = F.struct(*base.columns)
        latest = loaded.groupBy(self.key).agg(F.max(F.struct(F.struct(*self.order_by).alias("version"), row.alias("row"))).alias("best")).select("best.row.*")
        return base.join(latest.select(self.key), self.key, "left_anti").unionByName(latest)

    def read(self, up_to=None) -> DataFrame:
        """The rows as they are now, or as they were after the load ``up_to`` if it isn't folded in yet."""
        return self._rows(up_to).select(*self.schema.names)

    def add(self, changes: DataFrame, load: Column, name: str | None = None) -> DataFrame:
        """Apply changed rows and return a log: ``inserted``, ``replaced`` and ``ignored`` keys of each load.

        ``load`` names each row's load; many loads can be applied in one run, in ascending order, and are
        stored and logged singly.  A key is ignored by a load if the dataset already had a newer row.
        Under the ``name`` of the last load, or of one not yet folded in, nothing changes, so a stopped run can be repeated.
        """
        files = self._files()
        path = f"{self.root}/load-{name or f'{len(files['loads']) + 1}-after-{files['bases']}'}"
        if path not in files["loads"] and path != files.get("last"):
            version, row = F.struct(*self.order_by), F.struct(*dict.fromkeys([*self.schema.names, *self.order_by]))
            best = changes.groupBy(F.col(self.key).alias("_key"), load.alias(LOAD)).agg(F.max(F.struct(version.alias("version"), row.alias("row"))).alias("best"))
            current = self._rows().select(F.col(self.key).alias("_key"), version.alias("current"))
            before = F.max("best.version").over(Window.partitionBy("_key").orderBy(LOAD).rowsBetween(Window.unboundedPreceding, -1))
            judged = best.join(current, "_key", "left").withColumn("held", F.greatest("current", before))
            kept = F.col("held").isNull() | (F.col("best.version") >= F.col("held"))
            kind = F.when(F.col("held").isNull(), "inserted").when(kept, "replaced").otherwise("ignored")
            judged.where(kept).select(LOAD, "best.row.*").hint("rebalance", LOAD).write.mode("overwrite").partitionBy(LOAD).parquet(path)
            log = judged.groupBy(LOAD).agg(*[F.count(F.when(kind == k, 1)).alias(k) for k in ("inserted", "replaced", "ignored")])
            log.write.mode("overwrite").parquet(f"{path}-log")
            self.state.set({**files, "loads": [*files["loads"], path], "last": path})
        return self.spark.read.parquet(f"{path}-log")

    def loads(self) -> int:
        """How many loads reading has to merge."""
        return len(self._files()["loads"])

    def compact(self) -> None:
        """Fold all loads into a new base."""
        if self._files()["loads"]:
            self._new_base(self.read())
