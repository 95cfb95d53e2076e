"""Streaming forms of the recurring loads.

Files dropped into a landing folder are the stream.  Each run processes what is
available and stops (``trigger(availableNow=True)``), so a scheduler can start the
same query nightly; the checkpoint remembers which files were processed.

* :func:`append_stream` appends new rows to a file dataset.  Spark's file sink
  records every committed batch in the dataset's ``_spark_metadata`` log, so a batch
  replayed after a crash is not added twice.
* :func:`merge_stream` folds each batch into a catalog table by key and publishes the
  result as a new table version.  The merge is idempotent, so a replayed batch
  changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators.incremental import merge_by_key
from sluice.operators.layers import LayeredDataset
from sluice.operators.warehouse import merge_into_blocks, publish_version, table_exists


def landing_stream(spark: SparkSession, landing_dir: str, schema: T.StructType, fmt: str = "parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows in files arriving in ``landing_dir``."""
    r = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.load(landing_dir)


def append_stream(spark: SparkSession, landing_dir: str, schema: T.StructType, dest: str, checkpoint: str,
                  fmt: str = "parquet", max_files_per_trigger: int | None = None) -> None:
    """Append every not yet processed landing file to ``dest``; exactly once across restarts."""
    stream = landing_stream(spark, landing_dir, schema, fmt, max_files_per_trigger)
    q = (stream.writeStream.format(fmt).option("checkpointLocation", checkpoint)
         .option("path", dest).outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def merge_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    table: str,
    versions_root: str,
    checkpoint: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    blocked: bool = False,
) -> None:
    """Merge every not yet processed landing file into ``table`` by ``keys``.

    With ``blocked`` the table is key-blocked (see
    :func:`sluice.operators.warehouse.create_blocked_table`) and each batch rewrites
    only the blocks it touches; otherwise each batch publishes a new version of the
    whole table."""
    if not table_exists(spark, table):
        raise ValueError(f"target table {table} must exist before streaming into it")
    stream = landing_stream(spark, landing_dir, schema, fmt, max_files_per_trigger)

    def merge_batch(batch: DataFrame, epoch_id: int) -> None:
        s = batch.sparkSession
        if blocked:
            merge_into_blocks(s, table, batch, list(order_by), versions_root)
            return
        current = s.table(table)
        merged = merge_by_key(current, batch, keys, order_by)
        publish_version(s, table, merged, versions_root)

    q = (stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    # batches ran in a cloned session; drop this session's cached view of the table
    spark.catalog.refreshTable(table)


def layer_stream(spark: SparkSession, landing_dir: str, schema: T.StructType, dataset: LayeredDataset, checkpoint: str,
                 fmt: str = "parquet", compact_after: int = 100) -> None:
    """Apply every not yet processed landing file to a layered dataset.

    Each batch stores only the rows it inserts or replaces, so a single changed row costs one small
    file, and readers see it at once.  A replayed batch changes nothing.  After ``compact_after``
    loads they are folded into the base.
    """
    def add(batch: DataFrame, epoch_id: int) -> None:
        layers = LayeredDataset(batch.sparkSession, dataset.root, dataset.key, dataset.order_by, dataset.schema)
        layers.add(batch, F.lit(epoch_id), name=f"batch-{epoch_id}")
        if layers.loads() >= compact_after:
            layers.compact()

    q = (landing_stream(spark, landing_dir, schema, fmt).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def incremental_stream(spark: SparkSession, landing_dir: str, schema: T.StructType, dest: str, checkpoint: str,
                       merge_keys: Sequence[str] | None = None, order_by: Sequence[str] | None = None,
                       versions_root: str | None = None) -> None:
    """Take what arrived in ``landing_dir`` since the last run: append it to the
    dataset ``dest``, or with ``merge_keys`` merge it into the catalog table ``dest``."""
    if not merge_keys:
        append_stream(spark, landing_dir, schema, dest, checkpoint)
        return
    if not order_by or not versions_root:
        raise ValueError("a merging stream needs the version ordering and a folder for table versions")
    merge_stream(spark, landing_dir, schema, dest, versions_root, checkpoint, merge_keys, order_by)
