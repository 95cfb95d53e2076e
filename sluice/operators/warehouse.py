"""Warehouse tables in the Spark catalog: loads that create or append, overwrite,
create-only and static-partition loads, tables created from queries, typed tables
filled by inserts, and updates and deletes published as new table versions.

Text tables use Ctrl-A between fields and ``null`` for NULL, as line-oriented
warehouse text tables do; Parquet is available for everything else.

File-based tables cannot be updated in place, and overwriting a table while reading
it is refused.  Updates and deletes therefore write the new contents to a fresh
folder and then switch the table to it with ``ALTER TABLE ... SET LOCATION``, a
single catalog operation: readers see the old version or the new one, never a mix.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import CTRL_A
from sluice.session import path_exists

# Options of a Ctrl-A separated text table with 'null' as the NULL token.
CTRL_A_TEXT_OPTIONS = {
    "sep": CTRL_A,
    "nullValue": "null",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "escapeQuotes": "true",
}


@dataclass(frozen=True)
class TableFormat:
    """Storage provider and options of a warehouse table."""
    provider: str = "parquet"
    options: tuple = ()

    def opts(self) -> dict:
        return dict(self.options)


PARQUET = TableFormat("parquet")
CTRL_A_TEXT = TableFormat("csv", tuple(CTRL_A_TEXT_OPTIONS.items()))


def create_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create a database (at ``location`` when given) unless it exists."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{loc}")
    return name


def table_exists(spark: SparkSession, table: str) -> bool:
    """Whether the catalog knows the table."""
    return spark.catalog.tableExists(table)


def table_location(spark: SparkSession, table: str) -> str:
    """The folder a catalog table currently reads."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"]


def _writer(df: DataFrame, fmt: TableFormat, mode: str):
    return df.write.format(fmt.provider).options(**fmt.opts()).mode(mode)


def check_load_mode(overwrite: bool = False, create_only: bool = False) -> None:
    """Refuse overwrite combined with create-only."""
    if overwrite and create_only:
        raise ValueError("overwrite and create-only exclude each other")


def table_load(spark: SparkSession, df: DataFrame, table: str, fmt: TableFormat = CTRL_A_TEXT) -> None:
    """Create the table if absent, otherwise append (a rerun doubles the rows)."""
    if table_exists(spark, table):
        df.select(*spark.table(table).columns).write.insertInto(table)
    else:
        _writer(df, fmt, "errorifexists").saveAsTable(table)


def table_overwrite(spark: SparkSession, df: DataFrame, table: str, fmt: TableFormat = CTRL_A_TEXT,
                    create_only: bool = False) -> None:
    """Replace the table's contents (create it if absent)."""
    check_load_mode(overwrite=True, create_only=create_only)
    if table_exists(spark, table):
        df.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
    else:
        _writer(df, fmt, "errorifexists").saveAsTable(table)


def table_create_only(spark: SparkSession, df: DataFrame, table: str, fmt: TableFormat = CTRL_A_TEXT) -> None:
    """Load only into a new table; an existing table is an error and nothing is written."""
    if table_exists(spark, table):
        raise FileExistsError(f"table {table} already exists")
    _writer(df, fmt, "errorifexists").saveAsTable(table)


def table_partition_load(spark: SparkSession, df: DataFrame, table: str, key: str, value: str | None,
                         overwrite: bool = False, fmt: TableFormat = PARQUET) -> None:
    """Load ``df`` into the static partition ``key = value``; overwrite replaces only
    that partition.  ``None`` is the partition of rows without a key."""
    data_cols = [c for c in df.columns if c != key]
    if not table_exists(spark, table):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name != key)
        opts = ", ".join(f"'{k}' '{v}'" for k, v in fmt.opts().items())
        opt_sql = f" OPTIONS ({opts})" if opts else ""
        spark.sql(f"CREATE TABLE {table} ({cols}, `{key}` STRING) USING {fmt.provider}{opt_sql} PARTITIONED BY (`{key}`)")
    view = f"_load_{uuid.uuid4().hex[:10]}"
    df.select(*data_cols).createOrReplaceTempView(view)
    verb = "OVERWRITE" if overwrite else "INTO"
    literal = "NULL" if value is None else "'" + value.replace("'", "''") + "'"
    cols = ", ".join(f"`{c}`" for c in data_cols)
    try:
        spark.sql(f"INSERT {verb} {table} PARTITION (`{key}` = {literal}) SELECT {cols} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def table_from_query(spark: SparkSession, table: str, df: DataFrame, fmt: TableFormat = PARQUET) -> None:
    """``CREATE TABLE ... AS SELECT``: fails if the table exists."""
    table_create_only(spark, df, table, fmt)


def table_insert(spark: SparkSession, table: str, ddl_columns: str, df: DataFrame,
                 fmt: TableFormat = PARQUET) -> None:
    """Create an empty typed table (and its database) if needed, then insert ``df``.

    Columns are matched by position, as ``INSERT INTO`` does, and cast to the
    table's types."""
    if "." in table:
        create_database(spark, table.split(".")[0])
    opts = ", ".join(f"'{k}' '{v}'" for k, v in fmt.opts().items())
    opt_sql = f" OPTIONS ({opts})" if opts else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl_columns}) USING {fmt.provider}{opt_sql}")
    target = spark.table(table).schema
    df.select(*[F.col(f"`{s}`").cast(t.dataType).alias(t.name) for s, t in zip(df.columns, target.fields)]) \
      .write.insertInto(table)


# ---- versions ---------------------------------------------------------------------------


def write_version(df: DataFrame, root: str, fmt: TableFormat = PARQUET) -> str:
    """Write ``df`` as a new, not yet visible version folder under ``root``."""
    version_dir = f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    _writer(df, fmt, "errorifexists").save(version_dir)
    return version_dir


def switch_version(spark: SparkSession, table: str, version_dir: str, schema, fmt: TableFormat = PARQUET) -> None:
    """Point ``table`` at a written version folder (creating the table at its first version)."""
    if table_exists(spark, table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version_dir}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, source=fmt.provider, schema=schema, **{**fmt.opts(), "path": version_dir})


def publish_version(spark: SparkSession, table: str, df: DataFrame, root: str, fmt: TableFormat = PARQUET) -> str:
    """Write ``df`` as a new version folder under ``root`` and switch ``table`` to it.

    The table is created at the first version.  The switch is one catalog operation,
    after every file of the new version has been committed.
    """
    version_dir = write_version(df, root, fmt)
    switch_version(spark, table, version_dir, df.schema, fmt)
    return version_dir


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    """Partition columns of a catalog table (empty when unpartitioned)."""
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def _spec_value(v) -> str:
    if v is None:
        raise ValueError("NULL partition values cannot be switched one by one")
    if isinstance(v, str):
        return "'" + v.replace("'", "''") + "'"
    return str(v)


def _partition_spec(names: list[str], values) -> str:
    return ", ".join(f"`{n}` = {_spec_value(v)}" for n, v in zip(names, values))


def rewrite_partitions(spark: SparkSession, table: str, where: Column, change, root: str) -> int:
    """Rewrite only the partitions of ``table`` that hold rows matching ``where``.

    ``change`` turns those partitions' rows into their new rows.  The new partitions
    are written to a fresh folder, then each touched partition is switched to it (or
    dropped when it ends up empty).  Returns the number of touched partitions.
    """
    names = partition_columns(spark, table)
    current = spark.table(table)
    touched = [tuple(r) for r in current.where(F.coalesce(where, F.lit(False))).select(*names).distinct().collect()]
    if not touched:
        return 0
    cond = F.lit(False)
    for values in touched:
        one = F.lit(True)
        for n, v in zip(names, values):
            one = one & (F.col(f"`{n}`") == F.lit(v))
        cond = cond | one
    new_rows = change(current.where(cond))
    version_dir = f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    new_rows.write.partitionBy(*names).parquet(version_dir)
    # partitions that received files, with their folders as Spark named them (a
    # partition emptied by a delete gets none); one small row per partition
    back = spark.read.schema(current.schema).parquet(version_dir)
    folders = {
        tuple(r[n] for n in names): unquote(r["f"]).rsplit("/", 1)[0]  # file_path is a URI
        for r in back.groupBy(*names).agg(F.min("_metadata.file_path").alias("f")).collect()
    }
    for values in touched:
        spec = _partition_spec(names, values)
        if values in folders:
            spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION '{folders[values]}'")
        else:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({spec})")
    spark.catalog.refreshTable(table)
    return len(touched)


def table_update(spark: SparkSession, table: str, assignments: dict[str, Column], where: Column, root: str) -> str | int:
    """``UPDATE table SET ... WHERE ...`` as a new version.  A row is changed only when
    ``where`` is true (NULL counts as false); a match flag, not ``coalesce``, decides,
    so a column can be set to NULL.

    A partitioned table rewrites only the partitions holding matching rows (assigning
    a partition column is refused); other tables are rewritten as a whole new version.
    """
    current = spark.table(table)
    hit = F.coalesce(where, F.lit(False))

    def change(rows: DataFrame) -> DataFrame:
        cols = [
            (F.when(hit, assignments[c]).otherwise(F.col(f"`{c}`")) if c in assignments else F.col(f"`{c}`"))
            .cast(rows.schema[c].dataType).alias(c)
            for c in rows.columns
        ]
        return rows.select(*cols)

    names = partition_columns(spark, table)
    if names:
        if set(names) & set(assignments):
            raise ValueError("an update cannot assign a partition column")
        return rewrite_partitions(spark, table, where, change, root)
    return publish_version(spark, table, change(current), root)


def table_delete(spark: SparkSession, table: str, where: Column, root: str) -> str | int:
    """``DELETE FROM table WHERE ...`` as a new version; rows where the condition is
    NULL are kept.  A partitioned table rewrites only the partitions that lose rows."""
    keep = ~F.coalesce(where, F.lit(False))
    if partition_columns(spark, table):
        return rewrite_partitions(spark, table, where, lambda rows: rows.where(keep), root)
    current = spark.table(table)
    return publish_version(spark, table, current.where(keep), root)


# ---- key-blocked tables: merges that rewrite only what they touch ----------------------

BLOCK = "key_block"


def key_block(key: Column, block: int, mode: str = "range") -> Column:
    """Block of a key: ``floor(key / block)`` for ``range`` (numeric keys that rise over
    time, so new keys land in new blocks) or ``pmod(xxhash64(key), block)`` for
    ``hash`` (any key type, ``block`` buckets)."""
    if mode == "hash":
        return F.pmod(F.xxhash64(key), F.lit(block)).cast("bigint")
    return F.floor(key / F.lit(block)).cast("bigint")


def create_blocked_table(spark: SparkSession, table: str, df: DataFrame, key: str, block: int, root: str,
                         mode: str = "range") -> str:
    """A Parquet catalog table partitioned by the block of its key (see :func:`key_block`).

    Keyed merges into such a table (:func:`merge_into_blocks`) rewrite only the blocks
    their keys fall in.  Key, block size and mode are stored as table properties.
    """
    if block < 1:
        raise ValueError("block size must be positive")
    if mode not in ("range", "hash"):
        raise ValueError("mode must be 'range' or 'hash'")
    version_dir = f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    df.withColumn(BLOCK, key_block(F.col(key), block, mode)).hint("rebalance", BLOCK).write.partitionBy(BLOCK).parquet(version_dir)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    spark.sql(
        f"CREATE TABLE {table} ({cols}, `{BLOCK}` BIGINT) USING parquet PARTITIONED BY (`{BLOCK}`) "
        f"LOCATION '{version_dir}' TBLPROPERTIES ('sluice.merge.key' = '{key}', 'sluice.merge.block' = '{block}', "
        f"'sluice.merge.mode' = '{mode}')"
    )
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return version_dir


def _table_properties(spark: SparkSession, table: str) -> dict:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}


def blocked_key(spark: SparkSession, table: str) -> str | None:
    """The merge key of a key-blocked table, or None for other tables."""
    return _table_properties(spark, table).get("sluice.merge.key")


def merge_into_blocks(
    spark: SparkSession,
    table: str,
    delta: DataFrame,
    order_by: list[str],
    root: str,
    merge=None,
) -> list[int]:
    """Merge ``delta`` into a key-blocked table, rewriting only the touched blocks.

    The touched blocks (a short list: at most the table's partitions) are read with
    partition pruning, merged by key with ``merge`` (default: the latest version
    wins, see :func:`sluice.operators.incremental.latest_by_key`), written to a fresh
    folder, and each touched partition is then switched to its new folder.  Every key
    lives in one block, so readers see each key's old or new row, never a mix; a run
    stopped half-way is completed by running it again, since the merge is idempotent.
    Returns the touched blocks.
    """
    from sluice.operators.incremental import latest_by_key

    props = _table_properties(spark, table)
    key, block = props["sluice.merge.key"], int(props["sluice.merge.block"])
    mode = props.get("sluice.merge.mode", "range")
    if delta.where(F.col(key).isNull()).limit(1).count():
        raise ValueError(f"merge input has NULL values in the key {key}")
    d = delta.withColumn(BLOCK, key_block(F.col(key), block, mode))
    touched = sorted(r[0] for r in d.select(BLOCK).distinct().collect())
    if not touched:
        return []
    current = spark.table(table).where(F.col(BLOCK).isin(touched))
    merged = (merge or latest_by_key)(current, d, [key], order_by, current.columns)
    version_dir = f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    # a block gets as many files as its size asks for, not one from every task
    merged.hint("rebalance", BLOCK).write.partitionBy(BLOCK).parquet(version_dir)
    existing = {int(r[0].split("=", 1)[1]) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    for b in touched:
        loc = f"{version_dir}/{BLOCK}={b}"
        if not path_exists(spark, loc):  # no row is left in the block
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (`{BLOCK}` = {b})")
        elif b in existing:
            spark.sql(f"ALTER TABLE {table} PARTITION (`{BLOCK}` = {b}) SET LOCATION '{loc}'")
        else:
            spark.sql(f"ALTER TABLE {table} ADD PARTITION (`{BLOCK}` = {b}) LOCATION '{loc}'")
    spark.catalog.refreshTable(table)
    return touched
