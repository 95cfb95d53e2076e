"""Relational databases as import sources and export targets, through Spark's JDBC
data source.

A :class:`JdbcConnection` carries what a command line would: URL, driver class,
user, password (or a password file) and extra connection properties.  Reads split
by explicit predicates, one reader per predicate, so bounds filter rows exactly and
NULL keys can be read by their own reader.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcConnection:
    """How to reach a database: URL, user, password or password file, driver, options."""
    url: str
    user: str | None = None
    password: str | None = None
    password_file: str | None = None
    driver: str | None = None
    properties: dict = field(default_factory=dict)
    fetch_size: int | None = None
    session_init: str | None = None
    read_uncommitted: bool = False  # relaxed isolation: readers do not wait for writers
    dialect: str = "standard"  # "standard" (MERGE) or "mysql" (INSERT ... ON DUPLICATE KEY UPDATE)

    def options(self) -> dict:
        opts = {"url": self.url, **{k: str(v) for k, v in self.properties.items()}}
        if self.user:
            opts["user"] = self.user
        password = self.password
        if password is None and self.password_file:
            with open(self.password_file, encoding="utf-8") as fh:
                password = fh.read().rstrip("\n")
        if password is not None:
            opts["password"] = password
        if self.driver:
            opts["driver"] = self.driver
        if self.fetch_size:
            opts["fetchsize"] = str(self.fetch_size)
        init = [self.session_init] if self.session_init else []
        if self.read_uncommitted:
            init.insert(0, "SET TRANSACTION ISOLATION LEVEL READ UNCOMMITTED")
        if init:
            opts["sessionInitStatement"] = "; ".join(init)
        return opts


#: A database's timestamps carry no zone; they are read as they stand, whatever the session's zone.
READ_OPTIONS = {"preferTimestampNTZ": "true"}


def read_jdbc(spark: SparkSession, conn: JdbcConnection, table_or_query: str) -> DataFrame:
    """A table name, or ``(SELECT ...) alias`` for a query the database runs itself."""
    return spark.read.format("jdbc").options(**{**READ_OPTIONS, **conn.options()}, dbtable=table_or_query).load()


def read_jdbc_predicates(
    spark: SparkSession, conn: JdbcConnection, table_or_query: str, predicates: list[str]
) -> DataFrame:
    """One reader (partition) per WHERE predicate."""
    props = {**READ_OPTIONS, **conn.options()}
    url = props.pop("url")
    return spark.read.jdbc(url, table_or_query, predicates=predicates, properties=props)


def jdbc_bounds(spark: SparkSession, conn: JdbcConnection, table_or_query: str, column: str) -> tuple:
    """MIN and MAX of a column, computed by the database."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table_or_query} b0) b1"
    row = read_jdbc(spark, conn, q).collect()[0]
    return row[0], row[1]


def jdbc_cuts(spark: SparkSession, conn: JdbcConnection, table_or_query: str, column: str, n: int) -> list:
    """Up to ``n - 1`` values that cut a column into parts of similar size, ascending as the database
    sorts them, whatever its collation."""
    tiles = f"SELECT {column} AS v, NTILE({n}) OVER (ORDER BY {column}) AS tile FROM {table_or_query} b0 WHERE {column} IS NOT NULL"
    firsts = read_jdbc(spark, conn, f"(SELECT tile, MIN(v) AS v FROM ({tiles}) b1 GROUP BY tile) b2").collect()
    return list(dict.fromkeys(r["v"] for r in sorted(firsts, key=lambda r: r["tile"])[1:]))


def jdbc_tables(spark: SparkSession, conn: JdbcConnection, schema: str | None = None) -> DataFrame:
    """The database's tables, from its metadata views."""
    where = f" WHERE table_schema = '{schema}'" if schema else ""
    return read_jdbc(spark, conn, f"(SELECT table_schema, table_name FROM information_schema.tables{where}) t")


def jdbc_inventory(spark: SparkSession, conn: JdbcConnection, schema: str | None = None):
    """One row per table of a database: name, column count, column names, row count.

    The table list comes from the database's metadata; each table contributes its
    column names (from its schema) and a COUNT(*) computed by the database."""
    from sluice.operators.audit import source_inventory

    names = [r["table_name"] for r in jdbc_tables(spark, conn, schema).collect()]
    frames = {n: read_jdbc(spark, conn, f"{schema}.{n}" if schema else n) for n in names}
    return source_inventory(spark, frames)
