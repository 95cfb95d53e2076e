import os

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = (
        SparkSession.builder.master("local[*]")
        .appName("sluice-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(tables_dir: str, sql: str):
    """Run reference SQL in DuckDB over the Parquet tables registered as views."""
    con = duckdb.connect()
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con.execute(sql).fetchall()


def plans_of(spark, job) -> str:
    """Runs ``job`` and returns the physical plans of all that it executed."""
    def executions() -> dict:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        runs = spark._jsparkSession.sharedState().statusStore().executionsList()
        return {run.executionId(): run for run in map(runs.apply, range(runs.size()))}

    before = executions()  # Spark forgets the oldest, so their number tells nothing
    job()
    return "\n".join(run.physicalPlanDescription() for i, run in executions().items() if i not in before)


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    return v


def rows_multiset(rows):
    """Rows as a sorted list of tuples, for order-independent comparison."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def assert_same_rows(spark_df, expected_rows):
    got = rows_multiset([tuple(r) for r in spark_df.collect()])
    exp = rows_multiset(expected_rows)
    assert len(got) == len(exp), (len(got), len(exp))
    assert got == exp
