"""Session helpers: shared working folders and file-system access.

Jobs that land data, keep state or cut lineage need a folder every executor can
reach.  On a cluster that folder is the one named by ``spark.checkpoint.dir``; the
helpers below read it from the session and only pick a local folder when the
session runs in local mode with no checkpoint folder configured (tests, laptops).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _checkpoint_root(spark: SparkSession) -> str:
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        conf_root = spark.conf.get("spark.checkpoint.dir", None)
        if conf_root:
            # set at runtime: make reliable checkpoints use the same folder
            spark.sparkContext.setCheckpointDir(conf_root)
            root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder that every "
            "executor can reach"
        )
    root = tempfile.mkdtemp(prefix="sluice-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def shared_root(spark: SparkSession) -> str:
    """Folder for job outputs: a ``sluice`` subfolder of the checkpoint folder."""
    return _checkpoint_root(spark) + "/sluice"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for one run of job ``name``."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (any Hadoop file system)."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Data files (name, bytes) below ``path``, skipping hidden and marker files."""
    fs, jpath = _fs(spark, path)
    out = []
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        out.append((st.getPath().toString(), int(st.getLen())))
    return out


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small state file under a new name: written to a hidden temporary file,
    then renamed, so readers see the whole file or none.  An existing file is an error."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        raise FileExistsError(path)
    parent, name = path.rsplit("/", 1)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{parent}/.{name}.tmp-{uuid.uuid4().hex[:8]}")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, jpath):
        raise OSError(f"could not publish {path}")


def read_small_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small text file, or None when it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def recommended_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 * 1024 ** 2) -> dict:
    """Session settings sized for a job that reads ``input_bytes`` on ``total_cores``.

    Shuffle partitions aim at ``target_partition_bytes`` each (at least two waves of
    tasks, so stragglers overlap), scan splits stay at 256 MiB, and adaptive execution
    coalesces small partitions and splits skewed ones.  Apply with
    ``for k, v in recommended_conf(...).items(): spark.conf.set(k, v)``.
    """
    shuffle = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 ** 2),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 ** 2),
    }
