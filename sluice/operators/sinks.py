"""File sinks: land a DataFrame as text in a chosen dialect, or as Parquet, ORC,
Avro or SequenceFiles, into a new, replaced or appended destination.

Text records are built with column expressions (see :mod:`sluice.functions.text`)
and written with the text writer, which gives exact control over separators, NULL
tokens and number formats.  A value that would make an unquoted record unreadable
stops the write task with an error instead of producing a corrupt file; no extra
pass over the data is needed for the check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import DEFAULT_TEXT, TextDialect, record_text, separator_collisions
from sluice.session import path_exists

TEXT_CODECS = {"gzip": ".gz", "deflate": ".deflate", "snappy": ".snappy", "bzip2": ".bz2", "lz4": ".lz4", "zstd": ".zst"}
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def _mode(dest_exists_policy: str) -> str:
    return {"new": "errorifexists", "overwrite": "overwrite", "append": "append"}[dest_exists_policy]


def resolve_destination(target_dir: str | None = None, warehouse_dir: str | None = None, table: str | None = None) -> str:
    """An exact target directory, or ``warehouse_dir/table``."""
    if target_dir and warehouse_dir:
        raise ValueError("give either a target directory or a warehouse directory, not both")
    if target_dir:
        return target_dir
    if warehouse_dir and table:
        return f"{warehouse_dir.rstrip('/')}/{table}"
    raise ValueError("a destination needs a target directory, or a warehouse directory and a table name")


def check_write_mode(append: bool = False, delete_target: bool = False) -> str:
    """The write mode for the append and delete-target options, which exclude each other."""
    if append and delete_target:
        raise ValueError("append and delete-target exclude each other")
    return "append" if append else "overwrite" if delete_target else "new"


def text_records(df: DataFrame, dialect: TextDialect = DEFAULT_TEXT, check: bool = True) -> DataFrame:
    """One ``value`` column of record text; with ``check`` a value containing an
    unquoted separator fails the task."""
    rec = record_text(df, dialect)
    if check:
        bad = separator_collisions(df, dialect)
        rec = F.when(bad, F.raise_error(F.lit("a value contains a field or record separator; "
                                              "enable enclosing, escaping or delimiter removal"))).otherwise(rec)
    return df.select(rec.alias("value"))


def write_lines(df: DataFrame, path: str, column: str = "value", line_sep: str = "\n", mode: str = "new",
                compression: str | None = None) -> None:
    """One line per row of a string column, with the given line terminator and codec."""
    w = df.select(F.col(column).alias("value")).write.mode(_mode(mode)).option("lineSep", line_sep)
    if compression:
        w = w.option("compression", compression)
    w.text(path)


def write_delimited(df: DataFrame, path: str, dialect: TextDialect = DEFAULT_TEXT, mode: str = "new",
                    compression: str | None = None, check: bool = True) -> None:
    """Delimited text in ``dialect``: separators, line terminator, NULL tokens, quoting."""
    if compression is not None and compression not in TEXT_CODECS and compression != "none":
        raise ValueError(f"unknown codec {compression!r}; known: {sorted(TEXT_CODECS)}")
    write_lines(text_records(df, dialect, check), path, line_sep=dialect.line_sep, mode=mode,
                compression=None if compression == "none" else compression)


def write_compressed(df: DataFrame, path: str, codec: str = "gzip", dialect: TextDialect = DEFAULT_TEXT,
                     mode: str = "new") -> None:
    """Compressed delimited text; gzip unless another codec is named."""
    write_delimited(df, path, dialect, mode=mode, compression=codec or "gzip")


def read_lines(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Lines of a text dataset (compressed files are decompressed by their extension)."""
    return spark.read.option("lineSep", line_sep).text(path)


def recompress(spark: SparkSession, src: str, dest: str, codec: str | None = None, line_sep: str = "\n") -> None:
    """Rewrite a text dataset under another codec (``None`` for plain text).  The source
    is only read; every line keeps its bytes."""
    if src.rstrip("/") == dest.rstrip("/"):
        raise ValueError("recompressing needs a destination other than the source")
    write_lines(read_lines(spark, src, line_sep), dest, line_sep=line_sep, compression=codec)


def write_parquet(df: DataFrame, path: str, codec: str = "snappy", mode: str = "new") -> None:
    """Parquet files with the requested codec, recorded in every file."""
    df.write.mode(_mode(mode)).option("compression", codec).parquet(path)


def write_orc(df: DataFrame, path: str, codec: str = "snappy", mode: str = "new") -> None:
    """ORC files with the requested codec."""
    df.write.mode(_mode(mode)).option("compression", codec).orc(path)


def write_avro(df: DataFrame, path: str, mode: str = "new") -> None:
    """Avro container files with the schema embedded in every file."""
    df.write.mode(_mode(mode)).format(AVRO_FORMAT).save(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Rows of Avro container files, with the schema stored in them."""
    return spark.read.format(AVRO_FORMAT).load(path)


def write_json(df: DataFrame, path: str, mode: str = "new") -> None:
    """JSON lines; timestamps as ISO text with microseconds, NULL fields omitted."""
    (df.write.mode(_mode(mode))
       .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
       .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
       .json(path))


def write_sequencefile(df: DataFrame, path: str, key: str, dialect: TextDialect = DEFAULT_TEXT,
                       compression: str | None = None) -> None:
    """Binary key/value SequenceFiles: the key column and the record, both as text.

    Text keys give every file the same key class, whatever the size of the ids.  Spark's own
    SequenceFile writer is called in the JVM: PySpark's wrapper of it runs a job of its own over
    the input to look at one record, and passes every record through Python.
    """
    pairs = df.select(F.coalesce(F.col(key).cast("string"), F.lit(dialect.null_non_string)).alias("_1"), record_text(df, dialect).alias("_2"))
    jvm = df.sparkSession._jvm
    codec = None
    if compression:
        codec = jvm.java.lang.Class.forName({"gzip": "org.apache.hadoop.io.compress.GzipCodec",
                                             "deflate": "org.apache.hadoop.io.compress.DefaultCodec"}[compression])
    string = jvm.org.apache.spark.sql.Encoders.STRING()
    records = getattr(pairs._jdf, "as")(jvm.org.apache.spark.sql.Encoders.tuple(string, string)).rdd()
    as_text = jvm.org.apache.spark.WritableFactory.stringWritableFactory()
    writer = jvm.org.apache.spark.rdd.RDD.rddToSequenceFileRDDFunctions(records, string.clsTag(), string.clsTag(), as_text, as_text)
    writer.saveAsSequenceFile(path, jvm.scala.Option.apply(codec))


def land(df: DataFrame, dest: str, fmt: str = "parquet", append: bool = False, delete_target: bool = False,
         spark: SparkSession | None = None) -> None:
    """Write into a new destination (failing, untouched, if it exists), replace it
    (``delete_target``) or add files beside the existing ones (``append``)."""
    mode = check_write_mode(append, delete_target)
    if mode == "new" and path_exists(spark or df.sparkSession, dest):
        raise FileExistsError(f"destination already exists: {dest}")
    df.write.format(fmt).mode(_mode(mode)).save(dest)


def write_enclosed(df: DataFrame, path: str, quote: str = '"', always: bool = False, escape: str | None = "\\",
                   sep: str = ",", line_sep: str = "\n", mode: str = "new") -> None:
    """Delimited text with fields enclosed in ``quote``: only where needed, or ``always``."""
    write_delimited(df, path, TextDialect(sep=sep, line_sep=line_sep, enclose=quote, always_enclose=always,
                                          escape=escape), mode=mode)


def write_mysql_dialect(df: DataFrame, path: str, mode: str = "new") -> None:
    """The MySQL preset: comma fields, newline records, backslash escape, optional single quotes."""
    from sluice.functions.text import MYSQL_DELIMITERS

    write_delimited(df, path, MYSQL_DELIMITERS, mode=mode)


def write_null_tokens(df: DataFrame, path: str, null_string: str = "null", null_non_string: str = "null",
                      sep: str = ",", line_sep: str = "\n", mode: str = "new") -> None:
    """Delimited text with separate NULL tokens for string and non-string columns."""
    write_delimited(df, path, TextDialect(sep=sep, line_sep=line_sep, null_string=null_string,
                                          null_non_string=null_non_string), mode=mode)


def write_new(df: DataFrame, target_dir: str | None = None, warehouse_dir: str | None = None,
              table: str | None = None, fmt: str = "parquet") -> str:
    """Write to an exact directory or to ``warehouse_dir/table``; fails, untouched, if it exists."""
    dest = resolve_destination(target_dir, warehouse_dir, table)
    land(df, dest, fmt)
    return dest


def write_overwrite(df: DataFrame, dest: str, fmt: str = "parquet") -> None:
    """Replace whatever ``dest`` holds."""
    land(df, dest, fmt, delete_target=True)


def write_append(df: DataFrame, dest: str, fmt: str = "parquet") -> None:
    """Add files beside the existing ones; file names never collide."""
    land(df, dest, fmt, append=True)
