"""Enclosed text whose values hold line breaks, read by many tasks however large a file is.

A task that starts in the middle of a file can't see whether it stands inside quotes.  So the
quotes in each part of a file are counted first; summed over the parts before it, they tell
every part how it begins, and how many records began before it.  Lines inside quotes are then joined to the
record that they belong to.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.text import TextDialect, is_string_type

#: Stands before an enclosed value that reads like the NULL token; no text file holds it.
MARK = "\u0002"


def _quotes(line: Column, dialect: TextDialect) -> Column:
    """How many quotes of a line open or close a value."""
    plain = F.regexp_replace(line, f"{re.escape(dialect.escape)}.", "") if dialect.escape else line
    return F.length(plain) - F.length(F.replace(plain, F.lit(dialect.enclose), F.lit("")))


def enclosed_records(spark: SparkSession, path: str, dialect: TextDialect) -> DataFrame:
    """Each record of a file or folder as one text (``record``), line breaks inside quotes included.

    Only lines of records that span several lines are gathered; a record has to fit in memory.
    """
    lines = spark.read.option("lineSep", dialect.line_sep).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("line"), _quotes(F.col("value"), dialect).alias("quotes"))
    earlier = Window.partitionBy("file", "part").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2

    # records begin at lines outside quotes: with an even number of quotes before them, or an odd one if the part starts inside
    parts = lines.select("file", "part", "quotes", before.alias("before")).groupBy("file", "part").agg(
        (F.sum("quotes") % 2).alias("turns"), F.count_if(F.col("before") == 0).alias("even"), F.count_if(F.col("before") == 1).alias("odd"))
    parts_before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("inside", F.coalesce(F.sum("turns").over(parts_before), F.lit(0)) % 2)
    begun = F.when(F.col("inside") == 0, F.col("even")).otherwise(F.col("odd"))
    parts = parts.select("file", "part", "inside", F.coalesce(F.sum(begun).over(parts_before), F.lit(0)).alias("begun"))

    placed = lines.join(parts, ["file", "part"]).withColumn("continues", (before + F.col("inside")) % 2)
    so_far = Window.partitionBy("file", "part").orderBy("line").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = placed.withColumn("number", F.col("begun") + F.sum(1 - F.col("continues")).over(so_far))
    alone = (F.col("continues") == 0) & (F.col("quotes") % 2 == 0)
    spread = placed.where(~alone).groupBy("file", "number").agg(F.array_sort(F.collect_list(F.struct("part", "line", "value"))).alias("lines"))
    joined = spread.select(F.array_join(F.transform("lines", lambda x: x["value"]), dialect.line_sep).alias("record"))
    return placed.where(alone).select(F.col("value").alias("record")).union(joined)


def enclosed_scan(spark: SparkSession, path: str, schema: T.StructType, dialect: TextDialect) -> DataFrame:
    """Typed rows from enclosed text of any size.

    An empty field is an empty text.  A field that is exactly the NULL token is NULL, unless it is
    enclosed.  A value that doesn't parse as its column's type is an error.
    """
    quote, sep = (re.escape(c) for c in (dialect.enclose, dialect.sep))
    tokens = "|".join(re.escape(t) for t in {dialect.null_string, dialect.null_non_string})
    record = F.regexp_replace("record", f"(^|{sep}){quote}({tokens})(?={quote}({sep}|$))", f"$1{dialect.enclose}{MARK}$2")
    texts = ", ".join(f"`{f.name}` STRING" for f in schema.fields)
    fields = F.from_csv(record, texts, {
        "sep": dialect.sep, "quote": dialect.enclose, "escape": dialect.escape or "\\", "charToEscapeQuoteEscaping": dialect.escape or "\\",
        "nullValue": "\u0001", "maxCharsPerColumn": "-1", "mode": "FAILFAST", "multiLine": "true", "lineSep": dialect.line_sep})
    columns = []
    for f in schema.fields:
        value = F.coalesce(F.col(f"fields.`{f.name}`"), F.lit(""))
        token = dialect.null_string if is_string_type(f.dataType) else dialect.null_non_string
        columns.append(F.when(value != token, F.replace(value, F.lit(MARK), F.lit(""))).cast(f.dataType).alias(f.name))
    return enclosed_records(spark, path, dialect).select(fields.alias("fields")).select(*columns)
