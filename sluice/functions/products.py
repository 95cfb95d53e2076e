"""Raw product records: comma-separated lines ``product_id,category_id,name,description,price,image``.

A line is accepted when, after removing one final carriage return, it has exactly
six comma-separated fields and the first two are plain decimal integers.  Identical
lines count once; when accepted lines disagree about one product id, all of them are
set aside, since there is no way to tell which one is right.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.scalar import cast_numeric

PRODUCT_FIELDS = 6
PRODUCT_COLUMNS = [
    "product_id",
    "category_id",
    "product_name",
    "product_description",
    "product_price",
    "product_image",
]


def strip_final_cr(line: Column) -> Column:
    """The line without one final carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def _fields(clean: Column) -> Column:
    return F.split(clean, ",", -1)


def well_formed(clean: Column) -> Column:
    """Six comma-separated fields whose first two are plain decimal integers."""
    parts = _fields(clean)
    return (
        (F.size(parts) == PRODUCT_FIELDS)
        & F.get(parts, 0).rlike(r"^[0-9]+\z")
        & F.get(parts, 1).rlike(r"^[0-9]+\z")
        & F.get(parts, 0).try_cast("bigint").isNotNull()
        & F.get(parts, 1).try_cast("int").isNotNull()
    )


# A plain decimal number, optionally signed and with an exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def price_value(text: Column) -> Column:
    """Price text to a double: white space around it is ignored; NULL when empty,
    ``null`` or not a plain decimal number."""
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(t.rlike(NUMBER_PATTERN), cast_numeric(t, "double"))


def product_columns(clean: Column) -> list[Column]:
    """The six typed product columns of an accepted line."""
    parts = _fields(clean)
    desc = F.get(parts, 3)
    return [
        F.get(parts, 0).cast("bigint").alias("product_id"),
        F.get(parts, 1).cast("int").alias("category_id"),
        F.get(parts, 2).alias("product_name"),
        F.when(desc == "null", F.lit(None).cast("string")).otherwise(desc).alias("product_description"),
        price_value(F.get(parts, 4)).alias("product_price"),
        F.get(parts, 5).alias("product_image"),
    ]


def parse_product_lines(lines: DataFrame, column: str = "line") -> tuple[DataFrame, DataFrame]:
    """Split raw product lines into accepted products and a quarantine.

    Returns ``(products, quarantine)``.  ``products`` has one row per accepted product
    (plus ``line``, the accepted text without its carriage return); ``quarantine``
    holds ``line`` (as received) and ``reason``.

    One shuffle on ``product_id`` with partial aggregation decides acceptance: a
    product is accepted when the minimum and maximum of its distinct well-formed
    lines agree.  A product id repeated on a third of all lines still reduces to one
    row per map task before the shuffle.
    """
    clean = lines.select(F.col(column).alias("raw"), strip_final_cr(F.col(column)).alias("line"))
    ok = well_formed(F.col("line"))
    keyed = clean.where(ok).select(
        F.get(_fields(F.col("line")), 0).cast("bigint").alias("pid"), "line"
    )
    per_product = keyed.groupBy("pid").agg(
        F.min("line").alias("line"), F.max("line").alias("max_line")
    )
    accepted = per_product.where(F.col("line") == F.col("max_line")).select("line")
    products = accepted.select(*product_columns(F.col("line")), "line")

    conflicting = per_product.where(F.col("line") != F.col("max_line")).select("pid")
    malformed = clean.where(~ok).select(F.col("raw").alias("line"), F.lit("malformed").alias("reason"))
    conflicts = (
        clean.where(ok)
        .withColumn("pid", F.get(_fields(F.col("line")), 0).cast("bigint"))
        .join(conflicting, "pid", "left_semi")
        .select(F.col("raw").alias("line"), F.lit("conflicting product id").alias("reason"))
    )
    return products, malformed.unionByName(conflicts)


def accepted_products(lines: DataFrame, column: str = "line") -> DataFrame:
    """The accepted products only, in the six product columns."""
    products, _ = parse_product_lines(lines, column)
    return products.select(*PRODUCT_COLUMNS)
