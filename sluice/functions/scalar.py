"""Scalar column functions: the one-value string, number and date helpers of everyday
data work, applied to whole columns as built-in Spark expressions."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.text import is_string_type

# Characters that break a row of a line-oriented warehouse text table.
HIVE_DELIMITERS = "\n\r\x01"

# English month abbreviations, as used in 'dd-MON-yy' dates.
MONTH_ABBREVIATIONS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def literal(v) -> Column:
    """A literal for comparisons with typed columns.

    A naive ``datetime`` becomes a TIMESTAMP_NTZ value, so comparing it with a
    TIMESTAMP_NTZ column never shifts it by the session or machine time zone."""
    if isinstance(v, dt.datetime):
        return F.lit(v.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(v)


def str_split_field(c: Column, sep: str, index: int) -> Column:
    """Zero-based field ``index`` of ``c`` split on the literal ``sep`` (NULL when absent)."""
    return F.get(F.split(c, re.escape(sep), -1), index)


def str_length(c: Column) -> Column:
    """Number of characters (Unicode code points)."""
    return F.char_length(c)


def str_slice(c: Column, start: int, stop: int) -> Column:
    """Zero-based, end-exclusive slice ``c[start:stop]`` for non-negative bounds."""
    if start < 0 or stop < start:
        raise ValueError("str_slice needs 0 <= start <= stop")
    return F.substring(c, start + 1, stop - start)


def str_replace(c: Column, old: str, new: str) -> Column:
    """Replace every literal occurrence of ``old``."""
    return F.replace(c, F.lit(old), F.lit(new))


def str_concat(*cols: Column) -> Column:
    """SQL ``||``: NULL when any part is NULL."""
    return F.concat(*cols)


def cast_numeric(c: Column, dtype: str | T.DataType, lenient: bool = True) -> Column:
    """Text to number; lenient casts give NULL for text that is not a number."""
    return c.try_cast(dtype) if lenient else c.cast(dtype)


def replace_delimiters(df: DataFrame, replacement: str = "", chars: str = HIVE_DELIMITERS) -> DataFrame:
    """Replace line breaks and Ctrl-A in every string column by ``replacement`` (taken literally)."""
    pattern = "[" + re.escape(chars) + "]"
    literal = replacement.replace("\\", "\\\\").replace("$", "\\$")
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if is_string_type(f.dataType):
            c = F.regexp_replace(c, pattern, literal)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def drop_delimiters(df: DataFrame, chars: str = HIVE_DELIMITERS) -> DataFrame:
    """Remove line breaks and Ctrl-A from every string column."""
    return replace_delimiters(df, "", chars)


def _two_digit_year(yy: Column, pivot: int) -> Column:
    """Two-digit year: ``yy >= pivot`` means 19yy, otherwise 20yy."""
    y = yy.try_cast("int")
    return F.when(y >= pivot, y + 1900).otherwise(y + 2000)


def parse_date(c: Column, pivot: int = 80) -> Column:
    """Day-month-year text to a date, NULL when it is not a real date.

    Accepts ``d-M-yyyy`` with one- or two-digit day and month (``2-4-1981``,
    ``02-04-1981``) and ``d-MON-yy`` with an English month abbreviation in any case
    (``13-JUL-87``); two-digit years from ``pivot`` on are 19yy, the others 20yy.
    """
    t = c
    numeric = t.rlike(r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z")
    named = F.upper(t).rlike(r"^[0-9]{1,2}-[A-Z]{3}-[0-9]{2}\z")
    parts = F.split(t, "-", -1)
    day = F.get(parts, 0).try_cast("int")
    mon_name = F.upper(F.get(parts, 1))
    mon_num = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), mon_name).try_cast("int")
    year_named = _two_digit_year(F.get(parts, 2), pivot)
    month = F.when(numeric, F.get(parts, 1).try_cast("int")).when(named, mon_num)
    year = F.when(numeric, F.get(parts, 2).try_cast("int")).when(named, year_named)
    ok = (numeric | (named & (mon_num > 0))) & month.between(1, 12) & day.between(1, 31)
    text = F.concat_ws("-", year.cast("string"), month.cast("string"), day.cast("string"))
    # try_to_date gives NULL for impossible dates such as 31-2-1981
    return F.when(ok, F.try_to_date(text, "yyyy-M-d"))


def date_minus_days(c: Column, days: int) -> Column:
    """The date ``days`` days earlier."""
    return F.date_sub(c, days)


def row_total(initial: Column | int | float, numbers: Column, keywords: Column) -> Column:
    """Seed plus every item of an array plus every value of a map (NULL items count as 0).

    The sum is a double, so integer and fractional parts can be mixed."""
    seed = initial if isinstance(initial, Column) else F.lit(initial)
    empty = F.array().cast("array<double>")
    items = F.concat(
        F.coalesce(numbers.cast("array<double>"), empty),
        F.coalesce(F.map_values(keywords).cast("array<double>"), empty),
    )
    return F.aggregate(items, seed.cast("double"), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
