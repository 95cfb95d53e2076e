"""Rendering typed values as delimited text and reading them back.

The default text encoding of an import:

* fields joined by a separator (comma for files, Ctrl-A for warehouse tables),
  records ended by a line terminator, no header and no quoting;
* NULL written as a token, ``null`` by default, chosen separately for string and
  non-string columns;
* decimals keep their scale (``300.00``), doubles use plain notation with at least
  one fractional digit (``150.0``), dates ``yyyy-MM-dd`` and timestamps
  ``yyyy-MM-dd HH:mm:ss.f`` with at least one fractional digit (``2013-07-31 00:00:00.0``).

Everything here is a column expression, so rendering runs inside whole-stage
generated code with no Python worker.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CTRL_A = "\x01"


def plain_double_text(c: Column) -> Column:
    """Plain decimal text of a double: the shortest digits, at least one after the point.

    ``CAST(double AS STRING)`` already gives the shortest digits but switches to
    scientific notation below 1e-3 and from 1e7 on; those cases are rewritten.
    """
    s = F.abs(c).cast("string")
    mant = F.substring_index(s, "E", 1)
    exp = F.substring_index(s, "E", -1).cast("int")
    digits = F.regexp_replace(mant, r"\.", "")
    int_len = exp + F.lit(1)
    big = F.when(
        F.length(digits) <= int_len,
        F.concat(digits, F.repeat(F.lit("0"), int_len - F.length(digits)), F.lit(".0")),
    ).otherwise(
        F.concat(digits.substr(F.lit(1), int_len), F.lit("."), digits.substr(int_len + 1, F.lit(400)))
    )
    small_digits = F.regexp_replace(digits, "0+$", "")
    small = F.concat(
        F.lit("0."),
        F.repeat(F.lit("0"), -exp - F.lit(1)),
        F.when(small_digits == "", F.lit("0")).otherwise(small_digits),
    )
    plain = F.when(~s.contains("E"), s).when(exp >= 0, big).otherwise(small)
    a = F.abs(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        # the common case: plain notation already, no rewriting needed
        .when(((a >= 1e-3) & (a < 1e7)) | (c == 0), c.cast("string"))
        .when(F.isnan(c) | (F.abs(c) == float("inf")), c.cast("string"))
        .when(c < 0, F.concat(F.lit("-"), plain))
        .otherwise(plain)
    )


def timestamp_text(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` plus the fraction without trailing zeros, at least one digit.

    For TIMESTAMP_NTZ values the text is the wall-clock value itself (a cast, which
    involves no time zone); TIMESTAMP values are rendered in the session time zone."""
    s = c.cast("string")
    return F.when(s.contains("."), s).otherwise(F.concat(s, F.lit(".0")))


def month_text(c: Column) -> Column:
    """``yyyy-MM`` of a date or timestamp, without time-zone conversion for NTZ values."""
    return F.substring(c.cast("string"), 1, 7)


def value_text(c: Column, dtype: T.DataType) -> Column:
    """Text of one typed value in the default encoding (NULL stays NULL)."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return plain_double_text(c.cast("double") if isinstance(dtype, T.FloatType) else c)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return timestamp_text(c)
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, T.BinaryType):
        return F.base64(c)
    return c.cast("string")


def is_string_type(dtype: T.DataType) -> bool:
    """Whether a type holds text (so the string NULL token applies)."""
    return isinstance(dtype, (T.StringType, T.VarcharType, T.CharType))


@dataclass(frozen=True)
class TextDialect:
    """How records are laid out as text.

    ``enclose`` quotes a field only when it needs it (it contains the separator,
    the quote, a line break or the escape); ``always_enclose`` quotes every non-NULL
    field.  ``escape`` precedes every quote and escape character inside a value.
    """

    sep: str = ","
    line_sep: str = "\n"
    null_string: str = "null"
    null_non_string: str = "null"
    enclose: str | None = None
    always_enclose: bool = False
    escape: str | None = None

    def check(self) -> None:
        if not self.sep or not self.line_sep:
            raise ValueError("field and record separators must be non-empty")
        if self.always_enclose and not self.enclose:
            raise ValueError("always_enclose needs an enclosing character")


DEFAULT_TEXT = TextDialect()
HIVE_TEXT = TextDialect(sep=CTRL_A)
MYSQL_DELIMITERS = TextDialect(sep=",", line_sep="\n", escape="\\", enclose="'")


def _field_text(c: Column, dtype: T.DataType, d: TextDialect) -> Column:
    v = value_text(c, dtype)
    if d.escape:
        esc = re.escape(d.escape)
        targets = esc + (re.escape(d.enclose) if d.enclose else "")
        repl = d.escape.replace("\\", "\\\\").replace("$", "\\$")
        v = F.regexp_replace(v, f"([{targets}])", repl + "$1")
    if d.enclose:
        q = d.enclose
        if d.always_enclose:
            v = F.concat(F.lit(q), v, F.lit(q))
        else:
            special = [d.sep, q, "\n", "\r"] + ([d.escape] if d.escape else [])
            need = F.lit(False)
            raw = value_text(c, dtype)
            for ch in special:
                need = need | raw.contains(ch)
            v = F.when(need, F.concat(F.lit(q), v, F.lit(q))).otherwise(v)
    token = d.null_string if is_string_type(dtype) else d.null_non_string
    return F.coalesce(v, F.lit(token))


def record_text(df: DataFrame, dialect: TextDialect = DEFAULT_TEXT) -> Column:
    """One column holding each row's record text (without the record terminator).

    NULLs are replaced by their token before joining, so fields never shift.
    """
    dialect.check()
    parts = [_field_text(F.col(f"`{f.name}`"), f.dataType, dialect) for f in df.schema.fields]
    return F.concat_ws(dialect.sep, *parts)


# Characters the text of a non-string value can contain, by type.
_NUMBER_CHARS = set("0123456789.-+EInfinityNa")
_TEMPORAL_CHARS = set("0123456789-: .")


def _possible_chars(dtype: T.DataType) -> set[str] | None:
    """Characters a rendered value of ``dtype`` may hold (None: anything)."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                          T.DecimalType)):
        return _NUMBER_CHARS
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return _TEMPORAL_CHARS
    if isinstance(dtype, T.BooleanType):
        return set("truefals")
    return None


def separator_collisions(df: DataFrame, dialect: TextDialect) -> Column:
    """True for rows where an unquoted value contains a separator and could not be read back.

    Columns whose type cannot render a separator character are not checked."""
    if dialect.enclose or dialect.escape:
        return F.lit(False)
    seps = {dialect.sep, dialect.line_sep}
    hit = F.lit(False)
    for f in df.schema.fields:
        possible = _possible_chars(f.dataType)
        if possible is not None and not any(ch in possible for sep in seps for ch in sep):
            continue
        v = value_text(F.col(f"`{f.name}`"), f.dataType)
        for sep in seps:
            hit = hit | F.coalesce(v.contains(sep), F.lit(False))
    return hit


def parse_fields(
    lines: DataFrame,
    schema: T.StructType,
    dialect: TextDialect = DEFAULT_TEXT,
    column: str = "value",
) -> DataFrame:
    """Typed rows from unquoted delimited lines, fields taken by position.

    A field equal to the column's NULL token becomes NULL; missing fields are NULL.
    A value that doesn't parse as its column's type is an error, so damaged text never
    passes for missing values.
    """
    parts = F.split(F.col(column), re.escape(dialect.sep), -1)
    cols = []
    for i, f in enumerate(schema.fields):
        raw = F.get(parts, i)
        token = dialect.null_string if is_string_type(f.dataType) else dialect.null_non_string
        raw = F.when(raw == F.lit(token), F.lit(None).cast("string")).otherwise(raw)
        if is_string_type(f.dataType):
            cols.append(raw.alias(f.name))
        else:
            cols.append(raw.cast(f.dataType).alias(f.name))
    return lines.select(*cols)
