"""Split arithmetic for parallel imports.

A parallel import cuts the range of a split column into disjoint pieces, one per
reader.  Only two numbers (the column's minimum and maximum) are needed to plan
integer and temporal splits, and two strings for text splits, so planning never
moves data through the driver.

Integer rule: with ``span = hi - lo``, ``w = span // n`` and ``r = span % n``, the
ranges are half-open ``[b_i, b_(i+1))`` starting at ``lo``; the first ``r`` are
``w + 1`` wide, the rest ``w`` wide, and the last one also holds ``hi``.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.scalar import literal


@dataclass(frozen=True)
class KeyRange:
    """``lower <= key < upper`` (``key <= upper`` when ``closed``)."""

    index: int
    lower: object
    upper: object
    closed: bool = False

    def column(self, c: Column) -> Column:
        up, low = typed_literal(self.upper), typed_literal(self.lower)
        hi = (c <= up) if self.closed else (c < up)
        return (c >= low) & hi

    def sql(self, column: str) -> str:
        op = "<=" if self.closed else "<"
        return f"{column} >= {_sql_literal(self.lower)} AND {column} {op} {_sql_literal(self.upper)}"


def _sql_literal(v) -> str:
    if isinstance(v, str):
        return "'" + v.replace("'", "''") + "'"
    if isinstance(v, dt.datetime):
        return f"TIMESTAMP '{v.isoformat(sep=' ')}'"
    if isinstance(v, dt.date):
        return f"DATE '{v.isoformat()}'"
    return str(v)


typed_literal = literal


# ---- temporal columns -----------------------------------------------------------------


def temporal_offset(c: Column, lo) -> Column:
    """Whole units (seconds or days) from ``lo`` to ``c``."""
    if isinstance(lo, dt.datetime):
        return F.timestamp_diff("SECOND", typed_literal(lo), c)
    return F.datediff(c, F.lit(lo))


def temporal_span(lo, hi) -> int:
    """Whole seconds (timestamps) or days (dates) from ``lo`` to ``hi``."""
    if isinstance(lo, dt.datetime):
        return int((hi - lo).total_seconds())
    return (hi - lo).days


def temporal_ranges(lo, hi, n: int) -> list[KeyRange]:
    """Integer ranges over the offsets, turned back into temporal bounds; the last
    range ends at ``hi`` itself."""
    step = dt.timedelta(seconds=1) if isinstance(lo, dt.datetime) else dt.timedelta(days=1)
    out = []
    for r in integer_ranges(0, temporal_span(lo, hi), n):
        upper = hi if r.closed else lo + step * r.upper
        out.append(KeyRange(r.index, lo + step * r.lower, upper, r.closed))
    return out


def integer_cut_points(lo: int, hi: int, n: int) -> list[int]:
    """Boundaries ``b_0 = lo < b_1 < ... < b_n = hi`` of ``n`` integer ranges."""
    if n < 1:
        raise ValueError("the number of splits must be positive")
    span = hi - lo
    w, r = divmod(span, n)
    cuts = [lo]
    for i in range(n):
        cuts.append(cuts[-1] + w + (1 if i < r else 0))
    return cuts


def integer_ranges(lo: int, hi: int, n: int) -> list[KeyRange]:
    """The non-empty key ranges of an ``n``-way integer split of ``[lo, hi]``."""
    cuts = integer_cut_points(lo, hi, n)
    out = []
    for i in range(n):
        last = i == n - 1
        if cuts[i] == cuts[i + 1] and not last:
            continue  # an empty range when span < n
        out.append(KeyRange(i, cuts[i], cuts[i + 1], closed=last))
    return out


def integer_split_index(c: Column, lo: int, hi: int, n: int) -> Column:
    """Closed-form index of the range holding ``c`` (NULL outside ``[lo, hi]``)."""
    span = hi - lo
    w, r = divmod(span, n)
    off = c.cast("bigint") - F.lit(lo)
    if w == 0:
        idx = F.when(off == F.lit(span), F.lit(n - 1)).otherwise(off)  # the last range holds hi
    else:
        wide = r * (w + 1)
        idx = F.when(off < wide, F.floor(off / F.lit(w + 1))).otherwise(
            F.lit(r) + F.floor((off - F.lit(wide)) / F.lit(w))
        )
        idx = F.least(idx, F.lit(n - 1))
    return F.when((c >= F.lit(lo)) & (c <= F.lit(hi)), idx.cast("int"))


def splits_for_limit(lo: int, hi: int, n: int, limit: int) -> int:
    """Number of splits so that no split covers more than ``limit`` key values."""
    if limit is None or limit <= 0:
        raise ValueError("the split limit must be positive")
    return max(n, math.ceil((hi - lo + 1) / limit))


# ---- text ------------------------------------------------------------------------------

_BASE = 0x110000  # number of Unicode code points
_DIGITS = 8  # characters of a string that take part in planning


def _text_value(s: str) -> Fraction:
    v = Fraction(0)
    for i, ch in enumerate(s[:_DIGITS]):
        v += Fraction(ord(ch), _BASE ** (i + 1))
    return v


def _text_from_value(v: Fraction) -> str:
    out = []
    for _ in range(_DIGITS):
        v *= _BASE
        d = int(v)
        v -= d
        if 0xD800 <= d <= 0xDFFF:  # surrogates cannot stand alone in a string
            d = 0xE000
        out.append(chr(d))
        if v == 0:
            break
    return "".join(out).rstrip("\x00")


def text_cut_points(lo: str, hi: str, n: int) -> list[str]:
    """``n - 1`` ascending interior cut points between two strings.

    The strings after their common prefix are read as fractions in base 0x110000
    and the interval between them is cut evenly, as text splitters do.  Ordering is
    by code point, which is how Spark compares strings.
    """
    if n < 1:
        raise ValueError("the number of splits must be positive")
    k = 0
    while k < min(len(lo), len(hi)) and lo[k] == hi[k]:
        k += 1
    prefix = lo[:k]
    a, b = _text_value(lo[k:]), _text_value(hi[k:])
    points = []
    for i in range(1, n):
        p = prefix + _text_from_value(a + (b - a) * Fraction(i, n))
        if lo < p <= hi and (not points or p > points[-1]):
            points.append(p)
    return points


def text_split_index(c: Column, points: list[str]) -> Column:
    """Index of the text range holding ``c``: the number of cut points at or below it."""
    idx = F.lit(0)
    for p in points:
        idx = idx + F.when(c >= F.lit(p), 1).otherwise(0)
    return F.when(c.isNotNull(), idx.cast("int"))


def cut_conditions(column: str, points: list) -> list[str]:
    """Conditions for the parts between ascending cut points, open at both ends: every value meets exactly one."""
    out = []
    for low, high in zip([None, *points], [*points, None]):
        limits = [f"{column} {op} {_sql_literal(p)}" for op, p in ((">=", low), ("<", high)) if p is not None]
        out.append(" AND ".join(limits) or f"{column} IS NOT NULL")
    return out


def text_ranges(lo: str, hi: str, n: int) -> list[KeyRange]:
    """Text key ranges between two strings; the last one holds ``hi``."""
    cuts = [lo] + text_cut_points(lo, hi, n) + [hi]
    return [KeyRange(i, cuts[i], cuts[i + 1], closed=i == len(cuts) - 2) for i in range(len(cuts) - 1)]
