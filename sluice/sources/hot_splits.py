"""Even splits of a skewed column, in which a very frequent value is shared among readers.

All rows are thought of on one line: first the rows of ordinary values, by value, then those of
each hot value, by a second column.  Cutting the line into equal parts gives each reader its
share.  A value with at most ``1 / (2 n)`` of all rows stays whole, so a part exceeds its share
by half of it at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.sources.splits import _sql_literal

#: Cut points may be off by one row in this many.
ACCURACY = 100_000


def _pieces(column: str, cuts: list, first_holds_null: bool) -> list[str]:
    """Conditions for the stretches between ascending cut values, each of which ends a stretch."""
    out = []
    for i, (low, high) in enumerate(zip([None, *cuts], [*cuts, None])):
        limits = [f"{column} {op} {_sql_literal(v)}" for op, v in ((">", low), ("<=", high)) if v is not None]
        piece = " AND ".join(limits) or "1 = 1"
        out.append(f"({piece} OR {column} IS NULL)" if first_holds_null and i == 0 else piece)
    return out


def plan_hot_splits(rows: DataFrame, column: str, second: str, n: int) -> list[str]:
    """``n`` conditions in SQL, of which every row meets exactly one.

    Only the hot values (fewer than ``2 n``), their counts and the cut points reach the driver.
    Rows that agree in both columns stay together.  Rows without a value are split like a hot one.
    """
    counts = rows.groupBy(column).count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    found = counts.where((F.col("count") * 2 * n > total) | F.col(column).isNull()).collect()
    hot = sorted(((r[0], r["count"]) for r in found), key=lambda v: (v[0] is not None, v[0] or 0))
    values = [v for v, _ in hot if v is not None]
    ordinary = F.col(column).isNotNull() & ~F.col(column).isin(values) if values else F.col(column).isNotNull()

    regions = [(F.when(ordinary, F.col(column)), total - sum(c for _, c in hot))]
    regions += [(F.when(F.col(column).eqNullSafe(F.lit(v)), F.col(second)), c) for v, c in hot]
    start, inner, shares = 0, [], []
    for _, size in regions:
        places = [total * j / n for j in range(1, n)]
        inner.append(sum(p <= start for p in places))
        shares.append([(p - start) / size for p in places if start < p < start + size])
        start += size
    wanted = [F.percentile_approx(value, s, ACCURACY).alias(f"c{i}") for i, ((value, _), s) in enumerate(zip(regions, shares)) if s]
    cuts = rows.agg(*wanted).first().asDict() if wanted else {}

    parts: list[list[str]] = [[] for _ in range(n)]
    named = f" AND {column} NOT IN ({', '.join(map(_sql_literal, values))})" if values else ""
    for i, first in enumerate(inner):
        at = cuts.get(f"c{i}") or []
        if i == 0:
            pieces = [f"{column} IS NOT NULL{named} AND {p}" for p in _pieces(column, at, False)]
        else:
            value = hot[i - 1][0]
            same = f"{column} IS NULL" if value is None else f"{column} = {_sql_literal(value)}"
            pieces = [f"{same} AND {p}" for p in _pieces(second, at, True)]
        for k, piece in enumerate(pieces):
            parts[first + k].append(f"({piece})")
    return [" OR ".join(p) or "1 = 0" for p in parts]
