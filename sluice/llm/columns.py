"""Helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` or a function inside it uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def sampled(key: Column, salt: str, share: float) -> Column:
    """Whether a row is in a sample of about ``share`` of all rows, however small; its key decides."""
    steps = 10 ** 15
    return F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(steps)) < F.lit(int(min(1.0, share) * steps))
