"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even_2(x: Column) -> Column:
    """Round to two decimals, half to even on the binary double: ``rint(x * 100) / 100``.

    ``bround`` rounds the decimal expansion instead and differs from this on
    many binary halves.
    """
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def mean_pct(mean: Column) -> Column:
    """A mean of 0/1 values as a percentage to two decimals: ``rint(mean * 10000) / 100``.

    One true in 32 gives 3.12, as pandas' ``(mean * 100).round(2)`` does.
    """
    return F.rint(mean * F.lit(10000.0)) / F.lit(100.0)


def pct(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half to even to two decimals; null when whole is 0."""
    return round_half_even_2(F.lit(100.0) * part / F.when(whole != 0, whole))
