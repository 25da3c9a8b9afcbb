"""Numeric helpers that keep missing values missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(c: Column) -> Column:
    """NaN and infinities become null, so later arithmetic treats them as missing."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def clip(c: Column, lo: float, hi: float) -> Column:
    """Clip to [lo, hi]; null and NaN stay null (``least``/``greatest`` alone would skip nulls)."""
    v = finite_or_null(c)
    return F.when(v.isNotNull(), F.least(F.greatest(v, F.lit(float(lo))), F.lit(float(hi))))


def congestion_index(speed: Column, free_flow: Column) -> Column:
    """clip(1 - speed / max(1e-6, free_flow), 0, 1); null when either side is null."""
    ratio = speed / F.greatest(free_flow, F.lit(1e-6))
    return F.when(speed.isNotNull() & free_flow.isNotNull(),
                  F.least(F.greatest(F.lit(1.0) - ratio, F.lit(0.0)), F.lit(1.0)))
