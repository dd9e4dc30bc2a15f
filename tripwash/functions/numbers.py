"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, digits: int) -> Column:
    """Scale, round half to even, scale back: ``rint(x * 10^d) / 10^d``.

    ``F.round`` rounds half up on the decimal value (0.25 -> 0.3); the
    cleaning rules round like NumPy, on the binary value, ties to even.
    """
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def round_half_even_value(x: float | None, digits: int) -> float | None:
    """The same rule for a Python float (``round`` is also ties-to-even)."""
    if x is None:
        return None
    scale = float(10 ** digits)
    return round(x * scale) / scale
