"""Fit helpers shared by the detectors and repairs.

A *fit* runs one aggregate job whose result is a single row (or one row per
group of a small, size-checked group table) and returns plain Python values.
The *apply* side turns those values into literals, so repairs are simple
projections that Catalyst fuses into one code-generated stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Largest group table collected to the driver and broadcast; beyond it the
# statistics are joined with a shuffle join (AQE splits a skewed key).
MAX_BROADCAST_GROUPS = 100_000


@dataclass(frozen=True)
class Bounds:
    """``mean -/+ k * s`` over a column's values; ``lower``/``upper`` are
    None when the deviation is null (fewer than two values)."""

    n: int
    mean: float | None
    std: float | None
    k: float

    @property
    def lower(self) -> float | None:
        return None if self.std is None else self.mean - self.k * self.std

    @property
    def upper(self) -> float | None:
        return None if self.std is None else self.mean + self.k * self.std

    @property
    def active(self) -> bool:
        """Whether any value can be outside: a null or zero deviation
        flags nothing (all values then equal the mean)."""
        return self.std is not None and self.std > 0


def moment_aggs(c: Column, prefix: str) -> list[Column]:
    """count, mean and sample deviation of ``c`` under prefixed names."""
    return [F.count(c).alias(f"{prefix}_n"), F.avg(c).alias(f"{prefix}_mean"),
            F.stddev_samp(c).alias(f"{prefix}_std")]


def bounds_from(row: Row, prefix: str, k: float) -> Bounds:
    return Bounds(int(row[f"{prefix}_n"]), row[f"{prefix}_mean"], row[f"{prefix}_std"], k)


def outside(c: Column, b: Bounds) -> Column:
    """Strictly below the lower or above the upper bound; false when the
    bounds are inactive and null when ``c`` is null."""
    if not b.active:
        return F.lit(False) & c.isNotNull()
    return (c < F.lit(b.lower)) | (c > F.lit(b.upper))


def within(c: Column, b: Bounds) -> Column:
    """``lower <= c <= upper``; every non-null value when inactive (equal
    values can differ from their mean in the last bit)."""
    if not b.active:
        return c.isNotNull()
    return c.between(F.lit(b.lower), F.lit(b.upper))


def strictly_within(c: Column, b: Bounds) -> Column:
    if not b.active:
        return c.isNotNull()
    return (c > F.lit(b.lower)) & (c < F.lit(b.upper))


def one_row(df: DataFrame) -> Row:
    """The single row of a global aggregate."""
    return df.collect()[0]


def bounded_rows(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect ``df`` if it has at most ``max_rows`` rows, else None."""
    rows = df.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


def broadcast_limit(max_rows: int | None = None) -> int:
    """The row bound for collecting and broadcasting a small table."""
    return MAX_BROADCAST_GROUPS if max_rows is None else max_rows


def small_table(df: DataFrame, max_rows: int | None = None) -> tuple[DataFrame, bool]:
    """Materialise a table expected to be small (group statistics,
    dictionaries) as a local relation when it has at most ``max_rows``
    rows; returns ``(table, is_local)``.  A local table is computed once,
    however often it is joined or read afterwards."""
    rows = bounded_rows(df, broadcast_limit(max_rows))
    if rows is None:
        return df, False
    return df.sparkSession.createDataFrame(rows, df.schema), True


def join_table(df: DataFrame, table: DataFrame, is_local: bool, on: list[str],
               how: str = "left") -> DataFrame:
    """Join a table returned by :func:`small_table`: broadcast when it was
    materialised locally, a plain (shuffle) join otherwise."""
    return df.join(F.broadcast(table) if is_local else table, on, how)


def join_small(df: DataFrame, small: DataFrame, on: list[str], how: str = "left",
               max_rows: int | None = None) -> DataFrame:
    """Join a table expected to be small (group statistics, dictionaries).

    Its size is checked first: when it has at most ``max_rows`` rows it is
    collected once and broadcast as a local relation, so the large side is
    never shuffled and the small side is not recomputed.  A larger table is
    joined with a regular shuffle join instead of being broadcast blindly
    (adaptive execution then splits a skewed key).
    """
    table, local = small_table(small, max_rows)
    return df.join(F.broadcast(table) if local else table, on, how)
