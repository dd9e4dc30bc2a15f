"""Exact quantiles and distances of distributions, however large a group is.

Equal values are counted first; running totals of the counts then tell every
value's ranks.  No task ever holds all distinct values of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwash.functions.columns import col
from tripwash.operators.running import running_totals


def exact_quantiles(df: DataFrame, keys: list[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """``keys``, ``n`` and one column per quantile.

    Quantile p of n sorted values lies at position p * (n - 1), counted from
    0, linear between neighbours.  Null values are ignored, null keys form a group of their
    own, and groups without values are absent.
    """
    names = [f"__key_{k}" for k in range(len(keys))]
    counts = (df.select(*[col(key).alias(name) for key, name in zip(keys, names)], col(value).alias("__value"))
              .where("__value IS NOT NULL").groupBy(*names, "__value").agg(F.count("*").alias("__n")))
    ranked = running_totals(counts, names, "__value", ["__n"])

    def at(rank: str) -> str:
        """The value that holds a 0-based rank."""
        return f"max(CASE WHEN __n_so_far - __n <= {rank} AND {rank} < __n_so_far THEN __value END)"

    found = [F.expr(at(f"{edge}({p!r}D * (__n_total - 1))")).alias(f"__{edge}_{name}")
             for name, p in quantiles.items() for edge in ("floor", "ceil")]
    result = ranked.groupBy(*names).agg(F.max("__n_total").alias("n"), *found)
    position = {name: F.lit(p) * (F.col("n") - 1) for name, p in quantiles.items()}
    return result.select(*[F.col(name).alias(key) for key, name in zip(keys, names)], "n", *[
        (F.col(f"__floor_{name}") + (at_ - F.floor(at_)) * (F.col(f"__ceil_{name}") - F.col(f"__floor_{name}"))).alias(name)
        for name, at_ in position.items()])


def distribution_distances(df: DataFrame, keys: list[str], value: str, second: str, ordered: bool) -> DataFrame:
    """``keys`` and ``distance`` between the values of rows where ``second`` is
    false and those where it is true, from 0 (equal shares) to 1.

    For ``ordered`` values it is the largest difference between the shares of values up to
    some point (Kolmogorov-Smirnov); for others, half the sum of the differences
    between the shares of single values.  Null values are ignored; the distance is
    null where one side has no value.
    """
    sides = {"__a": ~col(second), "__b": col(second)}
    counts = (df.where(col(value).isNotNull()).groupBy(*[col(k) for k in keys], col(value).alias("__value"))
              .agg(*[F.count_if(side).alias(name) for name, side in sides.items()]))
    if ordered:
        ranked = running_totals(counts, keys, "__value", list(sides))
        gap = F.max(F.abs(F.try_divide("__a_so_far", "__a_total") - F.try_divide("__b_so_far", "__b_total")))
    else:
        totals = counts.groupBy(*keys).agg(*[F.sum(name).alias(f"{name}_total") for name in sides])
        ranked = counts.join(totals, keys)
        gap = F.sum(F.abs(F.try_divide("__a", "__a_total") - F.try_divide("__b", "__b_total"))) / 2
    return ranked.groupBy(*keys).agg(gap.alias("distance"))
