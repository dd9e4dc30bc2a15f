"""Cleaning steps that are fitted on one table and applied to others.

A :class:`Step` learns its statistics with ``fit`` and uses nothing else in
``apply``, so rows that arrive later are cleaned without a refit and without
looking at each other.  :func:`fit_chain` fits every step on the output of those
before it and saves the statistics: single values as JSON, one row per
group as parquet.  :func:`load_chain` reads them back in another session.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwash.functions.columns import col, quoted
from tripwash.functions.numbers import round_half_even, round_half_even_value
from tripwash.operators import impute, outliers
from tripwash.operators.outliers import Line
from tripwash.operators.stats import Bounds, bounds_from, moment_aggs, one_row, outside, strictly_within, within

Fitted = tuple[dict, DataFrame | None]  # single values, and a table with one row per group


@dataclass(frozen=True)
class Step:
    """One cleaning step; ``columns`` are those it may change."""

    name: str
    columns: tuple[str, ...]
    fit: Callable[[DataFrame], Fitted]
    apply: Callable[[DataFrame, dict, DataFrame | None], DataFrame]


def _with(df: DataFrame, columns: list[str], new: dict[str, Column]) -> DataFrame:
    return df.select([new[c].alias(c) if c in new else df[quoted(c)] for c in columns])


def _bounds(values: dict) -> Bounds:
    return Bounds(values["n"], values["mean"], values["std"], values["k"])


def _replaced(column: str, values: dict, where: Callable[[Column, Bounds], Column] = outside) -> Column:
    """Values outside the saved bounds become the saved replacement."""
    x, b = col(column), _bounds(values)
    return F.when(where(x, b), F.lit(values["replacement"]).cast("double")).otherwise(x) if b.active else x


def fixed_step(name: str, columns: list[str], change: Callable[[DataFrame], DataFrame]) -> Step:
    """A step that learns nothing."""
    return Step(name, tuple(columns), lambda df: ({}, None), lambda df, values, groups: change(df))


def group_median_fill(name: str, column: str, keys: list[str], fallback: float) -> Step:
    """Nulls take their group's median, else ``fallback``."""
    def apply(df: DataFrame, values: dict, groups: DataFrame) -> DataFrame:
        return _with(df.join(groups, keys, "left"), df.columns,
                     {column: F.coalesce(col(column), F.col("__median"), F.lit(fallback))})

    return Step(name, (column,), lambda df: ({}, impute.group_medians(df, column, keys, "__median")), apply)


def mode_fill(name: str, columns: list[str]) -> Step:
    """Nulls take their column's most frequent value."""
    def apply(df: DataFrame, values: dict, groups: None) -> DataFrame:
        fills = {c: v for c, v in values.items() if v is not None}
        return df.fillna(fills) if fills else df

    return Step(name, tuple(columns), lambda df: (impute.modes(df, columns), None), apply)


def bounded_step(name: str, column: str, k: float, replacement: Callable[[DataFrame, Bounds], float | None],
                 judged: Callable[[Column], Column] = lambda x: x) -> Step:
    """Values beyond ``k`` deviations of the ``judged`` values become one
    ``replacement``; values that are not judged never change."""
    def fit(df: DataFrame) -> Fitted:
        b = bounds_from(one_row(df.agg(*moment_aggs(judged(col(column)), "x"))), "x", k)
        return {**asdict(b), "replacement": replacement(df, b)}, None

    def apply(df: DataFrame, values: dict, groups: None) -> DataFrame:
        return _with(df, df.columns, {column: _replaced(column, values, lambda x, b: outside(judged(x), b))})

    return Step(name, (column,), fit, apply)


def inlier_median_repair(name: str, column: str, k: float) -> Step:
    return bounded_step(name, column, k, lambda df, b: one_row(
        df.agg(F.median(F.when(strictly_within(col(column), b), col(column))).alias("m")))["m"])


def trimmed_mean_repair(name: str, column: str, k: float, digits: int) -> Step:
    return bounded_step(name, column, k, lambda df, b: round_half_even_value(one_row(
        df.agg(F.avg(F.when(within(col(column), b), col(column))).alias("m")))["m"], digits))


def nonzero_mode_repair(name: str, column: str, k: float) -> Step:
    def nonzero(x: Column) -> Column:
        return F.when(x != F.lit(0.0), x)

    return bounded_step(name, column, k, lambda df, b: one_row(
        df.agg(F.mode(nonzero(col(column)), deterministic=True).alias("m")))["m"], nonzero)


def off_median_repair(name: str, column: str, k: float) -> Step:
    """Bounds come from the values other than the median; what lies outside
    becomes the median."""
    def fit(df: DataFrame) -> Fitted:
        median = outliers.median_of(df, column)
        return {**asdict(outliers.fit_bounds_excluding(df, column, median, k)), "replacement": median}, None

    def apply(df: DataFrame, values: dict, groups: None) -> DataFrame:
        return _with(df, df.columns, {column: _replaced(column, values)})

    return Step(name, (column,), fit, apply)


def group_median_repair(name: str, column: str, keys: list[str], k: float) -> Step:
    """Values beyond their own group's bounds become the group's median."""
    def apply(df: DataFrame, values: dict, groups: DataFrame) -> DataFrame:
        extreme = F.coalesce(outliers.group_outside(col(column), k), F.lit(False))
        return _with(df.join(groups, keys, "left"), df.columns,
                     {column: F.when(extreme, F.col("__median")).otherwise(col(column))})

    return Step(name, (column,), lambda df: ({}, outliers.group_sigma_stats(df, column, keys)), apply)


def group_trimmed_mean_repair(name: str, column: str, group: str, k: float, digits: int) -> Step:
    """Nulls and values beyond the table's bounds become their group's
    rounded mean of the others; null where the group has none."""
    def fit(df: DataFrame) -> Fitted:
        x = col(column)
        b = outliers.fit_bounds(df, {column: k})[column]
        means = (df.where(col(group).isNotNull()).groupBy(col(group).alias(group))
                 .agg(F.avg(F.when(within(x, b), x)).alias("__mean")).where("__mean IS NOT NULL")
                 .select(group, round_half_even(F.col("__mean"), digits).alias("__mean")))
        return asdict(b), means

    def apply(df: DataFrame, values: dict, groups: DataFrame) -> DataFrame:
        x = col(column)
        extreme = x.isNull() | outside(x, _bounds(values))
        return _with(df.join(groups, [group], "left"), df.columns,
                     {column: F.when(extreme, F.col("__mean")).otherwise(x)})

    return Step(name, (column,), fit, apply)


def regression_repair(name: str, x: str, y: str, threshold: float, digits: int) -> Step:
    """Values far from a first line take the value of a second one, fitted
    without them."""
    def fit(df: DataFrame) -> Fitted:
        first = outliers.fit_linear(df, x, y)
        far = outliers.regression_flag(col(x), col(y), first, threshold)
        return {"first": asdict(first), "second": asdict(outliers.fit_linear(df, x, y, where=~far))}, None

    def apply(df: DataFrame, values: dict, groups: None) -> DataFrame:
        first, second = Line(**values["first"]), Line(**values["second"])
        far = outliers.regression_flag(col(x), col(y), first, threshold)
        return _with(df, df.columns, {y: F.when(far, round_half_even(second.predict(col(x)), digits)).otherwise(col(y))})

    return Step(name, (y,), fit, apply)


@dataclass(frozen=True)
class FittedChain:
    """Steps with their statistics, in order."""

    steps: list[Step]
    fitted: list[Fitted]

    def apply(self, df: DataFrame) -> DataFrame:
        for step, (values, groups) in zip(self.steps, self.fitted):
            df = step.apply(df, values, groups)
        return df

    def changes(self, df: DataFrame, least: float = 1e-5) -> DataFrame:
        """(step, column_name, changed_values, amount_before, amount_after) for
        every column that a step changed somewhere in ``df``.

        Numbers changed if they moved by ``least`` or more, or from or to
        null.  Amounts are sums over all rows, nulls counted as 0, and null for text.  All steps
        are counted in one pass: each row carries its values around every step.
        """
        kinds = dict(df.dtypes)
        aggregates, kept = [], []
        for k, (step, (values, groups)) in enumerate(zip(self.steps, self.fitted)):
            df = df.withColumns({f"__{k}_{c}_old": col(c) for c in step.columns})
            df = step.apply(df, values, groups)
            df = df.withColumns({f"__{k}_{c}_new": col(c) for c in step.columns})
            for c in step.columns:
                old, new = col(f"__{k}_{c}_old"), col(f"__{k}_{c}_new")
                number = kinds[c] == "double"
                changed = ~old.eqNullSafe(new) if not number else F.coalesce(
                    F.abs(new - old) >= least, old.isNull() != new.isNull())
                total = [F.sum(F.coalesce(x, F.lit(0.0))) if number else F.lit(None).cast("double") for x in (old, new)]
                kept.append(f"__{k}_{c}")
                aggregates.append(F.struct(F.lit(step.name).alias("step"), F.lit(c).alias("column_name"),
                                           F.count_if(changed).alias("changed_values"), total[0].alias("amount_before"),
                                           total[1].alias("amount_after")).alias(f"__{k}_{c}"))
        return (df.agg(*aggregates).select(F.inline(F.array(*map(F.col, kept)))).where("changed_values > 0"))


def fit_chain(df: DataFrame, steps: list[Step], target: str) -> FittedChain:
    """Fit each step on what the steps before it make of ``df``, and save all
    statistics below ``target``."""
    spark, fitted, rows = df.sparkSession, [], []
    for k, step in enumerate(steps):
        values, groups = step.fit(df)
        if groups is not None:
            groups.write.parquet(f"{target}/groups_{k}")
            groups = spark.read.parquet(f"{target}/groups_{k}")
        fitted.append((values, groups))
        rows.append((k, step.name, json.dumps(values), groups is not None))
        df = step.apply(df, values, groups)
    spark.createDataFrame(rows, "position int, step string, parameters string, has_groups boolean").coalesce(1) \
        .write.parquet(f"{target}/steps")
    return FittedChain(steps, fitted)


def load_chain(spark: SparkSession, steps: list[Step], target: str) -> FittedChain:
    """The chain saved below ``target``; it must hold the same steps."""
    rows = spark.read.parquet(f"{target}/steps").orderBy("position").collect()
    if [r["step"] for r in rows] != [s.name for s in steps]:
        raise ValueError(f"{target} holds other steps: {[r['step'] for r in rows]}")
    return FittedChain(steps, [(json.loads(r["parameters"]), spark.read.parquet(f"{target}/groups_{r['position']}")
                                if r["has_groups"] else None) for r in rows])
