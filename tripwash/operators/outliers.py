"""Outlier detection and repair.

"k-sigma" means strictly outside ``mean -/+ k * s`` with ``s`` the sample
standard deviation.  A null or zero deviation flags nothing.  Repairs
replace values and never drop rows.  Each function fits with one or two
global aggregates (returned as plain values for auditing) and applies the
repair as a projection with literal parameters.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from tripwash.functions.columns import col, quoted
from tripwash.functions.numbers import round_half_even, round_half_even_value
from tripwash.operators.stats import (Bounds, bounds_from, join_table, moment_aggs, one_row,
                                      outside, small_table, strictly_within, within)


def _replace(df: DataFrame, column: str, expr: Column) -> DataFrame:
    return df.select([expr.alias(c) if c == column else df[quoted(c)] for c in df.columns])


def fit_bounds(df: DataFrame, specs: dict[str, float]) -> dict[str, Bounds]:
    """Moments of several columns in one pass -> k-sigma bounds per column."""
    row = one_row(df.agg(*[a for i, c in enumerate(specs) for a in moment_aggs(col(c), f"c{i}")]))
    return {c: bounds_from(row, f"c{i}", k) for i, (c, k) in enumerate(specs.items())}


def detect_sigma(df: DataFrame, specs: dict[str, float]) -> DataFrame:
    """Bounds and outlier count per column, ``specs`` = {column: k}."""
    bounds = fit_bounds(df, specs)
    counts = one_row(df.agg(*[F.count_if(outside(col(c), b)).alias(f"o{i}")
                              for i, (c, b) in enumerate(bounds.items())]))
    rows = [(c, int(b.k), b.lower, b.upper, int(counts[f"o{i}"]))
            for i, (c, b) in enumerate(bounds.items())]
    return df.sparkSession.createDataFrame(rows, StructType([
        StructField("column_name", StringType()), StructField("k", IntegerType()),
        StructField("lower", DoubleType()), StructField("upper", DoubleType()),
        StructField("outliers", LongType())]))


def fit_bounds_excluding(df: DataFrame, column: str, excluded: float | None,
                         k: float) -> Bounds:
    """Bounds over the non-null values other than ``excluded``."""
    x = col(column)
    rest = F.when(x != F.lit(excluded), x) if excluded is not None else x
    row = one_row(df.agg(*moment_aggs(rest, "r")))
    return bounds_from(row, "r", k)


def median_of(df: DataFrame, column: str) -> float | None:
    return one_row(df.agg(F.median(col(column)).alias("m")))["m"]


def detect_sigma_excluding(df: DataFrame, specs: dict[str, tuple[str | float, float]]) -> DataFrame:
    """Like :func:`detect_sigma` after setting a dominant value aside.

    ``specs`` = {column: (excluded, k)} where ``excluded`` is a number or
    the word ``"median"`` (the column's own median).
    """
    rows = []
    for c, (rule, k) in specs.items():
        excluded = median_of(df, c) if rule == "median" else float(rule)
        b = fit_bounds_excluding(df, c, excluded, k)
        x = col(c)
        n_out = int(one_row(df.agg(F.count_if((x != F.lit(excluded)) & outside(x, b)).alias("o")))["o"])
        rows.append((c, excluded, int(k), b.lower, b.upper, n_out))
    return df.sparkSession.createDataFrame(rows, StructType([
        StructField("column_name", StringType()), StructField("excluded", DoubleType()),
        StructField("k", IntegerType()), StructField("lower", DoubleType()),
        StructField("upper", DoubleType()), StructField("outliers", LongType())]))


def group_sigma_stats(df: DataFrame, column: str, keys: list[str]) -> DataFrame:
    """Per group of non-null keys: mean, sample deviation, median, rows."""
    x = col(column)
    return (df.where(F.greatest(*[col(k).isNull() for k in keys]) == F.lit(False))
            .groupBy(*[col(k).alias(k) for k in keys])
            .agg(F.avg(x).alias("__mean"), F.stddev_samp(x).alias("__std"),
                 F.median(x).alias("__median"), F.count(F.lit(1)).alias("__rows")))


def group_outside(x: Column, k: float) -> Column:
    s = F.col("__std")
    return (s > F.lit(0.0)) & ((x < F.col("__mean") - F.lit(k) * s) | (x > F.col("__mean") + F.lit(k) * s))


def detect_sigma_by_group(df: DataFrame, column: str, keys: list[str], k: float = 3.0) -> DataFrame:
    """Outliers of ``column`` judged within each group; only groups with
    outliers, with their share of all the group's rows."""
    stats, is_local = small_table(group_sigma_stats(df, column, keys))
    joined = join_table(df.select(*[col(c) for c in keys + [column]]), stats, is_local, keys, "inner")
    flagged = F.coalesce(group_outside(col(column), k), F.lit(False))
    per_group = joined.groupBy(*keys).agg(F.count_if(flagged).alias("outliers"),
                                          F.count(F.lit(1)).alias("rows"))
    return (per_group.where(F.col("outliers") > 0)
            .select(*keys, "outliers", (F.lit(100.0) * F.col("outliers") / F.col("rows")).alias("percent")))


@dataclass(frozen=True)
class Line:
    n: int
    slope: float | None
    intercept: float | None

    def predict(self, x: Column) -> Column:
        if self.slope is None:
            return F.lit(None).cast("double")
        return F.lit(self.slope) * x + F.lit(self.intercept)


def line_aggs(x: Column, y: Column, prefix: str = "l") -> list[Column]:
    """Aggregates from which :func:`line_from` builds a least-squares line."""
    return [F.regr_count(y, x).alias(f"{prefix}_n"), F.regr_sxx(y, x).alias(f"{prefix}_sxx"),
            F.regr_sxy(y, x).alias(f"{prefix}_sxy"), F.regr_avgx(y, x).alias(f"{prefix}_mx"),
            F.regr_avgy(y, x).alias(f"{prefix}_my")]


def line_from(row, prefix: str = "l") -> Line:
    n = int(row[f"{prefix}_n"] or 0)
    sxx = row[f"{prefix}_sxx"]
    if n < 2 or not sxx:
        return Line(n, None, None)
    slope = row[f"{prefix}_sxy"] / sxx
    return Line(n, slope, row[f"{prefix}_my"] - slope * row[f"{prefix}_mx"])


def fit_linear(df: DataFrame, x: str, y: str, where: Column | None = None) -> Line:
    """Ordinary least squares ``y = slope * x + intercept`` over rows where
    both are present; null coefficients for n < 2 or constant ``x``."""
    data = df if where is None else df.where(where)
    return line_from(one_row(data.agg(*line_aggs(col(x), col(y)))))


def regression_flag(x: Column, y: Column, line: Line, threshold: float = 0.8) -> Column:
    """``pred != 0`` and ``|y - pred| / pred > threshold``; the divisor is
    signed, so a negative prediction never flags.  Never null."""
    pred = line.predict(x)
    return F.coalesce((pred != F.lit(0.0)) & (F.try_divide(F.abs(y - pred), pred) > F.lit(threshold)),
                      F.lit(False))


def detect_regression(df: DataFrame, x: str, y: str, threshold: float = 0.8) -> DataFrame:
    """Count and percentage of rows far from the least-squares line."""
    line = fit_linear(df, x, y)
    flag = regression_flag(col(x), col(y), line, threshold)
    return df.agg(F.count_if(flag).alias("outliers"),
                  (F.lit(100.0) * F.count_if(flag) / F.count(F.lit(1))).alias("percent"))


# ---------------------------------------------------------------- repairs

def repair_inlier_median(df: DataFrame, column: str, k: float) -> tuple[DataFrame, dict]:
    """k-sigma outliers become the median of the values strictly inside."""
    b = fit_bounds(df, {column: k})[column]
    x = col(column)
    m = one_row(df.agg(F.median(F.when(strictly_within(x, b), x)).alias("m")))["m"]
    fixed = F.when(outside(x, b), F.lit(m)).otherwise(x) if b.active else x
    return _replace(df, column, fixed), {**asdict(b), "lower": b.lower, "upper": b.upper,
                                         "replacement": m}


def repair_off_median(df: DataFrame, column: str, k: float) -> tuple[DataFrame, dict]:
    """Bounds are fitted on values other than the median; values outside
    them become the median.  Fewer than two such values change nothing."""
    m = median_of(df, column)
    b = fit_bounds_excluding(df, column, m, k)
    x = col(column)
    fixed = F.when(outside(x, b), F.lit(m)).otherwise(x) if b.active and b.n >= 2 else x
    return _replace(df, column, fixed), {**asdict(b), "lower": b.lower, "upper": b.upper,
                                         "replacement": m}


def repair_group_median(df: DataFrame, column: str, keys: list[str],
                        k: float) -> tuple[DataFrame, DataFrame]:
    """Values outside their own group's k-sigma bounds become the group's
    median (outliers included in it).  Bounds never cross groups."""
    stats, is_local = small_table(group_sigma_stats(df, column, keys))
    joined = join_table(df, stats, is_local, keys, "left")
    x = col(column)
    fixed = F.when(F.coalesce(group_outside(x, k), F.lit(False)), F.col("__median")).otherwise(x)
    out = joined.select([fixed.alias(c) if c == column else joined[quoted(c)] for c in df.columns])
    return out, stats


def repair_group_trimmed_mean(df: DataFrame, column: str, group: str, k: float,
                              digits: int) -> tuple[DataFrame, DataFrame, Bounds]:
    """Global k-sigma outliers, and nulls, become the rounded mean of the
    inliers (bounds inclusive) of their group; null when the group is null
    or has no inliers."""
    b = fit_bounds(df, {column: k})[column]
    x = col(column)
    means = (df.where(col(group).isNotNull()).groupBy(col(group).alias(group))
             .agg(F.avg(F.when(within(x, b), x)).alias("__raw_mean"))
             .where(F.col("__raw_mean").isNotNull())
             .select(group, round_half_even(F.col("__raw_mean"), digits).alias("__group_mean")))
    means, is_local = small_table(means)
    joined = join_table(df, means, is_local, [group], "left")
    fixed = F.when(x.isNull() | outside(x, b), F.col("__group_mean")).otherwise(x)
    out = joined.select([fixed.alias(c) if c == column else joined[quoted(c)] for c in df.columns])
    return out, means, b


def repair_nonzero_mode(df: DataFrame, column: str, k: float) -> tuple[DataFrame, dict]:
    """Bounds and mode are fitted on non-zero values; non-zero values
    outside the bounds become that mode.  Zeros never change."""
    x = col(column)
    nz = F.when(x != F.lit(0.0), x)
    row = one_row(df.agg(*moment_aggs(nz, "nz"), F.mode(nz, deterministic=True).alias("mode")))
    b = bounds_from(row, "nz", k)
    fixed = F.when((x != F.lit(0.0)) & outside(x, b), F.lit(row["mode"])).otherwise(x) if b.active else x
    return _replace(df, column, fixed), {**asdict(b), "lower": b.lower, "upper": b.upper,
                                         "replacement": row["mode"]}


def repair_trimmed_mean(df: DataFrame, column: str, k: float, digits: int) -> tuple[DataFrame, dict]:
    """Outliers become the mean of the inliers (bounds inclusive), rounded
    half to even at ``digits``."""
    b = fit_bounds(df, {column: k})[column]
    x = col(column)
    raw = one_row(df.agg(F.avg(F.when(within(x, b), x)).alias("a")))["a"]
    a = round_half_even_value(raw, digits)
    fixed = F.when(outside(x, b), F.lit(a)).otherwise(x) if b.active else x
    return _replace(df, column, fixed), {**asdict(b), "lower": b.lower, "upper": b.upper,
                                         "replacement": a}


def repair_regression(df: DataFrame, x: str, y: str, threshold: float = 0.8,
                      digits: int = 2) -> tuple[DataFrame, dict]:
    """Flag with a first fit, refit on the unflagged rows, and give flagged
    rows the second fit's prediction rounded half to even."""
    first = fit_linear(df, x, y)
    flag = regression_flag(col(x), col(y), first, threshold)
    second = fit_linear(df, x, y, where=~flag)
    fixed = F.when(flag, round_half_even(second.predict(col(x)), digits)).otherwise(col(y))
    return _replace(df, y, fixed), {"first": asdict(first), "second": asdict(second)}
