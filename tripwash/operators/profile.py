"""Column profiling: schema, summaries, frequencies, distributions, checks.

Every profile is one aggregate job over the table however many columns it
covers: per-column statistics are laid side by side in a single ``agg``, or
the columns are unpivoted into ``(column_name, value)`` pairs and grouped
once, so the number of scans does not grow with the number of columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from tripwash.functions.columns import as_text, col, double_columns, quoted
from tripwash.operators.quantiles import exact_quantiles
from tripwash.operators.stats import join_small, one_row
from tripwash.session import ensure_checkpoint_dir

# A column is "low cardinality" below this many distinct values.
LOW_CARDINALITY_LIMIT = 10


def _long_form(spark: SparkSession, rows: list[tuple], schema: StructType) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def _text_pairs(df: DataFrame, columns: list[str], keep_nulls: bool = False) -> DataFrame:
    """Unpivot ``columns`` into ``(column_name, value)`` with values as text;
    -0.0 counts as 0.0."""
    doubles = set(double_columns(df))
    pairs = df.select([as_text(F.when(col(c) == 0, F.lit(0.0)).otherwise(col(c)) if c in doubles else col(c)).alias(c)
                       for c in columns]).unpivot(
        [], [quoted(c) for c in columns], "column_name", "value")
    return pairs if keep_nulls else pairs.where(F.col("value").isNotNull())


def schema_profile(df: DataFrame) -> DataFrame:
    """Per column: stored name, simple type name, non-null count, row count."""
    row = one_row(df.agg(F.count(F.lit(1)).alias("__rows"),
                         *[F.count(col(c)).alias(f"c{i}") for i, c in enumerate(df.columns)]))
    rows = [(f.name, f.dataType.simpleString(), int(row[f"c{i}"]), int(row["__rows"]))
            for i, f in enumerate(df.schema.fields)]
    return _long_form(df.sparkSession, rows, StructType([
        StructField("column_name", StringType()), StructField("data_type", StringType()),
        StructField("non_null", LongType()), StructField("row_count", LongType())]))


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample deviation, min, exact interpolated quartiles, max.

    Quartiles are found by rank over counted values, so no task holds all
    distinct values of a column.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = col(c)
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"std{i}"),
                 F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}")]
    row = one_row(df.agg(*aggs))
    long_form = df.select([col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], [quoted(c) for c in columns], "column_name", "value")
    quartiles = {r["column_name"]: (r["q25"], r["q50"], r["q75"]) for r in exact_quantiles(
        long_form, ["column_name"], "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75}).collect()}
    rows = []
    for i, c in enumerate(columns):
        n = int(row[f"n{i}"])
        rows.append((c, n, row[f"mean{i}"], row[f"std{i}"] if n > 1 else None, row[f"min{i}"],
                     *quartiles.get(c, (None, None, None)), row[f"max{i}"]))
    fields = [StructField("column_name", StringType()), StructField("count", LongType())] + [
        StructField(n, DoubleType()) for n in ["mean", "std", "min", "q25", "q50", "q75", "max"]]
    return _long_form(df.sparkSession, rows, StructType(fields))


def approx_quantiles(df: DataFrame, columns: list[str], accuracy: int = 10_000) -> DataFrame:
    """Quartiles with rank error at most ``n / accuracy`` (Greenwald-Khanna
    sketches merged across partitions), plus the exact count; always-null
    columns are absent."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count(col(c)).alias(f"n{i}"),
                 F.percentile_approx(col(c), [0.25, 0.5, 0.75], accuracy).alias(f"q{i}")]
    row = one_row(df.agg(*aggs))
    rows = [(c, int(row[f"n{i}"]), *row[f"q{i}"]) for i, c in enumerate(columns)
            if row[f"n{i}"]]
    return _long_form(df.sparkSession, rows, StructType(
        [StructField("column_name", StringType()), StructField("n", LongType())]
        + [StructField(q, DoubleType()) for q in ["q25", "q50", "q75"]]))


def describe_categorical(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per text column: non-null count, distinct count, most frequent value
    (smallest text on ties) and its frequency."""
    counts = _text_pairs(df, columns).groupBy("column_name", "value").count()
    summary = counts.groupBy("column_name").agg(
        F.sum("count").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min_by("value", F.struct(-F.col("count"), F.col("value"))).alias("top"),
        F.max("count").alias("freq"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(summary, "column_name", "left")
    return out.select("column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                      F.coalesce("unique", F.lit(0)).cast("bigint").alias("unique"),
                      "top", F.col("freq").cast("bigint").alias("freq"))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r of every ordered pair over rows where both are present.

    One plain aggregate finds the columns that vary; the others correlate
    with nothing.  The pairs of different varying columns are laid out long
    -- each row yields one ``(pair, x, y)`` entry per pair -- and aggregated
    with one grouped co-moment aggregate, so the plan stays small and
    code-generated however many columns there are.  Each pair is computed
    once for both orders, the diagonal is exactly 1 where defined, and r is
    clamped to [-1, 1].  Null when fewer than two pairs exist or a side is
    constant.
    """
    ends = one_row(df.agg(*[f(col(c)).alias(f"{name}{i}") for i, c in enumerate(columns)
                            for name, f in (("lo", F.min), ("hi", F.max))]))
    varying = [i for i in range(len(columns)) if ends[f"lo{i}"] is not None and ends[f"lo{i}"] < ends[f"hi{i}"]]
    pairs = [(i, j) for i in varying for j in varying if i < j]
    by_pair = {}
    if pairs:
        entries = F.array(*[F.struct(F.lit(k).alias("p"), col(columns[i]).alias("x"),
                                     col(columns[j]).alias("y")) for k, (i, j) in enumerate(pairs)])
        stats = (df.select(F.inline(entries)).where(F.col("x").isNotNull() & F.col("y").isNotNull())
                 .groupBy("p")
                 .agg(F.regr_count("y", "x").alias("n"), F.regr_sxx("y", "x").alias("sxx"),
                      F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy")))
        by_pair = {pairs[r["p"]]: r for r in stats.collect()}
    rows = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            st = by_pair.get((min(i, j), max(i, j)))
            r = 1.0 if i == j and i in varying else None
            if st is not None and st["n"] >= 2 and st["sxx"] and st["syy"] and st["sxx"] > 0 and st["syy"] > 0:
                r = max(-1.0, min(1.0, st["sxy"] / (st["sxx"] * st["syy"]) ** 0.5))
            rows.append((a, b, r))
    return _long_form(df.sparkSession, rows, StructType([
        StructField("column_a", StringType()), StructField("column_b", StringType()),
        StructField("r", DoubleType())]))


def skewness_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Bias-adjusted sample skewness ``sqrt(n(n-1))/(n-2) * m3/m2^1.5``;
    null for n < 3, 0 for a constant column."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count(col(c)).alias(f"n{i}"), F.skewness(col(c)).alias(f"g{i}"),
                 F.min(col(c)).alias(f"lo{i}"), F.max(col(c)).alias(f"hi{i}")]
    row = one_row(df.agg(*aggs))
    rows = []
    for i, c in enumerate(columns):
        n = int(row[f"n{i}"])
        if n < 3:
            skew = None
        elif row[f"lo{i}"] == row[f"hi{i}"]:
            skew = 0.0
        else:
            g = row[f"g{i}"]
            skew = None if g is None else g * (n * (n - 1)) ** 0.5 / (n - 2)
        rows.append((c, n, skew))
    return _long_form(df.sparkSession, rows, StructType([
        StructField("column_name", StringType()), StructField("n", LongType()),
        StructField("skewness", DoubleType())]))


def column_modes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Every most-frequent non-null value of every column (ties kept).

    The value counts (one row per distinct column value, far fewer than the
    rows) are checkpointed to the shared checkpoint folder once, then read
    twice: for each column's top count, and to keep the values reaching it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    counts = _text_pairs(df, columns).groupBy("column_name", "value").count().checkpoint(eager=True)
    top = counts.groupBy("column_name").agg(F.max("count").alias("top_count"))
    return (join_small(counts, top, ["column_name"], "inner")
            .where(F.col("count") == F.col("top_count"))
            .select("column_name", "value", "count"))


def null_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Share and percentage of null values per column."""
    row = one_row(df.agg(*[F.avg(col(c).isNull().cast("double")).alias(f"f{i}")
                           for i, c in enumerate(columns)]))
    rows = [(c, row[f"f{i}"], None if row[f"f{i}"] is None else 100.0 * row[f"f{i}"])
            for i, c in enumerate(columns)]
    return _long_form(df.sparkSession, rows, StructType([
        StructField("column_name", StringType()), StructField("null_fraction", DoubleType()),
        StructField("null_percent", DoubleType())]))


def low_cardinality_domains(df: DataFrame, columns: list[str],
                            limit: int = LOW_CARDINALITY_LIMIT) -> DataFrame:
    """Full value sets (null counted as a value) of the columns with fewer
    than ``limit`` distinct values.

    A first pass estimates every column's distinct count with HyperLogLog.
    For tiny cardinalities the sketch works in linear-counting range, where
    ``d`` distinct values fill at most ``d`` of its 512 registers, so the
    estimate cannot exceed ``512 * ln(512 / (512 - d))`` (about 9.1 for
    d = 9).  Columns estimated above twice the limit are therefore certain
    to qualify out, and only the remaining candidates get the exact pass.
    """
    est = one_row(df.agg(*[F.approx_count_distinct(col(c), 0.05).alias(f"d{i}")
                           for i, c in enumerate(columns)]))
    candidates = [c for i, c in enumerate(columns) if est[f"d{i}"] < 2 * limit]
    schema = StructType([StructField("column_name", StringType()),
                         StructField("value", StringType())])
    if not candidates:
        return df.sparkSession.createDataFrame([], schema)
    domains = _text_pairs(df, candidates, keep_nulls=True).distinct()
    sizes = domains.groupBy("column_name").count().where(F.col("count") < limit)
    return domains.join(F.broadcast(sizes.select("column_name")), "column_name", "left_semi")


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Non-null value frequencies of each column, values as text."""
    return _text_pairs(df, columns).groupBy("column_name", "value").count()


def grouped_value_counts(df: DataFrame, group: str, column: str) -> DataFrame:
    """Frequencies of ``column`` values within each ``group`` value, over
    rows where both are present."""
    return df.where(col(group).isNotNull() & col(column).isNotNull()).groupBy(
        col(group).alias(group), col(column).alias(column)).count()


def _class_edges(lo: float, hi: float, k: int) -> list[float]:
    width = (hi - lo + 1) / k
    return [lo + i * width for i in range(k)]


def class_frequency(df: DataFrame, specs: dict[str, int]) -> DataFrame:
    """Counts in ``k - 1`` right-closed classes ``(e_i, e_i+1]`` with edges
    ``e_i = min + i * (max - min + 1) / k``, i = 0..k-1; empty classes are
    kept.  Values at the minimum or above the last edge fall in no class,
    which is how the frequency classes are defined."""
    row = one_row(df.agg(*[F.min(col(c)).alias(f"lo{i}") for i, c in enumerate(specs)],
                         *[F.max(col(c)).alias(f"hi{i}") for i, c in enumerate(specs)]))
    classes, exprs = [], []
    for i, (c, k) in enumerate(specs.items()):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        if lo is None:
            continue
        edges = _class_edges(lo, hi, k)
        x = col(c)
        expr = F.lit(None).cast("int")
        for j in reversed(range(k - 1)):
            expr = F.when((x > F.lit(edges[j])) & (x <= F.lit(edges[j + 1])), F.lit(j)).otherwise(expr)
        exprs.append(expr.alias(c))
        classes += [(c, j, edges[j], edges[j + 1]) for j in range(k - 1)]
    schema = StructType([StructField("column_name", StringType()),
                         StructField("class_index", IntegerType()),
                         StructField("lower", DoubleType()), StructField("upper", DoubleType())])
    spark = df.sparkSession
    class_list = spark.createDataFrame(classes, schema)
    if not exprs:
        return class_list.withColumn("count", F.lit(0).cast("bigint"))
    names = [c for c, _, _, _ in classes[::1]]
    names = list(dict.fromkeys(names))
    counts = (df.select(*exprs).unpivot([], names, "column_name", "class_index")
              .where(F.col("class_index").isNotNull())
              .groupBy("column_name", "class_index").count())
    return (class_list.join(F.broadcast(counts), ["column_name", "class_index"], "left")
            .select("column_name", "class_index", "lower", "upper",
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def histogram(df: DataFrame, specs: dict[str, int]) -> DataFrame:
    """Counts in ``k`` equal bins over ``[min, max]`` (bin i is
    ``[min + i*w, min + (i+1)*w)``, the last also holding max); a constant
    column uses ``[min - 0.5, max + 0.5]``.  Nulls are dropped first."""
    row = one_row(df.agg(*[F.min(col(c)).alias(f"lo{i}") for i, c in enumerate(specs)],
                         *[F.max(col(c)).alias(f"hi{i}") for i, c in enumerate(specs)]))
    bins, exprs, names = [], [], []
    for i, (c, k) in enumerate(specs.items()):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        w = (hi - lo) / k
        edges = [lo + j * w for j in range(k + 1)]
        x = col(c)
        expr = F.lit(0)
        for j in range(1, k):
            expr = expr + (x >= F.lit(edges[j])).cast("int")
        exprs.append(F.when(x.isNotNull(), expr).alias(c))
        names.append(c)
        bins += [(c, j, edges[j], edges[j + 1]) for j in range(k)]
    schema = StructType([StructField("column_name", StringType()),
                         StructField("bin", IntegerType()),
                         StructField("lower", DoubleType()), StructField("upper", DoubleType())])
    bin_list = df.sparkSession.createDataFrame(bins, schema)
    if not exprs:
        return bin_list.withColumn("count", F.lit(0).cast("bigint"))
    counts = (df.select(*exprs).unpivot([], names, "column_name", "bin")
              .where(F.col("bin").isNotNull()).groupBy("column_name", "bin").count())
    return (bin_list.join(F.broadcast(counts), ["column_name", "bin"], "left")
            .select("column_name", "bin", "lower", "upper",
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def duplicate_count(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row, ``duplicates``: rows minus distinct rows over ``keys`` (all
    columns when None).  Nulls equal nulls and -0.0 equals 0.0."""
    keys = keys or df.columns
    return (df.groupBy(*[col(k) for k in keys]).count()
            .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("duplicates")))


def total_reconciliation(df: DataFrame, total: str, parts: list[str],
                         zero_if_missing: list[str], tolerance: float = 1e-5) -> DataFrame:
    """Rows whose total is, and is not, within ``tolerance`` of its parts."""
    s = None
    for p in parts:
        term = F.coalesce(col(p), F.lit(0.0)) if p in zero_if_missing else col(p)
        s = term if s is None else s + term
    ok = F.coalesce(F.abs(col(total) - s) < F.lit(tolerance), F.lit(False))
    return df.agg(F.count_if(ok).alias("correct"), F.count_if(~ok).alias("incorrect"))


def approx_distinct(df: DataFrame, columns: list[str], rsd: float = 0.01) -> dict[str, int]:
    """HyperLogLog++ estimate of distinct non-null values per column."""
    row = one_row(df.agg(*[F.approx_count_distinct(col(c), rsd).alias(f"d{i}")
                           for i, c in enumerate(columns)]))
    return {c: int(row[f"d{i}"]) for i, c in enumerate(columns)}
