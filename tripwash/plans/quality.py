"""Data-quality accounting for the raw green trips: defect counts, the
outlier detectors side by side, and the quarantine of dropped rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tripwash.functions.columns import col
from tripwash.functions.dates import in_window, month_window
from tripwash.operators import clean, outliers
from tripwash.operators.stats import bounds_from, join_table, moment_aggs, one_row, outside, small_table
from tripwash.plans.green_clean import DROPOFF, PICKUP
from tripwash.plans.periods import DEFAULT_PERIOD
from tripwash.session import fresh_work_dir
from tripwash.sources.schemas import GREEN_MEASURES, TOTAL_PARTS
from tripwash.plans.yellow_clean import TRIP_KEY
from tripwash.sources.tables import green_raw, yellow_raw


def _parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.parse_timestamps(green_raw(spark, base_dir), [PICKUP, DROPOFF])


def data_quality_report(spark: SparkSession, base_dir: str,
                        period: tuple[int, int] = DEFAULT_PERIOD) -> DataFrame:
    """Counts of every known defect in one pass over the distinct rows
    (each carrying its number of copies)."""
    df = _parsed(spark, base_dir)
    start, end = month_window(*period)
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    parts = None
    for p in TOTAL_PARTS:
        term = F.coalesce(col(p), F.lit(0.0)) if p in ("extra", "ehail_fee", "congestion_surcharge") else col(p)
        parts = term if parts is None else parts + term
    checks = {
        "negative_rows": F.least(*[col(m) for m in GREEN_MEASURES]) < 0,
        "misspelt_payment": col("payment_type") == "Uknown",
        "passengers_333": col("passenger_count") == 333,
        "out_of_period": ~F.coalesce(in_window(col(PICKUP), start, end), F.lit(False)),
        "same_location": col("pu_location") == col("do_location"),
        "null_payment_type": col("payment_type").isNull(),
        "null_passenger_count": col("passenger_count").isNull(),
        "null_store_and_fwd_flag": col("store_and_fwd_flag").isNull(),
        "null_extra": col("extra").isNull(),
        "total_mismatch": ~F.coalesce(F.abs(col("total_amount") - parts) < 1e-5, F.lit(False)),
    }
    wide = distinct.agg(
        F.sum("__copies").alias("rows"),
        (F.sum("__copies") - F.count(F.lit(1))).alias("exact_duplicates"),
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in checks.items()])
    names = ["rows", "exact_duplicates", *checks]
    return wide.unpivot([], names, "check", "row_count").select(
        "check", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"))


def outlier_counts(df: DataFrame) -> list[tuple[str, int]]:
    """Outliers found by each detector of the green cleaning, every detector
    judging the same input.  The detectors share passes: moments, the tax
    median and the fare line (one aggregate) plus the per-group extra
    statistics (one grouped aggregate); then every count and the off-median
    tax moments (one aggregate); then the tax count."""
    pc, tip, dist, tax, toll, extra, fare = (col(c) for c in (
        "passenger_count", "tip_amount", "trip_distance", "mta_tax", "tolls_amount", "extra",
        "fare_amount"))
    nonzero_toll = F.when(toll != F.lit(0.0), toll)
    first = one_row(df.agg(*moment_aggs(pc, "pc"), *moment_aggs(tip, "tip"), *moment_aggs(dist, "dist"),
                           *moment_aggs(nonzero_toll, "toll"), F.median(tax).alias("tax_median"),
                           *outliers.line_aggs(dist, fare, "l")))
    pc_b, tip_b, dist_b, toll_b = (bounds_from(first, "pc", 4), bounds_from(first, "tip", 3),
                                   bounds_from(first, "dist", 5), bounds_from(first, "toll", 3))
    tax_median = first["tax_median"]
    line = outliers.line_from(first, "l")
    keys = ["rate_type", "payment_type"]
    stats, is_local = small_table(outliers.group_sigma_stats(df, "extra", keys))
    joined = join_table(df, stats, is_local, keys, "left")
    off_median_tax = F.when(tax != F.lit(tax_median), tax) if tax_median is not None else tax
    second = one_row(joined.agg(
        F.count_if(outside(pc, pc_b)).alias("passenger_count"),
        F.count_if(outside(tip, tip_b)).alias("tip_amount"),
        F.count_if(outside(dist, dist_b)).alias("trip_distance"),
        F.count_if((toll != F.lit(0.0)) & outside(toll, toll_b)).alias("tolls_amount"),
        F.count_if(F.coalesce(outliers.group_outside(extra, 3), F.lit(False))).alias("extra"),
        F.count_if(outliers.regression_flag(dist, fare, line, 0.8)).alias("fare_amount"),
        *moment_aggs(off_median_tax, "tax")))
    tax_b = bounds_from(second, "tax", 4)
    tax_count = 0
    if tax_median is not None and tax_b.active:
        tax_count = int(one_row(df.agg(F.count_if((tax != F.lit(tax_median)) & outside(tax, tax_b))
                                       .alias("o")))["o"])
    counts = {name: int(second[name]) for name in
              ["passenger_count", "tip_amount", "trip_distance", "tolls_amount", "extra", "fare_amount"]}
    counts["mta_tax"] = tax_count
    order = ["passenger_count", "tip_amount", "trip_distance", "mta_tax", "tolls_amount", "extra",
             "fare_amount"]
    return [(name, counts[name]) for name in order]


def outlier_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outliers found by each detector of the cleaning, all on the same input."""
    return spark.createDataFrame(outlier_counts(green_raw(spark, base_dir)), StructType([
        StructField("detector", StringType()), StructField("outliers", LongType())]))


def reject_split(df: DataFrame, ts: str, start, end) -> DataFrame:
    """Rows the cleaning drops, with the reason: each repeated distinct row
    once as 'duplicate' with its surplus copies, each distinct row outside
    the period once as 'out_of_period'."""
    counted = df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__copies"))
    repeated = F.when(F.col("__copies") > 1, F.struct(F.lit("duplicate").alias("reason"),
                                                      (F.col("__copies") - 1).alias("copies")))
    outside_month = F.when(~F.coalesce(in_window(col(ts), start, end), F.lit(False)),
                           F.struct(F.lit("out_of_period").alias("reason"), F.lit(1).cast("bigint").alias("copies")))
    return (counted.withColumn("__why", F.explode(F.array_compact(F.array(repeated, outside_month))))
            .select(*[col(c) for c in df.columns], "__why.reason", "__why.copies"))


def green_reject_split(spark: SparkSession, base_dir: str,
                       period: tuple[int, int] = DEFAULT_PERIOD) -> DataFrame:
    """The quarantined rows, written to a quarantine table beside the
    cleaned output and read back."""
    df = _parsed(spark, base_dir)
    start, end = month_window(*period)
    target = fresh_work_dir(spark, "quarantine")
    reject_split(df, PICKUP, start, end).write.parquet(target)
    return spark.read.parquet(target)


YELLOW_TEXT_COLUMNS = ["vendor", "pu_location", "do_location", "rate_type", "store_and_fwd_flag", "payment_type"]
YELLOW_NULL_CHECKS = ["vendor", "tpep_dropoff_datetime", "passenger_count", "trip_distance", "pu_location",
                      "do_location", "payment_type", "fare_amount", "tip_amount", "total_amount",
                      "congestion_surcharge"]


def yellow_data_quality_report(spark: SparkSession, base_dir: str,
                               period: tuple[int, int] = DEFAULT_PERIOD) -> DataFrame:
    """Defect counts of the raw yellow trips: exact repeats and trip-key
    repeats over all rows, then, over distinct rows, nulls per column,
    zero-passenger trips, same pickup and dropoff place, pickups outside
    the dominant month, dropoff before pickup, and text mentioning
    'unknown' in any case."""
    df = yellow_raw(spark, base_dir)
    pickup = "tpep_pickup_datetime"
    start, end = month_window(*period)
    distinct = df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__copies"))
    n_keys = df.groupBy(*[col(c) for c in TRIP_KEY]).count().count()
    unknown_text = None
    for c in YELLOW_TEXT_COLUMNS:
        term = F.lower(col(c)).contains("unknown")
        unknown_text = term if unknown_text is None else unknown_text | term
    checks = {
        **{f"null_{c}": col(c).isNull() for c in YELLOW_NULL_CHECKS},
        "zero_passengers": col("passenger_count") == 0,
        "same_location": col("pu_location") == col("do_location"),
        "out_of_period": ~F.coalesce(in_window(col(pickup), start, end), F.lit(False)),
        "dropoff_before_pickup": col("tpep_dropoff_datetime") < col(pickup),
        "unknown_text": unknown_text,
    }
    wide = distinct.agg(
        F.sum("__copies").alias("rows"),
        (F.sum("__copies") - F.count(F.lit(1))).alias("exact_duplicates"),
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in checks.items()])
    wide = wide.withColumn("key_duplicates", F.col("rows") - F.lit(n_keys))
    names = ["rows", "exact_duplicates", "key_duplicates", *checks]
    return wide.unpivot([], names, "check", "row_count").select(
        "check", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"))


_Y_DISTINCT = "(SELECT DISTINCT * FROM yellow_trips)"

YELLOW_DEFECT_COUNTS_SQL = " UNION ALL ".join(
    [f"SELECT 'rows' AS check, count(*) AS row_count FROM yellow_trips",
     f"SELECT 'exact_duplicates', (SELECT count(*) FROM yellow_trips) - (SELECT count(*) FROM {_Y_DISTINCT})",
     """SELECT 'key_duplicates', (SELECT count(*) FROM yellow_trips) - (SELECT count(*) FROM (SELECT DISTINCT
  tpep_pickup_datetime, pu_location, tpep_dropoff_datetime, do_location, trip_distance FROM yellow_trips))"""]
    + [f"SELECT 'null_{c}', count(*) FROM {_Y_DISTINCT} WHERE {c} IS NULL" for c in YELLOW_NULL_CHECKS]
    + [f"SELECT 'zero_passengers', count(*) FROM {_Y_DISTINCT} WHERE passenger_count = 0",
       f"SELECT 'same_location', count(*) FROM {_Y_DISTINCT} WHERE pu_location = do_location",
       f"""SELECT 'out_of_period', count(*) FROM {_Y_DISTINCT}, (SELECT TIMESTAMP '2029-12-01' s) p
  WHERE NOT coalesce(tpep_pickup_datetime >= s AND tpep_pickup_datetime < s + INTERVAL 1 MONTH, false)""",
       f"SELECT 'dropoff_before_pickup', count(*) FROM {_Y_DISTINCT} WHERE tpep_dropoff_datetime < tpep_pickup_datetime",
       f"SELECT 'unknown_text', count(*) FROM {_Y_DISTINCT} WHERE "
       + " OR ".join(f"coalesce(contains(lower({c}), 'unknown'), false)" for c in YELLOW_TEXT_COLUMNS)])


def stage_row_counts(df: DataFrame, ts: str, start, end) -> DataFrame:
    """Rows entering and leaving each row-dropping step of the green
    cleaning, from one grouped pass over the distinct rows: the exact-repeat
    removal, then the month filter.  Later steps repair values and keep
    every row, so the cleaned table has the month filter's output count."""
    counted = df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__copies"))
    in_period = F.coalesce(in_window(col(ts), start, end), F.lit(False))
    row = one_row(counted.agg(F.sum("__copies").alias("raw"), F.count(F.lit(1)).alias("distinct"),
                              F.count_if(in_period).alias("kept")))
    raw, distinct, kept = (int(row[k] or 0) for k in ("raw", "distinct", "kept"))
    rows = [("dedup_rows", raw, distinct, raw - distinct),
            ("keep_period", distinct, kept, distinct - kept),
            ("repairs_and_encoding", kept, kept, 0)]
    return df.sparkSession.createDataFrame(rows, "step string, rows_in bigint, rows_out bigint, dropped bigint")


def green_stage_row_counts(spark: SparkSession, base_dir: str,
                           period: tuple[int, int] = DEFAULT_PERIOD) -> DataFrame:
    """Row accounting of the green cleaning's steps for the raw month."""
    df = _parsed(spark, base_dir)
    start, end = month_window(*period)
    return stage_row_counts(df, PICKUP, start, end)


GREEN_STAGE_ROW_COUNTS_SQL = """WITH p AS (SELECT * REPLACE (
  strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS lpep_pickup_datetime,
  strptime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS lpep_dropoff_datetime) FROM green_trips),
per AS (SELECT TIMESTAMP '2029-12-01' s),
c AS (SELECT (SELECT count(*) FROM p) AS raw, (SELECT count(*) FROM (SELECT DISTINCT * FROM p)) AS dist,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM p), per WHERE lpep_pickup_datetime >= s
     AND lpep_pickup_datetime < s + INTERVAL 1 MONTH) AS kept)
SELECT 'dedup_rows' AS step, raw AS rows_in, dist AS rows_out, raw - dist AS dropped FROM c
UNION ALL SELECT 'keep_period', dist, kept, dist - kept FROM c
UNION ALL SELECT 'repairs_and_encoding', kept, kept, 0 FROM c"""
