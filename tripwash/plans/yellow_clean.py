"""The yellow trip job: basic cleaning, the six yellow reports on the
unencoded table, then frequency encoding of every text column and its code
lookup.

Yellow trips carry no month filter: pickups outside the month stay (so day
31 can occur in a 30-day month's report).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwash.functions.columns import col, string_columns
from tripwash.functions.dates import duration_minutes, is_weekend, is_weekend_label, week_of_month
from tripwash.functions.text import UNKNOWN
from tripwash.operators import clean, encode, impute
from tripwash.session import fresh_work_dir
from tripwash.sources import files
from tripwash.sources.tables import yellow_raw

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"
TRIP_KEY = [PICKUP, "pu_location", DROPOFF, "do_location", "trip_distance"]


def basic_clean(df: DataFrame) -> DataFrame:
    """One row per trip key, numeric nulls 0, text mentioning 'Unknown'
    collapsed and text nulls 'Unknown', plus duration, weekend label and
    week of month."""
    df = clean.dedup_by_key(df, TRIP_KEY)
    df = impute.fill_numeric_zero(df)
    df = clean.collapse_unknown_text(df)
    df = impute.fill_string_unknown(df)
    return df.withColumns({
        "trip_duration_m": duration_minutes(col(PICKUP), col(DROPOFF)),
        "is_weekend": is_weekend_label(col(PICKUP)),
        "week_number": week_of_month(col(PICKUP)),
    })


def yellow_basic_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """The basically cleaned yellow table."""
    return basic_clean(yellow_raw(spark, base_dir))


# ---------------------------------------------------------------- reports

def avg_fare_by_payment_report(df: DataFrame) -> DataFrame:
    return df.groupBy("payment_type").agg(F.avg("fare_amount").alias("avg_fare_amount"))


def avg_distance_by_day_type_report(df: DataFrame) -> DataFrame:
    return df.groupBy("is_weekend").agg(F.avg("trip_distance").alias("avg_trip_distance"))


def trips_by_day_of_month_report(df: DataFrame) -> DataFrame:
    return (df.groupBy(F.dayofmonth(PICKUP).alias("day_of_month"))
            .agg(F.count(F.lit(1)).alias("trip_count"))
            .orderBy(F.desc("trip_count"), "day_of_month"))


def avg_total_large_parties_report(df: DataFrame) -> DataFrame:
    return df.agg(F.avg(F.when(F.col("passenger_count") > 2, F.col("total_amount")))
                  .alias("avg_total_amount"))


def avg_tip_single_vs_multiple_report(df: DataFrame) -> DataFrame:
    """Both averages in one scan, then laid out as two rows."""
    pc = F.col("passenger_count")
    wide = df.agg(F.avg(F.when(pc == 1, F.col("tip_amount"))).alias("Single"),
                  F.avg(F.when(pc > 1, F.col("tip_amount"))).alias("Multiple"))
    return wide.unpivot([], ["Single", "Multiple"], "passenger_type", "average_tip")


def top_weekend_routes_report(df: DataFrame) -> DataFrame:
    return (df.where(is_weekend(col(PICKUP)) & (F.col("pu_location") != F.lit(UNKNOWN))
                     & (F.col("do_location") != F.lit(UNKNOWN)))
            .groupBy("pu_location", "do_location").agg(F.count(F.lit(1)).alias("trip_count"))
            .orderBy(F.desc("trip_count"), "pu_location", "do_location"))


YELLOW_REPORTS = {
    "avg_fare_by_payment": avg_fare_by_payment_report,
    "avg_distance_by_day_type": avg_distance_by_day_type_report,
    "trips_by_day_of_month": trips_by_day_of_month_report,
    "avg_total_large_parties": avg_total_large_parties_report,
    "avg_tip_single_vs_multiple": avg_tip_single_vs_multiple_report,
    "top_weekend_routes": top_weekend_routes_report,
}


def avg_fare_by_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean fare per payment type on the basically cleaned yellow trips."""
    return avg_fare_by_payment_report(yellow_basic_clean(spark, base_dir))


def avg_distance_by_day_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean distance on weekends against weekdays."""
    return avg_distance_by_day_type_report(yellow_basic_clean(spark, base_dir))


def trips_by_day_of_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per day of month, busiest first."""
    return trips_by_day_of_month_report(yellow_basic_clean(spark, base_dir))


def avg_total_large_parties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean total of trips with more than two passengers."""
    return avg_total_large_parties_report(yellow_basic_clean(spark, base_dir))


def avg_tip_single_vs_multiple(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean tip of single against multiple passenger trips."""
    return avg_tip_single_vs_multiple_report(yellow_basic_clean(spark, base_dir))


def top_weekend_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekend route counts without unknown ends."""
    return top_weekend_routes_report(yellow_basic_clean(spark, base_dir))


def yellow_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six yellow answers in one long table (report, label, value).

    The basically cleaned trips are written once as a parquet stage, so the
    six reports read it (only the columns each needs) instead of repeating
    the key deduplication; the answers are saved together and read back.
    """
    run_dir = fresh_work_dir(spark, "yellow_reports")
    cleaned = files.reuse_stage_output(spark, f"{run_dir}/cleaned",
                                       lambda: yellow_basic_clean(spark, base_dir))
    parts = []
    for name, report in YELLOW_REPORTS.items():
        out = report(cleaned)
        label_cols = [c for c in out.columns if c not in _VALUE_COLUMNS]
        value_col = [c for c in out.columns if c in _VALUE_COLUMNS][0]
        label = (F.concat_ws(" to ", *[F.col(c).cast("string") for c in label_cols])
                 if label_cols else F.lit(""))
        parts.append(out.select(F.lit(name).alias("report"), label.alias("label"),
                                F.col(value_col).cast("double").alias("value")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    result.write.parquet(f"{run_dir}/answers")
    return spark.read.parquet(f"{run_dir}/answers")


_VALUE_COLUMNS = {"avg_fare_amount", "avg_trip_distance", "trip_count", "avg_total_amount",
                  "average_tip"}


# ---------------------------------------------------------------- encoding

def frequency_encode(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace every text column (nulls first read as 'Unknown') by its
    frequency code; returns the encoded table and the code lookup."""
    df = impute.fill_string_unknown(df)
    text_cols = string_columns(df)
    dictionary, is_local = encode.frequency_dictionary_table(df, text_cols)
    return encode.apply_dictionary(df, dictionary, text_cols, is_local), dictionary


def frequency_label_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every text column of the yellow trips replaced by its frequency code."""
    return frequency_encode(yellow_raw(spark, base_dir))[0]


def label_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The code table of the yellow frequency encoding, saved to its own
    path (never the trip table in its place)."""
    _, lookup = frequency_encode(yellow_raw(spark, base_dir))
    target = fresh_work_dir(spark, "label_lookup")
    files.write_csv(lookup, target)
    return files.read_csv(spark, target, lookup.schema)


def yellow_clean_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean, derive features, frequency-encode, and save the encoded table
    (parquet, unless present) and its lookup (CSV) side by side."""
    run_dir = fresh_work_dir(spark, "yellow_clean")
    # The cleaned stage is written once, so the dictionary pass and the
    # encoding pass read it instead of repeating the key deduplication.
    cleaned = files.reuse_stage_output(spark, f"{run_dir}/cleaned",
                                       lambda: yellow_basic_clean(spark, base_dir))
    encoded, lookup = frequency_encode(cleaned)
    files.write_parquet_if_absent(encoded, f"{run_dir}/trips")
    files.write_csv(lookup, f"{run_dir}/label_lookup")
    return spark.read.parquet(f"{run_dir}/trips")


# ---------------------------------------------------------------- SQL statements of the results

_TEXT = ["vendor", "pu_location", "do_location", "rate_type", "store_and_fwd_flag", "payment_type"]

_FREQUENCY_DICTIONARY_SQL = """WITH y AS (SELECT * REPLACE (""" + ", ".join(
    f"coalesce({c}, 'Unknown') AS {c}" for c in _TEXT) + """) FROM yellow_trips),
d AS (SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name
  ORDER BY count(*) DESC, value) - 1 AS DOUBLE) AS code FROM (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM y" for c in _TEXT) + """) GROUP BY column_name, value)"""

FREQUENCY_CODES_SQL = _FREQUENCY_DICTIONARY_SQL + " SELECT y.* REPLACE (" + ", ".join(
    f"d_{c}.code AS {c}" for c in _TEXT) + ") FROM y " + " ".join(
    f"LEFT JOIN d d_{c} ON d_{c}.column_name = '{c}' AND d_{c}.value = y.{c}" for c in _TEXT)

FREQUENCY_LOOKUP_SQL = (_FREQUENCY_DICTIONARY_SQL + " SELECT column_name, value AS original_value, "
                        "code AS label_after_encoding FROM d")

_DISTINCT_KEYS_SQL = """(SELECT DISTINCT tpep_pickup_datetime, pu_location, tpep_dropoff_datetime, do_location,
  trip_distance FROM yellow_trips)"""

TRIPS_BY_DAY_SQL = f"""SELECT CAST(day(tpep_pickup_datetime) AS INTEGER) AS day_of_month, count(*) AS trip_count
FROM {_DISTINCT_KEYS_SQL} GROUP BY 1"""

DISTANCE_BY_DAY_TYPE_SQL = f"""SELECT CASE WHEN dayofweek(tpep_pickup_datetime) IN (0, 6) THEN 'Weekend'
  ELSE 'Weekday' END AS is_weekend, avg(coalesce(trip_distance, 0.0)) AS avg_trip_distance
FROM {_DISTINCT_KEYS_SQL} GROUP BY 1"""

WEEKEND_ROUTES_SQL = f"""SELECT pu, dl AS do_location, count(*) AS trip_count FROM (
  SELECT coalesce(CASE WHEN contains(pu_location, 'Unknown') THEN 'Unknown' ELSE pu_location END, 'Unknown') pu,
    coalesce(CASE WHEN contains(do_location, 'Unknown') THEN 'Unknown' ELSE do_location END, 'Unknown') dl,
    tpep_pickup_datetime FROM {_DISTINCT_KEYS_SQL})
WHERE dayofweek(tpep_pickup_datetime) IN (0, 6) AND pu <> 'Unknown' AND dl <> 'Unknown' GROUP BY ALL"""
