"""Queries over the raw green trip table: profiling, single cleaning steps,
imputation, outlier detection and repair, encodings.

Each job takes ``(spark, base_dir)``.  Where a job's result can be stated
in SQL, the statement sits beside it as a constant for DuckDB over views
named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tripwash.functions.columns import col, double_columns
from tripwash.functions.dates import iso_week, iso_week_range, month_window
from tripwash.operators import clean, encode, impute, outliers, profile
from tripwash.plans.green_clean import (DISTANCE_BIN_LABELS, DROPOFF, FLAG_CODES, GROUP_KEYS, PICKUP,
                                        TOTAL_BIN_LABELS, save_audit_rows)
from tripwash.operators.stats import within
from tripwash.plans.periods import DEFAULT_PERIOD
from tripwash.sources.schemas import (GREEN_MEASURES, GREEN_RAW_SCHEMA, PAYMENT_TYPES, RATE_TYPES, TOTAL_PARTS,
                                      TRIP_TYPES, VENDORS)
from tripwash.sources.tables import green_raw, read_parquet, read_table, table_path

GREEN_TEXT_COLUMNS = ["vendor", PICKUP, DROPOFF, "store_and_fwd_flag", "rate_type", "pu_location",
                      "do_location", "payment_type", "trip_type"]


def _parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.parse_timestamps(green_raw(spark, base_dir), [PICKUP, DROPOFF])


# ---------------------------------------------------------------- cleaning steps

def select_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty rows of the numeric columns, for inspection."""
    df = green_raw(spark, base_dir)
    return clean.select_preview(df, double_columns(df), 20)


def dedup_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw green trips without exact repeated rows."""
    return clean.dedup_rows(green_raw(spark, base_dir))


DISTINCT_GREEN_ROWS_SQL = "SELECT DISTINCT * FROM green_trips"


def negative_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips with any negative measure (refunds, typing errors)."""
    return clean.negative_rows(green_raw(spark, base_dir), GREEN_MEASURES)


NEGATIVE_MEASURE_ROWS_SQL = ("SELECT * FROM green_trips WHERE least(" + ", ".join(
    f"coalesce({m}, 0)" for m in GREEN_MEASURES) + ") < 0")


def abs_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every double measure replaced by its absolute value."""
    return clean.abs_measures(green_raw(spark, base_dir))


ABSOLUTE_MEASURES_SQL = "SELECT * REPLACE (" + ", ".join(
    f"abs({m}) AS {m}" for m in GREEN_MEASURES) + ") FROM green_trips"


def replace_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The misspelt payment label and the 333-passenger typo corrected."""
    df = clean.replace_values(green_raw(spark, base_dir), "payment_type", {"Uknown": "Unknown"})
    return clean.replace_values(df, "passenger_count", {333.0: 3.0})


CORRECTED_TYPOS_SQL = """SELECT * REPLACE (
  CASE WHEN payment_type = 'Uknown' THEN 'Unknown' ELSE payment_type END AS payment_type,
  CASE WHEN passenger_count = 333 THEN 3.0 ELSE passenger_count END AS passenger_count)
FROM green_trips"""


def parse_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pickup and dropoff text parsed as zone-less timestamps."""
    return _parsed(spark, base_dir)


PARSED_TIMESTAMPS_SQL = """SELECT * REPLACE (
  strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS lpep_pickup_datetime,
  strptime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS lpep_dropoff_datetime)
FROM green_trips"""

# The month that is cleaned unless another one is named.
_PERIOD_CTE = """parsed AS (""" + PARSED_TIMESTAMPS_SQL + """),
period AS (
  SELECT TIMESTAMP '2029-12-01' AS start_ts, TIMESTAMP '2030-01-01' AS end_ts)"""


def keep_period(spark: SparkSession, base_dir: str, period: tuple[int, int] = DEFAULT_PERIOD) -> DataFrame:
    """Trips picked up inside the cleaned month."""
    df = _parsed(spark, base_dir)
    start, end = month_window(*period)
    return clean.keep_period(df, PICKUP, start, end)


IN_PERIOD_ROWS_SQL = "WITH " + _PERIOD_CTE + """
SELECT parsed.* FROM parsed, period
WHERE lpep_pickup_datetime >= start_ts AND lpep_pickup_datetime < end_ts"""


def out_of_period_rows(spark: SparkSession, base_dir: str,
                       period: tuple[int, int] = DEFAULT_PERIOD) -> DataFrame:
    """Trips picked up outside the cleaned month, or without a pickup."""
    df = _parsed(spark, base_dir)
    start, end = month_window(*period)
    return clean.out_of_period_rows(df, PICKUP, start, end)


OUT_OF_PERIOD_ROWS_SQL = "WITH " + _PERIOD_CTE + """
SELECT parsed.* FROM parsed, period
WHERE NOT coalesce(lpep_pickup_datetime >= start_ts AND lpep_pickup_datetime < end_ts, false)"""


def recompute_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals recomputed from their eight parts (missing e-hail fee and
    congestion surcharge taken as 0 first)."""
    df = impute.fill_constant(green_raw(spark, base_dir), {"ehail_fee": 0.0, "congestion_surcharge": 0.0})
    df = clean.recompute_total(df, "total_amount", TOTAL_PARTS)
    return df.select(*TOTAL_PARTS, "total_amount")


RECOMPUTED_TOTALS_SQL = """WITH f AS (SELECT * REPLACE (coalesce(ehail_fee, 0.0) AS ehail_fee,
  coalesce(congestion_surcharge, 0.0) AS congestion_surcharge) FROM green_trips)
SELECT fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge,
  congestion_surcharge, fare_amount + extra + mta_tax + tip_amount + tolls_amount + ehail_fee
  + improvement_surcharge + congestion_surcharge AS total_amount FROM f"""


# ---------------------------------------------------------------- encodings

def map_encode(spark: SparkSession, base_dir: str, audit_dir: str | None = None) -> DataFrame:
    """Store-and-forward flag coded N -> 0, Y -> 1, anything else null; the
    codes are saved as audit rows."""
    df, codes = encode.map_encode(green_raw(spark, base_dir), "store_and_fwd_flag", FLAG_CODES)
    save_audit_rows(spark, codes, audit_dir)
    return df


FLAG_CODES_SQL = """SELECT * REPLACE (CAST(CASE store_and_fwd_flag WHEN 'N' THEN 0 WHEN 'Y' THEN 1
  END AS INTEGER) AS store_and_fwd_flag) FROM green_trips"""


def one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment, rate, trip type and vendor as 0/1 indicator columns over
    their declared categories."""
    df = green_raw(spark, base_dir)
    for column, cats in {"payment_type": PAYMENT_TYPES, "rate_type": RATE_TYPES,
                         "trip_type": TRIP_TYPES, "vendor": VENDORS}.items():
        df = encode.one_hot(df, column, cats)
    return df


def _indicator_sql(column: str, cats: list[str]) -> str:
    return ", ".join(
        f"CAST(coalesce({column} = '{v.replace(chr(39), chr(39) * 2)}', false) AS INTEGER) AS "
        f"{encode.indicator_name(column, v)}" for v in sorted(cats))


ONE_HOT_INDICATORS_SQL = (
    "SELECT lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, pu_location, "
    "do_location, " + ", ".join(GREEN_MEASURES[:-1]) + ", congestion_surcharge, "
    + _indicator_sql("payment_type", PAYMENT_TYPES) + ", " + _indicator_sql("rate_type", RATE_TYPES)
    + ", " + _indicator_sql("trip_type", TRIP_TYPES) + ", " + _indicator_sql("vendor", VENDORS)
    + " FROM green_trips")


def shared_label_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pickup and dropoff locations coded from one shared sorted dictionary."""
    df = green_raw(spark, base_dir).select("pu_location", "do_location")
    return encode.shared_label_encode(df, ["pu_location", "do_location"])


SHARED_LOCATION_CODES_SQL = """WITH d AS (
  SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (
    SELECT pu_location AS v FROM green_trips UNION SELECT do_location FROM green_trips) WHERE v IS NOT NULL)
SELECT t.pu_location, t.do_location, p.code AS pu_location_labels, q.code AS do_location_labels
FROM green_trips t LEFT JOIN d p ON t.pu_location = p.v LEFT JOIN d q ON t.do_location = q.v"""


def equal_width_bins(spark: SparkSession, base_dir: str, audit_dir: str | None = None) -> DataFrame:
    """Distance and total in five equal-width right-closed bins; the bin
    labels are saved as audit rows."""
    df, distance_labels, _ = encode.equal_width_bins(green_raw(spark, base_dir), "trip_distance", DISTANCE_BIN_LABELS)
    df, total_labels, _ = encode.equal_width_bins(df, "total_amount", TOTAL_BIN_LABELS)
    save_audit_rows(spark, distance_labels + total_labels, audit_dir)
    return df


def _bin_sql(c: str) -> str:
    edges = " + ".join(f"CAST({c} > lo_{c} + {i} * ((hi_{c} - lo_{c}) / 5) AS INTEGER)" for i in range(1, 5))
    return (f"CAST(CASE WHEN {c} IS NULL THEN NULL WHEN lo_{c} = hi_{c} THEN 2 ELSE {edges} END "
            f"AS INTEGER) AS {c}_range")


EQUAL_WIDTH_BINS_SQL = ("WITH r AS (SELECT min(trip_distance) lo_trip_distance, max(trip_distance) "
                        "hi_trip_distance, min(total_amount) lo_total_amount, max(total_amount) "
                        "hi_total_amount FROM green_trips) SELECT g.*, " + _bin_sql("trip_distance")
                        + ", " + _bin_sql("total_amount") + " FROM green_trips g, r")


def iso_week_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """ISO week number of each pickup."""
    return _parsed(spark, base_dir).select(PICKUP, iso_week(col(PICKUP)).alias("week_number"))


ISO_WEEK_SQL = ("SELECT lpep_pickup_datetime, CAST(weekofyear(lpep_pickup_datetime) AS INTEGER) "
                "AS week_number FROM (" + PARSED_TIMESTAMPS_SQL + ")")


def week_date_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monday and Sunday of each pickup's ISO week."""
    return _parsed(spark, base_dir).select(PICKUP, iso_week_range(col(PICKUP)).alias("date_range"))


WEEK_DATE_RANGE_SQL = ("SELECT lpep_pickup_datetime, [CAST(date_trunc('week', lpep_pickup_datetime) "
                       "AS DATE), CAST(date_trunc('week', lpep_pickup_datetime) AS DATE) + 6] AS "
                       "date_range FROM (" + PARSED_TIMESTAMPS_SQL + ")")


# ---------------------------------------------------------------- imputation

def impute_constant(spark: SparkSession, base_dir: str, audit_dir: str | None = None) -> DataFrame:
    """Missing congestion surcharge and e-hail fee filled with 0; the fills
    are saved as audit rows."""
    fills = {"congestion_surcharge": 0.0, "ehail_fee": 0.0}
    save_audit_rows(spark, [(c, "NaN", str(v)) for c, v in fills.items()], audit_dir)
    return impute.fill_constant(green_raw(spark, base_dir), fills)


CONSTANT_FILLS_SQL = """SELECT * REPLACE (coalesce(ehail_fee, 0.0) AS ehail_fee,
  coalesce(congestion_surcharge, 0.0) AS congestion_surcharge) FROM green_trips"""


def impute_group_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing extra filled with its (payment, rate) median, else 0."""
    return impute.impute_group_median(green_raw(spark, base_dir), "extra", GROUP_KEYS, 0.0)


GROUP_MEDIAN_FILL_SQL = """WITH m AS (SELECT payment_type, rate_type, median(extra) AS med FROM green_trips
  WHERE payment_type IS NOT NULL AND rate_type IS NOT NULL GROUP BY ALL)
SELECT g.* REPLACE (coalesce(g.extra, m.med, 0.0) AS extra) FROM green_trips g
LEFT JOIN m ON g.payment_type = m.payment_type AND g.rate_type = m.rate_type"""


def impute_mode(spark: SparkSession, base_dir: str, audit_dir: str | None = None) -> DataFrame:
    """Missing payment type, passenger count and flag filled with modes; the
    fills are saved as audit rows."""
    df, fills = impute.impute_mode(green_raw(spark, base_dir),
                                   ["payment_type", "passenger_count", "store_and_fwd_flag"])
    save_audit_rows(spark, [(c, "None" if isinstance(v, str) else "NaN", str(v))
                            for c, v in fills.items() if v is not None], audit_dir)
    return df


def _mode_sql(c: str) -> str:
    return (f"(SELECT {c} FROM green_trips WHERE {c} IS NOT NULL GROUP BY {c} "
            f"ORDER BY count(*) DESC, {c} LIMIT 1)")


MODE_FILLS_SQL = ("SELECT * REPLACE (" + ", ".join(
    f"coalesce({c}, {_mode_sql(c)}) AS {c}" for c in ["payment_type", "passenger_count",
                                                       "store_and_fwd_flag"]) + ") FROM green_trips")


# ---------------------------------------------------------------- detectors

def detect_sigma(spark: SparkSession, base_dir: str) -> DataFrame:
    """k-sigma bounds and outlier counts for passengers, tips, distance."""
    return outliers.detect_sigma(green_raw(spark, base_dir),
                                 {"passenger_count": 4, "tip_amount": 3, "trip_distance": 5})


def _sigma_sql(c: str, k: int) -> str:
    return f"""SELECT '{c}' AS column_name, {k} AS k, CASE WHEN s > 0 THEN m - {k} * s END AS lower,
  CASE WHEN s > 0 THEN m + {k} * s END AS upper,
  (SELECT count(*) FROM green_trips WHERE s > 0 AND ({c} < m - {k} * s OR {c} > m + {k} * s)) AS outliers
FROM (SELECT avg({c}) m, stddev_samp({c}) s FROM green_trips)"""


SIGMA_OUTLIERS_SQL = " UNION ALL ".join(
    _sigma_sql(c, k) for c, k in [("passenger_count", 4), ("tip_amount", 3), ("trip_distance", 5)])


def detect_sigma_excluding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounds and counts after setting aside the median tax / zero tolls."""
    return outliers.detect_sigma_excluding(green_raw(spark, base_dir),
                                           {"mta_tax": ("median", 4), "tolls_amount": (0.0, 3)})


def detect_sigma_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extra-charge outliers within each (rate, payment) group."""
    return outliers.detect_sigma_by_group(green_raw(spark, base_dir), "extra",
                                          ["rate_type", "payment_type"], 3)


GROUP_SIGMA_OUTLIERS_SQL = """WITH s AS (SELECT rate_type, payment_type, avg(extra) m, stddev_samp(extra) sd,
  count(*) n FROM green_trips WHERE rate_type IS NOT NULL AND payment_type IS NOT NULL GROUP BY ALL),
c AS (SELECT s.rate_type, s.payment_type, s.n, count(*) FILTER (WHERE sd > 0 AND
  (g.extra < m - 3 * sd OR g.extra > m + 3 * sd)) AS outliers FROM s JOIN green_trips g
  ON g.rate_type = s.rate_type AND g.payment_type = s.payment_type GROUP BY ALL)
SELECT rate_type, payment_type, outliers, 100.0 * outliers / n AS percent FROM c WHERE outliers > 0"""


def fit_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of fare on distance."""
    line = outliers.fit_linear(green_raw(spark, base_dir), "trip_distance", "fare_amount")
    return spark.createDataFrame([(line.n, line.slope, line.intercept)],
                                 "n bigint, slope double, intercept double")


FARE_LINE_SQL = """SELECT regr_count(fare_amount, trip_distance) AS n,
  regr_slope(fare_amount, trip_distance) AS slope, regr_intercept(fare_amount, trip_distance) AS intercept
FROM green_trips"""


def detect_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fares far (over 80%) from the fare-on-distance line."""
    return outliers.detect_regression(green_raw(spark, base_dir), "trip_distance", "fare_amount", 0.8)


REGRESSION_OUTLIERS_SQL = """WITH l AS (SELECT regr_slope(fare_amount, trip_distance) a,
  regr_intercept(fare_amount, trip_distance) b FROM green_trips),
p AS (SELECT fare_amount, a * trip_distance + b AS pred FROM green_trips, l)
SELECT count(*) FILTER (WHERE pred <> 0 AND abs(fare_amount - pred) / pred > 0.8) AS outliers,
  100.0 * count(*) FILTER (WHERE pred <> 0 AND abs(fare_amount - pred) / pred > 0.8) / count(*) AS percent
FROM p"""


# ---------------------------------------------------------------- repairs

def repair_inlier_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """4-sigma passenger counts replaced by the median of the inliers."""
    return outliers.repair_inlier_median(green_raw(spark, base_dir), "passenger_count", 4)[0]


def repair_off_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stray tax values replaced by the usual (median) tax."""
    return outliers.repair_off_median(green_raw(spark, base_dir), "mta_tax", 4)[0]


def repair_group_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extra charges extreme within their (rate, payment) group replaced by
    the group's median."""
    return outliers.repair_group_median(green_raw(spark, base_dir), "extra",
                                        ["rate_type", "payment_type"], 3)[0]


def repair_group_trimmed_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extreme and missing tips replaced by their payment type's rounded
    inlier mean."""
    return outliers.repair_group_trimmed_mean(green_raw(spark, base_dir), "tip_amount",
                                              "payment_type", 3, 1)[0]


def repair_nonzero_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extreme non-zero tolls replaced by the most common non-zero toll."""
    return outliers.repair_nonzero_mode(green_raw(spark, base_dir), "tolls_amount", 3)[0]


def repair_trimmed_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """5-sigma distances replaced by the rounded inlier mean."""
    return outliers.repair_trimmed_mean(green_raw(spark, base_dir), "trip_distance", 5, 2)[0]


def repair_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fares far from the line replaced by a refitted line's prediction."""
    return outliers.repair_regression(green_raw(spark, base_dir), "trip_distance", "fare_amount",
                                      0.8, 2)[0]


TRIMMED_DISTANCE_SQL = """WITH b AS (SELECT avg(trip_distance) - 5 * stddev_samp(trip_distance) lo,
  avg(trip_distance) + 5 * stddev_samp(trip_distance) hi FROM green_trips),
a AS (SELECT round_even(avg(trip_distance) * 100, 0) / 100 AS fill FROM green_trips, b
  WHERE trip_distance BETWEEN lo AND hi)
SELECT g.* REPLACE (CASE WHEN trip_distance < lo OR trip_distance > hi THEN fill ELSE trip_distance END
  AS trip_distance) FROM green_trips g, b, a"""

NONZERO_TOLL_MODE_SQL = """WITH b AS (SELECT avg(tolls_amount) m, stddev_samp(tolls_amount) s FROM green_trips
  WHERE tolls_amount <> 0),
md AS (SELECT tolls_amount AS mode FROM green_trips WHERE tolls_amount <> 0 GROUP BY 1
  ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT g.* REPLACE (CASE WHEN s > 0 AND tolls_amount <> 0 AND (tolls_amount < m - 3 * s
  OR tolls_amount > m + 3 * s) THEN mode ELSE tolls_amount END AS tolls_amount)
FROM green_trips g, b, md"""


# ---------------------------------------------------------------- profiles

def schema_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column names, types and non-null counts of the raw file, as stored."""
    return profile.schema_profile(read_parquet(spark, table_path(base_dir, "green_trips")))


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics of every double column."""
    return profile.describe_numeric(green_raw(spark, base_dir), GREEN_MEASURES)


NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
  min({c}) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
  quantile_cont({c}, 0.75) AS q75, max({c}) AS max FROM green_trips""" for c in GREEN_MEASURES)


def describe_categorical(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, distinct count, top value and its frequency per text column."""
    return profile.describe_categorical(green_raw(spark, base_dir), GREEN_TEXT_COLUMNS)


CATEGORICAL_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, (SELECT count({c}) FROM green_trips) AS count,
  (SELECT count(DISTINCT {c}) FROM green_trips) AS "unique",
  (SELECT {c} FROM green_trips WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top,
  (SELECT count(*) FROM green_trips WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY 1 DESC LIMIT 1) AS freq"""
    for c in GREEN_TEXT_COLUMNS)


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of double columns."""
    return profile.correlation_matrix(green_raw(spark, base_dir), GREEN_MEASURES)


def skewness_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bias-adjusted sample skewness of every double column."""
    return profile.skewness_profile(green_raw(spark, base_dir), GREEN_MEASURES)


SKEWNESS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS n, CASE WHEN count({c}) < 3 THEN NULL
  WHEN min({c}) = max({c}) THEN 0.0 ELSE skewness({c}) END AS skewness FROM green_trips"""
    for c in GREEN_MEASURES)


def column_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    """All tied most frequent values of every column."""
    df = green_raw(spark, base_dir)
    return profile.column_modes(df, df.columns)


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing share and percentage of every column."""
    df = green_raw(spark, base_dir)
    return profile.null_profile(df, df.columns)


def low_cardinality_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value sets of the columns with fewer than ten distinct values."""
    df = green_raw(spark, base_dir)
    return profile.low_cardinality_domains(df, df.columns)


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequencies of passenger count, trip, payment and rate type values."""
    return profile.value_counts(green_raw(spark, base_dir),
                                ["passenger_count", "trip_type", "payment_type", "rate_type"])


VALUE_FREQUENCIES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS count "
    f"FROM green_trips WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in ["passenger_count", "trip_type", "payment_type", "rate_type"])


def grouped_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """E-hail fee frequencies within each vendor."""
    return profile.grouped_value_counts(green_raw(spark, base_dir), "vendor", "ehail_fee")


EHAIL_BY_VENDOR_SQL = """SELECT vendor, ehail_fee, count(*) AS count FROM green_trips
WHERE vendor IS NOT NULL AND ehail_fee IS NOT NULL GROUP BY ALL"""


def class_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fares in five and distances in seven right-closed frequency classes."""
    return profile.class_frequency(green_raw(spark, base_dir), {"fare_amount": 5, "trip_distance": 7})


def histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fares in five and distances in seven equal bins over the full range."""
    return profile.histogram(green_raw(spark, base_dir), {"fare_amount": 5, "trip_distance": 7})


def total_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips whose total does and does not match its eight parts."""
    return profile.total_reconciliation(green_raw(spark, base_dir), "total_amount", TOTAL_PARTS,
                                        ["extra", "ehail_fee", "congestion_surcharge"])


TOTAL_RECONCILIATION_SQL = """WITH t AS (SELECT coalesce(abs(total_amount - (fare_amount + coalesce(extra, 0)
  + mta_tax + tip_amount + tolls_amount + coalesce(ehail_fee, 0) + improvement_surcharge
  + coalesce(congestion_surcharge, 0))) < 1e-5, false) AS ok FROM green_trips)
SELECT count(*) FILTER (WHERE ok) AS correct, count(*) FILTER (WHERE NOT ok) AS incorrect FROM t"""


# ---------------------------------------------------------------- group reports

def extra_sum_by_payment_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of extra per (payment, rate); 0 for a group without values."""
    df = green_raw(spark, base_dir).where(col("payment_type").isNotNull() & col("rate_type").isNotNull())
    return df.groupBy("payment_type", "rate_type").agg(
        F.coalesce(F.sum("extra"), F.lit(0.0)).alias("extra_sum"))


EXTRA_SUM_SQL = """SELECT payment_type, rate_type, coalesce(sum(extra), 0.0) AS extra_sum FROM green_trips
WHERE payment_type IS NOT NULL AND rate_type IS NOT NULL GROUP BY ALL"""


def extra_median_by_payment_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median extra per (payment, rate)."""
    return impute.group_medians(green_raw(spark, base_dir), "extra", GROUP_KEYS, "extra_median")


EXTRA_MEDIAN_SQL = """SELECT payment_type, rate_type, median(extra) AS extra_median FROM green_trips
WHERE payment_type IS NOT NULL AND rate_type IS NOT NULL GROUP BY ALL"""


def avg_fare_by_trip_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean fare per trip type."""
    return (green_raw(spark, base_dir).where(col("trip_type").isNotNull())
            .groupBy("trip_type").agg(F.avg("fare_amount").alias("avg_fare")))


FARE_BY_TRIP_TYPE_SQL = """SELECT trip_type, avg(fare_amount) AS avg_fare FROM green_trips
WHERE trip_type IS NOT NULL GROUP BY ALL"""


def avg_fare_by_vendor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean fare per meter vendor."""
    return (green_raw(spark, base_dir).where(col("vendor").isNotNull())
            .groupBy("vendor").agg(F.avg("fare_amount").alias("avg_fare")))


FARE_BY_VENDOR_SQL = """SELECT vendor, avg(fare_amount) AS avg_fare FROM green_trips
WHERE vendor IS NOT NULL GROUP BY ALL"""


def trimmed_tip_by_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean tip per payment type over tips within three deviations."""
    df = green_raw(spark, base_dir)
    b = outliers.fit_bounds(df, {"tip_amount": 3})["tip_amount"]
    return (df.where(col("payment_type").isNotNull() & within(col("tip_amount"), b))
            .groupBy("payment_type").agg(F.avg("tip_amount").alias("avg_tip")))


TRIMMED_TIP_SQL = """WITH b AS (SELECT avg(tip_amount) - 3 * stddev_samp(tip_amount) lo,
  avg(tip_amount) + 3 * stddev_samp(tip_amount) hi FROM green_trips)
SELECT payment_type, avg(tip_amount) AS avg_tip FROM green_trips, b
WHERE payment_type IS NOT NULL AND tip_amount BETWEEN lo AND hi GROUP BY payment_type"""


# ---------------------------------------------------------------- approximate

def approx_group_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median extra per (payment, rate) from mergeable quantile sketches:
    rank error at most n / 10000, memory bounded whatever the group size."""
    df = green_raw(spark, base_dir)
    return (df.where(col("payment_type").isNotNull() & col("rate_type").isNotNull()
                     & col("extra").isNotNull())
            .groupBy("payment_type", "rate_type")
            .agg(F.percentile_approx("extra", 0.5, 10_000).alias("approx_median")))


def approx_numeric_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles of every double column with bounded rank error."""
    return profile.approx_quantiles(green_raw(spark, base_dir), GREEN_MEASURES)


def approx_distinct_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct pickup and dropoff locations of both trip tables."""
    rows = []
    for table in ["green_trips", "yellow_trips"]:
        est = profile.approx_distinct(read_table(spark, base_dir, table), ["pu_location", "do_location"])
        rows += [(table, c, v) for c, v in est.items()]
    return spark.createDataFrame(rows, StructType([
        StructField("table_name", StringType()), StructField("column_name", StringType()),
        StructField("approx_distinct", LongType())]))


def green_raw_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw green file read with its declared schema (no inference),
    names normalised and both timestamps parsed strictly: a malformed
    timestamp fails the job instead of becoming null."""
    return _parsed(spark, base_dir)


# ---------------------------------------------------------------- SQL statements of profile and repair results

_RAW_COLUMNS = [f.name for f in GREEN_RAW_SCHEMA.fields]


def _as_text_pairs_sql(columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c}{' + 0.0' if c in GREEN_MEASURES else ''} AS VARCHAR) AS value "
        "FROM green_trips" for c in columns)


SCHEMA_PROFILE_SQL = """SELECT c.column_name,
  CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BIGINT' THEN 'bigint'
    WHEN 'INTEGER' THEN 'int' ELSE lower(c.data_type) END AS data_type, n.non_null, n.row_count
FROM information_schema.columns c JOIN (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, count(*) AS row_count FROM green_trips"
    for c in _RAW_COLUMNS) + """) n ON c.column_name = n.column_name
WHERE c.table_name = 'green_trips'"""


def _corr_sql(a: str, b: str) -> str:
    n, sxx, syy, sxy = (f"regr_{f}({b}, {a})" for f in ("count", "sxx", "syy", "sxy"))
    r = "1.0" if a == b else f"greatest(-1.0, least(1.0, {sxy} / sqrt({sxx} * {syy})))"
    return (f"SELECT '{a}' AS column_a, '{b}' AS column_b, CASE WHEN {n} >= 2 AND {sxx} > 0 "
            f"AND {syy} > 0 THEN {r} END AS r FROM green_trips")


CORRELATION_SQL = " UNION ALL ".join(_corr_sql(a, b) for a in GREEN_MEASURES for b in GREEN_MEASURES)

COLUMN_MODES_SQL = f"""WITH c AS (SELECT column_name, value, count(*) AS count FROM ({_as_text_pairs_sql(_RAW_COLUMNS)})
  WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value, count FROM c
WHERE count = (SELECT max(count) FROM c AS c2 WHERE c2.column_name = c.column_name)"""

NULL_SHARES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction, "
    f"100.0 * avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) AS null_percent FROM green_trips"
    for c in _RAW_COLUMNS)

LOW_CARDINALITY_SQL = f"""WITH d AS (SELECT DISTINCT column_name, value FROM ({_as_text_pairs_sql(_RAW_COLUMNS)})),
k AS (SELECT column_name FROM d GROUP BY 1 HAVING count(*) < 10)
SELECT column_name, value FROM d WHERE column_name IN (SELECT column_name FROM k)"""


def _class_sql(c: str, k: int) -> str:
    return f"""SELECT '{c}' AS column_name, CAST(i AS INTEGER) AS class_index, e.lower, e.upper,
  (SELECT count(*) FROM green_trips WHERE {c} > e.lower AND {c} <= e.upper) AS count
FROM (SELECT i, lo + i * ((hi - lo + 1) / {k}) AS lower, lo + (i + 1) * ((hi - lo + 1) / {k}) AS upper
  FROM (SELECT min({c}) lo, max({c}) hi FROM green_trips), range(0, {k - 1}) t(i)) e"""


CLASS_FREQUENCY_SQL = _class_sql("fare_amount", 5) + " UNION ALL " + _class_sql("trip_distance", 7)


def _histogram_sql(c: str, k: int) -> str:
    edges = " + ".join(f"CAST({c} >= lo + {j} * w AS INTEGER)" for j in range(1, k))
    return f"""SELECT '{c}' AS column_name, CAST(i AS INTEGER) AS bin, lo + i * w AS lower, lo + (i + 1) * w AS upper,
  (SELECT count(*) FROM (SELECT {edges} AS b FROM green_trips WHERE {c} IS NOT NULL) WHERE b = i) AS count
FROM (SELECT lo, (hi - lo) / {k} AS w FROM (SELECT CASE WHEN a = z THEN a - 0.5 ELSE a END lo,
  CASE WHEN a = z THEN z + 0.5 ELSE z END hi FROM (SELECT min({c}) a, max({c}) z FROM green_trips))),
  range(0, {k}) t(i)"""


HISTOGRAM_SQL = _histogram_sql("fare_amount", 5) + " UNION ALL " + _histogram_sql("trip_distance", 7)


def _excluding_sql(c: str, excluded_sql: str, k: int) -> str:
    return f"""SELECT '{c}' AS column_name, ex AS excluded, {k} AS k,
  CASE WHEN sd IS NOT NULL THEN mu - {k} * sd END AS lower, CASE WHEN sd IS NOT NULL THEN mu + {k} * sd END AS upper,
  (SELECT count(*) FROM green_trips WHERE sd > 0 AND {c} <> ex AND ({c} < mu - {k} * sd OR {c} > mu + {k} * sd))
    AS outliers
FROM (SELECT ex, (SELECT avg({c}) FROM green_trips WHERE {c} <> ex) mu,
  (SELECT stddev_samp({c}) FROM green_trips WHERE {c} <> ex) sd FROM (SELECT {excluded_sql} AS ex))"""


SIGMA_EXCLUDING_SQL = (_excluding_sql("mta_tax", "(SELECT median(mta_tax) FROM green_trips)", 4)
                       + " UNION ALL " + _excluding_sql("tolls_amount", "0.0", 3))

INLIER_MEDIAN_PASSENGERS_SQL = """WITH b AS (SELECT avg(passenger_count) mu, stddev_samp(passenger_count) sd
  FROM green_trips),
m AS (SELECT median(passenger_count) AS med FROM green_trips, b
  WHERE passenger_count > mu - 4 * sd AND passenger_count < mu + 4 * sd)
SELECT g.* REPLACE (CASE WHEN sd > 0 AND (passenger_count < mu - 4 * sd OR passenger_count > mu + 4 * sd)
  THEN med ELSE passenger_count END AS passenger_count) FROM green_trips g, b, m"""

OFF_MEDIAN_TAX_SQL = """WITH m AS (SELECT median(mta_tax) med FROM green_trips),
s AS (SELECT avg(mta_tax) mu, stddev_samp(mta_tax) sd, count(mta_tax) n FROM green_trips, m WHERE mta_tax <> med)
SELECT g.* REPLACE (CASE WHEN n >= 2 AND sd > 0 AND (mta_tax < mu - 4 * sd OR mta_tax > mu + 4 * sd)
  THEN med ELSE mta_tax END AS mta_tax) FROM green_trips g, m, s"""

GROUP_MEDIAN_EXTRA_SQL = """WITH s AS (SELECT rate_type, payment_type, avg(extra) mu, stddev_samp(extra) sd,
  median(extra) med FROM green_trips WHERE rate_type IS NOT NULL AND payment_type IS NOT NULL GROUP BY ALL)
SELECT g.* REPLACE (CASE WHEN s.sd > 0 AND (g.extra < s.mu - 3 * s.sd OR g.extra > s.mu + 3 * s.sd)
  THEN s.med ELSE g.extra END AS extra)
FROM green_trips g LEFT JOIN s ON g.rate_type = s.rate_type AND g.payment_type = s.payment_type"""

GROUP_TRIMMED_TIP_SQL = """WITH b AS (SELECT avg(tip_amount) mu, stddev_samp(tip_amount) sd FROM green_trips),
gm AS (SELECT payment_type, round_even(avg(tip_amount) * 10, 0) / 10 AS fill FROM green_trips, b
  WHERE payment_type IS NOT NULL AND tip_amount BETWEEN mu - 3 * sd AND mu + 3 * sd GROUP BY payment_type)
SELECT g.* REPLACE (CASE WHEN g.tip_amount IS NULL OR (sd > 0 AND (g.tip_amount < mu - 3 * sd
  OR g.tip_amount > mu + 3 * sd)) THEN gm.fill ELSE g.tip_amount END AS tip_amount)
FROM green_trips g CROSS JOIN b LEFT JOIN gm ON g.payment_type = gm.payment_type"""

REFITTED_FARE_SQL = """WITH l1 AS (SELECT regr_slope(fare_amount, trip_distance) a1,
  regr_intercept(fare_amount, trip_distance) b1 FROM green_trips),
f AS (SELECT g.*, coalesce((a1 * trip_distance + b1) <> 0 AND abs(fare_amount - (a1 * trip_distance + b1))
  / (a1 * trip_distance + b1) > 0.8, false) AS flag FROM green_trips g, l1),
l2 AS (SELECT regr_slope(fare_amount, trip_distance) a2, regr_intercept(fare_amount, trip_distance) b2
  FROM f WHERE NOT flag)
SELECT f.* EXCLUDE (flag) REPLACE (CASE WHEN flag THEN round_even((a2 * trip_distance + b2) * 100, 0) / 100
  ELSE fare_amount END AS fare_amount) FROM f, l2"""
