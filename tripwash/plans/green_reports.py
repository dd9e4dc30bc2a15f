"""Reports over the cleaned green trip table: the seven SQL questions and
the dashboard panels.

Labels are rebuilt from one-hot indicators where the cleaned table no
longer holds the text.  Every "first place" answer breaks ties by the
smaller text, and top-k lists add a unique tie-break, so answers never
depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwash.functions.columns import as_text
from tripwash.functions.dates import day_name, is_weekend, is_weekend_label
from tripwash.functions.text import city_of
from tripwash.operators.encode import one_hot_decode
from tripwash.session import fresh_work_dir
from tripwash.sources.tables import green_clean

PICKUP = "lpep_pickup_datetime"

# Indicator column -> label, first match wins.
PAYMENT_LABELS = [("payment_type_cash", "Cash"), ("payment_type_credit_card", "Credit Card"),
                  ("payment_type_no_charge", "No Charge"), ("payment_type_dispute", "Dispute")]
TRIP_TYPE_LABELS = [("trip_type_dispatch", "Dispatch"), ("trip_type_street_hail", "Street Hail")]


def decoded_payment() -> Column:
    return one_hot_decode(PAYMENT_LABELS)


def decoded_trip_type() -> Column:
    return one_hot_decode(TRIP_TYPE_LABELS)


def _first_place(df: DataFrame, label: str, value: str, descending: bool) -> DataFrame:
    order = F.desc(value) if descending else F.asc(value)
    return df.where(F.col(value).isNotNull()).orderBy(order, F.asc(label)).limit(1)


# ---------------------------------------------------------------- questions

def longest_trips_report(df: DataFrame, n: int = 20) -> DataFrame:
    return df.orderBy(F.desc_nulls_last("trip_distance"), F.asc("trip_index")).limit(n)


def avg_fare_by_decoded_payment_report(df: DataFrame) -> DataFrame:
    return (df.groupBy(decoded_payment().alias("payment_type"))
            .agg(F.avg("fare_amount").alias("average_fare_amount")))


def tipping_city_report(df: DataFrame, highest: bool) -> DataFrame:
    per_city = df.groupBy(city_of(F.col("pu_location")).alias("city")).agg(
        F.avg("tip_amount").alias("avg_tip"))
    return _first_place(per_city, "city", "avg_tip", highest)


def top_weekend_destination_report(df: DataFrame) -> DataFrame:
    counts = (df.where(is_weekend(F.col(PICKUP))).groupBy("do_location")
              .agg(F.count(F.lit(1)).alias("tripcount")))
    return _first_place(counts, "do_location", "tripcount", True)


def longest_trip_type_report(df: DataFrame) -> DataFrame:
    per_type = df.groupBy(decoded_trip_type().alias("trip_type")).agg(
        F.avg("trip_distance").alias("average_trip_distance"))
    return _first_place(per_type, "trip_type", "average_trip_distance", True)


def avg_fare_late_afternoon_report(df: DataFrame) -> DataFrame:
    """Pickups from 16:00:00 through 18:00:59."""
    minute_of_day = F.hour(PICKUP) * 60 + F.minute(PICKUP)
    return df.agg(F.avg(F.when(minute_of_day.between(960, 1080), F.col("fare_amount")))
                  .alias("average_fare_amount"))


# ---------------------------------------------------------------- dashboard

def top_routes_report(df: DataFrame, n: int = 10) -> DataFrame:
    route = F.concat_ws(" to ", "pu_location", "do_location")
    return (df.groupBy("pu_location", "do_location").agg(F.count(F.lit(1)).alias("trip_count"))
            .select(route.alias("route"), "trip_count").orderBy(F.desc("trip_count"), F.asc("route")).limit(n))


def avg_tip_by_passengers_report(df: DataFrame) -> DataFrame:
    return df.groupBy("passenger_count").agg(F.avg("tip_amount").alias("average_tip"))


def avg_total_by_passengers_report(df: DataFrame) -> DataFrame:
    """Mean total per party size (shown on the dashboard as average fare)."""
    return df.groupBy("passenger_count").agg(F.avg("total_amount").alias("average_fare"))


def trips_by_weekday_report(df: DataFrame) -> DataFrame:
    return df.groupBy(day_name(F.col(PICKUP)).alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("trip_count"))


def avg_distance_by_day_type_report(df: DataFrame) -> DataFrame:
    return df.groupBy(is_weekend_label(F.col(PICKUP)).alias("label")).agg(
        F.avg("trip_distance").alias("value"))


def dashboard_panels(df: DataFrame) -> dict[str, DataFrame]:
    """The five panels as (label, value) tables."""
    return {
        "top_routes": top_routes_report(df).select(F.col("route").alias("label"),
                                                   F.col("trip_count").cast("double").alias("value")),
        "avg_tip_by_passengers": avg_tip_by_passengers_report(df).select(
            as_text(F.col("passenger_count")).alias("label"), F.col("average_tip").alias("value")),
        "avg_total_by_passengers": avg_total_by_passengers_report(df).select(
            as_text(F.col("passenger_count")).alias("label"), F.col("average_fare").alias("value")),
        "trips_by_weekday": trips_by_weekday_report(df).select(
            F.col("day_of_week").alias("label"), F.col("trip_count").cast("double").alias("value")),
        "avg_distance_by_day_type": avg_distance_by_day_type_report(df),
    }


# ---------------------------------------------------------------- jobs

def longest_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """All columns of the 20 longest trips (ties by row key)."""
    return longest_trips_report(green_clean(spark, base_dir))


LONGEST_TRIPS_SQL = ("SELECT * FROM green_trips_clean ORDER BY trip_distance DESC NULLS LAST, "
                     "trip_index LIMIT 20")


def avg_fare_by_decoded_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean fare per payment type rebuilt from its indicators."""
    return avg_fare_by_decoded_payment_report(green_clean(spark, base_dir))


_PAYMENT_CASE_SQL = """CASE WHEN payment_type_cash = 1 THEN 'Cash'
  WHEN payment_type_credit_card = 1 THEN 'Credit Card' WHEN payment_type_no_charge = 1 THEN 'No Charge'
  WHEN payment_type_dispute = 1 THEN 'Dispute' ELSE 'Unknown' END"""

MEAN_FARE_BY_DECODED_PAYMENT_SQL = f"""SELECT {_PAYMENT_CASE_SQL} AS payment_type,
  avg(fare_amount) AS average_fare_amount FROM green_trips_clean GROUP BY 1"""


def top_tipping_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pickup city with the highest mean tip."""
    return tipping_city_report(green_clean(spark, base_dir), True)


def bottom_tipping_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pickup city with the lowest mean tip."""
    return tipping_city_report(green_clean(spark, base_dir), False)


def _tipping_sql(direction: str) -> str:
    return f"""SELECT city, avg_tip FROM (SELECT split_part(pu_location, ',', 1) AS city,
  avg(tip_amount) AS avg_tip FROM green_trips_clean GROUP BY 1) WHERE avg_tip IS NOT NULL
ORDER BY avg_tip {direction}, city LIMIT 1"""


TOP_TIPPING_CITY_SQL = _tipping_sql("DESC")
BOTTOM_TIPPING_CITY_SQL = _tipping_sql("ASC")


def top_weekend_destination(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most frequent dropoff of weekend pickups."""
    return top_weekend_destination_report(green_clean(spark, base_dir))


TOP_WEEKEND_DESTINATION_SQL = """SELECT do_location, count(*) AS tripcount FROM green_trips_clean
WHERE dayofweek(lpep_pickup_datetime) IN (0, 6) GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1"""


def longest_trip_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """The decoded trip type with the longest mean distance."""
    return longest_trip_type_report(green_clean(spark, base_dir))


LONGEST_TRIP_TYPE_SQL = """SELECT trip_type, average_trip_distance FROM (SELECT CASE
  WHEN trip_type_dispatch = 1 THEN 'Dispatch' WHEN trip_type_street_hail = 1 THEN 'Street Hail'
  ELSE 'Unknown' END AS trip_type, avg(trip_distance) AS average_trip_distance
  FROM green_trips_clean GROUP BY 1) WHERE average_trip_distance IS NOT NULL
ORDER BY 2 DESC, 1 LIMIT 1"""


def avg_fare_late_afternoon(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean fare of pickups between 16:00 and 18:00 (through 18:00:59)."""
    return avg_fare_late_afternoon_report(green_clean(spark, base_dir))


LATE_AFTERNOON_FARE_SQL = """SELECT avg(fare_amount) AS average_fare_amount FROM green_trips_clean
WHERE hour(lpep_pickup_datetime) BETWEEN 16 AND 17
   OR (hour(lpep_pickup_datetime) = 18 AND minute(lpep_pickup_datetime) = 0)"""


def top_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten busiest routes, labelled '<pickup> to <dropoff>'."""
    return top_routes_report(green_clean(spark, base_dir))


TOP_ROUTES_SQL = """SELECT pu_location || ' to ' || do_location AS route, count(*) AS trip_count
FROM green_trips_clean GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"""


def avg_tip_by_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean tip per passenger count."""
    return avg_tip_by_passengers_report(green_clean(spark, base_dir))


TIP_BY_PARTY_SIZE_SQL = """SELECT passenger_count, avg(tip_amount) AS average_tip FROM green_trips_clean
GROUP BY 1"""


def avg_total_by_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean total per passenger count."""
    return avg_total_by_passengers_report(green_clean(spark, base_dir))


TOTAL_BY_PARTY_SIZE_SQL = """SELECT passenger_count, avg(total_amount) AS average_fare
FROM green_trips_clean GROUP BY 1"""


def trips_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per English day name of the pickup."""
    return trips_by_weekday_report(green_clean(spark, base_dir))


TRIPS_BY_WEEKDAY_SQL = """SELECT dayname(lpep_pickup_datetime) AS day_of_week, count(*) AS trip_count
FROM green_trips_clean GROUP BY 1"""


def green_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five dashboard panels in one long (panel, label, value) table;
    each panel is also saved as its own small table."""
    df = green_clean(spark, base_dir)
    run_dir = fresh_work_dir(spark, "green_dashboard")
    for panel, table in dashboard_panels(df).items():
        table.write.parquet(f"{run_dir}/{panel}")
    parts = [spark.read.parquet(f"{run_dir}/{panel}").select(F.lit(panel).alias("panel"), "label", "value")
             for panel in _PANELS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_PANELS = ["top_routes", "avg_tip_by_passengers", "avg_total_by_passengers", "trips_by_weekday",
           "avg_distance_by_day_type"]


def green_sql_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven questions over the loaded table, saved together as one
    long (question, label, value) table."""
    df = green_clean(spark, base_dir)
    answers = {
        "longest_trips": longest_trips_report(df).select(
            F.col("trip_index").cast("string").alias("label"), F.col("trip_distance").alias("value")),
        "avg_fare_by_decoded_payment": avg_fare_by_decoded_payment_report(df).select(
            F.col("payment_type").alias("label"), F.col("average_fare_amount").alias("value")),
        "top_tipping_city": tipping_city_report(df, True).select(
            F.col("city").alias("label"), F.col("avg_tip").alias("value")),
        "bottom_tipping_city": tipping_city_report(df, False).select(
            F.col("city").alias("label"), F.col("avg_tip").alias("value")),
        "top_weekend_destination": top_weekend_destination_report(df).select(
            F.col("do_location").alias("label"), F.col("tripcount").cast("double").alias("value")),
        "longest_trip_type": longest_trip_type_report(df).select(
            F.col("trip_type").alias("label"), F.col("average_trip_distance").alias("value")),
        "avg_fare_late_afternoon": avg_fare_late_afternoon_report(df).select(
            F.lit("").alias("label"), F.col("average_fare_amount").alias("value")),
    }
    out = None
    for name, table in answers.items():
        part = table.select(F.lit(name).alias("question"), "label", "value")
        out = part if out is None else out.unionByName(part)
    target = fresh_work_dir(spark, "green_sql_reports")
    out.write.parquet(target)
    return spark.read.parquet(target)


def decoded_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment and trip type labels rebuilt from their indicator columns."""
    return green_clean(spark, base_dir).select(
        "trip_index", decoded_payment().alias("payment_type"), decoded_trip_type().alias("trip_type"))


DECODED_LABELS_SQL = f"""SELECT trip_index, {_PAYMENT_CASE_SQL} AS payment_type,
  CASE WHEN trip_type_dispatch = 1 THEN 'Dispatch' WHEN trip_type_street_hail = 1 THEN 'Street Hail'
  ELSE 'Unknown' END AS trip_type FROM green_trips_clean"""

DASHBOARD_PANELS_SQL = f"""SELECT 'top_routes' AS panel, route AS label, CAST(trip_count AS DOUBLE) AS value
FROM ({TOP_ROUTES_SQL})
UNION ALL SELECT 'avg_tip_by_passengers', CAST(passenger_count AS VARCHAR), average_tip FROM ({TIP_BY_PARTY_SIZE_SQL})
UNION ALL SELECT 'avg_total_by_passengers', CAST(passenger_count AS VARCHAR), average_fare
FROM ({TOTAL_BY_PARTY_SIZE_SQL})
UNION ALL SELECT 'trips_by_weekday', day_of_week, CAST(trip_count AS DOUBLE) FROM ({TRIPS_BY_WEEKDAY_SQL})
UNION ALL SELECT 'avg_distance_by_day_type', CASE WHEN dayofweek(lpep_pickup_datetime) IN (0, 6) THEN 'Weekend'
  ELSE 'Weekday' END, avg(trip_distance) FROM green_trips_clean GROUP BY 2"""


def zone_trip_summary_report(df: DataFrame) -> DataFrame:
    """Per pickup zone: trips, share of all trips, and mean fare, tip,
    distance and total.  One grouped aggregate with map-side partial
    aggregation, so a zone holding a large share of the trips costs no more
    than any other; the table total is a plain row count, which reads no
    column."""
    per_zone = df.groupBy("pu_location").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("avg_fare"),
        F.avg("tip_amount").alias("avg_tip"), F.avg("trip_distance").alias("avg_distance"),
        F.avg("total_amount").alias("avg_total"))
    total = df.count()
    return per_zone.select(
        "pu_location", "trips",
        (F.lit(100.0) * F.col("trips") / F.lit(total)).alias("trip_share_percent"),
        "avg_fare", "avg_tip", "avg_distance", "avg_total")


def zone_trip_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trip volume and mean money and distance per pickup zone."""
    return zone_trip_summary_report(green_clean(spark, base_dir))


ZONE_TRIP_SUMMARY_SQL = """SELECT pu_location, count(*) AS trips,
  100.0 * count(*) / sum(count(*)) OVER () AS trip_share_percent, avg(fare_amount) AS avg_fare,
  avg(tip_amount) AS avg_tip, avg(trip_distance) AS avg_distance, avg(total_amount) AS avg_total
FROM green_trips_clean GROUP BY pu_location"""


def tip_share_by_hour_report(df: DataFrame) -> DataFrame:
    """Per pickup hour and payment type: trips, mean tip, mean fare, and the
    tip as a percentage of the fare (summed tips over summed fares of the
    rows with a positive fare and a known tip, so a zero fare never divides;
    null where no such row).  One grouped aggregate with map-side partial
    aggregation over at most 24 x 5 groups, so a busy hour costs no shuffle
    beyond its partial sums."""
    priced = (F.col("fare_amount") > F.lit(0.0)) & F.col("tip_amount").isNotNull()
    tips = F.sum(F.when(priced, F.col("tip_amount")))
    fares = F.sum(F.when(priced, F.col("fare_amount")))
    return (df.groupBy(F.hour(PICKUP).alias("pickup_hour"), decoded_payment().alias("payment_type"))
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("tip_amount").alias("avg_tip"),
                 F.avg("fare_amount").alias("avg_fare"),
                 (F.lit(100.0) * tips / fares).alias("tip_share_percent")))


def tip_share_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of the fare riders tip, by hour of day, card and cash apart."""
    return tip_share_by_hour_report(green_clean(spark, base_dir))


TIP_SHARE_BY_HOUR_SQL = """SELECT hour(lpep_pickup_datetime) AS pickup_hour, """ + _PAYMENT_CASE_SQL + """ AS payment_type,
  count(*) AS trips, avg(tip_amount) AS avg_tip, avg(fare_amount) AS avg_fare,
  100.0 * sum(CASE WHEN fare_amount > 0 AND tip_amount IS NOT NULL THEN tip_amount END)
        / sum(CASE WHEN fare_amount > 0 AND tip_amount IS NOT NULL THEN fare_amount END) AS tip_share_percent
FROM green_trips_clean GROUP BY 1, 2"""


def green_weekly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips and revenue per week of the month.  Week 1 is days 1 to 7; the
    short last week is made comparable by its trips per calendar day."""
    pickup = F.col(PICKUP)
    week = F.ceil(F.dayofmonth(pickup) / F.lit(7)).cast("int")
    days = F.least(F.lit(7), F.dayofmonth(F.last_day(F.make_date("pickup_year", "pickup_month", F.lit(1))))
                   - (F.col("week_of_month") - 1) * 7)
    weeks = green_clean(spark, base_dir).groupBy(
        F.year(pickup).alias("pickup_year"), F.month(pickup).alias("pickup_month"), week.alias("week_of_month")).agg(
        F.count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
    return weeks.select("pickup_year", "pickup_month", "week_of_month", "trips",
                        (F.col("trips") / days).alias("trips_per_day"), "revenue")


WEEKLY_SUMMARY_SQL = """WITH w AS (SELECT lpep_pickup_datetime AS t, (day(t) + 6) // 7 AS week_of_month,
  least(7, day(last_day(t)) - 7 * (week_of_month - 1)) AS days, total_amount FROM green_trips_clean)
SELECT year(t) AS pickup_year, month(t) AS pickup_month, week_of_month, count(*) AS trips,
  count(*) / any_value(days) AS trips_per_day, sum(total_amount) AS revenue FROM w GROUP BY 1, 2, 3"""
