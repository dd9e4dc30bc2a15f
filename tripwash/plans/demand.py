"""Trips begun per place and hour over both fleets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwash.functions.columns import col
from tripwash.functions.dates import in_window, is_weekend, month_window, parse_timestamp, timestamp_literal
from tripwash.operators.running import running_totals
from tripwash.plans import green_clean, yellow_clean
from tripwash.plans.periods import DEFAULT_PERIOD
from tripwash.session import fresh_work_dir
from tripwash.sources.tables import green_raw, yellow_raw


def trips_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """(fleet, pickup, pu_location, dropoff, do_location, trip_distance), not
    yet distinct: how often a trip was sent, corrected or refunded must not count."""
    fleets = [("green", green_raw(spark, base_dir), green_clean.PICKUP, green_clean.DROPOFF, parse_timestamp),
              ("yellow", yellow_raw(spark, base_dir), yellow_clean.PICKUP, yellow_clean.DROPOFF, lambda x: x)]
    green, yellow = [df.select(F.lit(fleet).alias("fleet"), time(col(pickup)).alias("pickup"), "pu_location",
                               time(col(dropoff)).alias("dropoff"), "do_location", "trip_distance")
                     for fleet, df, pickup, dropoff, time in fleets]
    return green.unionByName(yellow)


def zone_hourly_demand(spark: SparkSession, base_dir: str, period: tuple[int, int] = DEFAULT_PERIOD) -> DataFrame:
    """Trips per pickup place and hour of the month, beside those of the same
    hour a day and a week before.

    Every place has every hour, quiet ones with 0.  Hours before the month are
    unknown, so they give null.
    """
    start, end = month_window(*period)
    hours = int((end - start).total_seconds()) // 3600
    begun = in_window(F.col("pickup"), start, end) & F.col("pu_location").isNotNull()
    counted = (trips_once(spark, base_dir).where(begun).distinct()
               .groupBy("pu_location", F.date_trunc("hour", "pickup").cast("timestamp_ntz").alias("pickup_hour"))
               .agg(F.count("*").alias("trips")))
    # every place brings its own quiet hours; the sum then fills the grid
    grid = (counted.select("pu_location").distinct()
            .select("pu_location", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("hour"))
            .select("pu_location", (timestamp_literal(start) + F.make_dt_interval(hours=F.col("hour"))).alias("pickup_hour"),
                    F.lit(0).cast("long").alias("trips")))
    filled = counted.unionByName(grid).groupBy("pu_location", "pickup_hour").agg(F.sum("trips").alias("trips"))
    place = Window.partitionBy("pu_location").orderBy("pickup_hour")  # one row per hour of the month
    return filled.select("*", F.lag("trips", 24).over(place).alias("trips_day_before"),
                         F.lag("trips", 168).over(place).alias("trips_week_before"))


HOURLY_DEMAND_SQL = """WITH trips AS (
  SELECT DISTINCT 'green' AS fleet, strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup, pu_location,
    lpep_dropoff_datetime AS dropoff, do_location, trip_distance FROM green_trips
  UNION ALL SELECT DISTINCT 'yellow', tpep_pickup_datetime, pu_location, tpep_dropoff_datetime::varchar, do_location,
    trip_distance FROM yellow_trips),
n AS (SELECT pu_location, date_trunc('hour', pickup) AS pickup_hour, count(*) AS trips FROM trips
  WHERE pickup >= '2029-12-01' AND pickup < '2030-01-01' AND pu_location IS NOT NULL GROUP BY ALL),
hours AS (SELECT unnest(generate_series(TIMESTAMP '2029-12-01', TIMESTAMP '2029-12-31 23:00:00', INTERVAL 1 HOUR)) AS pickup_hour),
grid AS (SELECT p.pu_location, h.pickup_hour, coalesce(n.trips, 0) AS trips FROM (SELECT DISTINCT pu_location FROM n) p
  CROSS JOIN hours h LEFT JOIN n ON n.pu_location = p.pu_location AND n.pickup_hour = h.pickup_hour)
SELECT g.pu_location, g.pickup_hour, g.trips, d.trips AS trips_day_before, w.trips AS trips_week_before FROM grid g
LEFT JOIN grid d ON d.pu_location = g.pu_location AND d.pickup_hour = g.pickup_hour - INTERVAL 24 HOUR
LEFT JOIN grid w ON w.pu_location = g.pu_location AND w.pickup_hour = g.pickup_hour - INTERVAL 168 HOUR"""


def zone_demand_forecast(spark: SparkSession, base_dir: str, period: tuple[int, int] = DEFAULT_PERIOD,
                         cutoff: dt.datetime = dt.datetime(2029, 12, 25)) -> DataFrame:
    """Expected trips per pickup place and hour from ``cutoff`` to the month's
    end, beside those that began.

    Single places are too quiet to show the course of a day, so it is taken from all places
    together: a place's mean trips per hour are scaled by how busy that hour of a weekday or
    weekend day is everywhere.  Only trips before the cutoff are used.
    """
    target = fresh_work_dir(spark, "hourly_demand")
    zone_hourly_demand(spark, base_dir, period).select("pu_location", "pickup_hour", "trips").write.parquet(target)
    demand, hour = spark.read.parquet(target), F.col("pickup_hour")
    kind = [is_weekend(hour).alias("weekend"), F.hour(hour).alias("hour")]
    past = demand.where(hour < timestamp_literal(cutoff))
    places = past.groupBy("pu_location").agg(F.avg("trips").alias("mean"), F.sum("trips").alias("seen")).where("seen > 0")
    overall = past.agg(F.avg("trips")).first()[0]
    course = past.groupBy(*kind).agg(F.avg("trips").alias("busy"))  # 48 rows
    return (demand.where(hour >= timestamp_literal(cutoff)).select("*", *kind)
            .join(places, "pu_location").join(course, ["weekend", "hour"], "left")
            .select("pu_location", "pickup_hour", "trips",
                    (F.col("mean") * F.coalesce(F.try_divide("busy", F.lit(overall)), F.lit(1.0))).alias("forecast")))


def fleet_in_use(spark: SparkSession, base_dir: str, period: tuple[int, int] = DEFAULT_PERIOD) -> DataFrame:
    """The most taxis of each fleet that carried passengers at once, and the
    time all of them were busy, for every hour of the month.

    A pickup adds a busy taxi and a dropoff frees it.  The running total of these
    changes is the number in use; each hour begins with a change of 0, so that
    quiet hours have a row.
    """
    start, end = month_window(*period)
    hours = int((end - start).total_seconds()) // 3600
    trips = trips_once(spark, base_dir).where("dropoff > pickup").distinct()
    changes = trips.select("fleet", F.explode(F.array(
        F.struct(F.col("pickup").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("dropoff").alias("at"), F.lit(-1).alias("change")))).alias("x")).select("fleet", "x.*")
    marks = (spark.range(hours).select(F.explode(F.array(F.lit("green"), F.lit("yellow"))).alias("fleet"),
                                       (timestamp_literal(start) + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("at"),
                                       F.lit(0).alias("change")))
    moments = (changes.where(F.col("at") < timestamp_literal(end)).unionByName(marks)
               .groupBy("fleet", "at").agg(F.sum("change").alias("change")))
    in_use = running_totals(moments, ["fleet"], "at", ["change"]).where(F.col("at") >= timestamp_literal(start))
    hour = F.date_trunc("hour", "at").cast("timestamp_ntz")
    left = F.lit(1.0) - F.timestamp_diff("SECOND", hour, F.col("at")) / F.lit(3600.0)
    return (in_use.groupBy("fleet", hour.alias("hour_start"))
            .agg(F.max("change_so_far").alias("peak_taxis"),
                 (F.min_by(F.col("change_so_far") - F.col("change"), "at") + F.sum(F.col("change") * left)).alias("busy_hours")))


FLEET_IN_USE_SQL = """WITH trips AS (
  SELECT DISTINCT 'green' AS fleet, strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS p, pu_location,
    strptime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS d, do_location, trip_distance FROM green_trips
  UNION ALL SELECT DISTINCT 'yellow', tpep_pickup_datetime, pu_location, tpep_dropoff_datetime, do_location,
    trip_distance FROM yellow_trips),
t AS (SELECT fleet, p, d FROM trips WHERE d > p),
hours AS (SELECT fleet, unnest(generate_series(TIMESTAMP '2029-12-01', TIMESTAMP '2029-12-31 23:00:00', INTERVAL 1 HOUR)) AS h
  FROM (VALUES ('green'), ('yellow')) f(fleet)),
e AS (SELECT fleet, p AS moment, 1 AS c FROM t UNION ALL SELECT fleet, d, -1 FROM t UNION ALL SELECT fleet, h, 0 FROM hours),
level AS (SELECT fleet, moment, sum(sum(c)) OVER (PARTITION BY fleet ORDER BY moment) AS n FROM e GROUP BY fleet, moment),
busy AS (SELECT h.fleet, h.h, sum(epoch(least(d, h.h + INTERVAL 1 HOUR)) - epoch(greatest(p, h.h))) / 3600 AS busy
  FROM hours h JOIN t ON t.fleet = h.fleet AND t.p < h.h + INTERVAL 1 HOUR AND t.d > h.h GROUP BY ALL)
SELECT h.fleet, h.h AS hour_start, max(n)::bigint AS peak_taxis, coalesce(any_value(busy), 0)::double AS busy_hours FROM hours h
JOIN level l ON l.fleet = h.fleet AND date_trunc('hour', l.moment) = h.h LEFT JOIN busy b ON b.fleet = h.fleet AND b.h = h.h
GROUP BY h.fleet, h.h"""
