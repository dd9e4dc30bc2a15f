"""Coordinate jobs over green trips and the location gazetteer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwash.operators import enrich
from tripwash.session import fresh_work_dir
from tripwash.sources.tables import green_raw, read_table

LOCATIONS = ["pu_location", "do_location"]
TARGETS = {"pu_location": ("pu_latitude", "pu_longitude"),
           "do_location": ("do_latitude", "do_longitude")}


def _inputs(spark: SparkSession, base_dir: str):
    return (green_raw(spark, base_dir), read_table(spark, base_dir, "zone_coordinates"),
            read_table(spark, base_dir, "zone_candidates"))


def gazetteer_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct trip locations the coordinate cache lacks."""
    trips, cache, _ = _inputs(spark, base_dir)
    return enrich.gazetteer_misses(trips, cache, LOCATIONS)


LOCATION_CACHE_MISSES_SQL = """SELECT DISTINCT location FROM (SELECT pu_location AS location FROM green_trips
  UNION ALL SELECT do_location FROM green_trips) t
WHERE location IS NOT NULL AND location NOT IN (SELECT location FROM zone_coordinates)"""


def gazetteer_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The next cache version, written to a new folder (the version being
    read is never overwritten) and read back."""
    trips, cache, candidates = _inputs(spark, base_dir)
    target = fresh_work_dir(spark, "gazetteer")
    enrich.grow_gazetteer(cache, trips, candidates, LOCATIONS).write.parquet(target)
    return spark.read.parquet(target)


def geocode_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trip locations with coordinates from the cache, or sentinels."""
    trips, cache, _ = _inputs(spark, base_dir)
    return enrich.geocode(trips.select(*LOCATIONS), cache, TARGETS)


CACHED_COORDINATES_SQL = """SELECT t.pu_location, t.do_location,
  coalesce(p.latitude, CASE WHEN lower(t.pu_location) LIKE '%unknown%' THEN 360.0 ELSE 0.0 END) AS pu_latitude,
  coalesce(p.longitude, CASE WHEN lower(t.pu_location) LIKE '%unknown%' THEN 360.0 ELSE 0.0 END) AS pu_longitude,
  coalesce(q.latitude, CASE WHEN lower(t.do_location) LIKE '%unknown%' THEN 360.0 ELSE 0.0 END) AS do_latitude,
  coalesce(q.longitude, CASE WHEN lower(t.do_location) LIKE '%unknown%' THEN 360.0 ELSE 0.0 END) AS do_longitude
FROM green_trips t LEFT JOIN zone_coordinates p ON t.pu_location = p.location
LEFT JOIN zone_coordinates q ON t.do_location = q.location"""


def green_geocode_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grow the cache from the resolver's answers (saved as a new version),
    then attach coordinates to every trip and save the enriched table."""
    trips, cache, candidates = _inputs(spark, base_dir)
    run_dir = fresh_work_dir(spark, "green_geocode")
    enrich.grow_gazetteer(cache, trips, candidates, LOCATIONS).write.parquet(f"{run_dir}/gazetteer")
    grown = spark.read.parquet(f"{run_dir}/gazetteer")
    enrich.geocode(trips.select(*LOCATIONS), grown, TARGETS).write.parquet(f"{run_dir}/trips")
    return spark.read.parquet(f"{run_dir}/trips")
