"""Coordinate enrichment from a location gazetteer.

The per-row geocoder of a single-machine job becomes three table
operations: find the locations the cache lacks (anti-join), resolve each
miss once from a table of resolver answers (left join) into a new cache
version, and attach coordinates to trips (size-checked broadcast joins).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwash.functions.columns import col
from tripwash.functions.text import mentions_unknown
from tripwash.operators.stats import join_small, join_table, small_table

# Sentinel coordinates: an unknown place, and a lookup that found nothing.
UNKNOWN_PLACE = (360.0, 360.0)
UNRESOLVED = (0.0, 0.0)


def one_per_location(table: DataFrame) -> DataFrame:
    """One row per location; among disagreeing rows the smallest
    (latitude, longitude) wins, so the choice is repeatable."""
    return (table.where(F.col("location").isNotNull()).groupBy("location")
            .agg(F.min(F.struct("latitude", "longitude")).alias("c"))
            .select("location", "c.latitude", "c.longitude"))


def trip_locations(trips: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct non-null values of the location columns."""
    values = None
    for c in columns:
        part = trips.select(col(c).alias("location"))
        values = part if values is None else values.unionByName(part)
    return values.where(F.col("location").isNotNull()).distinct()


def gazetteer_misses(trips: DataFrame, gazetteer: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct trip locations the gazetteer does not hold (exact text)."""
    return trip_locations(trips, columns).join(
        gazetteer.select("location"), "location", "left_anti")


def _sentinel(location: Column, axis: int) -> Column:
    """What a place without coordinates gets: one value when its name
    mentions 'unknown', another when a lookup found nothing."""
    return F.when(mentions_unknown(location), F.lit(UNKNOWN_PLACE[axis])).otherwise(F.lit(UNRESOLVED[axis]))


def resolve_misses(misses: DataFrame, candidates: DataFrame) -> DataFrame:
    """Coordinates for each missed location: (360, 360) for a place whose
    name mentions 'unknown'; else the resolver's answer; else (0, 0),
    recording the failed lookup."""
    joined = join_small(misses, one_per_location(candidates), ["location"], "left")
    place, known = F.col("location"), ~F.coalesce(mentions_unknown(F.col("location")), F.lit(False))
    return joined.select("location", *[
        F.coalesce(F.when(known, F.col(name)), _sentinel(place, axis)).alias(name)
        for axis, name in enumerate(("latitude", "longitude"))])


def grow_gazetteer(gazetteer: DataFrame, trips: DataFrame, candidates: DataFrame,
                   columns: list[str]) -> DataFrame:
    """The next cache version: every old row unchanged plus one row per
    newly met location."""
    misses = gazetteer_misses(trips, gazetteer, columns)
    return gazetteer.select("location", "latitude", "longitude").unionByName(
        resolve_misses(misses, candidates))


def geocode(trips: DataFrame, gazetteer: DataFrame,
            targets: dict[str, tuple[str, str]]) -> DataFrame:
    """Append coordinates for each location column.

    ``targets`` = {location column: (latitude name, longitude name)}.  A
    cached row wins, as it is (cached sentinels included); otherwise a name
    mentioning 'unknown' gets (360, 360) and anything else (0, 0).  The
    gazetteer is reduced to one row per location first, so the joins never
    add or drop trips.
    """
    cache, is_local = small_table(one_per_location(gazetteer))
    out = trips
    added = []
    for loc, (lat_name, lon_name) in targets.items():
        coords = cache.select(F.col("location").alias(loc), F.col("latitude").alias(f"__lat_{loc}"),
                              F.col("longitude").alias(f"__lon_{loc}"))
        out = join_table(out, coords, is_local, [loc], "left")
        added += [F.coalesce(F.col(f"__lat_{loc}"), _sentinel(col(loc), 0)).alias(lat_name),
                  F.coalesce(F.col(f"__lon_{loc}"), _sentinel(col(loc), 1)).alias(lon_name)]
    return out.select([col(c) for c in trips.columns] + added)
