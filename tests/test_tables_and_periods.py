"""Tables are found by their stored names, months by the named period."""

import os

import pytest
from pyspark.sql import functions as F

from tripwash.operators import clean, enrich, profile
from tripwash.plans import green_raw_jobs, quality
from tripwash.sources import files
from tripwash.sources.tables import green_raw
from tripwash.streaming import ingest


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


def trips(spark, data_root):
    return green_raw(spark, os.path.join(data_root, "sf0.001"))


def test_headers_with_spaces_and_capitals_are_read(spark, data_root, folder):
    plain = trips(spark, data_root)
    plain.toDF(*[c.replace("_", " ").title() for c in plain.columns]).write.parquet(f"{folder}/green_trips.parquet")
    again = green_raw(spark, folder)
    assert again.columns == plain.columns
    assert again.exceptAll(plain).count() == 0 == plain.exceptAll(again).count()
    stored = {r.column_name for r in green_raw_jobs.schema_profile(spark, folder).collect()}
    assert "Passenger Count" in stored


@pytest.mark.parametrize("change, message", [
    (lambda df: df.drop("extra"), "extra is missing"),
    (lambda df: df.withColumn("extra", F.lit("a")), "extra is string"),
    (lambda df: df.withColumn("trip distance", F.lit(1.0)), "collide")])
def test_a_drifted_file_fails(spark, data_root, folder, change, message):
    change(trips(spark, data_root)).write.parquet(f"{folder}/green_trips.parquet")
    with pytest.raises(ValueError, match=message):
        green_raw(spark, folder)


def test_the_named_month_is_kept_whatever_the_majority(spark, data_root, folder):
    one = trips(spark, data_root).where("lpep_pickup_datetime LIKE '2029-12-%'").limit(5)
    other = one.withColumn("lpep_pickup_datetime", F.lit("2029-11-05 10:00:00"))
    one.unionByName(other).unionByName(other).write.parquet(f"{folder}/green_trips.parquet")
    assert green_raw_jobs.keep_period(spark, folder).count() == 5
    assert green_raw_jobs.keep_period(spark, folder, (2029, 11)).count() == 10
    assert green_raw_jobs.out_of_period_rows(spark, folder).count() == 10
    reasons = {r.reason for r in quality.green_reject_split(spark, folder).collect()}
    assert reasons == {"duplicate", "out_of_period"}


def test_cached_coordinates_win_over_the_unknown_sentinel(spark):
    places = spark.createDataFrame([("Harborside,Unknown",), ("Unknown,Other",), ("Nowhere",), (None,)], "place string")
    cache = spark.createDataFrame([("Harborside,Unknown", 40.5, -73.9)], "location string, latitude double, longitude double")
    found = {r.place: (r.lat, r.lon) for r in enrich.geocode(places, cache, {"place": ("lat", "lon")}).collect()}
    assert found == {"Harborside,Unknown": (40.5, -73.9), "Unknown,Other": (360.0, 360.0),
                     "Nowhere": (0.0, 0.0), None: (0.0, 0.0)}


def test_negative_zero_counts_as_zero(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (1.5,)], "x double")
    assert {(r.value, r["count"]) for r in profile.value_counts(df, ["x"]).collect()} == {("0.0", 2), ("1.5", 1)}


def test_csv_keeps_outer_spaces(spark, folder):
    df = spark.createDataFrame([(" lead",), ("trail ",)], "x string")
    files.write_csv(df, f"{folder}/out")
    assert {r.x for r in files.read_csv(spark, f"{folder}/out", df.schema).collect()} == {" lead", "trail "}


def test_a_stream_reads_each_file_by_its_own_headers(spark, data_root, folder):
    df = trips(spark, data_root).where("lpep_pickup_datetime LIKE '2029-12-%'").distinct()
    late = df.withColumn("vendor", F.lit("another"))
    df.write.parquet(f"{folder}/arriving")
    late.toDF(*[c.replace("_", " ").title() for c in df.columns]).write.mode("append").parquet(f"{folder}/arriving")
    ingest.start_trip_ingest(ingest.trip_stream(spark, f"{folder}/arriving"), (2029, 12), f"{folder}/trips",
                             f"{folder}/state").awaitTermination()
    got = spark.read.parquet(f"{folder}/trips")
    expected = clean.parse_timestamps(df.unionByName(late), [ingest.PICKUP, ingest.DROPOFF]).distinct()
    assert got.columns == df.columns
    assert got.exceptAll(expected).count() == 0 == expected.exceptAll(got).count()


def test_a_running_stream_takes_in_new_files(spark, data_root, folder):
    df = trips(spark, data_root).where("lpep_pickup_datetime LIKE '2029-12-%'").distinct()
    source, out = f"{folder}/arriving", f"{folder}/trips"
    df.limit(20).write.parquet(source)
    query = ingest.start_trip_ingest(ingest.trip_stream(spark, source), (2029, 12), out, f"{folder}/state",
                                     available_now=False)
    try:
        df.write.mode("append").parquet(source)
        for _ in range(120):
            query.awaitTermination(1)
            if os.path.isdir(f"{out}/_spark_metadata") and spark.read.schema(df.schema).parquet(out).count() == df.count():
                break
        assert spark.read.schema(df.schema).parquet(out).count() == df.count()
    finally:
        for running in spark.streams.active:
            running.stop()
