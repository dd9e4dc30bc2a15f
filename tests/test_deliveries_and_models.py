"""Deliveries, quantiles of busy groups, planted rule violations and fare
estimates."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import duck_for
from tripwash.operators import outliers
from tripwash.operators.quantiles import exact_quantiles
from tripwash.plans import demand, fares, green_refunds, next_month, publish_checks
from tripwash.plans.green_deliveries import green_delivery
from tripwash.sources import files
from tripwash.sources.tables import green_clean, green_raw, read_table
from tripwash.streaming import corrections


def raw_headers(df, first):
    """The same table with capitals and spaces, starting at another column."""
    names = df.columns[first:] + df.columns[:first]
    return df.select([F.col(c).alias(c.replace("_", " ").title()) for c in names])


def test_delivery_loads_sound_files_once_and_names_faulty_ones(spark, data_root, scratch):
    trips = green_raw(spark, f"{data_root}/odd").dropDuplicates().limit(300).withColumn(
        "vendor", F.when(F.col("passenger_count") == 1, F.lit(' two\nlines, "quoted" ')).otherwise(F.col("vendor")))
    trips.write.parquet(f"{scratch}/delivery/trips")
    trips = spark.read.parquet(f"{scratch}/delivery/trips")
    odd = F.col("trip_distance") > 2
    folder = f"{scratch}/delivery/files"
    files.write_csv(raw_headers(trips.where(odd), 0), f"{folder}/a")
    files.write_csv(raw_headers(trips.where(~F.coalesce(odd, F.lit(False))), 7), f"{folder}/b")
    files.write_csv(raw_headers(trips.where(odd), 3), f"{folder}/b_again")
    files.write_csv(raw_headers(trips.coalesce(1), 2).drop("Trip Distance"), f"{folder}/short")
    files.write_csv(trips.coalesce(1).withColumn("Trip Type", F.lit("x")), f"{folder}/twice")
    got = green_delivery(spark, folder, f"{scratch}/delivery/loaded")
    assert_same_rows(got.collect(), trips.replace("", None).collect())
    reasons = {r.file.split("/")[-2]: r.reason for r in spark.read.parquet(f"{scratch}/delivery/loaded/rejected").collect()}
    assert reasons == {"short": "no column trip_distance", "twice": "several columns named trip_type"}


def test_delivery_without_files_is_empty(spark, scratch):
    files.write_csv(spark.range(0), f"{scratch}/no_delivery/x")
    assert green_delivery(spark, f"{scratch}/no_delivery/x", f"{scratch}/no_delivery/loaded").count() == 0


def test_texts_with_line_breaks_survive_csv(spark, scratch):
    texts = ["a\nb", "c\rd", "e\r\nf", 'say "x", or\n"y"', "tail\\", None]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    files.write_csv(df, f"{scratch}/breaks")
    assert {r.n: r.text for r in files.read_csv(spark, f"{scratch}/breaks", df.schema).collect()} == dict(enumerate(texts))


def test_quantiles_of_a_very_busy_group(spark):
    rng = np.random.default_rng(2)
    values = {"busy": rng.normal(size=5000).tolist(), None: [3.0, 1.0, 2.0], "same": [4.0] * 50, "one": [7.5]}
    rows = [(k, float(v)) for k, group in values.items() for v in group] + [("busy", None), ("none", None)]
    df = spark.createDataFrame(rows, "part string, n double").repartition(5)
    wanted = {"low": 0.0, "q": 0.37, "median": 0.5, "high": 1.0}
    expected = [(k, len(v), *(float(np.quantile(v, p)) for p in wanted.values())) for k, v in values.items()]
    assert_same_rows(exact_quantiles(df.withColumnRenamed("n", "value"), ["part"], "value", wanted).collect(), expected)


def test_refunds_leave_with_their_trips(spark, scratch):
    df = spark.createDataFrame([("a", 5.0, 0.0), ("a", -5.0, 0.0), ("a", -5.0, -0.0), ("b", -3.0, None), ("b", 3.0, 1.0),
                                ("c", None, None), ("c", None, None), ("d", 0.0, 2.0)], "k string, fare double, tip double")
    trips, left_open = green_refunds.settle_refunds(df, ["fare", "tip"], f"{scratch}/refunds")
    assert_same_rows(trips.collect(), [("b", 3.0, 1.0), ("c", None, None), ("d", 0.0, 2.0)])
    assert_same_rows(left_open.collect(), [("b", -3.0, None)])


def test_planted_violations_are_found_and_set_aside(spark, data_root, scratch):
    trips = green_clean(spark, f"{data_root}/sf0.001")
    first = [r[0] for r in trips.select("trip_index").orderBy("trip_index").limit(8).collect()]
    change = {
        "missing_measure": ("tip_amount", F.lit(None).cast("double")), "negative_measure": ("trip_distance", F.lit(-1.0)),
        "total_mismatch": ("total_amount", F.col("total_amount") + 1), "wrong_week": ("week_number", F.lit(9)),
        "out_of_period": ("lpep_pickup_datetime", F.lit("2031-01-01").cast("timestamp_ntz")),
        "indicator_clash": ("vendor_unknown", F.lit(1)), "wrong_bin": ("total_amount_range", F.lit(5)),
        "label_conflict": ("pu_location_labels", F.lit(-7))}
    planted = trips.withColumn("vendor_tallyfare_inc", F.when(F.col("trip_index") == first[5], 1)
                               .otherwise(F.col("vendor_tallyfare_inc")))
    for key, (column, value) in zip(first, change.values()):
        planted = planted.withColumn(column, F.when(F.col("trip_index") == key, value).otherwise(F.col(column)))
    found = {r.rule: r.violations for r in publish_checks.check_trips(planted, f"{scratch}/quarantine").collect()}
    aside = spark.read.parquet(f"{scratch}/quarantine")
    kept = {(r.rule, r.trip_index) for r in aside.select("rule", "trip_index").collect()}
    assert set(found) == set(change) and aside.columns == ["rule", *trips.columns]
    assert not set(zip(change, first)) - kept
    assert sum(found.values()) == len(kept)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fare_estimates_beat_the_distance_line(spark, data_root, scratch, folder):
    base = f"{data_root}/{folder}"
    got = fares.fare_estimates(spark, base, model_dir=f"{scratch}/fares_{folder}").collect()
    trips = green_clean(spark, base)
    later = F.col("lpep_pickup_datetime") >= "2029-12-25"
    line = outliers.fit_linear(trips.where(~later), "trip_distance", "fare_amount")
    plain = [abs(r.fare_amount - line.slope * r.trip_distance - line.intercept) for r in trips.where(later).collect()]
    errors = [abs(r.estimated_fare - r.fare_amount) for r in got]
    assert len(errors) == len(plain) and np.isfinite(errors).all() and np.mean(errors) < 0.9 * np.mean(plain)


def test_new_places_and_categories_are_recorded(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    next_month.green_encode_arrivals(spark, base, f"{scratch}/encoded")
    codes = [r.code for r in spark.read.parquet(f"{scratch}/encoded/dictionary").collect()]
    published = {r[0] for c in next_month.PLACES for r in green_clean(spark, base).select(f"{c}_labels").collect()}
    assert published < set(codes) and len(codes) == len(set(codes))
    unknown = spark.read.parquet(f"{scratch}/encoded/unpublished").collect()
    assert [(r.column_name, r.category) for r in unknown] == [("payment_type", "Mobile wallet")] and unknown[0].records > 0


def test_forecast_beats_the_mean_and_last_week(spark, data_root):
    base = f"{data_root}/sf0.01"
    rows = demand.zone_demand_forecast(spark, base).collect()
    grid = {(r.pu_location, r.pickup_hour): r.trips for r in demand.zone_hourly_demand(spark, base).collect()}
    start, places = min(r.pickup_hour for r in rows), {r.pu_location for r in rows}
    mean = {p: np.mean([n for (q, h), n in grid.items() if q == p and h < start]) for p in places}
    errors = [np.mean([(r.trips - guess(r)) ** 2 for r in rows]) for guess in (
        lambda r: r.forecast, lambda r: mean[r.pu_location], lambda r: grid[r.pu_location, r.pickup_hour - dt.timedelta(7)])]
    assert errors[0] < min(errors[1:]) and all(r.forecast >= 0 for r in rows) and len(rows) == 168 * len(places)


@pytest.mark.parametrize("order", [1, -1])
def test_corrections_do_not_depend_on_the_order_of_arrival(spark, data_root, scratch, order):
    base, folder, run = f"{data_root}/odd", f"{scratch}/records_{order}", f"{scratch}/corrections_{order}"
    records = read_table(spark, base, "green_records")
    for k in range(3):  # one more arrival at a time; the last one repeats the first
        part = F.pmod(F.col("record_id") * order, F.lit(3)) == k
        records.where(part).coalesce(1).write.mode("append").parquet(folder)
        got = corrections.streaming_trip_corrections(spark, folder, run, "*.parquet", files_per_batch=1)
    records.where(F.pmod(F.col("record_id"), F.lit(3)) == 0).coalesce(1).write.mode("append").parquet(folder)
    got = corrections.streaming_trip_corrections(spark, folder, run, "*.parquet").collect()
    assert_same_rows(got, duck_for(base).execute(corrections.CURRENT_TRIPS_SQL).fetchall())
