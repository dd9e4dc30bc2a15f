"""Small hand-built inputs for each semantic rule, including odd rows."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tripwash.functions.dates import iso_week, iso_week_range, is_weekend_label, week_of_month
from tripwash.functions.numbers import round_half_even
from tripwash.operators import clean, encode, enrich, impute, outliers, profile
from tripwash.operators.indexing import add_row_index
from tripwash.plans.green_reports import longest_trips_report, tip_share_by_hour_report
from tripwash.sources import files
from tripwash.sources.tables import normalize_names


def doubles(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} double")


def test_bins_are_right_closed_and_count_interior_edges(spark):
    df = doubles(spark, [0.0, 2.0, 4.0, 6.0, 8.0, 10.0, None])
    out, audit, _ = encode.equal_width_bins(df, "x", ["a", "b", "c", "d", "e"])
    assert [r.x_range for r in out.collect()] == [0, 0, 1, 2, 3, 4, None]
    assert audit[0] == ("x_range", "a", "0")


def test_constant_column_falls_in_middle_bin(spark):
    out, _, _ = encode.equal_width_bins(doubles(spark, [3.0, 3.0]), "x", list("abcde"))
    assert {r.x_range for r in out.collect()} == {2}


def test_skewness_is_bias_adjusted_zero_for_constant_null_for_tiny(spark):
    df = spark.createDataFrame([(1.0, 5.0, 1.0), (2.0, 5.0, 2.0), (2.0, 5.0, None),
                                (3.0, 5.0, None), (9.0, 5.0, None)], "a double, b double, c double")
    got = {r.column_name: r.skewness for r in profile.skewness_profile(df, ["a", "b", "c"]).collect()}
    assert got["a"] == pytest.approx(1.9694, abs=1e-4)
    assert got["b"] == 0.0
    assert got["c"] is None


def test_mode_ties_take_the_smallest_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), (None,), (None,)], "s string")
    filled, fitted = impute.impute_mode(df, ["s"])
    assert fitted["s"] == "a"
    assert sorted(r.s for r in filled.collect()) == ["a"] * 5 + ["b"] * 2


def test_rounding_is_half_even_on_the_binary_value(spark):
    df = doubles(spark, [0.25, 0.35, 2.5, -0.25])
    got = [r.v for r in df.select(round_half_even(F.col("x"), 1).alias("v")).collect()]
    assert got == [0.2, 0.4, 2.5, -0.2]


def test_null_group_key_falls_through_to_zero(spark):
    df = spark.createDataFrame([("Cash", "Std", 1.0), ("Cash", "Std", None), (None, "Std", None),
                                ("Card", "Std", None)], "payment_type string, rate_type string, extra double")
    out = impute.impute_group_median(df, "extra", ["payment_type", "rate_type"], 0.0)
    got = sorted((r.payment_type or "", r.extra) for r in out.collect())
    assert got == [("", 0.0), ("Card", 0.0), ("Cash", 1.0), ("Cash", 1.0)]


def test_constant_columns_never_raise_under_ansi(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, None)], "a double, b double")
    r = {(x.column_a, x.column_b): x.r for x in profile.correlation_matrix(df, ["a", "b"]).collect()}
    assert r[("a", "b")] is None and r[("b", "b")] == 1.0
    sigma = outliers.detect_sigma(df, {"a": 3}).collect()[0]
    assert sigma.outliers == 0


def test_correlation_is_symmetric_and_bounded(spark):
    df = spark.createDataFrame([(float(i), float(i * i % 7), float(-i)) for i in range(30)],
                               "a double, b double, c double")
    r = {(x.column_a, x.column_b): x.r for x in profile.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert r[("a", "b")] == r[("b", "a")]
    assert r[("a", "c")] == -1.0 and r[("a", "a")] == 1.0


def test_weekend_label_uses_saturday_and_sunday(spark):
    df = spark.createDataFrame([(dt.datetime(2029, 12, 1, 10),), (dt.datetime(2029, 12, 2, 10),),
                                (dt.datetime(2029, 12, 3, 10),), (None,)], "t timestamp_ntz")
    got = [r.w for r in df.select(is_weekend_label(F.col("t")).alias("w")).collect()]
    assert got == ["Weekend", "Weekend", "Weekday", "Weekday"]


def test_group_repair_uses_only_its_own_group_bounds(spark):
    rows = [("A", "x", 1.0)] * 30 + [("A", "x", 50.0)] + [("B", "x", 0.5)] * 5 + [("B", "x", 0.5)]
    df = spark.createDataFrame(rows, "rate_type string, payment_type string, extra double")
    out, _ = outliers.repair_group_median(df, "extra", ["rate_type", "payment_type"], 3)
    got = sorted((r.rate_type, r.extra) for r in out.collect())
    assert ("A", 50.0) not in got and got.count(("A", 1.0)) == 31
    assert got.count(("B", 0.5)) == 6


def test_iso_week_and_its_dates_across_a_year_end(spark):
    df = spark.createDataFrame([(dt.datetime(2029, 12, 31, 8),), (dt.datetime(2029, 12, 30, 8),),
                                (dt.datetime(2018, 11, 18, 8),), (dt.datetime(2018, 11, 1, 8),)],
                               "t timestamp_ntz")
    got = df.select(iso_week(F.col("t")).alias("w"), iso_week_range(F.col("t")).alias("r")).collect()
    assert [r.w for r in got] == [1, 52, 46, 44]
    assert got[0].r == [dt.date(2029, 12, 31), dt.date(2030, 1, 6)]
    assert got[2].r == [dt.date(2018, 11, 12), dt.date(2018, 11, 18)]
    assert got[3].r == [dt.date(2018, 10, 29), dt.date(2018, 11, 4)]


def test_class_frequency_leaves_out_the_minimum(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (3.0,), (4.5,)], "fare_amount double")
    out = profile.class_frequency(df, {"fare_amount": 5}).orderBy("class_index").collect()
    # width (4.5 - 0 + 1) / 5 = 1.1: edges 0, 1.1, 2.2, 3.3, 4.4
    assert len(out) == 4 and out[0].lower == 0.0 and out[0].upper == pytest.approx(1.1)
    assert [r["count"] for r in out] == [1, 1, 1, 0]  # 0 is the minimum; 4.5 lies above the last edge


def test_histogram_counts_sum_to_non_null(spark):
    df = doubles(spark, [0.0, 1.0, 2.0, 10.0, None], "fare_amount")
    out = profile.histogram(df, {"fare_amount": 5}).collect()
    assert sum(r["count"] for r in out) == 4 and len(out) == 5
    const = profile.histogram(doubles(spark, [7.0, 7.0], "fare_amount"), {"fare_amount": 5}).collect()
    assert [r["count"] for r in sorted(const, key=lambda r: r.bin)] == [0, 0, 2, 0, 0]


def test_week_of_month_counts_day_one_as_week_zero(spark):
    days = [1, 2, 8, 9, 15, 16, 30, 31]
    df = spark.createDataFrame([(dt.datetime(2029, 12, d),) for d in days], "t timestamp_ntz")
    assert [r.w for r in df.select(week_of_month(F.col("t")).alias("w")).collect()] == [0, 1, 1, 2, 2, 3, 5, 5]


def test_name_normalisation_keeps_punctuation_and_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], ["Passenger Count", "Vendor.Name"])
    assert normalize_names(df).columns == ["passenger_count", "vendor.name"]
    assert normalize_names(normalize_names(df)).columns == ["passenger_count", "vendor.name"]
    with pytest.raises(ValueError):
        normalize_names(spark.createDataFrame([(1, 2)], ["A b", "a_b"]))


def test_one_hot_names_and_null_rows(spark):
    df = spark.createDataFrame([("Street-hail",), ("Dispatch",), (None,), ("Other",)], "trip_type string")
    out = encode.one_hot(df, "trip_type", ["Street-hail", "Dispatch", "Unknown"])
    assert out.columns == ["trip_type_dispatch", "trip_type_street_hail", "trip_type_unknown"]
    assert [tuple(r) for r in out.collect()] == [(0, 1, 0), (1, 0, 0), (0, 0, 0), (0, 0, 0)]


def test_timestamp_text_that_does_not_match_fails(spark):
    df = spark.createDataFrame([("2029-12-01 00:00:00",), ("2029-12-1 00:00:00",)], "t string")
    with pytest.raises(Exception):
        clean.parse_timestamps(df, ["t"]).collect()


def test_recomputed_total(spark):
    parts = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
             "improvement_surcharge", "congestion_surcharge"]
    df = spark.createDataFrame([(70.5, 0.5, 0.5, 0.0, 5.76, 0.0, 0.3, 0.0, 1.0)],
                               ", ".join(f"{p} double" for p in parts + ["total_amount"]))
    assert clean.recompute_total(df, "total_amount", parts).first().total_amount == pytest.approx(77.56)


def test_negative_prediction_never_flags(spark):
    line = outliers.Line(10, -1.0, 0.0)
    df = spark.createDataFrame([(5.0, 100.0), (0.0, 3.0)], "d double, y double")
    flags = [r.f for r in df.select(outliers.regression_flag(F.col("d"), F.col("y"), line).alias("f")).collect()]
    assert flags == [False, False]


def test_top_k_puts_missing_distance_last_and_breaks_ties(spark):
    df = spark.createDataFrame([(1, None), (2, 5.0), (3, 5.0), (4, 1.0)], "trip_index long, trip_distance double")
    assert [r.trip_index for r in longest_trips_report(df, 3).collect()] == [2, 3, 4]


def test_low_cardinality_counts_null_as_a_value(spark):
    rows = [(float(i % 9), float(i % 10), float(i % 9) if i % 2 else None) for i in range(40)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    out = profile.low_cardinality_domains(df, ["a", "b", "c"]).collect()
    per = {}
    for r in out:
        per.setdefault(r.column_name, set()).add(r.value)
    assert set(per) == {"a"} and len(per["a"]) == 9  # c has 9 values plus null = 10


def test_row_index_is_dense_and_independent_of_partitioning(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 1000).alias("k")).repartition(13)
    out = add_row_index(df, ["k"], "index").collect()
    assert sorted(r["index"] for r in out) == list(range(500))
    assert [r.k for r in sorted(out, key=lambda r: r["index"])] == sorted(r.k for r in out)
    empty = add_row_index(df.where("k < 0"), ["k"], "index")
    assert empty.count() == 0


def test_frequency_codes_match_a_brute_force_ranking(spark):
    values = ["b", "a", "b", "c", "a", "b", None, "é", "É"]
    df = spark.createDataFrame([(v, v) for v in values], "s string, t string")
    df = impute.fill_string_unknown(df)
    dictionary = encode.frequency_dictionary(df, ["s", "t"])
    got = {(r.column_name, r.original_value): r.label_after_encoding for r in dictionary.collect()}
    counts = pd.Series([v or "Unknown" for v in values]).value_counts()
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    assert {v: got[("s", v)] for v, _ in ranked} == {v: float(i) for i, (v, _) in enumerate(ranked)}
    encoded = encode.apply_dictionary(df, dictionary, ["s"]).collect()
    assert [r.s for r in encoded][:3] == [got[("s", "b")], got[("s", "a")], got[("s", "b")]]


def test_geocode_sentinels_and_duplicate_cache_rows(spark):
    trips = spark.createDataFrame([("Unknown,Unknown", "A,One"), ("A,One", "B,Two"), (None, "A,One")],
                                  "pu_location string, do_location string")
    cache = spark.createDataFrame([("A,One", 1.0, 2.0), ("A,One", 1.0, 2.0)],
                                  "location string, latitude double, longitude double")
    out = enrich.geocode(trips, cache, {"pu_location": ("pu_lat", "pu_lon"),
                                        "do_location": ("do_lat", "do_lon")}).collect()
    assert len(out) == 3
    assert (out[0].pu_lat, out[0].do_lat) == (360.0, 1.0)
    assert (out[1].pu_lat, out[1].do_lat, out[1].do_lon) == (1.0, 0.0, 0.0)


def test_grown_gazetteer_keeps_old_rows_and_adds_each_miss_once(spark):
    trips = spark.createDataFrame([("A,One", "C,Three"), ("c,unknown", "D,Four"), ("C,Three", "A,One")],
                                  "pu_location string, do_location string")
    cache = spark.createDataFrame([("A,One", 1.0, 2.0)], "location string, latitude double, longitude double")
    cands = spark.createDataFrame([("C,Three", 5.0, 6.0), ("C,Three", 7.0, 8.0), ("A,One", 9.0, 9.0)],
                                  "location string, latitude double, longitude double")
    got = {r.location: (r.latitude, r.longitude) for r in
           enrich.grow_gazetteer(cache, trips, cands, ["pu_location", "do_location"]).collect()}
    assert got == {"A,One": (1.0, 2.0), "C,Three": (5.0, 6.0), "c,unknown": (360.0, 360.0),
                   "D,Four": (0.0, 0.0)}


def test_csv_round_trip_writes_arrays_as_json(spark, scratch):
    df = spark.createDataFrame([(1, "a, with comma", [dt.date(2029, 12, 24), dt.date(2029, 12, 30)], None)],
                               "k int, s string, d array<date>, x double")
    target = f"{scratch}/csv_round_trip"
    files.write_csv(df, target)
    back = files.read_csv(spark, target, files.csv_schema(df.schema)).first()
    assert back.s == "a, with comma" and back.d == '["2029-12-24","2029-12-30"]' and back.x is None


def test_stage_reuse_rebuilds_partial_copies(spark, scratch):
    target = f"{scratch}/stage_partial"
    spark.range(3).write.parquet(target)
    spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.get(
        spark.sparkContext._jsc.hadoopConfiguration()).delete(
        spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target + "/_SUCCESS"), False)
    calls = []

    def compute():
        calls.append(1)
        return spark.range(5)

    assert files.reuse_stage_output(spark, target, compute).count() == 5
    assert files.reuse_stage_output(spark, target, compute).count() == 5
    assert len(calls) == 1


def test_write_if_absent_leaves_existing_targets(spark, scratch):
    target = f"{scratch}/guarded"
    files.write_parquet_if_absent(spark.range(3), target)
    files.write_parquet_if_absent(spark.range(10), target)
    assert spark.read.parquet(target).count() == 3
    files.save_table_if_absent(spark.range(2), "guarded_table", f"{scratch}/guarded_table")
    files.save_table_if_absent(spark.range(9), "guarded_table", f"{scratch}/guarded_table")
    assert spark.table("guarded_table").count() == 2


def test_month_overwrite_replaces_only_written_months(spark, scratch):
    target = f"{scratch}/months"
    nov = spark.createDataFrame([(1, dt.datetime(2029, 11, 5))], "k int, t timestamp_ntz")
    dec = spark.createDataFrame([(2, dt.datetime(2029, 12, 5)), (3, dt.datetime(2029, 12, 6))],
                                "k int, t timestamp_ntz")
    files.overwrite_month_partitions(nov.unionByName(dec), target, "t")
    files.overwrite_month_partitions(dec.where("k = 2"), target, "t")
    assert sorted(r.k for r in spark.read.parquet(target).collect()) == [1, 2]


def test_missing_table_location_is_reported(spark):
    with pytest.raises(AnalysisException):
        spark.read.parquet("/nonexistent/folder/for/tripwash").count()


@pytest.fixture
def no_broadcast(monkeypatch):
    """Force the paths taken when group tables and dictionaries are too
    large to collect: shuffle joins and distributed ranking."""
    from tripwash.operators import stats
    monkeypatch.setattr(stats, "MAX_BROADCAST_GROUPS", 0)


def test_large_dictionary_path_ranks_the_same(spark, no_broadcast):
    values = ["b", "a", "b", "c", "a", "b", None, "é", "É"]
    df = impute.fill_string_unknown(spark.createDataFrame([(v, v) for v in values], "s string, t string"))
    got = {(r.column_name, r.original_value): r.label_after_encoding
           for r in encode.frequency_dictionary(df, ["s", "t"]).collect()}
    assert got[("s", "b")] == 0.0 and got[("s", "a")] == 1.0 and got[("t", "É")] == 4.0
    codes = encode.shared_dictionary(spark.createDataFrame([("z", "a"), ("m", None)], "p string, q string"),
                                     ["p", "q"]).collect()
    assert sorted((r.value, r.code) for r in codes) == [("a", 0), ("m", 1), ("z", 2)]


def test_large_group_table_path_repairs_the_same(spark, no_broadcast):
    rows = [("A", "x", 1.0)] * 30 + [("A", "x", 50.0), (None, "x", 50.0)]
    df = spark.createDataFrame(rows, "rate_type string, payment_type string, extra double")
    out, _ = outliers.repair_group_median(df, "extra", ["rate_type", "payment_type"], 3)
    assert sorted(r.extra for r in out.collect()) == [1.0] * 31 + [50.0]


def test_tip_share_skips_free_rides_and_unknown_tips(spark):
    t = dt.datetime
    cols = ("lpep_pickup_datetime timestamp, fare_amount double, tip_amount double, "
            "payment_type_cash int, payment_type_credit_card int, payment_type_no_charge int, "
            "payment_type_dispute int")
    df = spark.createDataFrame([
        (t(2029, 12, 1, 8, 5), 10.0, 2.0, 0, 1, 0, 0),
        (t(2029, 12, 1, 8, 40), 30.0, 4.0, 0, 1, 0, 0),
        (t(2029, 12, 2, 8, 0), 0.0, 5.0, 0, 1, 0, 0),
        (t(2029, 12, 2, 8, 1), 20.0, None, 0, 1, 0, 0),
        (t(2029, 12, 1, 8, 10), 0.0, 0.0, 1, 0, 0, 0),
        (None, 10.0, 1.0, None, None, None, None),
    ], cols)
    got = {(r.pickup_hour, r.payment_type): r for r in tip_share_by_hour_report(df).collect()}
    card = got[(8, "Credit Card")]
    assert card.trips == 4 and card.tip_share_percent == pytest.approx(15.0)
    assert card.avg_tip == pytest.approx(11.0 / 3) and card.avg_fare == pytest.approx(15.0)
    assert got[(8, "Cash")].tip_share_percent is None
    assert got[(None, "Unknown")].tip_share_percent == pytest.approx(10.0)
    assert len(got) == 3
