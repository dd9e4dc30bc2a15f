"""Laws of the end-to-end jobs on the generated tables."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck_for
from tripwash.plans import green_clean, green_raw_jobs, quality, storage, yellow_clean
from tripwash.plans.green_raw_jobs import keep_period
from tripwash.sources import files
from tripwash.sources.schemas import AUDIT_LOOKUP_SCHEMA, GREEN_CLEAN_SCHEMA
from tripwash.streaming import ingest


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def cleaning(spark, sf):
    run = green_clean.green_cleaning(spark, sf)
    return run, run.run()


def test_clean_table_has_the_published_layout(cleaning):
    _, trips = cleaning
    assert [(f.name, f.dataType.simpleString()) for f in trips.schema.fields] == [
        (f.name, f.dataType.simpleString()) for f in GREEN_CLEAN_SCHEMA.fields]


def test_clean_table_invariants(cleaning, spark, sf):
    run, trips = cleaning
    base_rows = run.base().count()
    assert trips.count() == base_rows
    assert trips.select("trip_index").distinct().count() == base_rows
    groups = {"payment_type_": 5, "rate_type_": 7, "trip_type_": 3, "vendor_": 3}
    for prefix in groups:
        cols = [c for c in trips.columns if c.startswith(prefix)]
        assert trips.where(sum(F.col(c) for c in cols) > 1).count() == 0
    parts = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
             "improvement_surcharge", "congestion_surcharge"]
    total = sum(F.col(p) for p in parts)
    assert trips.where(F.abs(F.col("total_amount") - total) > 1e-6).count() == 0
    assert trips.where(F.col("pu_latitude").isNull() | F.col("do_longitude").isNull()).count() == 0
    neg = trips.where(F.least(*[F.col(c) for c in parts]) < 0).count()
    assert neg == 0


def test_audit_lookup_has_seventeen_rows(cleaning):
    run, _ = cleaning
    rows = run.audit_lookup().collect()
    assert len(rows) == 17
    assert rows[0] == ("congestion_surcharge", "NaN", "0.0")
    assert rows[3].imputed_value.endswith(".0")


def test_location_codes_are_shared(cleaning):
    _, trips = cleaning
    pairs = (trips.select(F.col("pu_location").alias("l"), F.col("pu_location_labels").alias("c"))
             .unionByName(trips.select(F.col("do_location").alias("l"), F.col("do_location_labels").alias("c")))
             .distinct())
    assert pairs.count() == pairs.select("l").distinct().count() == pairs.select("c").distinct().count()


def test_reject_split_accounts_for_every_row(spark, sf):
    raw_rows = spark.read.parquet(f"{sf}/green_trips.parquet").count()
    kept = keep_period(spark, sf).distinct().count()
    rejected = quality.green_reject_split(spark, sf).agg(F.sum("copies")).first()[0]
    assert raw_rows == kept + rejected


def test_data_quality_report_matches_sql_counts(spark, sf):
    got = {r.check: r.row_count for r in quality.data_quality_report(spark, sf).collect()}
    parts = ("fare_amount + coalesce(extra, 0) + mta_tax + tip_amount + tolls_amount + coalesce(ehail_fee, 0) "
             "+ improvement_surcharge + coalesce(congestion_surcharge, 0)")
    measures = ", ".join(f"coalesce({m}, 0)" for m in green_raw_jobs.GREEN_MEASURES)
    conditions = {
        "negative_rows": f"least({measures}) < 0", "misspelt_payment": "payment_type = 'Uknown'",
        "passengers_333": "passenger_count = 333",
        "out_of_period": "coalesce(lpep_pickup_datetime NOT LIKE '2029-12-%', true)",
        "same_location": "pu_location = do_location", "null_payment_type": "payment_type IS NULL",
        "null_passenger_count": "passenger_count IS NULL", "null_store_and_fwd_flag": "store_and_fwd_flag IS NULL",
        "null_extra": "extra IS NULL",
        "total_mismatch": f"NOT coalesce(abs(total_amount - ({parts})) < 1e-5, false)"}
    counts = ", ".join(f"count(*) FILTER (WHERE {condition})" for condition in conditions.values())
    con = duck_for(sf)
    rows = con.execute("SELECT count(*) FROM green_trips").fetchone()[0]
    distinct, *rest = con.execute(f"SELECT count(*), {counts} FROM (SELECT DISTINCT * FROM green_trips)").fetchone()
    assert got == {"rows": rows, "exact_duplicates": rows - distinct, **dict(zip(conditions, rest))}


def test_steps_save_their_audit_rows(spark, sf, scratch, cleaning):
    saved = []
    for job in [green_raw_jobs.impute_constant, green_raw_jobs.impute_mode, green_raw_jobs.equal_width_bins,
                green_raw_jobs.map_encode]:
        job(spark, sf, f"{scratch}/audit_{job.__name__}")
        saved += files.read_csv(spark, f"{scratch}/audit_{job.__name__}", AUDIT_LOOKUP_SCHEMA).collect()
    assert sorted(saved) == sorted(cleaning[0].audit_lookup().collect())


def test_lookups_are_written_beside_the_csv_trips(spark, sf, scratch, cleaning):
    storage.sink_csv(spark, sf, f"{scratch}/csv")
    lookup = files.read_csv(spark, f"{scratch}/csv/audit_lookup", AUDIT_LOOKUP_SCHEMA)
    assert sorted(lookup.collect()) == sorted(cleaning[0].audit_lookup().collect())
    labels = yellow_clean.label_lookup(spark, sf)
    assert sorted(files.read_csv(spark, f"{scratch}/csv/label_lookup", labels.schema).collect()) == sorted(labels.collect())


def test_fitted_parameters_hold_modes_edges_and_groups(spark, sf):
    saved = {(r.step, r.parameter, r.group_key): r for r in green_clean.fit_parameters(spark, sf).collect()}
    assert saved["impute_mode", "payment_type", None].text_value in ("Cash", "Credit card")
    low, high = (saved["bins_trip_distance", name, None].value for name in ("min", "max"))
    assert saved["bins_trip_distance", "edge_2", None].value == pytest.approx(low + 2 * (high - low) / 5)
    groups = {group for step, parameter, group in saved if (step, parameter) == ("repair_extra", "median")}
    assert "Standard rate|Cash" in groups


def test_second_runs_find_the_first_ones_output(spark, sf, data_root, scratch):
    other = f"{data_root}/sf0.001"  # a second run over other tables must change nothing
    for job in (storage.sink_parquet, storage.reuse_stage_output):
        rows = job(spark, sf, f"{scratch}/{job.__name__}").count()
        assert job(spark, other, f"{scratch}/{job.__name__}").count() == rows
    name = f"zones_{os.path.basename(scratch).replace('-', '_')}"
    rows = storage.sink_table_if_absent(spark, sf, name).count()
    assert storage.sink_table_if_absent(spark, other, name).count() == rows
    first = storage.green_publish_tables(spark, sf, name)
    n = first.count()
    assert sorted(r["index"] for r in first.select("index").collect()) == list(range(n))
    assert storage.green_publish_tables(spark, other, name).count() == n
    rows = ingest.streaming_trip_ingest(spark, sf, run_dir=f"{scratch}/stream").count()
    assert ingest.streaming_trip_ingest(spark, sf, run_dir=f"{scratch}/stream").count() == rows


def test_resumed_cleaning_equals_an_unbroken_one(spark, sf, cleaning):
    resumed = green_clean.green_clean_resume(spark, sf)
    assert resumed.drop("trip_index").exceptAll(cleaning[1].drop("trip_index")).count() == 0
    assert resumed.count() == cleaning[1].count()


def test_yellow_clean_batch_codes_the_basic_clean_rows(spark, sf):
    coded = yellow_clean.yellow_clean_batch(spark, sf)
    plain = yellow_clean.yellow_basic_clean(spark, sf)
    assert coded.columns == plain.columns and coded.count() == plain.count()
    texts = [c for c, kind in plain.dtypes if kind == "string"]
    assert texts and all(dict(coded.dtypes)[c] == "double" for c in texts)
    for c in texts:  # code 0 is the most frequent value
        top = plain.groupBy(c).count().agg(F.max("count")).first()[0]
        assert coded.where(F.col(c) == 0).count() == top


def test_streaming_ingest_survives_restart_and_split_arrivals(spark, sf, scratch):
    source = f"{scratch}/arrivals"
    raw = spark.read.parquet(f"{sf}/green_trips.parquet")
    parts = raw.randomSplit([0.4, 0.3, 0.3], seed=7)
    out, ck = f"{scratch}/ingest_out", f"{scratch}/ingest_ck"
    parts[0].write.parquet(f"{source}/part0")
    parts[0].limit(50).write.parquet(f"{source}/again0")  # a file re-sent with rows already seen
    q = ingest.start_trip_ingest(ingest.trip_stream(spark, source + "/*"), (2029, 12), out, ck)
    q.awaitTermination()
    parts[1].write.parquet(f"{source}/part1")
    parts[2].write.parquet(f"{source}/part2")
    q = ingest.start_trip_ingest(ingest.trip_stream(spark, source + "/*"), (2029, 12), out, ck)
    q.awaitTermination()
    got = spark.read.parquet(out)
    expected = keep_period(spark, sf).distinct()
    assert got.count() == expected.count()
    assert got.distinct().count() == got.count()
    assert got.exceptAll(expected).count() == 0


def test_streaming_daily_counts_are_exact(spark, sf):
    got = {r.pickup_date: r.trip_count for r in ingest.streaming_daily_trip_counts(spark, sf).collect()}
    con = duck_for(sf)
    from tripwash.streaming.ingest import DAILY_DISTINCT_TRIPS_SQL
    assert got == dict(con.execute(DAILY_DISTINCT_TRIPS_SQL).fetchall())


def test_streaming_daily_counts_read_a_table_of_many_files(spark, sf, scratch):
    whole, parts = spark.read.parquet(f"{sf}/green_trips.parquet"), f"{scratch}/daily_parts"
    whole.repartition(3).write.parquet(f"{parts}/green_trips.parquet")
    whole.limit(0).write.parquet(f"{scratch}/daily_none/green_trips.parquet")
    got = ingest.streaming_daily_trip_counts(spark, parts)
    assert sorted(got.collect()) == sorted(ingest.streaming_daily_trip_counts(spark, sf).collect()) != []
    none = ingest.streaming_daily_trip_counts(spark, f"{scratch}/daily_none")
    assert none.dtypes == got.dtypes and none.count() == 0


def test_streaming_ingest_reads_a_table_of_many_files(spark, sf, scratch):
    whole, parts, run = spark.read.parquet(f"{sf}/green_trips.parquet"), f"{scratch}/ingest_parts", f"{scratch}/ingest_run"
    whole.limit(400).repartition(2).write.parquet(f"{parts}/green_trips.parquet")
    assert ingest.streaming_trip_ingest(spark, parts, run_dir=run).count() > 0
    whole.repartition(3).write.mode("append").parquet(f"{parts}/green_trips.parquet")  # files that arrive later
    got, expected = ingest.streaming_trip_ingest(spark, parts, run_dir=run), keep_period(spark, sf).distinct()
    assert got.count() == expected.count() and got.exceptAll(expected).count() == 0
    none = ingest.streaming_trip_ingest(spark, parts, period=(1999, 1))
    assert none.dtypes == got.dtypes and none.count() == 0


def test_test_data_folder_comes_from_the_environment():
    assert os.environ["TEST_DATA_DIR"]


def test_shared_fit_passes_equal_the_step_by_step_chain(cleaning):
    """The repair stage fits in shared passes; running the single-step
    operators one after another must give the same table."""
    from tests.compare import assert_same_rows
    from tripwash.operators import clean, impute, outliers
    from tripwash.sources.schemas import TOTAL_PARTS
    run, _ = cleaning
    base = run.base()
    df = impute.impute_group_median(base, "extra", ["payment_type", "rate_type"], 0.0)
    df, _ = impute.impute_mode(df, ["payment_type", "passenger_count", "store_and_fwd_flag"])
    df, _ = outliers.repair_inlier_median(df, "passenger_count", 4)
    df, _ = outliers.repair_off_median(df, "mta_tax", 4)
    df, _ = outliers.repair_group_median(df, "extra", ["rate_type", "payment_type"], 3)
    df, _, _ = outliers.repair_group_trimmed_mean(df, "tip_amount", "payment_type", 3, 1)
    df, _ = outliers.repair_nonzero_mode(df, "tolls_amount", 3)
    df, _ = outliers.repair_trimmed_mean(df, "trip_distance", 5, 2)
    df, _ = outliers.repair_regression(df, "trip_distance", "fare_amount", 0.8, 2)
    step_by_step = clean.recompute_total(df, "total_amount", TOTAL_PARTS)
    assert_same_rows(run.repaired().collect(), step_by_step.collect(), digits=9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outlier_audit_equals_the_separate_detectors(spark, data_root, folder):
    from tripwash.operators import outliers
    from tripwash.sources.tables import green_raw
    base = f"{data_root}/{folder}"
    df = green_raw(spark, base)
    expected = {r.column_name: r.outliers for r in outliers.detect_sigma(
        df, {"passenger_count": 4, "tip_amount": 3, "trip_distance": 5}).collect()}
    expected.update({r.column_name: r.outliers for r in outliers.detect_sigma_excluding(
        df, {"mta_tax": ("median", 4), "tolls_amount": (0.0, 3)}).collect()})
    expected["extra"] = sum(r.outliers for r in outliers.detect_sigma_by_group(
        df, "extra", ["rate_type", "payment_type"], 3).collect())
    expected["fare_amount"] = outliers.detect_regression(df, "trip_distance", "fare_amount", 0.8).first().outliers
    assert dict(quality.outlier_audit(spark, base).collect()) == expected


def test_stage_row_counts_match_the_cleaned_table(spark, sf, cleaning):
    _, trips = cleaning
    counts = {r.step: r for r in quality.green_stage_row_counts(spark, sf).collect()}
    assert counts["repairs_and_encoding"].rows_out == trips.count()
    assert counts["dedup_rows"].rows_out == counts["keep_period"].rows_in


def test_hot_copies_are_collapsed_before_the_stateful_check(spark, sf, scratch):
    raw = spark.read.parquet(f"{sf}/green_trips.parquet")
    in_month = raw.where(F.col("lpep_pickup_datetime").startswith("2029-12"))
    hot = in_month.limit(1)
    source = f"{scratch}/hot_arrivals"

    def copies(df, n):
        return df.select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("k")).drop("k")

    in_month.limit(200).unionByName(copies(hot, 300)).write.parquet(f"{source}/a")
    copies(hot, 50).write.parquet(f"{source}/b")
    out, ck = f"{scratch}/hot_out", f"{scratch}/hot_ck"
    q = ingest.start_trip_ingest(ingest.trip_stream(spark, source + "/*", max_files_per_trigger=1),
                                 (2029, 12), out, ck)
    q.awaitTermination()
    staged = spark.read.parquet(f"{ck}/batch_distinct")
    per_batch = staged.groupBy("batch_id", *[c for c in staged.columns if c != "batch_id"]).count()
    assert per_batch.where("count > 1").count() == 0
    result = spark.read.parquet(out)
    assert result.count() == result.distinct().count() == in_month.limit(200).unionByName(hot).distinct().count()
