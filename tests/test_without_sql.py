"""Jobs whose result SQL cannot state exactly (approximate answers, an
open choice of survivor or candidate) are checked against brute force or
against the laws their result must satisfy."""

import math

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import duck_for
from tripwash.plans import geocoding, green_raw_jobs, green_reports, yellow_clean
from tripwash.sources.schemas import GREEN_MEASURES

FOLDERS = ["sf0.01", "odd"]


def _rank_ok(values, q, p):
    """Is ``q`` one of ``values`` with a 1-based rank r (for some position
    among equal values) such that |r - p n| <= 0.01 n + 1?"""
    s = sorted(values)
    n = len(s)
    lo = next((i + 1 for i, v in enumerate(s) if v == q), None)
    if lo is None:
        return False
    hi = max(i + 1 for i, v in enumerate(s) if v == q)
    target, slack = p * n, 0.01 * n + 1
    return not (hi < target - slack or lo > target + slack)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quantiles_respect_the_rank_error(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    raw = spark.read.parquet(f"{base}/green_trips.parquet").toPandas()
    out = {r.column_name: r for r in green_raw_jobs.approx_numeric_quantiles(spark, base).collect()}
    for c in GREEN_MEASURES:
        values = [v for v in raw[c].tolist() if v is not None and not math.isnan(v)]
        if not values:
            assert c not in out
            continue
        r = out[c]
        assert r.n == len(values) and r.q25 <= r.q50 <= r.q75
        for p, q in [(0.25, r.q25), (0.5, r.q50), (0.75, r.q75)]:
            assert _rank_ok(values, q, p), (c, p, q)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_group_median_respects_the_rank_error(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    raw = spark.read.parquet(f"{base}/green_trips.parquet").toPandas()
    raw = raw[raw.payment_type.notna() & raw.rate_type.notna() & raw.extra.notna()]
    groups = raw.groupby(["payment_type", "rate_type"])["extra"].apply(list).to_dict()
    out = {(r.payment_type, r.rate_type): r.approx_median
           for r in green_raw_jobs.approx_group_median(spark, base).collect()}
    assert set(out) == set(groups)
    for key, values in groups.items():
        assert _rank_ok(values, out[key], 0.5), key


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_is_within_five_percent(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    con = duck_for(base)
    for r in green_raw_jobs.approx_distinct_locations(spark, base).collect():
        exact = con.execute(f"SELECT count(DISTINCT {r.column_name}) FROM {r.table_name}").fetchone()[0]
        assert abs(r.approx_distinct - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_survivor_dependent_yellow_reports_match_their_survivors(spark, data_root, folder, scratch):
    """Reports whose value depends on which copy of a repeated trip key
    survives are recomputed in SQL over the very survivors chosen."""
    base = f"{data_root}/{folder}"
    cleaned = yellow_clean.yellow_basic_clean(spark, base).persist()
    path = f"{scratch}/survivors_{folder}"
    cleaned.write.parquet(path)
    con = duck_for(base)
    con.execute(f"CREATE VIEW cleaned AS SELECT * FROM '{path}/*.parquet'")
    assert con.execute("SELECT count(*) FROM cleaned WHERE " + " OR ".join(
        f"{c} IS NULL" for c in ["vendor", "passenger_count", "trip_distance", "pu_location", "payment_type",
                                 "fare_amount", "tip_amount", "total_amount"])).fetchone()[0] == 0
    checks = [
        (yellow_clean.avg_fare_by_payment_report(cleaned),
         "SELECT payment_type, avg(fare_amount) FROM cleaned GROUP BY 1"),
        (yellow_clean.avg_total_large_parties_report(cleaned),
         "SELECT avg(total_amount) FILTER (WHERE passenger_count > 2) FROM cleaned"),
        (yellow_clean.avg_tip_single_vs_multiple_report(cleaned),
         "SELECT 'Single', avg(tip_amount) FILTER (WHERE passenger_count = 1) FROM cleaned UNION ALL "
         "SELECT 'Multiple', avg(tip_amount) FILTER (WHERE passenger_count > 1) FROM cleaned"),
    ]
    for df, sql in checks:
        assert_same_rows(df.collect(), con.execute(sql).fetchall())
    cleaned.unpersist()


@pytest.mark.parametrize("folder", FOLDERS)
def test_geocode_stage_follows_the_lookup_order(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    cache = {r.location: (r.latitude, r.longitude)
             for r in spark.read.parquet(f"{base}/zone_coordinates.parquet").collect()}
    candidates = {}
    for r in spark.read.parquet(f"{base}/zone_candidates.parquet").collect():
        candidates.setdefault(r.location, set()).add((r.latitude, r.longitude))
    seen = {}
    for r in geocoding.green_geocode_stage(spark, base).collect():
        for loc, coords in [(r.pu_location, (r.pu_latitude, r.pu_longitude)),
                            (r.do_location, (r.do_latitude, r.do_longitude))]:
            if loc in cache:
                assert coords == cache[loc]
            elif "unknown" in loc.lower():
                assert coords == (360.0, 360.0)
            elif loc in candidates:
                assert coords in candidates[loc]
            else:
                assert coords == (0.0, 0.0)
            assert seen.setdefault(loc, coords) == coords


def test_combined_report_tables_agree_with_the_single_reports(spark, data_root):
    base = f"{data_root}/sf0.01"
    answers = {(r.question, r.label): r.value for r in green_reports.green_sql_reports(spark, base).collect()}
    top = green_reports.top_tipping_city(spark, base).first()
    assert answers[("top_tipping_city", top.city)] == pytest.approx(top.avg_tip)
    late = green_reports.avg_fare_late_afternoon(spark, base).first()[0]
    assert answers[("avg_fare_late_afternoon", "")] == pytest.approx(late)
    yellow = {(r.report, r.label): r.value for r in yellow_clean.yellow_reports(spark, base).collect()}
    days = yellow_clean.trips_by_day_of_month(spark, base).collect()
    assert all(yellow[("trips_by_day_of_month", str(r.day_of_month))] == r.trip_count for r in days)
    assert len([k for k in yellow if k[0] == "avg_tip_single_vs_multiple"]) == 2


def test_select_preview_rows_come_from_the_input(spark, data_root):
    base = f"{data_root}/sf0.01"
    out = green_raw_jobs.select_preview(spark, base)
    raw = spark.read.parquet(f"{base}/green_trips.parquet").select(*GREEN_MEASURES)
    assert out.columns == GREEN_MEASURES and out.count() == 20
    assert out.exceptAll(raw).count() == 0
