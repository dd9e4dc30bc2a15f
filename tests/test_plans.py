"""Physical-plan properties the jobs rely on at scale."""

import contextlib
import io

import pytest

from tripwash.operators import enrich
from tripwash.plans import geocoding, green_raw_jobs, green_reports, yellow_clean


def formatted_plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.01"


def test_negative_filter_reaches_the_scan(spark, base):
    plan = formatted_plan(green_raw_jobs.negative_rows(spark, base))
    assert "PushedFilters: [Or(" in plan


def test_reports_read_only_the_columns_they_use(spark, base):
    plan = formatted_plan(green_reports.top_weekend_destination(spark, base))
    read = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read and all(line.count(":") <= 4 for line in read), read
    assert "TakeOrderedAndProject" in plan


def test_small_lookup_tables_are_broadcast(spark, base):
    for df in [geocoding.geocode_enrich(spark, base), green_raw_jobs.repair_group_median(spark, base)]:
        plan = formatted_plan(df)
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("job", [
    green_raw_jobs.impute_group_median, green_raw_jobs.repair_regression, green_raw_jobs.one_hot,
    green_raw_jobs.equal_width_bins, geocoding.geocode_enrich, yellow_clean.yellow_basic_clean,
    yellow_clean.frequency_label_encode, green_reports.avg_fare_by_decoded_payment,
])
def test_no_python_evaluation_in_plans(spark, base, job):
    plan = formatted_plan(job(spark, base))
    for operator in ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas",
                     "FlatMapGroupsInPandas", "PythonMapInArrow"]:
        assert operator not in plan


def test_hot_location_on_the_shuffle_join_path(spark, monkeypatch):
    """One location holds most trips and the gazetteer is treated as too
    large to broadcast: the shuffle join (with skew splitting) must still
    give every trip exactly one coordinate pair."""
    from tripwash.operators import stats
    monkeypatch.setattr(stats, "MAX_BROADCAST_GROUPS", 0)
    rows = [("Hot,Zone", "A,One")] * 400 + [("A,One", "Hot,Zone")] * 20 + [("B,Two", "C,Three")] * 5
    trips = spark.createDataFrame(rows, "pu_location string, do_location string").repartition(7)
    cache = spark.createDataFrame([("Hot,Zone", 1.0, 1.0), ("A,One", 2.0, 2.0), ("A,One", 2.0, 2.0)],
                                  "location string, latitude double, longitude double")
    out = enrich.geocode(trips, cache, {"pu_location": ("a", "b"), "do_location": ("c", "d")})
    assert "SortMergeJoin" in formatted_plan(out) or "ShuffledHashJoin" in formatted_plan(out)
    got = out.groupBy("pu_location", "a", "c").count().collect()
    assert sorted(tuple(r) for r in got) == [("A,One", 2.0, 1.0, 20), ("B,Two", 0.0, 0.0, 5),
                                             ("Hot,Zone", 1.0, 2.0, 400)]
