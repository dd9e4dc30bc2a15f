"""Cleaning with saved statistics: equal to the step functions that fit and
change a table at once, and independent of how arrivals are dealt."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tripwash.functions.dates import month_window
from tripwash.operators import clean, fitted, impute, outliers
from tripwash.plans import green_arrivals as arrivals
from tripwash.plans.green_clean import DROPOFF, PICKUP
from tripwash.sources.schemas import TOTAL_PARTS
from tripwash.sources.tables import green_raw


def month_of(spark, base):
    df = clean.parse_timestamps(clean.dedup_rows(green_raw(spark, base)), [PICKUP, DROPOFF])
    return clean.keep_period(df, PICKUP, *month_window(2029, 12))


def one_after_another(df):
    """(step, result) with the functions that fit on the table they change."""
    yield "abs_measures", (df := clean.abs_measures(df))
    yield "replace_values", (df := arrivals._corrected(df))
    yield "impute_constant", (df := df.fillna({"congestion_surcharge": 0.0, "ehail_fee": 0.0}))
    yield "impute_group_median", (df := impute.impute_group_median(df, "extra", ["payment_type", "rate_type"]))
    yield "impute_mode", (df := impute.impute_mode(df, ["payment_type", "passenger_count", "store_and_fwd_flag"])[0])
    yield "repair_inlier_median", (df := outliers.repair_inlier_median(df, "passenger_count", 4)[0])
    yield "repair_off_median", (df := outliers.repair_off_median(df, "mta_tax", 4)[0])
    yield "repair_group_median", (df := outliers.repair_group_median(df, "extra", ["rate_type", "payment_type"], 3)[0])
    yield "repair_group_trimmed_mean", (
        df := outliers.repair_group_trimmed_mean(df, "tip_amount", "payment_type", 3, 1)[0])
    yield "repair_nonzero_mode", (df := outliers.repair_nonzero_mode(df, "tolls_amount", 3)[0])
    yield "repair_trimmed_mean", (df := outliers.repair_trimmed_mean(df, "trip_distance", 5, 2)[0])
    yield "repair_regression", (df := outliers.repair_regression(df, "trip_distance", "fare_amount", 0.8, 2)[0])
    yield "recompute_total", clean.recompute_total(df, "total_amount", TOTAL_PARTS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chain_and_its_ledger_equal_the_single_steps(spark, data_root, scratch, folder):
    month = month_of(spark, f"{data_root}/{folder}").withColumn("row", F.monotonically_increasing_id())
    month.write.parquet(f"{scratch}/fitted_{folder}/month")
    month = spark.read.parquet(f"{scratch}/fitted_{folder}/month")
    chain = fitted.fit_chain(month, arrivals.CLEANING_STEPS, f"{scratch}/fitted_{folder}/model")
    before, last, expected = {r["row"]: r for r in month.collect()}, None, []
    for step, df in one_after_another(month):
        after = {r["row"]: r for r in df.collect()}
        for c, kind in df.dtypes:
            old, new = [[rows[k][c] for k in before] for rows in (before, after)]
            number = kind == "double"
            n = sum((a is None) != (b is None) or a is not None and (abs(a - b) >= 1e-5 if number else a != b)
                    for a, b in zip(old, new))
            if n:
                expected.append((step, c, n, *(sum(x or 0.0 for x in v) if number else None for v in (old, new))))
        before, last = after, df
    assert_same_rows(chain.apply(month).collect(), last.collect())
    assert_same_rows(chain.changes(month).collect(), expected, digits=4)
    assert len(expected) > 10


def test_arrivals_do_not_affect_each_other(spark, data_root, scratch):
    base, model = f"{data_root}/sf0.01", f"{scratch}/arrivals_model"
    whole = arrivals.green_clean_arrivals(spark, base, model_dir=model).collect()
    later = clean.keep_period(month_of(spark, base), PICKUP, dt.datetime(2029, 12, 25), dt.datetime(2030, 1, 1))
    saved = fitted.load_chain(spark, arrivals.CLEANING_STEPS, model)
    parts = [saved.apply(later.where(F.pmod(F.dayofmonth(PICKUP), F.lit(3)) == k)).collect() for k in range(3)]
    assert len(whole) > 100 and all(parts)
    assert_same_rows(whole, [r for part in parts for r in part])
    new_group = later.limit(1).withColumns({"rate_type": F.lit("never seen"), "extra": F.lit(None).cast("double"),
                                            "payment_type": F.lit("never seen"), "tip_amount": F.lit(1e6)})
    row = saved.apply(new_group).first()
    assert row["extra"] == 0.0 and row["tip_amount"] is None and row["total_amount"] is None


def test_other_steps_are_refused(spark, data_root, scratch):
    fitted.fit_chain(green_raw(spark, f"{data_root}/sf0.001"), arrivals.CLEANING_STEPS[:2], f"{scratch}/short_model")
    with pytest.raises(ValueError, match="other steps"):
        fitted.load_chain(spark, arrivals.CLEANING_STEPS, f"{scratch}/short_model")


def test_ledger_amounts_follow_on(spark, data_root):
    rows = {(r.step, r.column_name): r for r in arrivals.green_repair_report(spark, f"{data_root}/sf0.01").collect()}
    last = {}
    for step in arrivals.CLEANING_STEPS:
        for c in step.columns:
            if r := rows.get((step.name, c)):
                assert last.get(c) in (None, r.amount_before)
                last[c] = r.amount_after
