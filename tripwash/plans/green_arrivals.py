"""Green trips cleaned step by step with saved statistics.

The monthly cleaning fits everything on the month it cleans.  These jobs use the
same rules as a chain of steps whose statistics are saved: later arrivals are
cleaned with them as they come, and a ledger shows what every step changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripwash.functions.dates import month_window
from tripwash.operators import clean, fitted, impute
from tripwash.plans.green_clean import DROPOFF, GROUP_KEYS, PICKUP
from tripwash.plans.periods import DEFAULT_PERIOD
from tripwash.session import fresh_work_dir
from tripwash.sources.schemas import GREEN_MEASURES, TOTAL_PARTS
from tripwash.sources.tables import green_raw

DEFAULT_CUTOFF = dt.datetime(2029, 12, 25)


def _corrected(df: DataFrame) -> DataFrame:
    df = clean.replace_values(df, "payment_type", {"Uknown": "Unknown"})
    return clean.replace_values(df, "passenger_count", {333.0: 3.0})


CLEANING_STEPS = [
    fitted.fixed_step("abs_measures", GREEN_MEASURES, lambda df: clean.abs_measures(df, GREEN_MEASURES)),
    fitted.fixed_step("replace_values", ["payment_type", "passenger_count"], _corrected),
    fitted.fixed_step("impute_constant", ["congestion_surcharge", "ehail_fee"],
                      lambda df: impute.fill_constant(df, {"congestion_surcharge": 0.0, "ehail_fee": 0.0})),
    fitted.group_median_fill("impute_group_median", "extra", GROUP_KEYS, 0.0),
    fitted.mode_fill("impute_mode", ["payment_type", "passenger_count", "store_and_fwd_flag"]),
    fitted.inlier_median_repair("repair_inlier_median", "passenger_count", 4),
    fitted.off_median_repair("repair_off_median", "mta_tax", 4),
    fitted.group_median_repair("repair_group_median", "extra", ["rate_type", "payment_type"], 3),
    fitted.group_trimmed_mean_repair("repair_group_trimmed_mean", "tip_amount", "payment_type", 3, 1),
    fitted.nonzero_mode_repair("repair_nonzero_mode", "tolls_amount", 3),
    fitted.trimmed_mean_repair("repair_trimmed_mean", "trip_distance", 5, 2),
    fitted.regression_repair("repair_regression", "trip_distance", "fare_amount", 0.8, 2),
    fitted.fixed_step("recompute_total", ["total_amount"],
                      lambda df: clean.recompute_total(df, "total_amount", TOTAL_PARTS)),
]


def _distinct_month(spark: SparkSession, base_dir: str, period: tuple[int, int], run_dir: str) -> DataFrame:
    """The month's distinct trips, written once for all passes over them."""
    df = clean.parse_timestamps(clean.dedup_rows(green_raw(spark, base_dir)), [PICKUP, DROPOFF])
    clean.keep_period(df, PICKUP, *month_window(*period)).write.parquet(f"{run_dir}/month")
    return spark.read.parquet(f"{run_dir}/month")


def green_clean_arrivals(spark: SparkSession, base_dir: str, period: tuple[int, int] = DEFAULT_PERIOD,
                         cutoff: dt.datetime = DEFAULT_CUTOFF, model_dir: str | None = None) -> DataFrame:
    """Trips picked up from ``cutoff`` on, cleaned with what the month's
    earlier trips taught.

    The statistics are saved in ``model_dir`` (a new folder by default), which
    ``fitted.load_chain`` reads for later deliveries.  No arrival affects another.
    """
    run_dir = fresh_work_dir(spark, "green_arrivals")
    month, (start, end) = _distinct_month(spark, base_dir, period, run_dir), month_window(*period)
    target = model_dir or f"{run_dir}/model"
    fitted.fit_chain(clean.keep_period(month, PICKUP, start, cutoff), CLEANING_STEPS, target)
    saved = fitted.load_chain(spark, CLEANING_STEPS, target)
    return saved.apply(clean.keep_period(month, PICKUP, cutoff, end))


def green_repair_report(spark: SparkSession, base_dir: str, period: tuple[int, int] = DEFAULT_PERIOD) -> DataFrame:
    """How many values each cleaning step changed in the month, per column,
    and the column's sum before and after it."""
    run_dir = fresh_work_dir(spark, "green_repair_report")
    month = _distinct_month(spark, base_dir, period, run_dir)
    return fitted.fit_chain(month, CLEANING_STEPS, f"{run_dir}/model").changes(month)
