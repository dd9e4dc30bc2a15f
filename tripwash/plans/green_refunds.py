"""Settling refunds against the trips that they cancel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwash.functions.columns import col
from tripwash.session import fresh_work_dir
from tripwash.sources.schemas import GREEN_RAW_SCHEMA
from tripwash.sources.tables import green_raw

# A refund repeats its trip with these amounts negated.
REFUNDED = ["fare_amount", "extra", "mta_tax", "tip_amount", "improvement_surcharge", "total_amount"]


def settle_refunds(df: DataFrame, refunded: list[str], run_dir: str) -> tuple[DataFrame, DataFrame]:
    """(trips, open refunds) of the distinct rows: refunds leave together with
    the trips they cancel, and refunds without such a trip are returned apart.

    Turning a refund's amounts around makes it equal to its trip, so one
    grouping finds both the repeated rows and the pairs.  Nulls equal nulls.
    """
    refund = F.coalesce(col(refunded[0]) < 0, F.lit(False))
    turned = df.select(*[(F.when(refund, F.lit(0.0) - col(c)).otherwise(col(c)) if c in refunded else col(c)).alias(c)
                         for c in df.columns], refund.alias("__refund"))
    target = f"{run_dir}/settled"
    (turned.groupBy(*[col(c) for c in df.columns])
     .agg(F.bool_or("__refund").alias("__refunded"), F.bool_or(~F.col("__refund")).alias("__trip")).write.parquet(target))
    settled = df.sparkSession.read.parquet(target)
    trips = settled.where("__trip AND NOT __refunded").select(*[col(c) for c in df.columns])
    left_open = settled.where("__refunded AND NOT __trip").select(
        *[(F.lit(0.0) - col(c)).alias(c) if c in refunded else col(c) for c in df.columns])
    return trips, left_open


def green_refund_settlement(spark: SparkSession, base_dir: str, open_refunds_dir: str | None = None) -> DataFrame:
    """Distinct green trips without refunds and without the trips they cancel.

    Refunds that cancel no trip are written to ``open_refunds_dir``, by default
    beside the job's other output.
    """
    run_dir = fresh_work_dir(spark, "refund_settlement")
    trips, left_open = settle_refunds(green_raw(spark, base_dir), REFUNDED, run_dir)
    left_open.write.parquet(open_refunds_dir or f"{run_dir}/open_refunds")
    return trips


SETTLED_TRIPS_SQL = """WITH d AS (SELECT DISTINCT * FROM green_trips)
SELECT * FROM d WHERE coalesce(fare_amount >= 0, true) AND NOT EXISTS (
  SELECT 1 FROM d r WHERE r.fare_amount < 0 AND """ + " AND ".join(
    f"r.{f.name} IS NOT DISTINCT FROM {'-' if f.name in REFUNDED else ''}d.{f.name}" for f in GREEN_RAW_SCHEMA) + ")"
