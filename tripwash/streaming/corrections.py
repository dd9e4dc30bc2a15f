"""One current version of every green trip while its records keep arriving.

Records may be corrected, refunded or sent again, and they come in any order.  So the
store keeps every distinct record with the lowest number it came with, marked whether it
is its trip's current version.  It is laid out by pickup month: a batch
rewrites the months it touches as a new generation in a folder of its own and
leaves all others alone.  A batch that is replayed after a failure replaces its own
folder, so nothing is taken in twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwash.functions.columns import col
from tripwash.plans.green_clean import DROPOFF, PICKUP
from tripwash.session import fresh_work_dir
from tripwash.sources import fs
from tripwash.sources.schemas import GREEN_RECORDS_SCHEMA

TRIP = [PICKUP, "pu_location", DROPOFF, "do_location", "trip_distance"]
CONTENT = [name for name in GREEN_RECORDS_SCHEMA.names if name != "record_id"]


def _latest(spark: SparkSession, store: str, before: int | None = None, months: list[str] | None = None) -> DataFrame | None:
    """The newest generation of every month (or of ``months``), made before
    batch ``before``; None if there is none."""
    if not fs.exists(spark, store):
        return None
    saved = spark.read.schema(GREEN_RECORDS_SCHEMA.simpleString()[7:-1].replace(":", " ")
                              + ", current boolean, batch_id long, pickup_month string").parquet(store)
    if before is not None:
        saved = saved.where(F.col("batch_id") < before)
    newest = saved.groupBy("pickup_month").agg(F.max("batch_id").alias("batch_id")).collect()  # one row per month
    chosen: Column = F.lit(False)
    for r in newest:
        if months is None or r["pickup_month"] in months:
            chosen = chosen | ((F.col("pickup_month") == r["pickup_month"]) & (F.col("batch_id") == r["batch_id"]))
    return saved.where(chosen)


def merge_records(records: DataFrame) -> DataFrame:
    """Distinct records with their lowest number and whether each is current:
    the last one of its trip, unless that is a refund."""
    distinct = records.groupBy(*[col(c) for c in CONTENT]).agg(F.min("record_id").alias("record_id"))
    last = F.row_number().over(Window.partitionBy(*[col(c) for c in TRIP]).orderBy(F.desc("record_id"))) == 1
    return distinct.select(*GREEN_RECORDS_SCHEMA.names,
                           (last & F.coalesce(col("fare_amount") >= 0, F.lit(True))).alias("current"))


def take_in(store: str):
    """A batch function that merges arriving records into ``store``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, month = batch.sparkSession, F.coalesce(F.substring(PICKUP, 1, 7), F.lit("none"))
        batch = batch.select(GREEN_RECORDS_SCHEMA.names)
        months = [r[0] for r in batch.select(month).distinct().collect()]
        known = _latest(spark, store, batch_id, months)
        if known is not None:
            batch = batch.unionByName(known.select(GREEN_RECORDS_SCHEMA.names))
        (merge_records(batch).withColumn("pickup_month", month).write.mode("overwrite").partitionBy("pickup_month")
         .parquet(f"{store}/batch_id={batch_id}"))
    return write


def current_trips(spark: SparkSession, store: str) -> DataFrame:
    """The current record of every trip that was not refunded."""
    saved = _latest(spark, store)
    if saved is None:
        return spark.createDataFrame([], GREEN_RECORDS_SCHEMA)
    return saved.where("current").select(GREEN_RECORDS_SCHEMA.names)


def streaming_trip_corrections(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                               glob: str = "green_records.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Take in the record files of ``base_dir`` as a stream and return the
    current trips; with the ``run_dir`` of an earlier run, only files that
    arrived since are read."""
    run_dir = run_dir or fresh_work_dir(spark, "trip_corrections")
    reader = spark.readStream.schema(GREEN_RECORDS_SCHEMA).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    (reader.parquet(base_dir).writeStream.foreachBatch(take_in(f"{run_dir}/records"))
     .option("checkpointLocation", f"{run_dir}/progress").trigger(availableNow=True).start().awaitTermination())
    return current_trips(spark, f"{run_dir}/records")


CURRENT_TRIPS_SQL = f"""WITH d AS (SELECT min(record_id) AS record_id, {', '.join(CONTENT)} FROM green_records GROUP BY ALL)
SELECT * FROM d WHERE true QUALIFY row_number() OVER (PARTITION BY {', '.join(TRIP)} ORDER BY record_id DESC) = 1
  AND coalesce(fare_amount >= 0, true)"""
