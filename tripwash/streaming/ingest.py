"""Continuous ingest of raw green trip files.

Both jobs read arriving parquet files as a file stream (declared types,
optional file-name glob), parse the timestamps and drop exact repeats
*across the whole stream* with ``dropDuplicates``, whose seen-row state lives
in the state store (RocksDB when the session is built with
``tripwash.session.build_session``) and is checkpointed with the offsets.
Progress, state and output commits are recorded in the checkpoint folder,
so a restarted query resumes where it stopped: nothing is lost and nothing
is written twice.

No watermark is used on purpose: a late row must still be counted, so the
repeat check has to remember every row it has seen.

Streaming deduplication sends every copy of a row to the state partition
of that row, with no map-side combine.  So that a hot group of copies
(which may be a large share of a micro-batch) never lands on one task, the
jobs first collapse copies within each micro-batch with a batch
``dropDuplicates`` (partial aggregation before the shuffle) into a staging
table, one idempotent partition per batch; the stateful cross-batch check
then sees at most one copy per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tripwash.functions.columns import quoted
from tripwash.functions.dates import in_window, month_window
from tripwash.operators import clean
from tripwash.plans.green_clean import DROPOFF, PICKUP
from tripwash.plans.green_raw_jobs import IN_PERIOD_ROWS_SQL, PARSED_TIMESTAMPS_SQL
from tripwash.plans.periods import DEFAULT_PERIOD
from tripwash.session import fresh_work_dir
from tripwash.sources import fs
from tripwash.sources.schemas import GREEN_RAW_SCHEMA


def trip_stream(spark: SparkSession, source_dir: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw green trip files arriving in ``source_dir`` as a parsed stream.

    Each file may name its columns as "Passenger Count" or "passenger_count",
    in any case: both spellings are read, and the one that a file lacks is
    null there.
    """
    spaced = {f.name: f.name.replace("_", " ") for f in GREEN_RAW_SCHEMA if "_" in f.name}
    reader = spark.readStream.schema(StructType([
        *GREEN_RAW_SCHEMA.fields,
        *(StructField(spaced[f.name], f.dataType) for f in GREEN_RAW_SCHEMA if f.name in spaced)]))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(source_dir).select([
        F.coalesce(f.name, quoted(spaced[f.name])).alias(f.name) if f.name in spaced else f.name
        for f in GREEN_RAW_SCHEMA])
    return clean.parse_timestamps(raw, [PICKUP, DROPOFF])


def trip_table_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The green trip table of ``base_dir`` as a stream, whether it is one
    file or a folder of files."""
    name = "green_trips.parquet"
    if fs.is_folder(spark, f"{base_dir}/{name}"):
        return trip_stream(spark, f"{base_dir}/{name}")
    return trip_stream(spark, base_dir, glob=name)


def _write_batch_distinct(stage_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Rewriting this batch's own partition makes a replay idempotent.
        (batch.dropDuplicates().withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(stage_dir))
    return write


def start_batch_distinct(stream: DataFrame, stage_dir: str, checkpoint_dir: str,
                         available_now: bool = True):
    """Collapse exact copies within each micro-batch into ``stage_dir``."""
    writer = (stream.writeStream.foreachBatch(_write_batch_distinct(stage_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def staged_stream(spark: SparkSession, stage_dir: str, schema) -> DataFrame:
    """The per-batch distinct rows as a stream (the batch column dropped)."""
    staged = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
    return spark.readStream.schema(staged).parquet(stage_dir).drop("batch_id")


def start_trip_ingest(stream: DataFrame, period: tuple[int, int], output_dir: str,
                      checkpoint_dir: str, available_now: bool = True):
    """Keep the month's trips, drop repeats across the stream and append
    new rows to a parquet table (exactly-once file sink).

    Runs as two queries: per-batch distinct rows into a staging table under
    ``checkpoint_dir``, then the stateful cross-batch repeat check over the
    staged rows.  Returns the second query after the first finished (with
    ``available_now``) or started.
    """
    spark = stream.sparkSession
    start, end = month_window(*period)
    schema = stream.schema
    stage_dir = f"{checkpoint_dir}/batch_distinct"
    if not available_now:  # the second query watches the folder from the start
        fs.make_folder(spark, stage_dir)
    first = start_batch_distinct(stream.where(in_window(F.col(PICKUP), start, end)), stage_dir,
                                 f"{checkpoint_dir}/batch_distinct_progress", available_now)
    if available_now:
        first.awaitTermination()
        if not _has_files(spark, stage_dir):
            return first
    kept = staged_stream(spark, stage_dir, schema).dropDuplicates()
    writer = (kept.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{checkpoint_dir}/ingest_progress"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(output_dir)


def _has_files(spark: SparkSession, path: str) -> bool:
    return fs.exists(spark, path)


def _write_increments(output_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Rewriting this batch's own partition makes a replay after a
        # failure idempotent.
        (batch.groupBy(F.to_date(PICKUP).alias("pickup_date"))
         .agg(F.count(F.lit(1)).alias("trip_count"))
         .withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(output_dir))
    return write


def start_daily_counts(stream: DataFrame, increments_dir: str, checkpoint_dir: str,
                       available_now: bool = True):
    """Count distinct trips per pickup date as rows arrive; each micro-batch
    appends per-date increments of its newly seen rows (after the same
    per-batch collapse of copies as :func:`start_trip_ingest`)."""
    spark = stream.sparkSession
    schema = stream.schema
    stage_dir = f"{checkpoint_dir}/batch_distinct"
    if not available_now:
        fs.make_folder(spark, stage_dir)
    first = start_batch_distinct(stream, stage_dir, f"{checkpoint_dir}/batch_distinct_progress",
                                 available_now)
    if available_now:
        first.awaitTermination()
        if not _has_files(spark, stage_dir):
            return first
    fresh = staged_stream(spark, stage_dir, schema).dropDuplicates()
    writer = (fresh.writeStream.foreachBatch(_write_increments(increments_dir))
              .option("checkpointLocation", f"{checkpoint_dir}/count_progress"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def daily_counts_table(spark: SparkSession, increments_dir: str) -> DataFrame:
    """The up-to-date result: increments summed per pickup date; no rows
    before the first trip arrived."""
    columns = "pickup_date date, trip_count long"
    if not fs.exists(spark, increments_dir):
        return spark.createDataFrame([], columns)
    return (spark.read.schema(columns).parquet(increments_dir).groupBy("pickup_date")
            .agg(F.sum("trip_count").cast("bigint").alias("trip_count")))


# ---------------------------------------------------------------- jobs

def streaming_trip_ingest(spark: SparkSession, base_dir: str,
                          period: tuple[int, int] = DEFAULT_PERIOD, run_dir: str | None = None) -> DataFrame:
    """Ingest the green trip files of ``base_dir`` as a stream and return
    the resulting table; with the ``run_dir`` of an earlier run, only files
    that arrived since are read."""
    stream = trip_table_stream(spark, base_dir)
    run_dir = run_dir or fresh_work_dir(spark, "stream_ingest")
    query = start_trip_ingest(stream, period, f"{run_dir}/trips", f"{run_dir}/checkpoint")
    query.awaitTermination()
    if not fs.exists(spark, f"{run_dir}/trips"):  # no trip of the month has arrived yet
        return spark.createDataFrame([], stream.schema)
    return spark.read.schema(stream.schema).parquet(f"{run_dir}/trips")


def streaming_daily_trip_counts(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Trips per pickup date, kept current as green trip files arrive; a
    ``run_dir`` continues an earlier run."""
    stream = trip_table_stream(spark, base_dir)
    run_dir = run_dir or fresh_work_dir(spark, "stream_daily")
    query = start_daily_counts(stream, f"{run_dir}/increments", f"{run_dir}/checkpoint")
    query.awaitTermination()
    return daily_counts_table(spark, f"{run_dir}/increments")


# ---------------------------------------------------------------- SQL statements of the results

DISTINCT_IN_PERIOD_SQL = "SELECT DISTINCT * FROM (" + IN_PERIOD_ROWS_SQL + ")"

DAILY_DISTINCT_TRIPS_SQL = ("SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trip_count "
                            "FROM (SELECT DISTINCT * FROM (" + PARSED_TIMESTAMPS_SQL + ")) GROUP BY 1")
