"""Source and sink jobs: CSV and parquet round trips, guarded writes,
catalog tables, row numbering, stage reuse and month partitions."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwash.operators import clean
from tripwash.operators.indexing import add_row_index
from tripwash.plans.green_clean import audit_lookup_from, green_cleaning
from tripwash.plans.yellow_clean import frequency_encode
from tripwash.session import fresh_work_dir
from tripwash.sources import files
from tripwash.sources.schemas import GREEN_CLEAN_SCHEMA, GREEN_RAW_SCHEMA, YELLOW_SCHEMA
from tripwash.sources.tables import green_clean, green_raw, read_table, yellow_raw


def scan_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the raw green trips as a CSV file, then read it back with the
    declared schema (header, quoted commas, empty fields as null)."""
    target = fresh_work_dir(spark, "scan_csv")
    files.write_csv(read_table(spark, base_dir, "green_trips"), target)
    return files.read_csv(spark, target, GREEN_RAW_SCHEMA)


def scan_parquet(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw yellow parquet table as stored."""
    return read_table(spark, base_dir, "yellow_trips")


def sink_csv(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """The cleaned green trips written as CSV (date_range as JSON text) and
    read back with their types; the audit lookup of the green cleaning and
    the code table of the yellow trips are written beside them."""
    target = target or fresh_work_dir(spark, "sink_csv")
    files.write_csv(green_clean(spark, base_dir), f"{target}/trips")
    files.write_csv(audit_lookup_from(green_cleaning(spark, base_dir).base()), f"{target}/audit_lookup")
    files.write_csv(frequency_encode(yellow_raw(spark, base_dir))[1], f"{target}/label_lookup")
    return files.read_csv(spark, f"{target}/trips", files.csv_schema(GREEN_CLEAN_SCHEMA))


def sink_parquet(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Yellow trips written as parquet unless the target exists; returns
    what the target holds afterwards.  Without a target, a new folder."""
    target = target or fresh_work_dir(spark, "sink_parquet")
    files.write_parquet_if_absent(yellow_raw(spark, base_dir), target)
    return spark.read.schema(YELLOW_SCHEMA).parquet(target)


def sink_table_if_absent(spark: SparkSession, base_dir: str, name: str | None = None) -> DataFrame:
    """The coordinate cache loaded into a catalog table, created only if
    absent; returns the table's rows after the run.  Without a name, a new
    table."""
    name = name or f"zone_coordinates_{uuid.uuid4().hex[:12]}"
    location = fresh_work_dir(spark, "tables") + f"/{name}"
    files.save_table_if_absent(read_table(spark, base_dir, "zone_coordinates"), name, location)
    return spark.table(name)


def row_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense 0-based index of the cleaned trips in row-key order."""
    return add_row_index(green_clean(spark, base_dir).select("trip_index"), ["trip_index"], "index")


def reuse_stage_output(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """The deduplication stage read from its saved copy below ``run_dir``
    when complete, otherwise computed and saved."""
    target = (run_dir or fresh_work_dir(spark, "stage")) + "/dedup_rows"

    def compute() -> DataFrame:
        return clean.dedup_rows(green_raw(spark, base_dir))

    return files.reuse_stage_output(spark, target, compute)


def month_partition_overwrite(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned trips written twice into a year/month-partitioned table;
    the second write replaces exactly the months it contains."""
    target = fresh_work_dir(spark, "monthly")
    df = green_clean(spark, base_dir)
    files.overwrite_month_partitions(df, target, "lpep_pickup_datetime")
    files.overwrite_month_partitions(df, target, "lpep_pickup_datetime")
    out = spark.read.parquet(target)
    return out.select(*df.columns, F.col("pickup_year").cast("int"), F.col("pickup_month").cast("int"))


def publish_if_absent(spark: SparkSession, trips: DataFrame, lookup: DataFrame | None,
                      trips_table: str, lookup_table: str, root: str) -> DataFrame:
    """Load the trips (with a leading 0-based ``index``) and the audit
    lookup into catalog tables, each only if absent; returns the trips
    table as it stands."""
    if not spark.catalog.tableExists(trips_table):
        indexed = add_row_index(trips, ["trip_index"], "index")
        files.save_table_if_absent(indexed.select("index", *trips.columns), trips_table,
                                   f"{root}/{trips_table}")
    if lookup is not None:
        files.save_table_if_absent(lookup, lookup_table, f"{root}/{lookup_table}")
    return spark.table(trips_table)


def green_publish_tables(spark: SparkSession, base_dir: str, suffix: str | None = None) -> DataFrame:
    """Publish the cleaned trips and the audit lookup as the tables
    ``green_trips_<suffix>`` and ``green_lookup_<suffix>``; a second run
    leaves both untouched.  Without a suffix, new tables."""
    suffix = suffix or uuid.uuid4().hex[:12]
    root = fresh_work_dir(spark, "published")
    lookup = None
    if not spark.catalog.tableExists(f"green_lookup_{suffix}"):
        lookup = audit_lookup_from(green_cleaning(spark, base_dir, run_dir=root + "/run").base())
    return publish_if_absent(spark, green_clean(spark, base_dir), lookup, f"green_trips_{suffix}",
                             f"green_lookup_{suffix}", root)


# ---------------------------------------------------------------- SQL statements of the results

RAW_GREEN_SQL = "SELECT * FROM green_trips"
RAW_YELLOW_SQL = "SELECT * FROM yellow_trips"
CACHE_ROWS_SQL = "SELECT * FROM zone_coordinates"
CLEAN_AS_TEXT_SQL = "SELECT * REPLACE (CAST(to_json(date_range) AS VARCHAR) AS date_range) FROM green_trips_clean"
ROW_INDEX_SQL = ('SELECT trip_index, row_number() OVER (ORDER BY trip_index) - 1 AS "index" '
                 "FROM green_trips_clean")
MONTH_PARTITIONED_SQL = """SELECT *, CAST(year(lpep_pickup_datetime) AS INTEGER) AS pickup_year,
  CAST(month(lpep_pickup_datetime) AS INTEGER) AS pickup_month FROM green_trips_clean"""
