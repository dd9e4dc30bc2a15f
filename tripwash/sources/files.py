"""CSV and parquet sources and sinks with the guards the cleaning jobs need."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tripwash.functions.columns import quoted
from tripwash.sources import fs

# spaces around a text belong to it, in both directions
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# a text may hold line breaks, so a file is read as a whole and written files stay small
ROWS_PER_CSV_FILE = 1_000_000


def csv_ready(df: DataFrame) -> DataFrame:
    """Arrays become JSON text (``["2029-12-24","2029-12-30"]``): CSV and
    JDBC targets have no array type."""
    return df.select([
        F.to_json(df[quoted(f.name)]).alias(f.name) if isinstance(f.dataType, ArrayType)
        else df[quoted(f.name)]
        for f in df.schema.fields
    ])


def csv_schema(schema: StructType) -> StructType:
    """The schema a :func:`csv_ready` table reads back with."""
    return StructType([
        StructField(f.name, StringType(), True) if isinstance(f.dataType, ArrayType) else f
        for f in schema.fields
    ])


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV with a header row and no index column; fields holding commas
    or quotes are quoted, nulls are empty fields."""
    (csv_ready(df).write.mode(mode).options(**CSV_OPTIONS).option("maxRecordsPerFile", ROWS_PER_CSV_FILE).csv(path))


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType) -> DataFrame:
    """Read CSV with a header and a declared schema; never infers types and
    fails on a malformed record instead of nulling it."""
    return (spark.read.options(**CSV_OPTIONS, mode="FAILFAST", multiLine="true")
            .schema(schema).csv(path))


def write_parquet_if_absent(df: DataFrame, path: str) -> None:
    """Write parquet unless something already exists at ``path``."""
    df.write.mode("ignore").parquet(path)


def save_table_if_absent(df: DataFrame, table: str, location: str | None = None) -> None:
    """Create and load a catalog table only if it does not exist yet; an
    existing table is neither appended to nor replaced."""
    writer = df.write.mode("ignore").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(table)


def reuse_stage_output(spark: SparkSession, path: str,
                       compute: Callable[[], DataFrame]) -> DataFrame:
    """Return the saved output of a stage when a complete copy exists.

    Otherwise compute the stage, write it (replacing any partial copy left by
    an interrupted run) and return what was written.  A copy counts as
    complete only once its ``_SUCCESS`` marker exists, which Spark writes
    after the whole job committed.
    """
    if not fs.is_complete(spark, path):
        compute().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def overwrite_month_partitions(df: DataFrame, path: str, ts_col: str) -> None:
    """Store trips partitioned by pickup year and month; a rewrite replaces
    only the months present in ``df`` and keeps every other month."""
    (df.withColumns({"pickup_year": F.year(ts_col), "pickup_month": F.month(ts_col)})
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("pickup_year", "pickup_month").parquet(path))
