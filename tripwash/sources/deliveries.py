"""Loading deliveries: several CSV files with headers of their own.

Files are trusted by column name only.  Each file's header is read and judged
first; files with the same header are then read together, so the number of scans follows
the number of different headers, not of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripwash.functions.columns import normalized_name, quoted
from tripwash.sources import fs
from tripwash.sources.files import CSV_OPTIONS, read_csv


def header_fault(header: list[str], schema: StructType) -> str | None:
    """Why a file with this header cannot be loaded, or None."""
    names = [normalized_name(h) for h in header]
    twice = sorted({n for n in names if names.count(n) > 1})
    if twice:
        return f"several columns named {', '.join(twice)}"
    missing = [f.name for f in schema.fields if f.name not in names]
    return f"no column {', '.join(missing)}" if missing else None


def read_header(spark: SparkSession, path: str) -> list[str]:
    """The first line's fields, exactly as written."""
    lines = spark.read.options(**CSV_OPTIONS | {"header": "false"}).csv(path).take(1)
    return [value or "" for value in lines[0]] if lines else []


def load_delivery(spark: SparkSession, folder: str, schema: StructType, target: str) -> DataFrame:
    """The distinct rows of all sound files below ``folder``, written to
    ``target``/rows.

    Columns are matched by normalised name, so their order and spelling may
    differ between files; other columns are left out, and an empty text is a missing one.  A
    file that lacks a column or names one twice is rejected whole and recorded
    with the reason in ``target``/rejected (file, reason).  A file that arrives
    again adds nothing.  A value that is not of its column's type fails the load.
    """
    headers: dict[tuple[str, ...], list[str]] = {}
    rejected = []
    for path in fs.files_below(spark, folder, ".csv"):
        header = read_header(spark, path)
        if fault := header_fault(header, schema):
            rejected.append((path, fault))
        else:
            headers.setdefault(tuple(header), []).append(path)
    spark.createDataFrame(rejected, "file string, reason string").coalesce(1).write.parquet(f"{target}/rejected")

    kinds = {f.name: f.dataType for f in schema.fields}
    rows = spark.createDataFrame([], schema)
    for header, paths in headers.items():
        names = [normalized_name(h) for h in header]
        stored = StructType([StructField(n, kinds.get(n, StringType())) for n in names])
        part = read_csv(spark, paths, stored)
        rows = rows.unionByName(part.select([
            (F.nullif(part[quoted(f.name)], F.lit("")) if isinstance(f.dataType, StringType) else part[quoted(f.name)])
            .alias(f.name) for f in schema.fields]))
    rows.dropDuplicates().write.parquet(f"{target}/rows")
    return spark.read.schema(schema).parquet(f"{target}/rows")
