"""Reading the trip tables of a data folder.

A data folder holds one parquet dataset per table, named ``<table>.parquet``.
Stored column names are matched in their normalised form ("Passenger Count"
is ``passenger_count``).  A file that lacks a declared column, holds it in
another type or has two names for it fails loudly; columns that no
declaration names are left out, and only those a query uses are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (ArrayType, DataType, DoubleType, FloatType, IntegerType, LongType, NullType,
                               ShortType, StructType)

from tripwash.functions.columns import normalized_name, quoted
from tripwash.sources.schemas import (GAZETTEER_SCHEMA, GREEN_CLEAN_SCHEMA, GREEN_RAW_SCHEMA,
                                      GREEN_RECORDS_SCHEMA, YELLOW_SCHEMA)

DECLARED = {
    "green_trips": GREEN_RAW_SCHEMA,
    "green_records": GREEN_RECORDS_SCHEMA,
    "yellow_trips": YELLOW_SCHEMA,
    "green_trips_clean": GREEN_CLEAN_SCHEMA,
    "zone_coordinates": GAZETTEER_SCHEMA,
    "zone_candidates": GAZETTEER_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Scan a parquet dataset, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column: lower case, each space turned into '_'.

    Fails when two names would collide, rather than returning a table with
    ambiguous columns.  Applying it twice equals applying it once.
    """
    new = [normalized_name(c) for c in df.columns]
    if len(set(new)) != len(new):
        dupes = sorted({n for n in new if new.count(n) > 1})
        raise ValueError(f"column names collide after normalisation: {dupes}")
    if new == df.columns:
        return df
    return df.select([df[quoted(old)].alias(n) for old, n in zip(df.columns, new)])


def conform(df: DataFrame, schema: StructType, source: str = "table") -> DataFrame:
    """The declared columns of ``df`` in declared order, found by their
    normalised names.  Narrower numbers are widened; nothing is parsed."""
    named = normalize_names(df)
    stored = {f.name: f.dataType for f in named.schema.fields}
    faults = [f"{f.name} is missing" if f.name not in stored else
              f"{f.name} is {stored[f.name].simpleString()}, not {f.dataType.simpleString()}"
              for f in schema.fields if f.name not in stored or not _fits(stored[f.name], f.dataType)]
    if faults:
        raise ValueError(f"{source}: {'; '.join(faults)}")
    return named.select([named[quoted(f.name)] if stored[f.name] == f.dataType
                         else named[quoted(f.name)].cast(f.dataType).alias(f.name) for f in schema.fields])


def _fits(stored: DataType, declared: DataType) -> bool:
    widths = [ShortType(), IntegerType(), LongType(), DoubleType()]
    if stored in widths and declared in widths:
        return widths.index(stored) <= widths.index(declared)
    return stored == declared or isinstance(stored, (NullType, FloatType)) and declared == DoubleType() \
        or isinstance(stored, ArrayType) and isinstance(declared, ArrayType) and stored.elementType == declared.elementType


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a named table of a data folder as declared."""
    path = table_path(base_dir, name)
    stored = read_parquet(spark, path)
    return conform(stored, DECLARED[name], path) if name in DECLARED else stored


def green_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw green trips with normalised names; timestamps still text."""
    return read_table(spark, base_dir, "green_trips")


def yellow_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw yellow trips with normalised names."""
    return read_table(spark, base_dir, "yellow_trips")


def green_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned, encoded green trip table."""
    return read_table(spark, base_dir, "green_trips_clean")
