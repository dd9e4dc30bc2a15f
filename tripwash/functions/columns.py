"""Column naming and selection by type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType, ShortType, StringType

NUMERIC_TYPES = (DoubleType, FloatType, IntegerType, LongType, ShortType)


def normalized_name(name: str) -> str:
    """Lower-case a column name and turn each space into an underscore.

    Every other character (dots, commas, hyphens, accents) is kept.
    """
    return name.lower().replace(" ", "_")


def quoted(name: str) -> str:
    """Backtick-quote a name so dots and commas in it are not parsed."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """``F.col`` for a name that may contain dots, commas or spaces."""
    return F.col(quoted(name))


def columns_of_type(df: DataFrame, *types) -> list[str]:
    """Names of the columns whose data type is one of ``types`` (classes)."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, types)]


def double_columns(df: DataFrame) -> list[str]:
    return columns_of_type(df, DoubleType)


def numeric_columns(df: DataFrame) -> list[str]:
    return columns_of_type(df, *NUMERIC_TYPES)


def string_columns(df: DataFrame) -> list[str]:
    return columns_of_type(df, StringType)


def as_text(c: Column) -> Column:
    """Value as text: strings unchanged, doubles in shortest round-trip form
    with at least one fractional digit (``3.0``, ``5.76``)."""
    return c.cast("string")
