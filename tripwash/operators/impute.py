"""Missing-value imputation.  Fitted values (modes, group medians) come from
one aggregate; filling is a projection or a size-checked broadcast join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwash.functions.columns import col, numeric_columns, quoted, string_columns
from tripwash.functions.text import UNKNOWN
from tripwash.operators.stats import join_small, one_row


def fill_constant(df: DataFrame, fills: dict[str, object]) -> DataFrame:
    """Fill nulls of each named column with a constant."""
    return df.fillna(fills)


def group_medians(df: DataFrame, column: str, keys: list[str], name: str = "median") -> DataFrame:
    """Exact median of ``column`` per group of non-null ``keys``."""
    return (df.where(F.greatest(*[col(k).isNull() for k in keys]) == F.lit(False))
            .groupBy(*[col(k).alias(k) for k in keys])
            .agg(F.median(col(column)).alias(name)))


def impute_group_median(df: DataFrame, column: str, keys: list[str],
                        fallback: float = 0.0) -> DataFrame:
    """A null takes its group's median, else ``fallback``; a row with a null
    key never matches a group (plain equi-join) and falls through."""
    medians = group_medians(df, column, keys, "__group_median")
    joined = join_small(df, medians, keys, "left")
    filled = F.coalesce(col(column), F.col("__group_median"), F.lit(fallback))
    return joined.select([filled.alias(c) if c == column else joined[quoted(c)]
                          for c in df.columns])


def modes(df: DataFrame, columns: list[str]) -> dict[str, object]:
    """Most frequent non-null value of each column, the smallest on ties."""
    row = one_row(df.agg(*[F.mode(col(c), deterministic=True).alias(f"m{i}")
                           for i, c in enumerate(columns)]))
    return {c: row[f"m{i}"] for i, c in enumerate(columns)}


def impute_mode(df: DataFrame, columns: list[str]) -> tuple[DataFrame, dict[str, object]]:
    """Fill each column's nulls with its mode; returns the modes used."""
    fitted = modes(df, columns)
    fills = {c: v for c, v in fitted.items() if v is not None}
    return (df.fillna(fills) if fills else df), fitted


def fill_numeric_zero(df: DataFrame) -> DataFrame:
    """Every null in a numeric column becomes 0."""
    cols = numeric_columns(df)
    return df.fillna(0, subset=cols) if cols else df


def fill_string_unknown(df: DataFrame, token: str = UNKNOWN) -> DataFrame:
    """Every null in a string column becomes ``token``."""
    cols = string_columns(df)
    return df.fillna(token, subset=cols) if cols else df
