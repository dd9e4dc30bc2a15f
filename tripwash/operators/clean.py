"""Row filters and value corrections.  All are narrow (no shuffle) except
the two deduplications, which hash-partition on the row or its key."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwash.functions.columns import col, double_columns, quoted, string_columns
from tripwash.functions.dates import in_window, parse_timestamp
from tripwash.functions.text import UNKNOWN, collapse_unknown


def _replace_columns(df: DataFrame, new: dict) -> DataFrame:
    """Replace columns in place, keeping the column order."""
    return df.select([new[c].alias(c) if c in new else df[quoted(c)] for c in df.columns])


def select_preview(df: DataFrame, columns: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows (in scan order) of a projection, for inspection."""
    return df.select([col(c) for c in columns]).limit(n)


def dedup_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row; nulls equal nulls, -0.0 equals 0.0."""
    return df.dropDuplicates()


def dedup_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One whole row per distinct key; which member survives is unspecified."""
    return df.dropDuplicates(keys)


def negative_rows(df: DataFrame, measures: list[str]) -> DataFrame:
    """Rows where any measure is below 0 (null and -0.0 are not negative).

    Written as a disjunction of plain comparisons so the scan can push it
    down and skip row groups whose minimums are all non-negative.
    """
    cond = None
    for m in measures:
        term = col(m) < F.lit(0.0)
        cond = term if cond is None else cond | term
    return df.where(cond)


def abs_measures(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Absolute value of every double column (or of ``columns``)."""
    columns = double_columns(df) if columns is None else columns
    return _replace_columns(df, {c: F.abs(col(c)) for c in columns})


def replace_values(df: DataFrame, column: str, mapping: dict) -> DataFrame:
    """Exact substitution of individual values; everything else unchanged."""
    expr = col(column)
    for old, new in mapping.items():
        expr = F.when(col(column) == F.lit(old), F.lit(new)).otherwise(expr)
    return _replace_columns(df, {column: expr})


def parse_timestamps(df: DataFrame, columns: list[str]) -> DataFrame:
    """Parse timestamp text columns; malformed text fails the job."""
    return _replace_columns(df, {c: parse_timestamp(col(c)) for c in columns})


def keep_period(df: DataFrame, ts: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows with ``start <= ts < end``; a null timestamp is dropped."""
    return df.where(in_window(col(ts), start, end))


def out_of_period_rows(df: DataFrame, ts: str, start: dt.datetime,
                       end: dt.datetime) -> DataFrame:
    """The complement of :func:`keep_period`, null timestamps included."""
    return df.where(~F.coalesce(in_window(col(ts), start, end), F.lit(False)))


def same_location_trips(df: DataFrame, a: str, b: str) -> DataFrame:
    """Rows where two text columns are both present and exactly equal."""
    return df.where(col(a) == col(b))


def collapse_unknown_text(df: DataFrame, token: str = UNKNOWN) -> DataFrame:
    """In every string column, text containing ``token`` becomes ``token``."""
    return _replace_columns(df, {c: collapse_unknown(col(c), token) for c in string_columns(df)})


def recompute_total(df: DataFrame, total: str, parts: list[str]) -> DataFrame:
    """``total`` = the sum of ``parts`` in order, unrounded; a null part
    gives a null total."""
    s = col(parts[0])
    for p in parts[1:]:
        s = s + col(p)
    return _replace_columns(df, {total: s})
