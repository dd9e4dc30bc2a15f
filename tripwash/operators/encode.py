"""Discretisation and categorical encodings, with their lookup records."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwash.functions.columns import col, quoted
from tripwash.operators.indexing import add_row_index
from tripwash.operators.stats import (bounded_rows, broadcast_limit, join_small, join_table, one_row,
                                      small_table)

AuditRow = tuple[str, str, str]


# ---------------------------------------------------------------- bins

def fit_ranges(df: DataFrame, columns: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Minimum and maximum of several columns in one pass."""
    row = one_row(df.agg(*[F.min(col(c)).alias(f"lo{i}") for i, c in enumerate(columns)],
                         *[F.max(col(c)).alias(f"hi{i}") for i, c in enumerate(columns)]))
    return {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(columns)}


def fit_range(df: DataFrame, column: str) -> tuple[float | None, float | None]:
    return fit_ranges(df, [column])[column]


def inner_edges(lo: float | None, hi: float | None, bins: int) -> list[float]:
    """The edges between ``bins`` equal-width bins over ``[lo, hi]``."""
    return [] if lo is None else [lo + i * ((hi - lo) / bins) for i in range(1, bins)]


def equal_width_bin(x: Column, lo: float | None, hi: float | None, bins: int) -> Column:
    """Right-closed equal-width bin 0..bins-1 over ``[lo, hi]``: the number
    of interior edges ``lo + i*(hi-lo)/bins`` (i = 1..bins-1) strictly below
    the value, so the minimum is in bin 0.  A constant column falls in the
    middle bin; null stays null."""
    if lo is None:
        return F.lit(None).cast("int")
    if lo == hi:
        return F.when(x.isNotNull(), F.lit(bins // 2))
    expr = F.lit(0)
    for edge in inner_edges(lo, hi, bins):
        expr = expr + (x > F.lit(edge)).cast("int")
    return F.when(x.isNotNull(), expr).cast("int")


def equal_width_bins(df: DataFrame, column: str, labels: list[str],
                     suffix: str = "_range") -> tuple[DataFrame, list[AuditRow], tuple]:
    """Append ``<column>_range`` with ``len(labels)`` bins; returns the audit
    rows mapping each label to its bin number, and the fitted range."""
    lo, hi = fit_range(df, column)
    out = df.withColumn(column + suffix, equal_width_bin(col(column), lo, hi, len(labels)))
    return out, [(column + suffix, label, str(i)) for i, label in enumerate(labels)], (lo, hi)


# ---------------------------------------------------------------- maps

def map_encode(df: DataFrame, column: str, mapping: dict[str, int]) -> tuple[DataFrame, list[AuditRow]]:
    """Exact value -> int code; any other value (and null) becomes null."""
    expr = F.lit(None).cast("int")
    for key, code in reversed(list(mapping.items())):
        expr = F.when(col(column) == F.lit(key), F.lit(code)).otherwise(expr)
    out = df.select([expr.alias(c) if c == column else df[quoted(c)] for c in df.columns])
    return out, [(column, k, str(v)) for k, v in mapping.items()]


def indicator_name(column: str, value: str) -> str:
    """``<column>_<value>`` lower-cased, each run of non-alphanumerics made
    one underscore, end underscores dropped."""
    return re.sub(r"[\W_]+", "_", f"{column}_{value}".lower()).strip("_")


def one_hot(df: DataFrame, column: str, categories: list[str]) -> DataFrame:
    """Drop ``column`` and append one 0/1 int column per declared category,
    in sorted order.  Null or undeclared values give all zeros."""
    cats = sorted(categories)
    names = [indicator_name(column, v) for v in cats]
    if len(set(names)) != len(names):
        raise ValueError(f"indicator names collide for {column}: {names}")
    x = col(column)
    indicators = [F.coalesce(x == F.lit(v), F.lit(False)).cast("int").alias(n)
                  for v, n in zip(cats, names)]
    return df.select([df[quoted(c)] for c in df.columns if c != column] + indicators)


def one_hot_decode(labels: list[tuple[str, str]], default: str = "Unknown") -> Column:
    """Rebuild a label from indicator columns: ``labels`` = [(indicator
    column, label)], the first indicator equal to 1 wins."""
    expr = F.lit(default)
    for indicator, label in reversed(labels):
        expr = F.when(col(indicator) == F.lit(1), F.lit(label)).otherwise(expr)
    return expr


# ---------------------------------------------------------------- dictionaries

def shared_dictionary(df: DataFrame, columns: list[str], name: str = "value",
                      code: str = "code") -> DataFrame:
    """See :func:`shared_dictionary_table`; returns the table only."""
    return shared_dictionary_table(df, columns, name, code)[0]


def shared_dictionary_table(df: DataFrame, columns: list[str], name: str = "value",
                            code: str = "code") -> tuple[DataFrame, bool]:
    """Sorted dictionary of the distinct non-null values of several columns
    together; ``code`` is the 0-based position in code-point order.

    A dictionary of proven small size is ranked on the driver; a larger one
    is ranked with the distributed row index, never in a single task.
    """
    values = None
    for c in columns:
        part = df.select(col(c).alias(name))
        values = part if values is None else values.unionByName(part)
    distinct = values.where(F.col(name).isNotNull()).distinct()
    rows = bounded_rows(distinct, broadcast_limit())
    if rows is not None:
        ordered = sorted(r[name] for r in rows)
        return df.sparkSession.createDataFrame(
            [(v, i) for i, v in enumerate(ordered)], f"`{name}` string, `{code}` int"), True
    return add_row_index(distinct, [name], code).select(name, F.col(code).cast("int").alias(code)), False


def shared_label_encode(df: DataFrame, columns: list[str], suffix: str = "_labels") -> DataFrame:
    """Append ``<column>_labels`` for each column, codes from one dictionary
    shared by all the columns (equal text gets equal codes everywhere)."""
    dictionary, is_local = shared_dictionary_table(df, columns)
    out = df
    for c in columns:
        codes = dictionary.select(F.col("value").alias(c), F.col("code").alias(c + suffix))
        out = join_table(out, codes, is_local, [c], "left")
    return out.select([col(c) for c in df.columns] + [col(c + suffix) for c in columns])


def frequency_dictionary(df: DataFrame, columns: list[str]) -> DataFrame:
    """See :func:`frequency_dictionary_table`; returns the table only."""
    return frequency_dictionary_table(df, columns)[0]


def frequency_dictionary_table(df: DataFrame, columns: list[str]) -> tuple[DataFrame, bool]:
    """``(column_name, original_value, label_after_encoding)``: per column,
    values ranked by row count descending, ties by text ascending; the code
    is rank - 1 as a double.

    Value counts come from one grouped aggregate over all the columns.  A
    dictionary of proven small size is ranked on the driver; a larger one
    gets ranks from a distributed row index over (column, -count, value)
    minus each column's first index.
    """
    pairs = df.select([col(c).alias(c) for c in columns]).unpivot(
        [], [quoted(c) for c in columns], "column_name", "original_value")
    counts = (pairs.where(F.col("original_value").isNotNull())
              .groupBy("column_name", "original_value").count())
    schema = "column_name string, original_value string, label_after_encoding double"
    rows = bounded_rows(counts, broadcast_limit())
    if rows is not None:
        ranked = sorted(rows, key=lambda r: (r["column_name"], -r["count"], r["original_value"]))
        out, position, current = [], 0, None
        for r in ranked:
            position = 0 if r["column_name"] != current else position + 1
            current = r["column_name"]
            out.append((r["column_name"], r["original_value"], float(position)))
        return df.sparkSession.createDataFrame(out, schema), True
    ranked = add_row_index(counts.withColumn("__neg", -F.col("count")),
                           ["column_name", "__neg", "original_value"], "__idx")
    firsts = ranked.groupBy("column_name").agg(F.min("__idx").alias("__first"))
    return (join_small(ranked, firsts, ["column_name"], "inner")
            .select("column_name", "original_value",
                    (F.col("__idx") - F.col("__first")).cast("double").alias("label_after_encoding"))), False


def apply_dictionary(df: DataFrame, dictionary: DataFrame, columns: list[str],
                     is_local: bool | None = None) -> DataFrame:
    """Replace each listed column by its code from a frequency dictionary;
    ``is_local`` says the dictionary is already a collected local table
    (None: check its size here)."""
    if is_local is None:
        dictionary, is_local = small_table(dictionary)
    out = df
    for c in columns:
        codes = dictionary.where(F.col("column_name") == F.lit(c)).select(
            F.col("original_value").alias(c), F.col("label_after_encoding").alias(f"__code_{c}"))
        out = join_table(out, codes, is_local, [c], "left")
    return out.select([F.col(f"__code_{c}").alias(c) if c in columns else col(c) for c in df.columns])
