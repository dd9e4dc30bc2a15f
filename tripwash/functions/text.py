"""Text rules used by the cleaning and the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"


def collapse_unknown(c: Column, token: str = UNKNOWN) -> Column:
    """Any text containing ``token`` (case-sensitive) becomes exactly ``token``."""
    return F.when(c.contains(token), F.lit(token)).otherwise(c)


def city_of(location: Column) -> Column:
    """The text before the first comma of a ``Borough,Zone`` location, or
    the whole text when it has no comma."""
    return F.split_part(location, F.lit(","), F.lit(1))


def mentions_unknown(c: Column) -> Column:
    """True when the text contains 'unknown' in any letter case."""
    return F.lower(c).contains("unknown")
