"""The calendar month that the monthly jobs clean and report."""

from __future__ import annotations

# (year, month); every job that filters by month takes another one as ``period``
DEFAULT_PERIOD = (2029, 12)
