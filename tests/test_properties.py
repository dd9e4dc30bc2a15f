"""Generated values checked against plain-Python statements of the rules."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripwash.functions.dates import iso_week, iso_week_range, week_of_month
from tripwash.functions.numbers import round_half_even
from tripwash.operators import encode

money = st.floats(min_value=-1000, max_value=1000, allow_nan=False).map(lambda x: round(x, 2))
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.one_of(st.none(), money), min_size=1, max_size=40))
def test_bins_count_interior_edges_below(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = [r.x_range for r in encode.equal_width_bins(df, "x", list("abcde"))[0].collect()]
    present = [v for v in values if v is not None]
    for v, b in zip(values, out):
        if v is None:
            assert b is None
            continue
        lo, hi = min(present), max(present)
        if lo == hi:
            assert b == 2
        else:
            step = (hi - lo) / 5
            assert b == sum(v > lo + i * step for i in range(1, 5))


@SETTINGS
@given(st.lists(money, min_size=1, max_size=30), st.integers(min_value=0, max_value=3))
def test_rounding_matches_python_round(spark, values, digits):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.y for r in df.select(round_half_even(F.col("x"), digits).alias("y")).collect()]
    scale = 10.0 ** digits
    assert got == [round(v * scale) / scale for v in values]


@SETTINGS
@given(st.lists(st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2060, 12, 31)), min_size=1, max_size=30))
def test_calendar_features_match_python(spark, days):
    df = spark.createDataFrame([(dt.datetime.combine(d, dt.time(13, 5)),) for d in days], "t timestamp_ntz")
    rows = df.select(iso_week(F.col("t")).alias("w"), iso_week_range(F.col("t")).alias("r"),
                     week_of_month(F.col("t")).alias("m")).collect()
    for d, r in zip(days, rows):
        assert r.w == d.isocalendar()[1]
        monday = d - dt.timedelta(days=d.weekday())
        assert r.r == [monday, monday + dt.timedelta(days=6)]
        assert r.m == math.ceil((d.day - 1) / 7)
