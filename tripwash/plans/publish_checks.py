"""What cleaned green trips must satisfy before they are published."""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwash.functions.columns import col
from tripwash.functions.dates import in_window, iso_week, iso_week_range, month_window
from tripwash.operators.rules import conflicting_pairs, quarantine
from tripwash.plans.green_clean import ONE_HOT, PICKUP
from tripwash.plans.periods import DEFAULT_PERIOD
from tripwash.session import fresh_work_dir
from tripwash.sources.schemas import GREEN_CLEAN_SCHEMA, GREEN_MEASURES, TOTAL_PARTS
from tripwash.sources.tables import green_clean

INDICATORS = {group: [f.name for f in GREEN_CLEAN_SCHEMA if f.name.startswith(f"{group}_")] for group in ONE_HOT}
PLACES = [("pu_location", "pu_location_labels"), ("do_location", "do_location_labels")]


def _unless(kept: Column) -> Column:
    """Broken where the promise is false or cannot be judged."""
    return ~F.coalesce(kept, F.lit(False))


def publish_rules(period: tuple[int, int]) -> dict[str, Column]:
    """Conditions of trips that break a rule on their own."""
    total = reduce(add, [col(c) for c in TOTAL_PARTS])
    ones = [reduce(add, [F.coalesce(col(c) == 1, F.lit(False)).cast("int") for c in group]) > 1
            for group in INDICATORS.values()]
    return {
        "missing_measure": reduce(or_, [col(m).isNull() for m in GREEN_MEASURES]),
        "negative_measure": reduce(or_, [F.coalesce(col(m) < 0, F.lit(False)) for m in GREEN_MEASURES]),
        "total_mismatch": _unless(F.abs(col("total_amount") - total) <= 1e-5),
        "out_of_period": _unless(in_window(col(PICKUP), *month_window(*period))),
        "indicator_clash": reduce(or_, ones),
        "wrong_week": _unless((col("week_number") == iso_week(col(PICKUP)))
                              & (col("date_range") == iso_week_range(col(PICKUP)))),
        "wrong_bin": _unless(col("trip_distance_range").between(0, 4) & col("total_amount_range").between(0, 4)),
    }


def check_trips(df: DataFrame, target: str, period: tuple[int, int] = DEFAULT_PERIOD) -> DataFrame:
    """Violations per rule; offending trips are written to ``target``.

    ``label_conflict`` looks at all trips together: a place has one code and a
    code one place, over both location columns.
    """
    columns, conflicts = df.columns, conflicting_pairs(df, PLACES)
    for k, (text, code) in enumerate(PLACES):
        marked = conflicts.select(F.col("text").alias(text), F.col("code").alias(code), F.lit(True).alias(f"__conflict_{k}"))
        df = df.join(marked, [text, code], "left")
    broken = publish_rules(period) | {"label_conflict": F.coalesce("__conflict_0", "__conflict_1", F.lit(False))}
    return quarantine(df, broken, target, columns)


def green_publish_checks(spark: SparkSession, base_dir: str, period: tuple[int, int] = DEFAULT_PERIOD,
                         quarantine_dir: str | None = None) -> DataFrame:
    """How many cleaned green trips break each rule; they are set aside in
    ``quarantine_dir``, a new folder by default."""
    target = quarantine_dir or f"{fresh_work_dir(spark, 'publish_checks')}/quarantine"
    return check_trips(green_clean(spark, base_dir), target, period)


def _any_sql(condition: str) -> str:
    return " OR ".join(condition.format(m) for m in GREEN_MEASURES)


_MORE_THAN_ONE_SQL = " OR ".join(
    "(" + " + ".join(f"coalesce(({c} = 1)::int, 0)" for c in group) + ") > 1" for group in INDICATORS.values())

RULE_VIOLATIONS_SQL = f"""WITH pairs AS (
  SELECT DISTINCT pu_location AS place, pu_location_labels AS code FROM green_trips_clean UNION
  SELECT DISTINCT do_location, do_location_labels FROM green_trips_clean),
bad AS (SELECT place, code FROM pairs WHERE place IN (SELECT place FROM pairs GROUP BY 1 HAVING count(DISTINCT code) > 1)
  OR code IN (SELECT code FROM pairs GROUP BY 1 HAVING count(DISTINCT place) > 1)),
t AS (SELECT *, date_trunc('week', lpep_pickup_datetime)::date AS monday FROM green_trips_clean)
SELECT unnest(['missing_measure', 'negative_measure', 'total_mismatch', 'out_of_period', 'indicator_clash', 'wrong_week',
  'wrong_bin', 'label_conflict']) AS rule, unnest([
  count(*) FILTER (WHERE {_any_sql('{} IS NULL')}),
  count(*) FILTER (WHERE {_any_sql('{} < 0')}),
  count(*) FILTER (WHERE NOT coalesce(abs(total_amount - ({' + '.join(TOTAL_PARTS)})) <= 1e-5, false)),
  count(*) FILTER (WHERE NOT coalesce(lpep_pickup_datetime >= '2029-12-01' AND lpep_pickup_datetime < '2030-01-01', false)),
  count(*) FILTER (WHERE {_MORE_THAN_ONE_SQL}),
  count(*) FILTER (WHERE NOT coalesce(week_number = week(lpep_pickup_datetime) AND date_range = [monday, monday + 6], false)),
  count(*) FILTER (WHERE NOT coalesce(trip_distance_range BETWEEN 0 AND 4 AND total_amount_range BETWEEN 0 AND 4, false)),
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM bad WHERE (place = pu_location AND code = pu_location_labels)
    OR (place = do_location AND code = do_location_labels)))]) AS violations FROM t"""
