"""Taking in the month after: how far it has moved, and encoding it like the
trips already published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwash.functions.columns import col
from tripwash.functions.dates import month_window, parse_timestamp
from tripwash.operators import clean, encode
from tripwash.operators.indexing import add_row_index
from tripwash.operators.quantiles import distribution_distances
from tripwash.plans.green_clean import FLAG_CODES, ONE_HOT, PICKUP
from tripwash.plans.periods import DEFAULT_PERIOD
from tripwash.session import fresh_work_dir
from tripwash.sources.schemas import GREEN_CLEAN_SCHEMA, GREEN_MEASURES, GREEN_RAW_SCHEMA
from tripwash.sources.tables import green_clean, green_raw, read_table

TEXTS = ["vendor", "store_and_fwd_flag", "rate_type", "payment_type", "trip_type", "pu_location", "do_location"]
PLACES = ["pu_location", "do_location"]


def green_month_drift(spark: SparkSession, base_dir: str, before: tuple[int, int] = DEFAULT_PERIOD,
                      after: tuple[int, int] = (2030, 1)) -> DataFrame:
    """Per column: the share of missing values in both months, and how far
    their values' distributions lie apart."""
    def month(df: DataFrame, period: tuple[int, int], second: bool) -> DataFrame:
        rows = clean.keep_period(df.select(GREEN_RAW_SCHEMA.names).withColumn("pickup", parse_timestamp(col(PICKUP))),
                                 "pickup", *month_window(*period))
        return clean.dedup_rows(rows).select(F.lit(second).alias("second"), *GREEN_MEASURES, *TEXTS)

    both = month(green_raw(spark, base_dir), before, False).unionByName(
        month(read_table(spark, base_dir, "green_records"), after, True))
    target = fresh_work_dir(spark, "month_drift")
    both.write.parquet(target)
    both = spark.read.parquet(target)
    numbers, texts = [both.select("second", *columns).unpivot(["second"], columns, "column_name", "value")
                      for columns in (GREEN_MEASURES, TEXTS)]
    shares = numbers.select("second", "column_name", F.col("value").isNull().alias("missing")).unionByName(
        texts.select("second", "column_name", F.col("value").isNull().alias("missing"))).groupBy("column_name").agg(*[
            F.avg(F.when(F.col("second") == second, F.col("missing").cast("double"))).alias(name)
            for name, second in (("missing_before", False), ("missing_after", True))])
    distances = distribution_distances(numbers, ["column_name"], "value", "second", True).unionByName(
        distribution_distances(texts, ["column_name"], "value", "second", False))
    names = spark.createDataFrame([(c,) for c in [*GREEN_MEASURES, *TEXTS]], "column_name string")
    return names.join(shares, "column_name", "left").join(distances, "column_name", "left")


_DRIFT_MONTHS_SQL = f"""a AS (SELECT DISTINCT {', '.join(GREEN_RAW_SCHEMA.names)} FROM green_trips WHERE {PICKUP} LIKE '2029-12-%'),
b AS (SELECT DISTINCT {', '.join(GREEN_RAW_SCHEMA.names)} FROM green_records WHERE {PICKUP} LIKE '2030-01-%')"""


def _drift_sql(c: str) -> str:
    shares = (f"SELECT v, sum(a) / sum(sum(a)) OVER () AS p, sum(b) / sum(sum(b)) OVER () AS q FROM (SELECT {c} AS v, 1 AS a, 0 AS b "
              f"FROM a UNION ALL SELECT {c}, 0, 1 FROM b) WHERE v IS NOT NULL GROUP BY v")
    distance = ("max(abs(x))" if c in GREEN_MEASURES else "sum(abs(p - q)) / 2")
    running = f"SELECT p, q, sum(p - q) OVER (ORDER BY v) AS x FROM ({shares})"
    present = f"(SELECT count({c}) FROM a) > 0 AND (SELECT count({c}) FROM b) > 0"
    return (f"SELECT '{c}' AS column_name, (SELECT avg(({c} IS NULL)::int) FROM a) AS missing_before, (SELECT avg(({c} IS NULL)::int) "
            f"FROM b) AS missing_after, CASE WHEN {present} THEN (SELECT {distance} FROM ({running})) END AS distance")


MONTH_DRIFT_SQL = f"WITH {_DRIFT_MONTHS_SQL} " + " UNION ALL ".join(map(_drift_sql, [*GREEN_MEASURES, *TEXTS]))


def grown_dictionary(published: DataFrame, new_trips: DataFrame, places: list[str]) -> DataFrame:
    """(place, code): published places keep their code, the smallest if they
    have several; places seen for the first time get the codes after the highest, in order of their text."""
    known = None
    for c in places:
        part = published.select(col(c).alias("place"), col(f"{c}_labels").alias("code"))
        known = part if known is None else known.unionByName(part)
    known = known.where("place IS NOT NULL AND code IS NOT NULL").groupBy("place").agg(F.min("code").alias("code"))
    highest = known.agg(F.max("code")).first()[0]
    seen = new_trips.select(F.explode(F.array(*map(col, places))).alias("place")).where("place IS NOT NULL").distinct()
    new = add_row_index(seen.join(known, "place", "left_anti"), ["place"], "number")
    first = 0 if highest is None else highest + 1
    return known.unionByName(new.select("place", (F.col("number") + first).cast("int").alias("code")))


def green_encode_arrivals(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """New records with the indicator columns and place codes of the published
    trips.

    Below ``run_dir`` (a new folder by default) the job saves the grown place ``dictionary``
    and ``unpublished``: categories of the new records that have no column, with
    their number of records.
    """
    target = run_dir or fresh_work_dir(spark, "encoded_arrivals")
    records = clean.replace_values(read_table(spark, base_dir, "green_records"), "payment_type", {"Uknown": "Unknown"})
    grown_dictionary(green_clean(spark, base_dir), records, PLACES).write.parquet(f"{target}/dictionary")
    dictionary = spark.read.parquet(f"{target}/dictionary")
    (records.unpivot([], list(ONE_HOT), "column_name", "category").groupBy("column_name", "category")
     .agg(F.count("*").alias("records"))
     .where(~F.coalesce(F.array_contains(F.element_at(F.create_map(*[x for c, known in ONE_HOT.items() for x in (
         F.lit(c), F.array(*map(F.lit, known)))]), F.col("column_name")), F.col("category")), F.lit(True)))
     .write.parquet(f"{target}/unpublished"))
    df, _ = encode.map_encode(records, "store_and_fwd_flag", FLAG_CODES)
    for column, categories in ONE_HOT.items():
        df = encode.one_hot(df, column, categories)
    for c in PLACES:
        codes = dictionary.select(F.col("place").alias(c), F.col("code").alias(f"{c}_labels"))
        df = df.join(codes, c, "left")
    indicators = [f.name for f in GREEN_CLEAN_SCHEMA if f.name.startswith(tuple(f"{c}_" for c in ONE_HOT))]
    return df.select("record_id", "store_and_fwd_flag", *indicators, *[f"{c}_labels" for c in PLACES])


_PAYMENT_SQL = "replace(payment_type, 'Uknown', 'Unknown')"
_INDICATORS_SQL = ", ".join(
    f"(coalesce({c if c != 'payment_type' else _PAYMENT_SQL} = '{category}', false))::int AS {encode.indicator_name(c, category)}"
    for c, categories in ONE_HOT.items() for category in sorted(categories))

ENCODED_ARRIVALS_SQL = f"""WITH known AS (SELECT place, min(code) AS code FROM (
  SELECT pu_location AS place, pu_location_labels AS code FROM green_trips_clean UNION ALL
  SELECT do_location, do_location_labels FROM green_trips_clean) GROUP BY 1),
seen AS (SELECT pu_location AS place FROM green_records UNION SELECT do_location FROM green_records),
codes AS (SELECT * FROM known UNION ALL SELECT place, (SELECT max(code) FROM known) + row_number() OVER (ORDER BY place)
  FROM seen WHERE place NOT IN (SELECT place FROM known))
SELECT record_id, CASE store_and_fwd_flag WHEN 'N' THEN 0 WHEN 'Y' THEN 1 END AS store_and_fwd_flag, {_INDICATORS_SQL},
  p.code::int AS pu_location_labels, d.code::int AS do_location_labels
FROM green_records r LEFT JOIN codes p ON p.place = r.pu_location LEFT JOIN codes d ON d.place = r.do_location"""
