"""Fare estimates learnt from earlier trips."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwash.functions.columns import col
from tripwash.functions.dates import timestamp_literal
from tripwash.plans.green_clean import PICKUP
from tripwash.plans.green_arrivals import DEFAULT_CUTOFF
from tripwash.session import fresh_work_dir
from tripwash.sources.schemas import GREEN_CLEAN_SCHEMA
from tripwash.sources.tables import green_clean

INDICATORS = [f.name for f in GREEN_CLEAN_SCHEMA if f.name.startswith(("rate_type_", "trip_type_", "vendor_"))]
RATES = [c for c in INDICATORS if c.startswith("rate_type_")]

# What is known about a trip besides its amounts.  Every rate has its own price per mile; night and
# rush hours have their own charge.  Missing numbers count as 0.
FEATURES = ({f"known_{c}": f"double({c})" for c in ["trip_distance", "passenger_count", *INDICATORS]}
            | {f"miles_{c}": f"double({c} * trip_distance)" for c in RATES}
            | {"night": f"double(hour({PICKUP}) >= 20 OR hour({PICKUP}) < 6)",
               "rush": f"double(hour({PICKUP}) BETWEEN 16 AND 19 AND weekday({PICKUP}) < 5)",
               "same_place": "double(pu_location = do_location)"})
FEATURES_SQL = "SELECT *, " + ", ".join(f"coalesce({x}, 0D) AS {name}" for name, x in FEATURES.items()) + " FROM __THIS__"


def fit_fares(trips: DataFrame) -> PipelineModel:
    """A least-squares model of ``fare_amount`` over :data:`FEATURES`.  It is
    fitted in one pass, whatever the number of trips; the small penalty settles features
    that say the same."""
    model = LinearRegression(labelCol="fare_amount", predictionCol="estimated_fare", regParam=1e-3)
    stages = [SQLTransformer(statement=FEATURES_SQL), VectorAssembler(inputCols=list(FEATURES), outputCol="features"), model]
    return Pipeline(stages=stages).fit(trips.where(col("fare_amount").isNotNull()))


def fare_estimates(spark: SparkSession, base_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                   model_dir: str | None = None) -> DataFrame:
    """The fares of trips picked up from ``cutoff`` on beside estimates from
    the trips before it.

    The fitted model is saved in ``model_dir``, a new folder by default;
    ``PipelineModel.load`` reads it for later trips.
    """
    trips, start = green_clean(spark, base_dir), timestamp_literal(cutoff)
    target = model_dir or fresh_work_dir(spark, "fare_model")
    fit_fares(trips.where(col(PICKUP) < start)).write().save(target)
    later = PipelineModel.load(target).transform(trips.where(col(PICKUP) >= start))
    return later.select("trip_index", "fare_amount", F.col("estimated_fare"))
