"""Loading a month's delivery of raw green trip files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwash.session import fresh_work_dir
from tripwash.sources.deliveries import load_delivery
from tripwash.sources.schemas import GREEN_RAW_SCHEMA


def green_delivery(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The distinct green trips of all sound CSV files below ``folder``.

    The loaded table and the list of rejected files are written below ``target``, a new
    folder by default.
    """
    return load_delivery(spark, folder, GREEN_RAW_SCHEMA, target or fresh_work_dir(spark, "green_delivery"))
