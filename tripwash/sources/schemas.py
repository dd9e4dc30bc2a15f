"""Declared schemas of the trip tables (no type inference anywhere)."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)

# The 11 money, distance and passenger measures of a green trip, in file order.
GREEN_MEASURES = [
    "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "congestion_surcharge",
]

# The eight charge parts whose sum is the trip total, in the order they are added.
TOTAL_PARTS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "congestion_surcharge",
]


def _struct(spec: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


S, D, I, L, TS = StringType(), DoubleType(), IntegerType(), LongType(), TimestampNTZType()

# Raw green trips as delivered: timestamps are text.
GREEN_RAW_SCHEMA = _struct([
    ("vendor", S), ("lpep_pickup_datetime", S), ("lpep_dropoff_datetime", S),
    ("store_and_fwd_flag", S), ("rate_type", S), ("pu_location", S), ("do_location", S),
    ("passenger_count", D), ("trip_distance", D), ("fare_amount", D), ("extra", D),
    ("mta_tax", D), ("tip_amount", D), ("tolls_amount", D), ("ehail_fee", D),
    ("improvement_surcharge", D), ("total_amount", D), ("payment_type", S),
    ("trip_type", S), ("congestion_surcharge", D),
])

# Raw green trip records in order of arrival: corrections and refunds follow as records of their own.
GREEN_RECORDS_SCHEMA = StructType([StructField("record_id", L), StructField("file_name", S), *GREEN_RAW_SCHEMA.fields])

YELLOW_SCHEMA = _struct([
    ("vendor", S), ("tpep_pickup_datetime", TS), ("tpep_dropoff_datetime", TS),
    ("passenger_count", D), ("trip_distance", D), ("pu_location", S), ("do_location", S),
    ("rate_type", S), ("store_and_fwd_flag", S), ("payment_type", S), ("fare_amount", D),
    ("extra", D), ("mta_tax", D), ("tip_amount", D), ("tolls_amount", D),
    ("improvement_surcharge", D), ("total_amount", D), ("congestion_surcharge", D),
])

# Category lists of the green trip tables, in sorted order.  One-hot columns
# follow these declared lists rather than the categories a month happens to
# contain, so every month has the same columns.
PAYMENT_TYPES = ["Cash", "Credit card", "Dispute", "No charge", "Uknown", "Unknown"]
CLEAN_PAYMENT_TYPES = ["Cash", "Credit card", "Dispute", "No charge", "Unknown"]
RATE_TYPES = ["Airport north", "Airport south", "Group ride", "Negotiated fare",
              "Outer county", "Standard rate", "Unknown"]
TRIP_TYPES = ["Dispatch", "Street-hail", "Unknown"]
VENDORS = ["Brightline Meter Systems, LLC", "Tallyfare Inc.", "Unknown"]

GREEN_CLEAN_SCHEMA = _struct(
    [("trip_index", L), ("lpep_pickup_datetime", TS), ("lpep_dropoff_datetime", TS),
     ("store_and_fwd_flag", I), ("pu_location", S), ("do_location", S)]
    + [(m, D) for m in GREEN_MEASURES]
    + [("trip_distance_range", I), ("total_amount_range", I), ("week_number", I),
       ("date_range", ArrayType(DateType()))]
    + [(f"payment_type_{v}", I) for v in ["cash", "credit_card", "dispute", "no_charge", "unknown"]]
    + [(f"rate_type_{v}", I) for v in ["airport_north", "airport_south", "group_ride",
                                        "negotiated_fare", "outer_county", "standard_rate",
                                        "unknown"]]
    + [(f"trip_type_{v}", I) for v in ["dispatch", "street_hail", "unknown"]]
    + [(f"vendor_{v}", I) for v in ["brightline_meter_systems_llc", "tallyfare_inc", "unknown"]]
    + [("pu_location_labels", I), ("do_location_labels", I), ("pu_latitude", D),
       ("pu_longitude", D), ("do_latitude", D), ("do_longitude", D)]
)

GAZETTEER_SCHEMA = _struct([("location", S), ("latitude", D), ("longitude", D)])

AUDIT_LOOKUP_SCHEMA = _struct([("column_name", S), ("original_value", S), ("imputed_value", S)])
