"""The yellow-taxi trip preset: names, types, keys and thresholds.

Operators in this package take column lists and thresholds as arguments; the
defaults below describe the monthly trip files and the lake built from them.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import types as T

# Source column names that drift between file versions, mapped (exact case) to the
# fixed snake_case names used from silver on.
TRIP_RENAMES = {
    "VendorID": "vendor_id",
    "RatecodeID": "rate_code_id",
    "PULocationID": "pu_location_id",
    "DOLocationID": "do_location_id",
    "Airport_fee": "airport_fee",
}

# Code and count columns stored as 32-bit integers.
CODE_COLUMNS = [
    "vendor_id",
    "passenger_count",
    "rate_code_id",
    "pu_location_id",
    "do_location_id",
    "payment_type",
]

# Money columns stored as decimal(MONEY_PRECISION, MONEY_SCALE).
MONEY_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
]
MONEY_PRECISION = 10
MONEY_SCALE = 2

# The 22 canonical trip columns of silver, in their fixed order.
CANONICAL_COLUMNS = [
    "vendor_id",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "rate_code_id",
    "store_and_fwd_flag",
    "pu_location_id",
    "do_location_id",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
    "ingestion_timestamp",
    "source_file",
]

# Columns a file version may lack; they are added as typed NULLs.
OPTIONAL_COLUMNS = {"cbd_congestion_fee": "double"}

# The period of a row is the file it arrived in, carried as two int columns.
PERIOD_COLUMNS = ["year", "month"]

LINEAGE_COLUMNS = ["ingestion_timestamp", "source_file"]

# A trip's content: every canonical column except lineage.
CONTENT_COLUMNS = [c for c in CANONICAL_COLUMNS if c not in LINEAGE_COLUMNS]

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Columns that identify a trip within a period (a charge and its reversal share it).
BUSINESS_KEY = [
    "vendor_id",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pu_location_id",
    "do_location_id",
    "fare_amount",
]

# Charges a financial reversal negates.
REVERSAL_AMOUNTS = [
    "mta_tax",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
]

# Columns that must never be NULL in silver.
REQUIRED_COLUMNS = [
    "vendor_id",
    "pu_location_id",
    "do_location_id",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
]

# Silver schema contract: column -> required simple type name, or None for any type.
SCHEMA_CONTRACT = {
    "vendor_id": "int",
    "pu_location_id": "int",
    "do_location_id": "int",
    "tpep_pickup_datetime": None,
    "tpep_dropoff_datetime": None,
}

# Expected silver rows per period, both bounds inclusive.
MIN_ROWS = 1_000_000
MAX_ROWS = 6_000_000

# The six silver checks, in report order.
CHECK_NAMES = [
    "schema",
    "not_null",
    "row_count",
    "future_pickup",
    "future_dropoff",
    "interval_order",
]

# Zone lookup: source names mapped to conformed names.
LOOKUP_RENAMES = {
    "LocationID": "location_id",
    "Borough": "borough",
    "Zone": "zone",
    "service_zone": "service_zone",
}
LOOKUP_COLUMNS = ["location_id", "borough", "zone", "service_zone"]
ZONE_ATTRIBUTES = ["borough", "zone", "service_zone"]
ROLES = {"pu": "pu_location_id", "do": "do_location_id"}

SILVER_COLUMNS = (
    CANONICAL_COLUMNS
    + [f"{role}_{a}" for role in ROLES for a in ZONE_ATTRIBUTES]
    + PERIOD_COLUMNS
)

# Default run parameters: the load time (an instant) and the wall-clock "now" of checks.
DEFAULT_LOAD_TIME = datetime(2026, 1, 1, tzinfo=timezone.utc)
DEFAULT_AS_OF = "2026-01-01 00:00:00"
DEFAULT_START = (2023, 1)
DEFAULT_END = (2025, 12)

# Object name of a period's monthly file below a layer prefix.
SOURCE_FILE_FORMAT = "yellow/year=%04d/month=%02d/yellow_tripdata_%04d-%02d.parquet"

# Raw tables, one per schema version, keyed by version name.
RAW_TABLES = {"2023": "trips_2023", "2024": "trips_2024", "2025": "trips_2025"}

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("rate_code_id", T.IntegerType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("pu_location_id", T.IntegerType()),
        T.StructField("do_location_id", T.IntegerType()),
        T.StructField("payment_type", T.IntegerType()),
    ]
    + [T.StructField(c, T.DecimalType(MONEY_PRECISION, MONEY_SCALE)) for c in MONEY_COLUMNS]
    + [
        T.StructField("ingestion_timestamp", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
    + [T.StructField(f"{role}_{a}", T.StringType()) for role in ROLES for a in ZONE_ATTRIBUTES]
    + [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]
)
