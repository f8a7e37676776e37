"""Readers for the raw inputs: monthly trip tables, the zone lookup and completion markers.

Raw trip files of different schema versions cannot share one scan (a code column
is double in one version and bigint in the next), so raw trips are read as one
DataFrame per schema version and conformed before any union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from farebox.functions.periods import in_range, parse_period
from farebox.trips import RAW_TABLES


def _table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw_trips(
    spark: SparkSession,
    folder: str,
    tables: dict[str, str] | None = None,
    start=None,
    end=None,
) -> dict[str, DataFrame]:
    """One DataFrame per schema version, with the schema stored in its files.

    ``tables`` maps a version name to a table name below ``folder``.  With a
    period range, rows of other periods are filtered out at the scan.
    """
    tables = tables or RAW_TABLES
    out = {}
    for version, name in tables.items():
        df = spark.read.parquet(_table_path(folder, name))
        if start is not None and end is not None:
            df = df.where(in_range(start, end))
        out[version] = df
    return out


def scan_period(df: DataFrame, period) -> DataFrame:
    """Rows of one period of a trip table, schema as stored; an absent period is an error.

    The emptiness test reads at most one row of the pruned scan.
    """
    p = parse_period(period)
    rows = df.where(in_range(p, p))
    if rows.isEmpty():
        raise FileNotFoundError(f"no rows stored for period {p}")
    return rows


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """The zone dimension stored as Parquet (LocationID, Borough, Zone, service_zone)."""
    return spark.read.parquet(path)


ZONE_CSV_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)


def read_zone_lookup_csv(spark: SparkSession, path: str, infer_schema: bool = False) -> DataFrame:
    """The zone dimension as a CSV file with a header row.

    An explicit schema avoids the extra pass of type inference; pass
    ``infer_schema=True`` to read a file whose columns differ.
    """
    reader = spark.read.option("header", "true")
    if infer_schema:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(ZONE_CSV_SCHEMA)
    return reader.csv(path)


def read_done_markers(spark: SparkSession, path: str) -> DataFrame:
    """Completion markers: one row per (layer, year, month) marker write."""
    return spark.read.parquet(path)
