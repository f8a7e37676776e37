"""Monthly trip files in the folder where they land, each with a schema of its own.

The source changes its files without notice: columns change type, name, order or letter case, and
new ones appear.  Files are therefore grouped by the schema in their footers, and each group is
read by its own schema, as one table.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from farebox.functions.periods import Period
from farebox.operators.conform import lacking_columns
from farebox.sources.lake import path_exists
from farebox.trips import PERIOD_COLUMNS, SOURCE_FILE_FORMAT


def landed_file(folder: str, period: Period) -> str:
    return f"{folder.rstrip('/')}/{SOURCE_FILE_FORMAT % (*period, *period)}"


def landed_periods(spark: SparkSession, folder: str, periods) -> list[Period]:
    """Those of the given periods that have a landed file, in order."""
    return [p for p in sorted(set(periods)) if path_exists(spark, landed_file(folder, p))]


def version_name(schema: T.StructType) -> str:
    """A name that files with the same columns, types and order share, in this run and later ones."""
    return f"columns-{sha256(schema.simpleString().encode()).hexdigest()[:12]}"


def read_landed_trips(spark: SparkSession, folder: str, periods) -> dict[str, DataFrame]:
    """The landed files of the given periods as one DataFrame per schema, keyed by a name for it.

    Rows get the ``year`` and ``month`` of their file.  Periods without a file are left out.
    Only footers are read here, one per period.  A file that lacks a required column is an
    error, raised before anything is read from any file.
    """
    groups: dict[str, tuple[T.StructType, list[str]]] = {}
    faults = []
    for period in landed_periods(spark, folder, periods):
        path = landed_file(folder, period)
        stored = spark.read.parquet(path).schema
        schema = T.StructType([f for f in stored if f.name not in PERIOD_COLUMNS])
        if lacking := lacking_columns(schema.names):
            faults.append(f"{path} lacks {', '.join(lacking)}")
        groups.setdefault(version_name(schema), (schema, []))[1].append(path)
    if faults:
        raise ValueError("; ".join(faults))
    base = f"{folder.rstrip('/')}/{SOURCE_FILE_FORMAT.split('/')[0]}"
    period_fields = [T.StructField(c, T.IntegerType()) for c in PERIOD_COLUMNS]
    return {
        name: spark.read.schema(T.StructType(schema.fields + period_fields)).option("basePath", base).parquet(*paths)
        for name, (schema, paths) in groups.items()
    }
