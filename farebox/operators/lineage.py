"""Lineage columns added when raw rows land in bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farebox.functions.periods import source_file_name
from farebox.functions.time import instant_literal


def stamp_ingestion_time(df: DataFrame, load_time) -> DataFrame:
    """Append ``ingestion_timestamp``: one shared instant for every row of a load.

    The load time is a parameter rather than ``current_timestamp()`` so that a
    rerun stores identical rows.
    """
    return df.withColumn("ingestion_timestamp", instant_literal(load_time))


def stamp_source_file(df: DataFrame, year: str = "year", month: str = "month") -> DataFrame:
    """Append ``source_file``: the object name of the row's monthly file below the layer prefix.

    It names the file's period (the row's year and month), never its pickup time.
    """
    return df.withColumn("source_file", source_file_name(year, month))


def stamp_lineage(df: DataFrame, load_time) -> DataFrame:
    """Both lineage columns, load time first, as bronze stores them."""
    return stamp_source_file(stamp_ingestion_time(df, load_time))
