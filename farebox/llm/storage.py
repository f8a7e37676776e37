"""Intermediate tables below the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farebox.sources.lake import scratch_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and return the stored table.

    The table cuts the lineage: a lost executor costs a reread, not a recomputation.  Its
    size on disk is known to the planner, and a join of two stored tables can be split by
    adaptive execution where one key is hot.
    """
    path = scratch_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
