"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node reachable from every linked node, as columns ``node`` and ``root``.

    Alternates large stars and small stars (Kiveris et al., 2014): every node hands its
    neighbours its smallest neighbour, first those above it, then those below, until each
    component is a star around its smallest node.  The number of links never grows, and a
    round takes two joins on stored tables.  Links with a null end and links from a node
    to itself count for nothing.
    """
    stars = stored(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") != F.col("low")))
        .distinct(),
        "links",
    )
    seen = None
    while (state := _state(stars)) != seen:
        seen = state
        stars = _small_stars(_large_stars(stars))
    return stars.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
        stars.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    )


def _state(stars: DataFrame) -> tuple:
    """Row count and order-free checksum of the links."""
    digest = F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
    return tuple(stars.agg(F.count(F.lit(1)), digest).first())


def _large_stars(links: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the node's smallest neighbour (or itself)."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("other")))
    least = stored(both.groupBy("node").agg(F.min("other").alias("least")), "least")
    return stored(
        both.where(F.col("other") > F.col("node")).join(least, "node")
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct(),
        "links",
    )


def _small_stars(links: DataFrame) -> DataFrame:
    """Link a node and its neighbours below it to the smallest of them."""
    least = stored(links.groupBy("high").agg(F.min("low").alias("least")), "least")
    moved = links.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return stored(
        moved.where(F.col("high") != F.col("low"))
        .unionByName(least.select("high", F.col("least").alias("low"))).distinct(),
        "links",
    )
