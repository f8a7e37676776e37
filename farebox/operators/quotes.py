"""Fare quotes from a table of usual fares, learned from past trips.

The table holds the median fare per rate code and distance band, per distance band and over all
trips.  Bands are narrow for short rides and widen with the distance.  A quote takes the most
specific entry that enough rides support, so a new rate code or an odd distance still gets one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Distance bands per factor of e in miles.
BANDS = 8
#: An entry is used when at least this many rides stand behind it.
MIN_RIDES = 20

KEYS = ["rate_code_id", "distance_band"]
FARE_TABLE = "level int, rate_code_id int, distance_band int, usual_fare double"


def distance_band(distance: Column | str = "trip_distance") -> Column:
    """The band of a distance in miles; distances that are negative, endless or missing have none."""
    miles = F.col(distance) if isinstance(distance, str) else distance
    return F.when((miles >= 0) & (miles < float("inf")), F.floor(F.log1p(miles) * BANDS).cast("int"))


def learn_fares(trips: DataFrame, min_rides: int = MIN_RIDES) -> DataFrame:
    """The table of usual fares: level 0 per rate code and distance band, 1 per band, 2 over all trips.

    Trips without a fare teach nothing.  Medians are merged from summaries of each task, so a
    rate code that most trips share isn't gathered anywhere.
    """
    known = trips.where("fare_amount IS NOT NULL").select("rate_code_id", distance_band().alias("distance_band"),
                                                           F.col("fare_amount").cast("double").alias("fare"))
    levels = known.groupingSets([KEYS, KEYS[1:], []], *KEYS).agg(
        F.grouping_id().alias("id"), F.count(F.lit(1)).alias("rides"), F.percentile_approx("fare", 0.5).alias("usual_fare"))
    level = F.when(F.col("id") == 0, 0).when(F.col("id") == 2, 1).otherwise(2)
    return levels.select(level.alias("level"), *KEYS, F.greatest("usual_fare", F.lit(0.0)).alias("usual_fare"), "rides").where(
        (F.col("rides") >= min_rides) | (F.col("level") == 2)).drop("rides")


def quote_fares(rides: DataFrame, fare_table: DataFrame) -> DataFrame:
    """Add ``quoted_fare`` to rides, from their rate code and planned distance alone.

    Every ride gets a quote of 0 or more; without any learned fare all quotes are 0.  Stored
    tables are small, and Spark then sends them to every task by itself.
    """
    entry = lambda level, *keys: fare_table.where(F.col("level") == level).select(
        *[F.col(k).alias(f"_{level}_{k}") for k in keys], F.col("usual_fare").alias(f"_fare_{level}"))
    same = lambda level, *keys: [F.col(f"_{level}_{k}").eqNullSafe(band if k == "distance_band" else F.col(k)) for k in keys]
    band = distance_band()
    overall = fare_table.where("level = 2").agg(F.max("usual_fare")).first()[0] or 0.0
    return (
        rides.join(entry(0, *KEYS), same(0, *KEYS), "left")
        .join(entry(1, KEYS[1]), same(1, KEYS[1]), "left")
        .select(*rides.columns, F.coalesce("_fare_0", "_fare_1", F.lit(overall)).alias("quoted_fare"))
    )
