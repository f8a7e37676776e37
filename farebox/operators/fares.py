"""Fare outliers: trips whose fare per mile lies far from the usual for their period and rate code.

The usual is the mean and standard deviation of the natural log of fare per mile
(fare over distance, for trips with a positive fare and distance), one row per
period and rate code.  Those statistics are a two-phase aggregate over four
columns, so the rate code that carries most trips costs one partial row per task.
Statistics and trips are joined in the same plan, so the trips' upstream shuffle
(the exact deduplication) runs once and feeds both sides.  A caller that knows the
number of groups to be small, a few hundred rows in practice, has the statistics
broadcast, so that the trips aren't shuffled again for the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.trips import PERIOD_COLUMNS, PICKUP, DROPOFF

PERIOD = PERIOD_COLUMNS

# A priced trip is an outlier when its log fare per mile lies more than this many
# standard deviations from its group's mean.
Z_LIMIT = 4.0

GROUP = PERIOD + ["rate_code_id"]


def _log_fare_per_mile() -> F.Column:
    priced = (F.col("fare_amount") > 0) & (F.col("trip_distance") > 0)
    return F.when(priced, F.log(F.col("fare_amount").cast("double") / F.col("trip_distance")))


def fare_per_mile_stats(df: DataFrame) -> DataFrame:
    """Per period and rate code (NULL its own group): priced trips and the mean and
    sample standard deviation of their log fare per mile."""
    lfpm = _log_fare_per_mile()
    return df.groupBy(*GROUP).agg(
        F.count(lfpm).alias("priced_trips"),
        F.avg(lfpm).alias("mean_log_fare_per_mile"),
        F.stddev_samp(lfpm).alias("sd_log_fare_per_mile"),
    )


def few_groups(df: DataFrame, most: int = 100_000) -> bool:
    """Whether ``df`` has few enough periods and rate codes to broadcast a row for each.

    Reads three columns, so raw conformed rows are as good as deduplicated ones.
    """
    return df.select(*GROUP).distinct().limit(most + 1).count() <= most


def fare_outliers(df: DataFrame, z_limit: float = Z_LIMIT, broadcast_stats: bool = False) -> DataFrame:
    """Trips with a positive fare over zero distance, and priced trips whose log fare per
    mile lies more than ``z_limit`` standard deviations from their period and rate code.

    ``reason`` is ``zero_distance``, ``high`` or ``low``; ``fare_per_mile`` and
    ``z_score`` are NULL for zero-distance trips.  Groups with fewer than two priced
    trips, or no spread, flag no priced trip.
    """
    # The statistics derive from ``df`` itself, so their keys are renamed for the join.
    stats = fare_per_mile_stats(df).select(
        *[F.col(c).alias(f"_stats_{c}") for c in GROUP],
        "mean_log_fare_per_mile", "sd_log_fare_per_mile",
    )
    if broadcast_stats:
        stats = F.broadcast(stats)
    cond = [F.col(c) == F.col(f"_stats_{c}") for c in PERIOD] + [
        F.col("rate_code_id").eqNullSafe(F.col("_stats_rate_code_id"))
    ]
    z = (_log_fare_per_mile() - F.col("mean_log_fare_per_mile")) / F.col("sd_log_fare_per_mile")
    scored = df.join(stats, cond, "inner").select(
        *PERIOD, "vendor_id", PICKUP, DROPOFF, "pu_location_id",
        "do_location_id", "rate_code_id", "trip_distance", "fare_amount",
        F.when(F.col("trip_distance") > 0,
               F.col("fare_amount").cast("double") / F.col("trip_distance")).alias("fare_per_mile"),
        F.when(F.col("sd_log_fare_per_mile") > 0, z).alias("z_score"),
    )
    reason = (
        F.when((F.col("fare_amount") > 0) & (F.col("trip_distance") == 0), F.lit("zero_distance"))
        .when(F.col("z_score") > z_limit, F.lit("high"))
        .when(F.col("z_score") < -z_limit, F.lit("low"))
    )
    return scored.withColumn("reason", reason).where(F.col("reason").isNotNull())
