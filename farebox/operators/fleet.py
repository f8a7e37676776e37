"""Rides under way at once, and waits for the next ride, from the moments at which rides begin and end.

Every ride adds one at its pickup and takes one off at its dropoff.  Changes are first added up per
moment, in two phases, so that what follows grows with the length of the range and not with the
number of rides.  Running sums are then taken day by day, side by side, and each day starts from
the sum of all changes before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.time import wall_clock_literal
from farebox.trips import BUSINESS_KEY, DROPOFF, PICKUP

HOUR = 3_600_000_000


def hours_between(spark: SparkSession, start: str, end: str) -> DataFrame:
    """``ride_hour``: every clock hour that begins in a range of wall-clock times, end excluded."""
    begin, stop = wall_clock_literal(start), wall_clock_literal(end)
    hours = F.timestamp_diff("HOUR", begin, stop - F.make_dt_interval(secs=F.lit(0.000001)))
    steps = spark.range(1).select(F.explode(F.when(begin < stop, F.sequence(F.lit(0), hours.cast("int")))).alias("n"))
    return steps.select(F.timestamp_add("HOUR", F.col("n"), begin).alias("ride_hour"))


def rides_under_way(trips: DataFrame, start: str = "2023-01-01 00:00:00", end: str = "2026-01-01 00:00:00") -> DataFrame:
    """For every clock hour from ``start`` to before ``end``: the most rides under way at one moment, and their mean.

    A ride is a distinct business key, whatever files and repeats it comes in, and is under way
    from its pickup to just before its dropoff.  Rides without a time, or whose dropoff isn't
    after their pickup, never are.  Both bounds are full hours.
    """
    spark, begin, stop = trips.sparkSession, wall_clock_literal(start), wall_clock_literal(end)
    rides = trips.where((F.col(PICKUP) < F.col(DROPOFF)) & (F.col(DROPOFF) > begin) & (F.col(PICKUP) < stop)).select(*BUSINESS_KEY).distinct()
    changes = rides.select(F.explode(F.array(
        F.struct(F.greatest(F.col(PICKUP), begin).alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col(DROPOFF).alias("moment"), F.lit(-1).alias("change")),
    )).alias("c")).select("c.*").where(F.col("moment") < stop)
    # Every hour has a first moment, so that rides which only pass through it are counted too.
    hours = hours_between(spark, start, end).select(F.col("ride_hour").alias("moment"), F.lit(0).alias("change"))
    day = F.to_date("moment").alias("day")
    moments = changes.unionByName(hours).groupBy(day, "moment").agg(F.sum("change").alias("change"))

    per_day = moments.groupBy("day").agg(F.sum("change").alias("of_day"))
    before = F.coalesce(F.sum("of_day").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    carried = per_day.select("day", before.alias("carried"))

    within = F.sum("change").over(Window.partitionBy("day").orderBy("moment"))
    running = moments.withColumn("within", within).join(carried, "day").select(
        F.date_trunc("HOUR", "moment").cast("timestamp_ntz").alias("ride_hour"), "moment", "change",
        (F.col("carried") + F.col("within")).alias("rides"))
    left = F.lit(HOUR) - F.timestamp_diff("MICROSECOND", F.col("ride_hour"), F.col("moment"))
    at_first = F.min_by(F.col("rides") - F.col("change"), "moment")
    return running.groupBy("ride_hour").agg(
        F.max("rides").alias("peak_rides"),
        ((at_first * HOUR + F.sum(F.col("change") * left)) / F.lit(float(HOUR))).alias("avg_rides"))


def next_pickup_wait(
    trips: DataFrame, start: str = "2023-01-01 00:00:00", end: str = "2026-01-01 00:00:00", soon: int = 15
) -> DataFrame:
    """Per zone and hour of day of a dropoff there: how long after it the next pickup in the zone follows.

    A ride is a distinct business key; rides without a time, or with a dropoff before their pickup,
    don't count at all, and neither do moments outside the range.  The next pickup is strictly
    later than the dropoff, however long after, and several dropoffs may share it.
    ``within_{soon}_minutes`` counts waits of at most that long.

    Moments of a zone are searched day by day, so the busiest zone is spread over many tasks.
    What a day's last dropoffs wait for is the first pickup of any later day.
    """
    begin, stop = wall_clock_literal(start), wall_clock_literal(end)
    rides = trips.where(F.col(PICKUP) <= F.col(DROPOFF)).select(*BUSINESS_KEY).distinct()
    moments = rides.select(F.explode(F.array(
        F.struct(F.col("pu_location_id").alias("location_id"), F.col(PICKUP).alias("moment"), F.col(PICKUP).alias("pickup"), F.lit(0).alias("dropoff")),
        F.struct(F.col("do_location_id").alias("location_id"), F.col(DROPOFF).alias("moment"), F.lit(None).cast("timestamp_ntz").alias("pickup"), F.lit(1).alias("dropoff")),
    )).alias("m")).select("m.*").where((F.col("moment") >= begin) & (F.col("moment") < stop) & F.col("location_id").isNotNull())
    day = F.to_date("moment").alias("day")
    moments = moments.groupBy("location_id", day, "moment").agg(F.max("pickup").alias("pickup"), F.sum("dropoff").alias("dropoffs"))

    later = lambda order, *keys: Window.partitionBy(*keys).orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, -1)
    per_day = moments.groupBy("location_id", "day").agg(F.min("pickup").alias("first_pickup"))
    carried = per_day.select("location_id", "day", F.min("first_pickup").over(later("day", "location_id")).alias("on_later_day"))

    same_day = F.min("pickup").over(later("moment", "location_id", "day"))
    waits = moments.withColumn("same_day", same_day).where("dropoffs > 0").join(carried, ["location_id", "day"]).select(
        "location_id", F.hour("moment").alias("dropoff_hour"), "dropoffs",
        F.timestamp_diff("MICROSECOND", F.col("moment"), F.coalesce("same_day", "on_later_day")).alias("wait"))
    followed = F.sum(F.when(F.col("wait").isNotNull(), F.col("dropoffs")))
    count = lambda which: F.coalesce(F.sum(F.when(which, F.col("dropoffs"))), F.lit(0))
    minute = HOUR // 60
    return waits.groupBy("location_id", "dropoff_hour").agg(
        F.sum("dropoffs").alias("dropoffs"), count(F.col("wait").isNull()).alias("without_next"),
        count(F.col("wait") <= soon * minute).alias(f"within_{soon}_minutes"),
        (F.sum(F.col("wait") / minute * F.col("dropoffs")) / followed).alias("avg_wait_minutes"))
