"""Gold metrics: in-period filtering, daily aggregates and the rolling average.

The daily aggregate is a two-phase hash aggregation keyed by period and date,
so its output is at most one row per day and period whatever the input size;
the rolling window then runs over that small result, partitioned by period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.trips import CONTENT_COLUMNS, PERIOD_COLUMNS, PICKUP

DAILY_KEY = PERIOD_COLUMNS + ["trip_date"]


def own_period(ts: str = PICKUP):
    """True when the wall-clock year and month of ``ts`` equal the row's period."""
    return (F.year(ts) == F.col("year")) & (F.month(ts) == F.col("month"))


def filter_own_period(df: DataFrame, ts: str = PICKUP) -> DataFrame:
    """Keep rows whose pickup lies in their file's calendar month; NULL pickups drop.

    Rows are never moved to the period of their pickup.
    """
    return df.where(own_period(ts))


def out_of_period_rows(
    df: DataFrame, ts: str = PICKUP,
    columns=("year", "month", "vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime",
             "source_file"),
) -> DataFrame:
    """Exactly the rows ``filter_own_period`` drops: pickup elsewhere or NULL."""
    return df.where(~F.coalesce(own_period(ts), F.lit(False))).select(*columns)


def daily_metrics(df: DataFrame, ts: str = PICKUP) -> DataFrame:
    """Per period and pickup date: trips, revenue, average fare and average distance.

    ``avg`` of a decimal(10,2) column is decimal(14,6), rounded half up; sums
    and means ignore NULLs.  Days without trips have no row.
    """
    return (
        filter_own_period(df, ts)
        .groupBy("year", "month", F.to_date(ts).alias("trip_date"))
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            F.sum("total_amount").alias("total_revenue"),
            F.avg("fare_amount").alias("avg_fare_amount"),
            F.avg("trip_distance").alias("avg_trip_distance"),
        )
    )


def rolling_avg_trips(
    daily: DataFrame, rows: int = 7, value: str = "total_trips", order: str = "trip_date",
    name: str = "rolling_avg_trips_7d",
) -> DataFrame:
    """Mean of ``value`` over the current and up to ``rows - 1`` earlier rows of a period.

    The frame counts rows, not calendar days, and restarts in every period.
    """
    w = Window.partitionBy(*PERIOD_COLUMNS).orderBy(order).rowsBetween(1 - rows, 0)
    return daily.withColumn(name, F.avg(F.col(value)).over(w))


def sort_by_date(df: DataFrame) -> DataFrame:
    """Gold rows in ascending period and date order."""
    return df.orderBy(*DAILY_KEY)


def zone_hourly_rolling_demand(df: DataFrame, hours: int = 24, ts: str = PICKUP) -> DataFrame:
    """Per period, pickup zone and hour with trips: the trips, and the zone's mean trips per hour
    over up to ``hours`` clock hours before, without the current one.

    Hours without trips count as 0, hours before the period don't count, and the first hour
    of a period has no mean.  The window runs over the hourly counts, at most one row per
    zone and hour of a month.
    """
    start = F.make_date("year", "month", F.lit(1)).cast("timestamp_ntz")
    hour = F.timestamp_diff("HOUR", start, F.col(ts))
    hourly = filter_own_period(df, ts).groupBy(*PERIOD_COLUMNS, "pu_location_id", hour.alias("_hour")).agg(
        F.count(F.lit(1)).alias("trips"))
    before = Window.partitionBy(*PERIOD_COLUMNS, "pu_location_id").orderBy("_hour").rangeBetween(-hours, -1)
    mean = F.coalesce(F.sum("trips").over(before), F.lit(0)) / F.least(F.col("_hour"), F.lit(hours))
    return hourly.select(
        *PERIOD_COLUMNS, "pu_location_id", F.timestamp_add("HOUR", F.col("_hour").cast("int"), start).alias("pickup_hour"),
        "trips", F.when(F.col("_hour") > 0, mean).alias(f"rolling_avg_trips_{hours}h"),
    )


def calendar_daily_series(
    trips: DataFrame, start: str = "2023-01-01", end: str = "2025-12-31", days: int = 7, ts: str = PICKUP
) -> DataFrame:
    """One row per date from ``start`` to ``end``: trips on their true day, whatever file brought them.

    A trip that several files hold counts once; ``other_file_trips`` are those that no file of
    their own month holds.  Dates without trips count 0.  The rolling mean runs over calendar
    days, across the ends of months, and starts with the range.  Copies of a trip collapse
    before and after the shuffle, and the window sees one row per date.
    """
    date = F.to_date(ts)
    per_trip = (
        trips.where(date.between(F.lit(start).cast("date"), F.lit(end).cast("date")))
        .groupBy(*CONTENT_COLUMNS)
        .agg(F.max(own_period(ts)).alias("_own"))
    )
    daily = per_trip.groupBy(date.alias("trip_date")).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.count_if(~F.col("_own")).alias("other_file_trips"),
        F.sum(F.coalesce("total_amount", F.lit(0).cast("decimal(10,2)"))).alias("total_revenue"),
    )
    calendar = trips.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("trip_date"))
    none = {"total_trips": "bigint", "other_file_trips": "bigint", "total_revenue": "decimal(20,2)"}
    week = Window.orderBy("trip_date").rowsBetween(1 - days, 0)
    return (
        calendar.join(daily, "trip_date", "left")
        .select("trip_date", *[F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in none.items()])
        .withColumn(f"rolling_avg_trips_{days}d", F.avg("total_trips").over(week))
    )


def missing_trip_days(
    trips: DataFrame, start: str = "2023-01-01", end: str = "2025-12-31", weeks: int = 4, ts: str = PICKUP
) -> DataFrame:
    """One row per vendor and date, from its first date with trips to ``end``: trips and the usual number.

    ``usual_trips`` is the median of the same weekday in up to ``weeks`` weeks before and after;
    a day with less than half of it is ``suspicious``.  Trips count on their true day, and once
    when several files hold them.  Days without trips count as 0.  The windows see one row per
    vendor and date, whatever the number of trips.
    """
    date, last = F.to_date(ts), F.lit(end).cast("date")
    daily = (
        trips.where(date.between(F.lit(start).cast("date"), last)).select(*CONTENT_COLUMNS).distinct()
        .groupBy("vendor_id", date.alias("trip_date")).agg(F.count(F.lit(1)).alias("n"))
    )
    by_date = Window.partitionBy("vendor_id").orderBy("trip_date")
    # Each date with trips is followed by the dates without any up to the next one.
    following = F.coalesce(F.lead("trip_date").over(by_date), F.date_add(last, 1))
    series = daily.withColumn("_days", F.datediff(following, "trip_date")).select(
        "vendor_id", "n", "trip_date", F.explode(F.sequence(F.lit(0), F.col("_days") - 1)).alias("_after"),
    ).select("vendor_id", F.date_add("trip_date", F.col("_after")).alias("trip_date"), F.when(F.col("_after") == 0, F.col("n")).otherwise(0).alias("trips"))
    same_weekday = [move("trips", 7 * w).over(by_date) for w in range(1, weeks + 1) for move in (F.lag, F.lead)]
    near = series.withColumn("_near", F.array_sort(F.array_compact(F.array(*same_weekday))))
    middle = [F.get("_near", F.floor((F.size("_near") - odd) / 2).cast("int")) for odd in (0, 1)]
    return near.withColumn("usual_trips", (middle[0] + middle[1]) / 2).select(
        "vendor_id", "trip_date", "trips", "usual_trips", F.coalesce(F.col("trips") < F.col("usual_trips") / 2, F.lit(False)).alias("suspicious"))


def hourly_demand_by_zone(trips: DataFrame, ts: str = PICKUP) -> DataFrame:
    """Per period, pickup zone and hour of day: trips and revenue of in-period trips.

    ``trips`` holds each trip once, with its zone names.

    Sizes fleet needs by place and time.  A two-phase hash aggregate: the busiest
    pickup zone collapses to one partial row per task and hour before the shuffle,
    and the result holds at most 24 rows per zone and period.  A trip whose zone
    is unknown keeps its id with NULL names.
    """
    return (
        filter_own_period(trips, ts)
        .groupBy(*PERIOD_COLUMNS, "pu_location_id", "pu_borough", "pu_zone",
                 F.hour(ts).alias("pickup_hour"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_revenue"))
    )


def borough_flows(trips: DataFrame, ts: str = PICKUP) -> DataFrame:
    """Per period, pickup borough and dropoff borough: trips, revenue and mean distance.

    An origin-destination table over in-period trips, each given once, at borough level
    so it stays a few hundred rows per period.  A trip whose zone is unknown falls in the
    NULL borough of its role.  Two-phase, so a hot borough pair costs one partial
    row per task.
    """
    return (
        filter_own_period(trips, ts)
        .groupBy(*PERIOD_COLUMNS, "pu_borough", "do_borough")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("total_amount").alias("total_revenue"),
            F.avg("trip_distance").alias("avg_trip_distance"),
        )
    )


def payment_mix(trips: DataFrame, ts: str = PICKUP) -> DataFrame:
    """Per period and payment type: trips, their share of the period, revenue and tips.

    ``avg_tip_share`` is the mean of tip over fare across trips with a positive
    fare.  The share of trips is a window over the per-type aggregate, a handful
    of rows per period, so it moves no trip rows.
    """
    tip_share = F.when(
        F.col("fare_amount") > 0,
        F.col("tip_amount").cast("double") / F.col("fare_amount").cast("double"),
    )
    per_type = (
        filter_own_period(trips, ts)
        .groupBy(*PERIOD_COLUMNS, "payment_type")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("total_amount").alias("total_revenue"),
            F.sum("tip_amount").alias("total_tips"),
            F.avg(tip_share).alias("avg_tip_share"),
        )
    )
    period = Window.partitionBy(*PERIOD_COLUMNS)
    return per_type.select(
        *PERIOD_COLUMNS, "payment_type", "trips",
        (F.col("trips") / F.sum("trips").over(period)).alias("trip_share"),
        "total_revenue", "total_tips", "avg_tip_share",
    )


def gold(silver: DataFrame) -> DataFrame:
    """The daily gold table: metrics plus rolling average, sorted by period and date."""
    return sort_by_date(rolling_avg_trips(daily_metrics(silver)))
