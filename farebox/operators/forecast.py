"""Short-term forecast of daily trips from the gold history.

Trips follow a weekly rhythm, so the forecast for a coming day is the weighted mean
of the same weekday over the whole history.  A day counts half as much for every
``half_life`` weeks that it lies back.  A weekday without history falls back to the
weighted mean of all days.  The
trips per day, one row per day, are checkpointed once to the session's shared
checkpoint folder.  The last date, the overall mean and the forecast then read
that small table, and the plan that built gold runs only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.sources.lake import checkpoint_dir

FORECAST_SCHEMA = "forecast_date date, horizon_days int, forecast_trips double, history_days bigint"


def daily_trip_forecast(gold: DataFrame, horizon: int = 7, half_life: float = 2.0) -> DataFrame:
    """Forecast ``horizon`` days after the last gold date from all days before.

    Days of all periods are pooled by date (each day belongs to one period).
    ``history_days`` is the number of past days averaged for that forecast.
    """
    spark = gold.sparkSession
    checkpoint_dir(spark)
    daily = gold.groupBy("trip_date").agg(F.sum("total_trips").alias("trips")).checkpoint()
    last = daily.agg(F.max("trip_date").alias("last")).first()["last"]
    if last is None:
        return spark.createDataFrame([], FORECAST_SCHEMA)
    weight = F.pow(F.lit(0.5), F.floor(F.datediff(F.lit(last), "trip_date") / 7) / half_life)
    figures = [(F.sum(F.col("trips") * weight) / F.sum(weight)).alias("mean"), F.count(F.lit(1)).alias("n")]
    overall = daily.agg(*figures).first()
    by_weekday = daily.groupBy(F.dayofweek("trip_date").alias("dow")).agg(*figures)
    future = spark.range(1, horizon + 1, numPartitions=1).select(
        F.date_add(F.lit(last), F.col("id").cast("int")).alias("forecast_date"),
        F.col("id").cast("int").alias("horizon_days"),
    ).withColumn("dow", F.dayofweek("forecast_date"))
    return future.join(by_weekday, "dow", "left").select(
        "forecast_date",
        "horizon_days",
        F.coalesce("mean", F.lit(float(overall["mean"]))).cast("double").alias("forecast_trips"),
        F.coalesce("n", F.lit(int(overall["n"]))).cast("long").alias("history_days"),
    ).orderBy("forecast_date")
