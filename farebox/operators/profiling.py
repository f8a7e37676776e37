"""Profiles of the inputs: schema drift between files, unmatched zones, lookup repeats,
and the row reconciliation across layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.metrics import own_period
from farebox.trips import PERIOD_COLUMNS, PICKUP

PERIOD = PERIOD_COLUMNS


def schema_drift_report(versions: dict[str, DataFrame]) -> DataFrame:
    """Columns added, removed, retyped or re-cased between each period and the one before.

    A period's schema is that of the table it is stored in; periods are those
    with rows.  Names are matched case-insensitively; the first period gives no
    rows.  Schemas are metadata, so only the list of periods present is computed
    from the data (a two-column aggregate).
    """
    frames = list(versions.items())
    spark = frames[0][1].sparkSession
    schema_rows = [
        (v, f.name, f.dataType.simpleString())
        for v, df in frames for f in df.schema.fields if f.name not in PERIOD
    ]
    schemas = spark.createDataFrame(schema_rows, "version string, column_name string, type string")
    present = None
    for v, df in frames:
        p = df.select(*PERIOD).distinct().withColumn("version", F.lit(v))
        present = p if present is None else present.unionByName(p)
    order = Window.orderBy(*PERIOD)
    steps = present.withColumn("prev_version", F.lag("version").over(order)).where(
        F.col("prev_version").isNotNull()
    )
    new = steps.join(schemas, "version").select(
        *PERIOD, F.lower("column_name").alias("_key"),
        F.col("column_name").alias("new_name"), F.col("type").alias("new_type"),
    )
    old = steps.join(schemas.withColumnRenamed("version", "prev_version"), "prev_version").select(
        *PERIOD, F.lower("column_name").alias("_key"),
        F.col("column_name").alias("old_name"), F.col("type").alias("old_type"),
    )
    both = new.join(old, PERIOD + ["_key"], "full")
    same_name = F.col("old_name") == F.col("new_name")
    same_type = F.col("old_type") == F.col("new_type")
    change = (
        F.when(F.col("old_name").isNull(), "added")
        .when(F.col("new_name").isNull(), "removed")
        .when(same_name & ~same_type, "retyped")
        .when(~same_name & same_type, "case")
        .when(~same_name & ~same_type, "case_and_type")
    )
    return (
        both.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(
            *PERIOD,
            F.coalesce("new_name", "old_name").alias("column_name"),
            "change", "old_name", "old_type", "new_type",
        )
    )


def unmatched_zone_ids(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Pickup and dropoff ids matching no lookup zone, with the trips carrying each.

    Ids are counted per role first (two-phase aggregate, a few hundred rows),
    then anti-joined to the lookup ids; a NULL id never matches and is kept.
    """
    per_id = (
        trips.selectExpr("stack(2, 'pickup', pu_location_id, 'dropoff', do_location_id) "
                         "AS (role, location_id)")
        .groupBy("role", "location_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    ids = lookup.select("location_id").distinct()
    return per_id.join(ids, "location_id", "left_anti").select("role", "location_id", "trips")


def lookup_duplicate_keys(lookup: DataFrame) -> DataFrame:
    """Zone ids listed more than once, with their listings and distinct zone names."""
    return (
        lookup.groupBy("location_id")
        .agg(F.count(F.lit(1)).alias("listings"),
             F.count_distinct("zone").alias("distinct_zones"))
        .where(F.col("listings") >= 2)
    )


def layer_row_reconciliation(
    conformed: DataFrame, deduplicated: DataFrame, silver: DataFrame
) -> DataFrame:
    """Row counts per period from raw to gold, so every lost or added row is explained.

    Every input is reduced to one row per period before the joins.  Gold counts each
    silver row of its own period once, so its trips are taken from the same aggregate.
    """
    raw = conformed.groupBy(*PERIOD).agg(F.count(F.lit(1)).alias("raw_rows"))
    dedup = deduplicated.groupBy(*PERIOD).agg(F.count(F.lit(1)).alias("_dedup_rows"))
    silv = silver.groupBy(*PERIOD).agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_if(own_period()).alias("gold_trips"),
        F.count_if(~F.coalesce(own_period(), F.lit(False))).alias("out_of_period_rows"),
    )
    out = raw.join(dedup, PERIOD, "left").join(silv, PERIOD, "left")
    zero = F.lit(0).cast("long")
    return out.select(
        *PERIOD,
        "raw_rows",
        (F.col("raw_rows") - F.coalesce("_dedup_rows", zero)).alias("duplicates_removed"),
        F.coalesce("silver_rows", zero).alias("silver_rows"),
        F.coalesce("out_of_period_rows", zero).alias("out_of_period_rows"),
        F.coalesce("gold_trips", zero).cast("long").alias("gold_trips"),
    )


def late_row_lag(df: DataFrame, ts: str = PICKUP) -> DataFrame:
    """Per period: rows whose pickup date precedes the period's first day, and how late they came.

    The lag counts days from the pickup date to the first day of the delivering
    month, the earliest the row could have arrived, so it is a lower bound.  Every
    period appears; one without late rows has zero counts and NULL lags.  A single
    conditional aggregate, two-phase, so the work is one scan however rows skew.
    """
    start = F.make_date("year", "month", F.lit(1))
    lag = F.when(F.to_date(ts) < start, F.datediff(start, F.to_date(ts)))
    return df.groupBy(*PERIOD).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(lag).alias("late_rows"),
        F.min(lag).alias("min_lag_days"),
        F.avg(lag).alias("avg_lag_days"),
        F.max(lag).alias("max_lag_days"),
        F.count_if(lag <= 7).alias("late_within_7_days"),
        F.count_if(lag > 31).alias("late_over_31_days"),
    )
