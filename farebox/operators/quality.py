"""Silver data-quality checks and timing-fault profiles.

All six checks of a period come from one aggregation over the silver rows
(one scan, one small shuffle of per-task partial counts).  The schema check
reads only the DataFrame's schema.  Requested periods without rows are added
by joining the per-period counts to the requested months, so an empty period
still gets a verdict.  Checks report; they never change or remove rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.periods import requested_periods
from farebox.functions.time import wall_clock_literal
from farebox.trips import (
    CHECK_NAMES,
    DEFAULT_AS_OF,
    DEFAULT_END,
    DEFAULT_START,
    DROPOFF,
    MAX_ROWS,
    MIN_ROWS,
    PERIOD_COLUMNS,
    PICKUP,
    REQUIRED_COLUMNS,
    SCHEMA_CONTRACT,
)

PERIOD = PERIOD_COLUMNS


def schema_violations(df: DataFrame, contract: dict = SCHEMA_CONTRACT) -> int:
    """Contract columns that are missing or of the wrong type, judged from the schema alone."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    bad = 0
    for name, wanted in contract.items():
        if name not in types or (wanted is not None and types[name] != wanted):
            bad += 1
    return bad


def inverted() -> Column:
    """Dropoff strictly before pickup; equal or NULL times are not inverted."""
    return F.col(DROPOFF) < F.col(PICKUP)


def row_faults(as_of: str = DEFAULT_AS_OF, years: int = 1) -> dict[str, Column]:
    """The faults that a single silver row can have, each with a condition that holds for such rows."""
    earliest = F.make_date(F.col("year") - years, "month", F.lit(1)).cast("timestamp_ntz")
    return {
        "not_null": reduce(Column.__or__, [F.col(c).isNull() for c in REQUIRED_COLUMNS]),
        "future_pickup": F.col(PICKUP) > wall_clock_literal(as_of),
        "future_dropoff": F.col(DROPOFF) > wall_clock_literal(as_of),
        "interval_order": inverted(),
        "old_pickup": F.col(PICKUP) < earliest,
    }


def with_reasons(silver: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Silver rows with ``reasons``, the names of all faults a row has; empty for a usable trip."""
    names = [F.when(fault, F.lit(name)) for name, fault in row_faults(as_of).items()]
    return silver.withColumn("reasons", F.array_compact(F.array(*names)))


def _observed(df: DataFrame, check: str, as_of: str) -> Column:
    """The aggregate a check observes, as a long; NULL when its columns are missing."""
    cols = set(df.columns)
    if check == "not_null":
        present = [c for c in REQUIRED_COLUMNS if c in cols]
        if len(present) < len(REQUIRED_COLUMNS):
            # A missing column is missing in every row.
            return F.count(F.lit(1))
        return F.count_if(row_faults(as_of)[check])
    if check == "row_count":
        return F.count(F.lit(1))
    if check in ("future_pickup", "future_dropoff"):
        ts = PICKUP if check == "future_pickup" else DROPOFF
        if ts not in cols:
            return F.lit(None).cast("long")
        return F.count_if(row_faults(as_of)[check])
    if check == "interval_order":
        if PICKUP not in cols or DROPOFF not in cols:
            return F.lit(None).cast("long")
        return F.count_if(inverted())
    raise ValueError(f"unknown data check {check!r}")


def check_table(
    silver: DataFrame,
    spark: SparkSession | None = None,
    start=DEFAULT_START,
    end=DEFAULT_END,
    as_of: str = DEFAULT_AS_OF,
    min_rows: int = MIN_ROWS,
    max_rows: int = MAX_ROWS,
    checks=CHECK_NAMES,
) -> DataFrame:
    """One row per requested period: ``rows`` and ``<check>_observed``/``<check>_passed``.

    A period without silver rows gets 0 observations, so its row-count check fails.
    """
    spark = spark or silver.sparkSession
    data_checks = [c for c in checks if c != "schema"]
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        _observed(silver, c, as_of).cast("long").alias(f"{c}_observed")
        for c in data_checks if c != "row_count"
    ]
    counts = silver.groupBy(*PERIOD).agg(*aggs)
    periods = requested_periods(spark, start, end)
    table = periods.join(counts, PERIOD, "left")
    cols = [F.col("year"), F.col("month"), F.coalesce("rows", F.lit(0)).alias("rows")]
    for c in checks:
        if c == "schema":
            obs = F.lit(schema_violations(silver)).cast("long")
        elif c == "row_count":
            obs = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
        elif c in _TIME_CHECKS and _missing_columns(silver, c):
            # The check cannot run: it fails instead of stopping the job.
            obs = F.lit(None).cast("long")
        else:
            # A period without rows observes 0.
            obs = F.coalesce(F.col(f"{c}_observed"), F.lit(0)).cast("long")
        if c == "row_count":
            passed = obs.between(min_rows, max_rows)
        else:
            passed = F.coalesce(obs == 0, F.lit(False))
        cols += [obs.alias(f"{c}_observed"), passed.alias(f"{c}_passed")]
    return table.select(*cols)


_TIME_CHECKS = {
    "future_pickup": [PICKUP],
    "future_dropoff": [DROPOFF],
    "interval_order": [PICKUP, DROPOFF],
}


def _missing_columns(df: DataFrame, check: str) -> bool:
    return any(c not in df.columns for c in _TIME_CHECKS[check])


def single_check(silver: DataFrame, check: str, **kw) -> DataFrame:
    """One check for every requested period: year, month, observed, passed."""
    table = check_table(silver, checks=[check], **kw)
    return table.select(
        *PERIOD,
        F.col(f"{check}_observed").alias("observed"),
        F.col(f"{check}_passed").alias("passed"),
    )


def quality_report(silver: DataFrame, **kw) -> DataFrame:
    """All six checks per requested period, one row per check, every check always run."""
    table = check_table(silver, **kw)
    entries = ", ".join(
        f"'{c}', `{c}_observed`, `{c}_passed`" for c in CHECK_NAMES
    )
    return table.selectExpr(
        "year", "month", f"stack({len(CHECK_NAMES)}, {entries}) AS (check, observed, passed)"
    )


def verdicts(silver: DataFrame, **kw) -> DataFrame:
    """Per requested period: success, the failed checks in report order, and rows."""
    table = check_table(silver, **kw)
    failed = F.filter(
        F.array(*[F.when(~F.col(f"{c}_passed"), F.lit(c)) for c in CHECK_NAMES]),
        lambda x: x.isNotNull(),
    )
    return table.select(
        *PERIOD,
        (F.size(failed) == 0).alias("success"),
        failed.alias("failed_checks"),
        F.col("rows").cast("long").alias("rows"),
    )


def quality_counts(silver: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per period with rows: rows and the observations of the four row-level checks."""
    return silver.groupBy(*PERIOD).agg(
        F.count(F.lit(1)).alias("rows"),
        _observed(silver, "not_null", as_of).alias("null_required_rows"),
        _observed(silver, "future_pickup", as_of).alias("future_pickups"),
        _observed(silver, "future_dropoff", as_of).alias("future_dropoffs"),
        _observed(silver, "interval_order", as_of).alias("inverted_rows"),
    )


# -- timing faults ------------------------------------------------------------

def inverted_interval_rows(
    silver: DataFrame,
    columns=("year", "month", "vendor_id", PICKUP, DROPOFF, "trip_distance", "fare_amount"),
) -> DataFrame:
    """Rows whose dropoff is strictly before their pickup."""
    return silver.where(inverted()).select(*columns)


def violations_by_vendor(silver: DataFrame, by: str = "vendor_id") -> DataFrame:
    """Inverted rows per period and vendor (a NULL vendor is its own group)."""
    return (
        silver.where(inverted())
        .groupBy(*PERIOD, by)
        .agg(F.count(F.lit(1)).alias("inverted_rows"))
    )


def months_with_inversions(silver: DataFrame) -> DataFrame:
    """Per period with rows: inverted rows, and the vendor with most of them.

    Ties go to the smallest id; a NULL vendor ranks after every id.  The window
    runs over per-(period, vendor) counts, a handful of rows per period.
    """
    per_vendor = silver.groupBy(*PERIOD, "vendor_id").agg(
        F.count_if(inverted()).alias("n")
    )
    totals = per_vendor.groupBy(*PERIOD).agg(F.sum("n").alias("inverted_rows"))
    rank = Window.partitionBy(*PERIOD).orderBy(F.desc("n"), F.asc_nulls_last("vendor_id"))
    top = (
        per_vendor.where(F.col("n") > 0)
        .withColumn("_r", F.row_number().over(rank))
        .where(F.col("_r") == 1)
        .select(*PERIOD, F.col("vendor_id").alias("top_vendor_id"),
                F.col("n").alias("top_vendor_rows"))
    )
    return totals.join(top, PERIOD, "left").select(
        *PERIOD, F.col("inverted_rows").cast("long"), "top_vendor_id",
        F.col("top_vendor_rows").cast("long"),
    )


def inversion_gap_by_vendor(silver: DataFrame) -> DataFrame:
    """How far dropoffs precede pickups, per period and vendor, in seconds with fractions."""
    gap = F.timestamp_diff("MICROSECOND", F.col(DROPOFF), F.col(PICKUP)) / F.lit(1_000_000.0)
    return (
        silver.where(inverted())
        .groupBy(*PERIOD, "vendor_id")
        .agg(
            F.count(F.lit(1)).alias("inverted_rows"),
            F.min(gap).alias("min_gap_seconds"),
            F.max(gap).alias("max_gap_seconds"),
            F.avg(gap).alias("avg_gap_seconds"),
        )
    )


# Quantiles of trip duration reported per period and vendor, and their column names.
DURATION_QUANTILES = {"median_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}


def implausible_pickup_dates(silver: DataFrame, years: int = 1) -> DataFrame:
    """Per period and vendor with rows: pickups more than ``years`` years before the file's month.

    Corrupt clocks write such dates; late rows of the months just before are no fault.  Any
    such row fails the check, a NULL pickup doesn't.
    """
    return (
        silver.groupBy(*PERIOD, "vendor_id")
        .agg(F.count_if(row_faults(years=years)["old_pickup"]).alias("observed"))
        .withColumn("passed", F.col("observed") == 0)
    )


def trip_duration_profile(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per period and vendor: trips with a dropoff at or after pickup, and their duration.

    Durations are minutes with fractions.  The quantiles are approximate, with a rank
    error of at most ``1 / accuracy`` of the group's trips; each task keeps a sketch
    of bounded size per group and the sketches merge after the shuffle, so a vendor
    holding most trips costs no more memory than a small one.  The maximum is exact.
    Inverted trips are left to ``inversion_gap_by_vendor``.
    """
    minutes = F.timestamp_diff("MICROSECOND", F.col(PICKUP), F.col(DROPOFF)) / F.lit(60_000_000.0)
    probs = list(DURATION_QUANTILES.values())
    profile = (
        trips.where(F.col(DROPOFF) >= F.col(PICKUP))
        .groupBy(*PERIOD, "vendor_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.percentile_approx(minutes, probs, accuracy).alias("_q"),
            F.max(minutes).alias("max_minutes"),
        )
    )
    return profile.select(
        *PERIOD, "vendor_id", "trips",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(DURATION_QUANTILES)],
        "max_minutes",
    )


def lookup_coverage(enriched: DataFrame) -> DataFrame:
    """Per period: rows whose pickup or dropoff borough is NULL after enrichment."""
    return enriched.groupBy(*PERIOD).agg(
        F.count_if(F.col("pu_borough").isNull()).alias("pu_missing"),
        F.count_if(F.col("do_borough").isNull()).alias("do_missing"),
    )
