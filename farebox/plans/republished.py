"""Monthly files that the source publishes anew, with corrections that nobody announces.

Each new file is compared with what bronze holds of its month.  Only months whose rows differ are
replaced, in bronze and in all that was built from it.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from farebox.functions.periods import Period, in_periods, month_list
from farebox.operators.lineage import stamp_lineage
from farebox.plans import layers
from farebox.plans.layers import RunSettings
from farebox.plans.upkeep import plan_refresh, to_build
from farebox.sources.lake import Lake, subfolders
from farebox.sources.landing import landed_periods, read_landed_trips
from farebox.trips import LINEAGE_COLUMNS, PERIOD_COLUMNS

#: The markers of periods whose replacement in bronze has begun.
BEGUN = "republished"
REPORT = ("year int, month int, old_rows bigint, new_rows bigint, rows_removed bigint, rows_added bigint, "
          "rebuilt boolean, gold_trips bigint")


def changed_rows(old: list[DataFrame], new: list[DataFrame]) -> DataFrame:
    """Per period: rows before and after, and how many of either have no equal partner on the other side.

    Rows are equal when all columns are, NULL equal to NULL; a column that one side lacks is NULL
    there.  A row counts as often as it occurs, and its copies collapse before the shuffle.

    Rows are compared by a digest of 128 bits, so that none is shuffled or kept in memory as a whole.
    Two different rows of a billion share one with a chance below 1 in 10 ** 20.
    """
    sides = [df.withColumns({"_old": F.lit(side), "_new": F.lit(1 - side)}) for side, dfs in ((1, old), (0, new)) for df in dfs]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sides)
    values = [F.col(f"`{c}`") for c in rows.columns if c not in ("_old", "_new", *PERIOD_COLUMNS)]
    # Hashes pass over NULLs, so where they stand is hashed as well.
    absent = [F.isnull(v) for v in values]
    digest = [F.xxhash64(*values, *absent).alias("_digest"), F.xxhash64(*absent, *reversed(values)).alias("_second_digest")]
    per_row = rows.select(*PERIOD_COLUMNS, *digest, "_old", "_new").groupBy(*PERIOD_COLUMNS, "_digest", "_second_digest").agg(
        F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    surplus = F.col("_old") - F.col("_new")
    return per_row.groupBy(*PERIOD_COLUMNS).agg(
        F.sum("_old").alias("old_rows"), F.sum("_new").alias("new_rows"),
        F.sum(F.greatest(surplus, F.lit(0))).alias("rows_removed"), F.sum(F.greatest(-surplus, F.lit(0))).alias("rows_added"))


def replace_bronze(lake: Lake, new: dict[str, DataFrame], periods: set[Period], settings: RunSettings) -> None:
    """Store the new rows of some periods in place of the old ones, whatever schema either has."""
    lake.mark(BEGUN, dict.fromkeys(periods, 0))
    written = Counter(dict.fromkeys(periods, 0))
    for version, df in new.items():
        written.update(lake.write_periods(stamp_lineage(df, settings.load_time), "bronze", periods, version=version, mark=False))
    for other in set(subfolders(lake.spark, lake.path("bronze"))).difference(new):
        lake.clear("bronze", periods, version=other)
    lake.mark("bronze", written)


def take_in_republished_files(
    spark: SparkSession, landing: str, lookup: DataFrame, lake: Lake, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Compare the landed files of all requested periods with bronze, and rebuild changed periods up to gold.

    Returns one row per file: its rows and those that bronze held before, the rows removed and
    added, whether the period was rebuilt for them, and the trips that gold then counts.  Periods
    without a file or without a change keep their files.  A run stopped at any moment is finished by
    the next: a replacement that has begun but isn't marked as done is made again, and layers older
    than their source are rebuilt.
    """
    landed = landed_periods(spark, landing, month_list(settings.start, settings.end))
    if not landed:
        return spark.createDataFrame([], REPORT)
    new = read_landed_trips(spark, landing, landed)
    stored = lake.read_versions("bronze", settings.start, settings.end).values()
    old = [df.where(in_periods(landed)).drop(*LINEAGE_COLUMNS) for df in stored]
    found = {Period(r.year, r.month): r for r in changed_rows(old, list(new.values())).collect()}
    changed = {p for p, r in found.items() if r.rows_removed or r.rows_added}

    markers = lake.latest_markers(settings.start, settings.end)
    bronze = markers["bronze"]
    unfinished = {p for p, begun in markers[BEGUN].items() if p in landed and (p not in bronze or begun.at > bronze[p].at)}
    if changed | unfinished:
        replace_bronze(lake, new, changed | unfinished, settings)
    stale = lambda layer: [p for p in to_build(plan_refresh(lake, layer, layers.SOURCE_LAYER[layer], settings)) if p in landed]
    layers.build_silver(lake, lookup, stale("silver"), settings)
    layers.build_gold(lake, stale("gold"), settings)

    gold = layers.read_gold(spark, lake, settings.start, settings.end).where(in_periods(landed))
    trips = {Period(r.year, r.month): r.trips for r in gold.groupBy(*PERIOD_COLUMNS).agg(F.sum("total_trips").alias("trips")).collect()}
    none = Row(old_rows=0, new_rows=0, rows_removed=0, rows_added=0)
    counts = {p: found.get(p, none) for p in landed}
    return spark.createDataFrame(
        [(*p, r.old_rows, r.new_rows, r.rows_removed, r.rows_added, p in changed, trips.get(p, 0)) for p, r in counts.items()], REPORT)
