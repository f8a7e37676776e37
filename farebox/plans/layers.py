"""Layer jobs: raw -> bronze -> silver -> (validation) -> gold, with incremental skipping.

Each job handles every pending period of its range in one Spark job and one
write per layer (one per schema version in bronze).  A period is pending for a
layer when the layer has no completion marker for it; it is built when its
source is finished (raw rows for bronze, a bronze or silver marker for silver or
gold) and reported as ``missing_source`` otherwise.  Markers are appended only
after the write commits, so a job stopped part-way leaves its unfinished periods
unmarked and the next run rebuilds them from scratch; the dynamic partition
overwrite replaces whatever a stopped run left in those periods.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass, field
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.periods import Period, in_periods, month_list
from farebox.operators.conform import conform_lookup, conform_versions
from farebox.operators.duplicates import dedup_exact, dedup_in_parts
from farebox.operators.enrich import MAX_BROADCAST_ROWS, enrich_zones, fits_broadcast
from farebox.operators.lineage import stamp_lineage
from farebox.operators.metrics import daily_metrics, rolling_avg_trips
from farebox.operators.quality import verdicts
from farebox.sources.lake import Lake, subfolders
from farebox.trips import (
    DEFAULT_AS_OF,
    DEFAULT_END,
    DEFAULT_LOAD_TIME,
    DEFAULT_START,
    MAX_ROWS,
    MIN_ROWS,
    PERIOD_COLUMNS,
    SILVER_SCHEMA,
    SOURCE_FILE_FORMAT,
)

SOURCE_LAYER = {"silver": "bronze", "gold": "silver"}
STATUS_SCHEMA = "year int, month int, status string"

# Stored bytes whose trips one task deduplicates in memory: over half a million trips.
BYTES_PER_TASK = 16 << 20


@dataclass
class RunSettings:
    """Parameters of a run; the defaults cover 2023-01 to 2025-12."""

    start: tuple = DEFAULT_START
    end: tuple = DEFAULT_END
    load_time: object = DEFAULT_LOAD_TIME
    as_of: str = DEFAULT_AS_OF
    min_rows: int = MIN_ROWS
    max_rows: int = MAX_ROWS
    max_broadcast_rows: int | None = MAX_BROADCAST_ROWS


@dataclass
class LayerRun:
    """Outcome of one layer job: period statuses and rows written per built period."""

    layer: str
    status: dict[Period, str]
    written: dict[Period, int]
    columns: dict[Period, int] = field(default_factory=dict)

    def status_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(p.year, p.month, s) for p, s in sorted(self.status.items())]
        return spark.createDataFrame(rows, STATUS_SCHEMA)

    def written_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(p.year, p.month, int(n)) for p, n in sorted(self.written.items())]
        return spark.createDataFrame(rows, "year int, month int, rows_written bigint")


def plan_periods(lake: Lake, layer: str, settings: RunSettings) -> tuple[dict, list[Period]]:
    """Status of every requested period and the list to build.

    For bronze every unmarked period is attempted; whether raw rows exist is
    learned from the write itself.
    """
    requested = month_list(settings.start, settings.end)
    done = lake.marked_periods(layer, settings.start, settings.end)
    source = None
    if layer in SOURCE_LAYER:
        source = lake.marked_periods(SOURCE_LAYER[layer], settings.start, settings.end)
    status, build = {}, []
    for p in requested:
        if p in done:
            status[p] = "skipped"
        elif source is None or p in source:
            status[p] = "built"
            build.append(p)
        else:
            status[p] = "missing_source"
    return status, build


def stored_periods(df: DataFrame) -> set[Period]:
    """The periods that have rows; reads no column but the period."""
    return {Period(r.year, r.month) for r in df.select(*PERIOD_COLUMNS).distinct().collect()}


def require_source(lake: Lake, layer: str, build: list[Period], settings: RunSettings) -> None:
    """Fail when a source period is marked as finished but its rows are gone.

    A period whose marker reports 0 rows may be absent.
    """
    source = SOURCE_LAYER[layer]
    marked = lake.marked_periods(source, settings.start, settings.end)
    versions = subfolders(lake.spark, lake.path(source)) if source == "bronze" else [None]
    stored = set().union(*(lake.held_periods(source, v) for v in versions))
    absent = [str(p) for p in build if marked[p] != 0 and p not in stored]
    if absent:
        raise FileNotFoundError(f"{SOURCE_LAYER[layer]} is marked but not stored for {', '.join(absent)}")


def bronze_job(
    spark: SparkSession, raw: dict[str, DataFrame], lake: Lake, settings: RunSettings = RunSettings()
) -> LayerRun:
    """Land raw rows of every pending period in bronze, unchanged, with lineage.

    Each schema version keeps its own schema and table, written only when it has
    rows to land.  Periods with no raw rows in any version are reported as
    ``missing_source`` and left unmarked.
    """
    status, build = plan_periods(lake, "bronze", settings)
    totals: dict[Period, int] = {p: 0 for p in build}
    columns: dict[Period, int] = {}
    landed_in: dict[str, set[Period]] = defaultdict(set)
    for version, df in raw.items():
        present = stored_periods(df.where(in_periods(build))) if build else set()
        stamped = stamp_lineage(df.where(in_periods(present)), settings.load_time)
        written = lake.write_periods(stamped, "bronze", present, version=version, mark=False)
        width = len([c for c in stamped.columns if c not in PERIOD_COLUMNS])
        landed_in[version] = present
        for p, n in written.items():
            totals[p] += n
            if n:
                columns[p] = width
    landed = {p: n for p, n in totals.items() if n > 0}
    for other in subfolders(spark, lake.path("bronze")):
        # What a stopped run left of these periods under another schema.
        lake.clear("bronze", set(landed) - landed_in[other], version=other)
    for p in build:
        if p not in landed:
            status[p] = "missing_source"
    lake.mark("bronze", landed)
    return LayerRun("bronze", status, landed, columns)


def bronze_report(spark: SparkSession, run: LayerRun) -> DataFrame:
    """One row per period written: source file, rows and data columns written."""
    rows = [
        (p.year, p.month, SOURCE_FILE_FORMAT % (p.year, p.month, p.year, p.month), int(n),
         int(run.columns[p]))
        for p, n in sorted(run.written.items())
    ]
    return spark.createDataFrame(
        rows, "year int, month int, source_file string, rows_written bigint, columns_written int"
    )


def silver_frame(bronze: dict[str, DataFrame], lookup: DataFrame, settings: RunSettings) -> DataFrame:
    """Conform each bronze version, union, drop exact repeats, then enrich both zone roles."""
    conformed = conform_versions(bronze, settings.load_time)
    return enrich_zones(dedup_exact(conformed), conform_lookup(lookup), settings.max_broadcast_rows)


def silver_job(
    spark: SparkSession, lake: Lake, lookup: DataFrame, settings: RunSettings = RunSettings()
) -> LayerRun:
    """Build silver for every pending period whose bronze is finished, in one write."""
    status, build = plan_periods(lake, "silver", settings)
    return LayerRun("silver", status, build_silver(lake, lookup, build, settings))


def build_silver(lake: Lake, lookup: DataFrame, build: list[Period], settings: RunSettings) -> dict[Period, int]:
    """Write silver for exactly these periods from stored bronze; rows written per period."""
    if not build:
        return {}
    require_source(lake, "silver", build, settings)
    bronze = lake.read_versions("bronze", settings.start, settings.end)
    if not bronze:
        return {}
    trips = conform_versions({v: df.where(in_periods(build)) for v, df in bronze.items()}, settings.load_time)
    stored = [f"bronze/{v}" for v in bronze]
    return write_distinct_trips(lake, trips, conform_lookup(lookup), "silver", build, stored, settings)


def write_distinct_trips(
    lake: Lake, trips: DataFrame, zones: DataFrame, layer: str, periods: list[Period], stored: list[str], settings: RunSettings
) -> dict[Period, int]:
    """Write each distinct trip with its zone names; rows written per period.

    The trips are shuffled once, before they get their names, into tasks that hold one period
    each.  How many a period needs follows from the bytes of the ``stored`` folders it is read from.
    """
    held = Counter()
    for folder in stored:
        held.update({p: size.bytes for p, size in lake.folder_sizes(folder, periods).items()})
    distinct = dedup_in_parts(trips, {p: max(1, ceil(held[p] / BYTES_PER_TASK)) for p in periods})
    small = fits_broadcast(zones, settings.max_broadcast_rows)
    # Only a lookup too large to broadcast is joined by a shuffle, which mixes the periods again.
    rows = enrich_zones(distinct, F.broadcast(zones) if small else zones, None)
    return lake.write_periods(rows, layer, periods, rebalance=not small)


def read_silver(spark: SparkSession, lake: Lake, start, end) -> DataFrame:
    """Stored silver rows of a range (marked periods only); empty when none are stored."""
    df = lake.read("silver", start, end, schema=SILVER_SCHEMA)
    return df if df is not None else spark.createDataFrame([], SILVER_SCHEMA)


def validate_job(spark: SparkSession, lake: Lake, settings: RunSettings = RunSettings()) -> DataFrame:
    """A verdict for every requested period on every run; markers never skip validation.

    Verdicts replace the period's previous verdict in the lake's validation
    table.  A failed verdict never blocks later stages and no row changes.
    Periods are checked in the schema of their own files, one scan per schema.
    """
    periods = month_list(settings.start, settings.end)
    marked = lake.marked_periods("silver", settings.start, settings.end)
    schemas = lake.stored_schemas("silver", [p for p in periods if marked.get(p, 0) != 0])
    absent = set(periods).difference(*(held for _, held in schemas.values()))
    groups = [(spark.createDataFrame([], SILVER_SCHEMA), absent)] if absent or not periods else []
    for schema, held in schemas.values():
        groups.append((spark.read.schema(schema).parquet(lake.path("silver")).where(in_periods(held)), held))
    v = reduce(DataFrame.unionByName, [
        verdicts(
            silver, spark=spark, start=settings.start, end=settings.end, as_of=settings.as_of,
            min_rows=settings.min_rows, max_rows=settings.max_rows,
        ).where(in_periods(held))
        for silver, held in groups
    ])
    lake.write_periods(v, "validation", periods, mark=False)
    stored = lake.read("validation", settings.start, settings.end, only_marked=False) if periods else v
    return stored.select("year", "month", "success", "failed_checks", "rows")


def gold_frame(silver: DataFrame) -> DataFrame:
    """Daily metrics with the rolling average, unsorted."""
    return rolling_avg_trips(daily_metrics(silver))


GOLD_COLUMNS = [
    "year", "month", "trip_date", "total_trips", "total_revenue", "avg_fare_amount",
    "avg_trip_distance", "rolling_avg_trips_7d",
]


def gold_job(spark: SparkSession, lake: Lake, settings: RunSettings = RunSettings()) -> LayerRun:
    """Build gold for every pending period whose silver is finished; files sorted by date."""
    status, build = plan_periods(lake, "gold", settings)
    return LayerRun("gold", status, build_gold(lake, build, settings))


def build_gold(lake: Lake, build: list[Period], settings: RunSettings) -> dict[Period, int]:
    """Write gold for exactly these periods from stored silver; rows written per period."""
    if not build:
        return {}
    require_source(lake, "gold", build, settings)
    silver = read_silver(lake.spark, lake, settings.start, settings.end).where(in_periods(build))
    return lake.write_periods(gold_frame(silver), "gold", build, sort_within=["trip_date"])


def read_gold(spark: SparkSession, lake: Lake, start, end) -> DataFrame:
    df = lake.read("gold", start, end)
    if df is None:
        return spark.createDataFrame(
            [], "year int, month int, trip_date date, total_trips bigint, "
                "total_revenue decimal(20,2), avg_fare_amount decimal(14,6), "
                "avg_trip_distance double, rolling_avg_trips_7d double")
    return df.select(*GOLD_COLUMNS).orderBy("year", "month", "trip_date")


def raw_to_gold_run(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    lookup: DataFrame,
    lake: Lake,
    settings: RunSettings = RunSettings(),
) -> dict[str, object]:
    """Bronze, silver, validation and gold in one application, each under skipping.

    Gold is built even when validation fails; only an error stops the run.
    """
    runs = {"bronze": bronze_job(spark, raw, lake, settings)}
    runs["silver"] = silver_job(spark, lake, lookup, settings)
    runs["validation"] = validate_job(spark, lake, settings)
    runs["gold"] = gold_job(spark, lake, settings)
    return runs


def load_incremental(
    spark: SparkSession,
    lake: Lake,
    layer: str,
    settings: RunSettings = RunSettings(),
    raw: dict[str, DataFrame] | None = None,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Build only the requested periods of ``layer`` that have no completion marker.

    Returns one row per requested period: 'skipped', 'built' or 'missing_source'.
    """
    if layer == "bronze":
        run = bronze_job(spark, raw, lake, settings)
    elif layer == "silver":
        run = silver_job(spark, lake, lookup, settings)
    elif layer == "gold":
        run = gold_job(spark, lake, settings)
    else:
        raise ValueError(f"unknown layer {layer!r}")
    return run.status_frame(spark)

