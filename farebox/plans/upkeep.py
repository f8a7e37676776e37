"""Keeping a stored lake right over time: new files, stale layers, corrected zones, unusable trips.

Each job compares completion markers to find what it has to do, so a run that was stopped is
finished by the next one, and a run with nothing to do writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.periods import Period, in_periods, month_list, parse_period, period_index
from farebox.operators.conform import conform_lookup
from farebox.operators.quality import with_reasons
from farebox.plans import layers
from farebox.plans.layers import LayerRun, RunSettings
from farebox.sources.lake import Lake
from farebox.sources.landing import read_landed_trips
from farebox.trips import BUSINESS_KEY, CANONICAL_COLUMNS, DROPOFF, PERIOD_COLUMNS, PICKUP, SILVER_COLUMNS

QUARANTINE_COLUMNS = [
    *PERIOD_COLUMNS, "source_file", "vendor_id", PICKUP, DROPOFF, "pu_location_id", "do_location_id",
    "fare_amount", "total_amount", "reasons",
]


# -- new files ------------------------------------------------------------------

def monthly_files_to_gold(
    spark: SparkSession, landing: str, lookup: DataFrame, lake: Lake, settings: RunSettings = RunSettings()
) -> dict[str, object]:
    """Take the landed files of all new periods through every layer, each file by its own schema.

    Only files of periods that bronze lacks are opened.  A file without a required column stops
    the run before anything is written.
    """
    done = lake.marked_periods("bronze", settings.start, settings.end)
    new = [p for p in month_list(settings.start, settings.end) if p not in done]
    return layers.raw_to_gold_run(spark, read_landed_trips(spark, landing, new), lookup, lake, settings)


def written_report(spark: SparkSession, runs: dict[str, object]) -> DataFrame:
    """Rows that a run wrote, per layer and period."""
    rows = [(run.layer, p.year, p.month, n) for run in runs.values() if isinstance(run, LayerRun)
            for p, n in sorted(run.written.items())]
    return spark.createDataFrame(rows, "layer string, year int, month int, rows_written bigint")


# -- stale layers ---------------------------------------------------------------

def plan_refresh(lake: Lake, layer: str, source: str, settings: RunSettings, changed=frozenset()) -> dict[Period, str]:
    """What a layer needs in each requested period, given those whose source this run ``changed``.

    'built' where it has no output yet, 'rebuilt' where its source is newer than its output,
    'current' where neither holds, and 'missing_source' where there is nothing to build from.
    """
    markers = lake.latest_markers(settings.start, settings.end)
    own, given = markers[layer], markers[source]
    status = {}
    for p in month_list(settings.start, settings.end):
        if p not in own:
            status[p] = "built" if p in given or p in changed else "missing_source"
        else:
            status[p] = "rebuilt" if p in changed or p in given and given[p].at > own[p].at else "current"
    return status


def to_build(status: dict[Period, str]) -> list[Period]:
    return [p for p, s in status.items() if s in ("built", "rebuilt")]


def refresh_stale_layers(
    spark: SparkSession, raw: dict[str, DataFrame], lookup: DataFrame, lake: Lake, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Build what the layers lack and rebuild what is older than its source.

    Returns the status of every requested period in every layer (see ``plan_refresh``).  A change
    passes on: a period built in bronze is rebuilt in silver and gold.  Periods that are current
    keep their files.
    """
    bronze = layers.bronze_job(spark, raw, lake, settings).status
    status = {"bronze": {p: "current" if s == "skipped" else s for p, s in bronze.items()}}
    for layer, build in (("silver", lambda periods: layers.build_silver(lake, lookup, periods, settings)),
                         ("gold", lambda periods: layers.build_gold(lake, periods, settings))):
        source = layers.SOURCE_LAYER[layer]
        status[layer] = plan_refresh(lake, layer, source, settings, set(to_build(status[source])))
        build(to_build(status[layer]))
    rows = [(p.year, p.month, layer, s) for layer, found in status.items() for p, s in found.items()]
    return spark.createDataFrame(rows, "year int, month int, layer string, status string")


# -- corrected zones ------------------------------------------------------------

def lookup_digest(lookup: DataFrame) -> str:
    """A name for the contents of a conformed lookup, whatever the order of its rows."""
    found = lookup.agg(F.count("*"), F.sum(F.xxhash64(*lookup.columns).cast("decimal(38,0)"))).first()
    return f"{found[0]}-{int(found[1] or 0) % (1 << 64):016x}"


def reenrich_silver(
    spark: SparkSession, lake: Lake, lookup: DataFrame, settings: RunSettings = RunSettings()
) -> LayerRun:
    """Give all stored silver the zone names of a corrected lookup, which lists each id once.

    Trips that the old lookup repeated are stored once afterwards; trip and lineage columns keep
    their values.  New rows are first stored beside silver and marked there, and then replace it,
    so a run stopped at any moment is finished by the next one without loss.  Periods that have
    had this correction since they were last built are skipped.
    """
    zones = conform_lookup(lookup)
    if not zones.groupBy("location_id").count().where("count > 1 AND location_id IS NOT NULL").isEmpty():
        raise ValueError("a corrected lookup must list each zone id once")
    digest = lookup_digest(zones)
    staged, finished = f"corrected/{digest}", f"zones/{digest}"
    markers = lake.latest_markers(settings.start, settings.end)
    silver, ready = markers["silver"], markers[staged]
    status = {p: "missing_source" if p not in silver
              else "skipped" if p in markers[finished] and markers[finished][p].at > silver[p].at else "built"
              for p in month_list(settings.start, settings.end)}
    todo = [p for p, s in status.items() if s == "built"]
    # Rows staged after silver was last marked may be all that is left of a period.
    fresh = [p for p in todo if p not in ready or ready[p].at < silver[p].at]
    if fresh:
        trips = layers.read_silver(spark, lake, settings.start, settings.end).where(in_periods(fresh))
        layers.write_distinct_trips(lake, trips.select(*CANONICAL_COLUMNS, *PERIOD_COLUMNS), zones, staged, fresh, ["silver"], settings)
    written = {}
    if todo:
        rows = lake.read(staged, settings.start, settings.end, schema=layers.SILVER_SCHEMA)
        written = lake.write_periods(rows.select(*SILVER_COLUMNS), "silver", todo)
        lake.mark(finished, written)
        lake.clear_all(staged)
    return LayerRun("silver", status, written)


# -- unusable trips -------------------------------------------------------------

def quarantine_trips(spark: SparkSession, lake: Lake, settings: RunSettings = RunSettings()) -> DataFrame:
    """Split stored silver into the layers ``clean`` (usable trips) and ``quarantine`` (the others, with reasons).

    Silver stays as it is.  Periods are split again when their silver was rebuilt.  Returns
    ``silver_rows``, ``clean_rows`` and ``quarantined_rows`` of every stored period; a period
    whose parts don't add up to its silver is an error and is split again by the next run.
    """
    stale = {p for layer in ("clean", "quarantine") for p in to_build(plan_refresh(lake, layer, "silver", settings))}
    if stale:
        silver = layers.read_silver(spark, lake, settings.start, settings.end).where(in_periods(stale))
        judged, usable = with_reasons(silver, settings.as_of), F.size("reasons") == 0
        parts = {
            "quarantine": lake.write_periods(judged.where(~usable).select(*QUARANTINE_COLUMNS), "quarantine", stale, mark=False),
            "clean": lake.write_periods(judged.where(usable).select(*SILVER_COLUMNS), "clean", stale, mark=False),
        }
        held = {Period(r.year, r.month): r["count"] for r in silver.groupBy(*PERIOD_COLUMNS).count().collect()}
        wrong = [str(p) for p in sorted(stale) if sum(n[p] for n in parts.values()) != held.get(p, 0)]
        if wrong:
            raise RuntimeError(f"clean and quarantined trips don't add up to silver for {', '.join(wrong)}")
        for layer, written in parts.items():
            lake.mark(layer, written)
    markers = lake.latest_markers(settings.start, settings.end)
    rows = [(p.year, p.month, markers["clean"][p].rows + q.rows, markers["clean"][p].rows, q.rows)
            for p, q in sorted(markers["quarantine"].items())]
    return spark.createDataFrame(rows, "year int, month int, silver_rows bigint, clean_rows bigint, quarantined_rows bigint")


# -- distinct trips over any range ----------------------------------------------

def summarize_trips(lake: Lake, settings: RunSettings = RunSettings(), log2_size: int = 14) -> dict[Period, int]:
    """Store a summary of the distinct trips of every silver period that has none, or a newer silver.

    A summary is a HyperLogLog sketch of the business keys, of at most ``2 ** log2_size`` bytes
    whatever the number of trips; its error is about ``1 / 2 ** (log2_size / 2)``.
    """
    stale = to_build(plan_refresh(lake, "summaries", "silver", settings))
    if not stale:
        return {}
    trips = layers.read_silver(lake.spark, lake, settings.start, settings.end).where(in_periods(stale))
    # Hashes pass over NULLs, so where they stand is hashed as well.
    key = F.xxhash64(*BUSINESS_KEY, *[F.isnull(c) for c in BUSINESS_KEY])
    summaries = trips.groupBy(*PERIOD_COLUMNS).agg(F.hll_sketch_agg(key, log2_size).alias("keys"))
    return lake.write_periods(summaries, "summaries", stale)


def distinct_trips(lake: Lake, settings: RunSettings = RunSettings()) -> DataFrame:
    """The estimated distinct trips of every range of months within the settings, from stored summaries alone.

    A trip that several months hold counts once.  Ranges without trips have 0.
    """
    first, last = (parse_period(p).index for p in (settings.start, settings.end))
    months = lake.spark.range(first, max(first, last + 1)).select(F.col("id").cast("int").alias("start"))
    ranges = months.select("start", F.explode(F.sequence("start", F.lit(last))).alias("end"))
    stored = lake.read("summaries", settings.start, settings.end, schema="keys binary, year int, month int")
    # Each summary is merged twice: the estimate of a merged sketch doesn't depend on the order of its rows.
    held = stored.select(period_index().alias("index"), F.explode(F.array("keys", "keys")).alias("keys"))
    merged = (ranges.select("start", "end", F.explode(F.sequence("start", "end")).alias("index")).join(held, "index")
              .groupBy("start", "end").agg(F.hll_sketch_estimate(F.hll_union_agg("keys")).cast("double").alias("n")))
    bounds = {"start_year": F.col("start") / 12, "start_month": F.col("start") % 12 + 1,
              "end_year": F.col("end") / 12, "end_month": F.col("end") % 12 + 1}
    return ranges.join(merged, ["start", "end"], "left").select(
        *[c.cast("int").alias(name) for name, c in bounds.items()], F.coalesce("n", F.lit(0.0)).alias("estimated_trips"))
