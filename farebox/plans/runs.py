"""Named runs over a folder of input tables.

Each function takes a SparkSession and the folder holding the raw trip tables
(``trips_2023``, ``trips_2024``, ``trips_2025``), ``zone_lookup`` and
``done_markers`` as Parquet, and returns the DataFrame the run produces.  Runs
that store layers write them below a fresh folder of the session's shared
checkpoint directory and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.periods import in_range
from farebox.operators import conform as C
from farebox.operators import duplicates as D
from farebox.operators import enrich as E
from farebox.operators import fares as FA
from farebox.operators import fleet as FL
from farebox.operators import forecast as FC
from farebox.operators import lineage as L
from farebox.operators import metrics as M
from farebox.operators import profiling as P
from farebox.operators import quality as Q
from farebox.operators import quotes as QU
from farebox.operators import settlement as SE
from farebox.plans import layers, upkeep
from farebox.sources.lake import Lake, is_folder, scratch_root
from farebox.sources.raw import read_raw_trips, read_zone_lookup, scan_period
from farebox.functions.periods import source_file_name
from farebox.streaming import jobs as ST
from farebox.trips import DEFAULT_LOAD_TIME, PERIOD_COLUMNS, RAW_TABLES, SILVER_COLUMNS

SETTINGS = layers.RunSettings()


# -- shared inputs ------------------------------------------------------------

def raw_trips(spark: SparkSession, folder: str, start=None, end=None) -> dict[str, DataFrame]:
    return read_raw_trips(spark, folder, start=start, end=end)


def zone_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return read_zone_lookup(spark, f"{folder.rstrip('/')}/zone_lookup.parquet")


def conformed(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Every raw row conformed to the canonical schema, lineage stamped with the load time."""
    return C.conform_versions(raw_trips(spark, folder, start, end), DEFAULT_LOAD_TIME)


def deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    return D.dedup_exact(conformed(spark, folder))


def silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows computed in one plan, without storing any layer."""
    return E.enrich_zones(deduplicated(spark, folder), C.conform_lookup(zone_lookup(spark, folder)))


def placed_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every deduplicated trip once, with its zone names, however often the lookup lists a zone."""
    zones = E.one_row_per_zone(load_zone_lookup(spark, folder))
    return E.enrich_zones(deduplicated(spark, folder), zones)


def new_lake(spark: SparkSession) -> Lake:
    return Lake(spark, scratch_root(spark, "lake"))


# -- layer jobs ---------------------------------------------------------------

def bronze_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land every raw period in bronze and report rows and columns written per period."""
    lake = new_lake(spark)
    run = layers.bronze_job(spark, raw_trips(spark, folder), lake, SETTINGS)
    return layers.bronze_report(spark, run)


def _silver_lake(spark: SparkSession, folder: str) -> tuple[Lake, layers.LayerRun]:
    lake = new_lake(spark)
    layers.bronze_job(spark, raw_trips(spark, folder), lake, SETTINGS)
    run = layers.silver_job(spark, lake, zone_lookup(spark, folder), SETTINGS)
    return lake, run


def silver_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze then silver for all periods; the stored silver rows read back."""
    lake, _ = _silver_lake(spark, folder)
    return layers.read_silver(spark, lake, SETTINGS.start, SETTINGS.end).select(*SILVER_COLUMNS)


def write_audit_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows committed per silver period, counted by an observation on the write."""
    _, run = _silver_lake(spark, folder)
    return run.written_frame(spark).where(F.col("rows_written") > 0)


def validate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts for every requested silver period."""
    lake, _ = _silver_lake(spark, folder)
    return layers.validate_job(spark, lake, SETTINGS)


def gold_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze, silver and gold stored; gold read back in period and date order."""
    lake, _ = _silver_lake(spark, folder)
    layers.gold_job(spark, lake, SETTINGS)
    return layers.read_gold(spark, lake, SETTINGS.start, SETTINGS.end)


def raw_to_gold_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole chain in one application; gold read back."""
    lake = new_lake(spark)
    layers.raw_to_gold_run(spark, raw_trips(spark, folder), zone_lookup(spark, folder), lake,
                           SETTINGS)
    return layers.read_gold(spark, lake, SETTINGS.start, SETTINGS.end)


def quarantine_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Silver stored and split into usable and quarantined trips; the quarantined ones read back."""
    lake, _ = _silver_lake(spark, folder)
    upkeep.quarantine_trips(spark, lake, SETTINGS)
    return lake.read("quarantine", SETTINGS.start, SETTINGS.end).select(*upkeep.QUARANTINE_COLUMNS)


def distinct_trips_any_range(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct trips of every range of months, from one stored summary per month."""
    lake, _ = _silver_lake(spark, folder)
    upkeep.summarize_trips(lake, SETTINGS)
    return upkeep.distinct_trips(lake, SETTINGS)


# -- sources and conformance --------------------------------------------------

def load_zone_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return C.conform_lookup(zone_lookup(spark, folder))


def scan_period_range(spark: SparkSession, folder: str, start=(2023, 11), end=(2024, 2)) -> DataFrame:
    """Conformed rows of every period from start to end inclusive, across schema versions."""
    return conformed(spark, folder, start, end)


def scan_parquet(spark: SparkSession, folder: str, period=(2024, 1)) -> DataFrame:
    return scan_period(raw_trips(spark, folder)["2024"], period)


def stamp_ingestion_time(spark: SparkSession, folder: str) -> DataFrame:
    return L.stamp_ingestion_time(raw_trips(spark, folder)["2024"], DEFAULT_LOAD_TIME)


def stamp_source_file(spark: SparkSession, folder: str) -> DataFrame:
    return L.stamp_source_file(raw_trips(spark, folder)["2024"])


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    return C.rename_columns(raw_trips(spark, folder)["2024"])


def fill_missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    return C.fill_missing_columns(raw_trips(spark, folder)["2024"])


def cast_integer_codes(spark: SparkSession, folder: str) -> DataFrame:
    return C.cast_integer_codes(C.rename_columns(raw_trips(spark, folder)["2023"]))


def cast_money(spark: SparkSession, folder: str) -> DataFrame:
    return C.cast_money(C.rename_columns(raw_trips(spark, folder)["2025"]))


def select_canonical(spark: SparkSession, folder: str) -> DataFrame:
    df = C.cast_money(C.cast_integer_codes(C.rename_columns(raw_trips(spark, folder)["2025"])))
    return C.select_canonical(L.stamp_lineage(df, DEFAULT_LOAD_TIME))


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    return conformed(spark, folder)


# -- enrichment ---------------------------------------------------------------

def lookup_for_role(spark: SparkSession, folder: str) -> DataFrame:
    return E.lookup_for_role(load_zone_lookup(spark, folder), "pu")


def join_pickup_zone(spark: SparkSession, folder: str) -> DataFrame:
    return E.join_pickup_zone(deduplicated(spark, folder), load_zone_lookup(spark, folder))


def join_dropoff_zone(spark: SparkSession, folder: str) -> DataFrame:
    lookup = load_zone_lookup(spark, folder)
    return E.join_dropoff_zone(E.join_pickup_zone(deduplicated(spark, folder), lookup), lookup)


# -- period filters -----------------------------------------------------------

def filter_own_period(spark: SparkSession, folder: str) -> DataFrame:
    return M.filter_own_period(silver(spark, folder))


def out_of_period_rows(spark: SparkSession, folder: str) -> DataFrame:
    return M.out_of_period_rows(silver(spark, folder))


def inverted_interval_rows(spark: SparkSession, folder: str) -> DataFrame:
    return Q.inverted_interval_rows(silver(spark, folder))


# -- duplicates ---------------------------------------------------------------

def dedup_exact(spark: SparkSession, folder: str) -> DataFrame:
    return deduplicated(spark, folder)


def duplicate_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    return D.duplicate_key_rows(deduplicated(spark, folder))


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return D.dedup_by_key(deduplicated(spark, folder))


def exact_duplicate_counts(spark: SparkSession, folder: str) -> DataFrame:
    return D.exact_duplicate_counts(conformed(spark, folder))


def key_duplicate_counts(spark: SparkSession, folder: str) -> DataFrame:
    return D.key_duplicate_counts(deduplicated(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return D.duplicate_keys(deduplicated(spark, folder))


def reversal_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return D.reversal_pairs(deduplicated(spark, folder))


def first_n_by_key(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return D.first_n_by_key(D.duplicate_key_rows(deduplicated(spark, folder)), n)


def cross_file_repeats(spark: SparkSession, folder: str) -> DataFrame:
    return D.cross_file_repeats(deduplicated(spark, folder))


def approx_distinct_business_keys(spark: SparkSession, folder: str) -> DataFrame:
    return D.approx_distinct_keys(deduplicated(spark, folder))


def approx_distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    return D.approx_distinct_rows(conformed(spark, folder))


# -- metrics ------------------------------------------------------------------

def daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return M.daily_metrics(silver(spark, folder))


def rolling_avg_trips(spark: SparkSession, folder: str) -> DataFrame:
    daily = M.daily_metrics(silver(spark, folder)).select("year", "month", "trip_date",
                                                          "total_trips")
    return M.rolling_avg_trips(daily)


def hourly_demand_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    return M.hourly_demand_by_zone(placed_trips(spark, folder))


def zone_hourly_rolling_demand(spark: SparkSession, folder: str) -> DataFrame:
    return M.zone_hourly_rolling_demand(deduplicated(spark, folder))


def calendar_daily_series(spark: SparkSession, folder: str) -> DataFrame:
    return M.calendar_daily_series(conformed(spark, folder))


def rides_under_way(spark: SparkSession, folder: str) -> DataFrame:
    return FL.rides_under_way(conformed(spark, folder))


def next_pickup_wait(spark: SparkSession, folder: str) -> DataFrame:
    return FL.next_pickup_wait(conformed(spark, folder))


def missing_trip_days(spark: SparkSession, folder: str) -> DataFrame:
    return M.missing_trip_days(conformed(spark, folder))


def settle_fees(spark: SparkSession, folder: str) -> DataFrame:
    return SE.settle_fees(conformed(spark, folder))


def quote_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Fares quoted for the rides of 2025 and later, from a stored table learned from all earlier ones."""
    trips, learned = deduplicated(spark, folder), f"{scratch_root(spark, 'fares')}/usual_fares"
    QU.learn_fares(trips.where("year <= 2024")).write.parquet(learned)
    known_before = ["tpep_pickup_datetime", "passenger_count", "trip_distance", "rate_code_id", "pu_location_id", "do_location_id"]
    rides = trips.where("year > 2024").select(*PERIOD_COLUMNS, *known_before, "fare_amount")
    return QU.quote_fares(rides, spark.read.schema(QU.FARE_TABLE).parquet(learned))


def borough_flows(spark: SparkSession, folder: str) -> DataFrame:
    return M.borough_flows(placed_trips(spark, folder))


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    return M.payment_mix(deduplicated(spark, folder))


def gold(spark: SparkSession, folder: str) -> DataFrame:
    """Daily gold computed in one plan from the raw tables, without storing layers."""
    return M.gold(silver(spark, folder)).select(*layers.GOLD_COLUMNS)


def sort_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return gold(spark, folder)


def daily_trip_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return FC.daily_trip_forecast(layers.gold_frame(silver(spark, folder)))


# -- quality ------------------------------------------------------------------

def _check(name: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return Q.single_check(silver(spark, folder), name, spark=spark)

    run.__name__ = f"check_{name}"
    run.__doc__ = f"The '{name}' silver check for every requested period."
    return run


check_schema_contract = _check("schema")
check_not_null = _check("not_null")
check_row_count = _check("row_count")
check_future_pickup = _check("future_pickup")
check_future_dropoff = _check("future_dropoff")
check_interval_order = _check("interval_order")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.quality_report(silver(spark, folder), spark=spark)


def trip_duration_profile(spark: SparkSession, folder: str) -> DataFrame:
    return Q.trip_duration_profile(deduplicated(spark, folder))


def implausible_pickup_dates(spark: SparkSession, folder: str) -> DataFrame:
    return Q.implausible_pickup_dates(silver(spark, folder))


def lookup_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return Q.lookup_coverage(silver(spark, folder))


def violations_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    return Q.violations_by_vendor(silver(spark, folder))


def months_with_inversions(spark: SparkSession, folder: str) -> DataFrame:
    return Q.months_with_inversions(silver(spark, folder))


def inversion_gap_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    return Q.inversion_gap_by_vendor(silver(spark, folder))


# -- profiles -----------------------------------------------------------------

def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    return P.schema_drift_report(raw_trips(spark, folder))


def unmatched_zone_ids(spark: SparkSession, folder: str) -> DataFrame:
    return P.unmatched_zone_ids(deduplicated(spark, folder), load_zone_lookup(spark, folder))


def lookup_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return P.lookup_duplicate_keys(load_zone_lookup(spark, folder))


def fare_outliers(spark: SparkSession, folder: str) -> DataFrame:
    rows = conformed(spark, folder)
    return FA.fare_outliers(D.dedup_exact(rows), broadcast_stats=FA.few_groups(rows))


def late_row_lag(spark: SparkSession, folder: str) -> DataFrame:
    return P.late_row_lag(deduplicated(spark, folder))


def layer_row_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    conf = conformed(spark, folder)
    dedup = D.dedup_exact(conf)
    slv = E.enrich_zones(dedup, C.conform_lookup(zone_lookup(spark, folder)))
    return P.layer_row_reconciliation(conf, dedup, slv)


# -- streaming ----------------------------------------------------------------

def _raw_sources(spark: SparkSession, folder: str) -> dict[str, tuple[str, str | None]]:
    """Where each version's files arrive: a folder of part files, or one file picked by name."""
    root, out = folder.rstrip("/"), {}
    for version, name in RAW_TABLES.items():
        path = f"{root}/{name}.parquet"
        out[version] = (path, None) if is_folder(spark, path) else (root, f"{name}.parquet")
    return out


def _stream_bronze(spark: SparkSession, folder: str) -> str:
    root = scratch_root(spark, "stream")
    ST.stream_bronze(spark, _raw_sources(spark, folder), f"{root}/bronze", f"{root}/_checkpoints",
                     DEFAULT_LOAD_TIME)
    return root


def _stream_silver(spark: SparkSession, folder: str) -> str:
    root = _stream_bronze(spark, folder)
    bronze = {v: f"{root}/bronze/{v}" for v in RAW_TABLES}
    ST.stream_silver(spark, bronze, zone_lookup(spark, folder), f"{root}/silver",
                     f"{root}/_checkpoints/silver")
    return root


def stream_bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Raw files streamed into bronze; rows and columns landed per period."""
    root = _stream_bronze(spark, folder)
    out = None
    for v in RAW_TABLES:
        df = spark.read.parquet(f"{root}/bronze/{v}")
        width = len([c for c in df.columns if c not in PERIOD_COLUMNS])
        per = df.groupBy(*PERIOD_COLUMNS).agg(F.count(F.lit(1)).alias("rows_written")).select(
            *PERIOD_COLUMNS, source_file_name().alias("source_file"), "rows_written",
            F.lit(width).alias("columns_written"),
        )
        out = per if out is None else out.unionByName(per)
    return out


def stream_silver_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Silver built by the streaming dedup and enrichment; the sink read back."""
    root = _stream_silver(spark, folder)
    return spark.read.parquet(f"{root}/silver").select(*SILVER_COLUMNS)


def stream_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Daily metrics kept by a streaming aggregation over arriving silver files."""
    root = _stream_silver(spark, folder)
    ST.stream_daily_metrics(spark, f"{root}/silver", f"{root}/daily",
                            f"{root}/_checkpoints/daily")
    return ST.latest_snapshot(spark, f"{root}/daily")


def stream_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-period quality counts kept by a streaming aggregation over silver files."""
    root = _stream_silver(spark, folder)
    ST.stream_quality_counts(spark, f"{root}/silver", f"{root}/quality",
                             f"{root}/_checkpoints/quality")
    return ST.latest_snapshot(spark, f"{root}/quality")


def stream_reversal_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Charges and their reversals found while the raw files stream in."""
    root = scratch_root(spark, "stream-pairs")
    ST.stream_reversal_pairs(spark, _raw_sources(spark, folder), f"{root}/pairs", f"{root}/_checkpoint", DEFAULT_LOAD_TIME)
    return ST.found_pairs(spark, f"{root}/pairs")


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("F", "in_range")]
