"""The stored lake over time: landed files, stale layers, corrected zones, unusable trips, and runs that stop."""

import pytest
from pyspark.sql import functions as F

from farebox.functions.periods import Period, period_index
from farebox.operators import fleet, metrics
from farebox.plans import layers, runs, upkeep
from farebox.plans.layers import RunSettings
from farebox.sources.landing import landed_file
from farebox.streaming.jobs import row_digest
from farebox.trips import BUSINESS_KEY
from test_layers import files

SETTINGS = RunSettings(start=(2024, 1), end=(2024, 3))
MONTHS = [Period(2024, m) for m in (1, 2, 3)]


def land(trips, folder, period):
    trips.where(f"year = {period.year} AND month = {period.month}").drop("year", "month").write.parquet(landed_file(folder, period))


def silver_rows(spark, lake):
    return sorted(map(repr, layers.read_silver(spark, lake, SETTINGS.start, SETTINGS.end).collect()))


@pytest.fixture()
def lake(spark, sf_small):
    """Bronze, silver and gold of three months."""
    lake = runs.new_lake(spark)
    layers.raw_to_gold_run(spark, runs.raw_trips(spark, sf_small), runs.zone_lookup(spark, sf_small), lake, SETTINGS)
    return lake


def test_landed_files_reach_gold_whatever_their_columns(spark, sf_small, lake, tmp_path):
    trips, folder, landed = runs.raw_trips(spark, sf_small)["2024"], str(tmp_path), runs.new_lake(spark)
    lookup = runs.zone_lookup(spark, sf_small)
    land(trips, folder, MONTHS[0])
    land(trips.select("*", F.lit(1).alias("new column")).withColumn("VendorID", F.col("VendorID").cast("bigint")), folder, MONTHS[1])
    done = upkeep.monthly_files_to_gold(spark, folder, lookup, landed, SETTINGS)
    assert done["bronze"].status == {MONTHS[0]: "built", MONTHS[1]: "built", MONTHS[2]: "missing_source"}
    bronze = landed.read_versions("bronze", SETTINGS.start, SETTINGS.end)
    assert sorted("new column" in df.columns for df in bronze.values()) == [False, True]
    report = {(r.layer, r.month): r.rows_written for r in upkeep.written_report(spark, done).collect()}
    assert report["bronze", 1] >= report["silver", 1] > 0 and len(report) == 6

    land(trips.drop("fare_amount"), folder, MONTHS[2])
    with pytest.raises(ValueError, match="2024-03.*fare_amount"):
        upkeep.monthly_files_to_gold(spark, folder, lookup, landed, SETTINGS)
    assert MONTHS[2] not in landed.marked_periods("bronze", SETTINGS.start, SETTINGS.end)
    trips.where("month = 3").drop("year", "month").write.mode("overwrite").parquet(landed_file(folder, MONTHS[2]))
    stored = files(landed)
    upkeep.monthly_files_to_gold(spark, folder, lookup, landed, SETTINGS)
    assert stored.items() <= files(landed).items()
    gold = [layers.read_gold(spark, x, SETTINGS.start, SETTINGS.end).drop("avg_trip_distance") for x in (lake, landed)]
    assert gold[0].exceptAll(gold[1]).isEmpty() and gold[0].count() == gold[1].count()


def test_a_refresh_rebuilds_what_is_older_than_its_source(spark, sf_small, lake):
    raw, lookup = runs.raw_trips(spark, sf_small), runs.zone_lookup(spark, sf_small)
    refresh = lambda: {(r.layer, r.month): r.status for r in upkeep.refresh_stale_layers(spark, raw, lookup, lake, SETTINGS).collect()}
    stored = files(lake)
    assert set(refresh().values()) == {"current"} and files(lake) == stored

    # February is delivered again without a single trip of vendor 2, March without any usable row.
    again = layers.stamp_lineage(raw["2024"], SETTINGS.load_time)
    lake.write_periods(again.where("month = 2 AND VendorID != 2"), "bronze", [MONTHS[1]], version="2024")
    lake.write_periods(again.where("month = 3 AND false"), "bronze", [MONTHS[2]], version="2024")
    status = refresh()
    assert {k for k, s in status.items() if s == "rebuilt"} == {(x, m) for x in ("silver", "gold") for m in (2, 3)}
    silver = spark.read.parquet(lake.path("silver"))
    assert silver.where("month = 2 AND vendor_id = 2 OR month = 3").isEmpty() and not silver.where("month = 2").isEmpty()
    assert {f: t for f, t in stored.items() if "month=1/" in f}.items() <= files(lake).items()
    stored = files(lake)
    assert set(refresh().values()) == {"current"} and files(lake) == stored


def test_corrected_zones_survive_a_stop(spark, sf_small, lake, monkeypatch):
    old = runs.zone_lookup(spark, sf_small)
    lookup = old.groupBy("LocationID").agg(F.max("Borough").alias("Borough"), F.max(F.concat(F.lit("new "), "Zone")).alias("Zone"),
                                           F.max("service_zone").alias("service_zone"))
    with pytest.raises(ValueError, match="once"):
        upkeep.reenrich_silver(spark, lake, old.unionAll(old), SETTINGS)
    trips = runs.deduplicated(spark, sf_small).where("year = 2024 AND month <= 3")

    write = lake.write_periods
    def stop_while_replacing(df, layer, periods, **more):
        if layer == "silver":
            lake.clear("silver", MONTHS[:2])  # as if the old files were gone and the new ones not yet there
            raise KeyboardInterrupt
        return write(df, layer, periods, **more)

    monkeypatch.setattr(lake, "write_periods", stop_while_replacing)
    with pytest.raises(KeyboardInterrupt):
        upkeep.reenrich_silver(spark, lake, lookup, SETTINGS)
    monkeypatch.setattr(lake, "write_periods", write)
    assert set(upkeep.reenrich_silver(spark, lake, lookup, SETTINGS).status.values()) == {"built"}
    silver = layers.read_silver(spark, lake, SETTINGS.start, SETTINGS.end)
    assert silver.select(trips.columns).exceptAll(trips).isEmpty() and silver.count() == trips.count()
    assert silver.where("pu_zone NOT LIKE 'new %'").isEmpty() and not silver.where("pu_zone LIKE 'new %'").isEmpty()
    stored = files(lake)
    again = upkeep.reenrich_silver(spark, lake, lookup, SETTINGS)
    assert set(again.status.values()) == {"skipped"} and not again.written and files(lake) == stored


def test_quarantined_and_clean_trips_add_up(spark, lake):
    before = silver_rows(spark, lake)
    counts = upkeep.quarantine_trips(spark, lake, SETTINGS).collect()
    silver = lake.marked_periods("silver", SETTINGS.start, SETTINGS.end)
    assert {Period(r.year, r.month): r.silver_rows for r in counts} == silver and sum(r.quarantined_rows for r in counts) > 0
    clean, bad = (spark.read.parquet(lake.path(x)) for x in ("clean", "quarantine"))
    assert clean.count() == sum(r.clean_rows for r in counts) and bad.where("size(reasons) = 0").isEmpty()
    assert silver_rows(spark, lake) == before
    stored = [f for x in ("clean", "quarantine") for f in spark.read.parquet(lake.path(x)).inputFiles()]
    assert upkeep.quarantine_trips(spark, lake, SETTINGS).collect() == counts
    assert sorted(stored) == sorted(f for x in ("clean", "quarantine") for f in spark.read.parquet(lake.path(x)).inputFiles())


def test_summaries_estimate_distinct_trips_of_every_range(spark, odd_rows):
    found = runs.distinct_trips_any_range(spark, odd_rows).collect()
    trips = runs.conformed(spark, odd_rows).select(*BUSINESS_KEY, period_index().alias("index")).distinct().collect()
    assert len(found) == len(set(found)) == 36 * 37 // 2
    for r in found[::7]:
        start, end = r.start_year * 12 + r.start_month - 1, r.end_year * 12 + r.end_month - 1
        exact = len({t[:-1] for t in trips if start <= t[-1] <= end})
        assert abs(r.estimated_trips - exact) <= 0.05 * exact


def test_summaries_of_known_months_are_kept(spark, lake):
    assert set(upkeep.summarize_trips(lake, SETTINGS)) == set(MONTHS) and not upkeep.summarize_trips(lake, SETTINGS)
    first = upkeep.distinct_trips(lake, SETTINGS).collect()
    lake.write_periods(layers.read_silver(spark, lake, *MONTHS[:2]).repartition(5).checkpoint(), "silver", MONTHS[:1])
    assert set(upkeep.summarize_trips(lake, SETTINGS)) == set(MONTHS[:1])
    assert sorted(upkeep.distinct_trips(lake, SETTINGS).collect()) == sorted(first)


def test_an_empty_range_gives_empty_results(spark, sf_small):
    lake, none = runs.new_lake(spark), RunSettings(start=(2024, 2), end=(2024, 1))
    layers.raw_to_gold_run(spark, runs.raw_trips(spark, sf_small), runs.zone_lookup(spark, sf_small), lake, none)
    assert layers.validate_job(spark, lake, none).count() == 0 and layers.read_gold(spark, lake, none.start, none.end).count() == 0
    assert upkeep.quarantine_trips(spark, lake, none).count() == 0


def test_rows_a_microsecond_apart_have_different_digests(spark):
    rows = spark.sql("SELECT explode(array(timestamp_ntz'2024-01-01 00:00:00.000001', timestamp_ntz'2024-01-01 00:00:00.000002')) t, "
                     "timestamp'2024-01-01' u, 0D x")
    assert rows.select(row_digest(rows).alias("d")).distinct().count() == 2


# Made up rides: vendor, pickup, dropoff.
RIDES = [(1, "2023-12-30 10:00:00", "2024-01-01 01:30:00"), (1, "2024-01-01 00:30:00", "2024-01-01 01:00:00"),
         (2, "2024-01-01 01:00:00", "2024-01-01 01:15:00"), (2, "2024-01-01 01:00:00", "2024-01-01 01:15:00"),
         (3, "2024-01-01 02:00:00", "2024-01-01 02:00:00"), (3, None, "2024-01-01 02:00:00"), (4, "2024-01-01 03:59:59", "2024-02-01 00:00:00")]


def test_long_rides_count_in_every_hour(spark):
    trips = spark.createDataFrame(RIDES, "vendor_id int, p string, d string").select(
        "vendor_id", F.col("p").cast("timestamp_ntz").alias("tpep_pickup_datetime"), F.col("d").cast("timestamp_ntz").alias("tpep_dropoff_datetime"),
        F.lit(None).cast("int").alias("pu_location_id"), F.lit(1).alias("do_location_id"), F.lit(None).cast("decimal(10,2)").alias("fare_amount"))
    found = fleet.rides_under_way(trips, "2024-01-01 00:00:00", "2024-01-01 05:00:00").orderBy("ride_hour").collect()
    assert [(r.ride_hour.hour, r.peak_rides, round(r.avg_rides, 6)) for r in found] == [
        (0, 2, 1.5), (1, 2, 0.75), (2, 0, 0), (3, 1, round(1 / 3600, 6)), (4, 1, 1)]
    assert fleet.rides_under_way(trips, "2024-01-01 00:00:00", "2024-01-01 00:00:00").count() == 0


def test_the_calendar_has_every_day_once(spark, sf_small):
    days = metrics.calendar_daily_series(runs.conformed(spark, sf_small), "2024-02-27", "2024-03-02").orderBy("trip_date").collect()
    assert [str(d.trip_date)[5:] for d in days] == ["02-27", "02-28", "02-29", "03-01", "03-02"]
    assert days[4].rolling_avg_trips_7d == sum(d.total_trips for d in days) / 5
