"""The lake from month to month: single-month runs, reruns, absent sources, new file versions, odd schemas."""

import os

import pytest
from pyspark.sql import functions as F

from farebox.functions.periods import Period
from farebox.operators.duplicates import dedup_in_parts
from farebox.plans import layers, runs
from farebox.plans.layers import RunSettings
from farebox.sources.lake import Lake


def run(spark, folder, lake, start, end, raw=None):
    settings = RunSettings(start=start, end=end)
    layers.raw_to_gold_run(spark, raw or runs.raw_trips(spark, folder), runs.zone_lookup(spark, folder), lake, settings)
    return {tuple(r) for r in layers.read_gold(spark, lake, start, end).collect()}


def files(lake):
    root = lake.root.removeprefix("file:")
    return {os.path.join(d, n): os.stat(os.path.join(d, n)).st_mtime_ns for layer in ("bronze", "silver", "gold")
            for d, _, names in os.walk(f"{root}/{layer}") for n in names if n.startswith("part-")}


def test_months_built_one_after_the_other_equal_one_run(spark, sf_small):
    whole = run(spark, sf_small, runs.new_lake(spark), (2023, 12), (2024, 1))
    lake = runs.new_lake(spark)
    first = run(spark, sf_small, lake, (2024, 1), (2024, 1))
    stored = files(lake)
    assert first and first < whole and run(spark, sf_small, lake, (2023, 12), (2024, 1)) == whole
    assert stored.items() <= files(lake).items()  # the finished month was left alone
    stored = files(lake)
    assert run(spark, sf_small, lake, (2023, 12), (2024, 1)) == whole and files(lake) == stored


def test_a_new_file_version_reaches_gold(spark, sf_small):
    newest = runs.raw_trips(spark, sf_small)["2025"].where("month = 1")
    later = newest.withColumn("year", F.lit(2026)).withColumn(
        "tpep_pickup_datetime", F.col("tpep_pickup_datetime") + F.make_dt_interval(F.lit(365)))
    assert run(spark, sf_small, runs.new_lake(spark), (2026, 1), (2026, 1), raw={"2026": later})


def test_a_marked_source_without_rows_is_an_error(spark, sf_small):
    lake = runs.new_lake(spark)
    settings = RunSettings(start=(2024, 1), end=(2024, 1))
    lake.mark("bronze", {Period(2024, 1): 10})
    lake.mark("silver", {Period(2024, 1): 10})
    with pytest.raises(FileNotFoundError, match="2024-01"):
        layers.gold_job(spark, lake, settings)
    assert not lake.marked_periods("gold", (2024, 1), (2024, 1))


def test_each_period_is_checked_in_its_own_schema(spark, sf_small):
    lake = runs.new_lake(spark)
    silver = runs.silver(spark, sf_small).where("year = 2024")
    lake.write_periods(silver.where("month = 1"), "silver", [(2024, 1)])
    lake.write_periods(silver.where("month = 2").drop("tpep_dropoff_datetime"), "silver", [(2024, 2)])
    lake.write_periods(silver.where("month = 3").withColumn("vendor_id", F.col("vendor_id").cast("bigint")), "silver", [(2024, 3)])
    found = {r.month: set(r.failed_checks) for r in layers.validate_job(spark, lake, RunSettings(start=(2024, 1), end=(2024, 4))).collect()}
    assert "schema" not in found[1] | found[4] and "row_count" in found[4]
    assert {"schema", "not_null", "future_dropoff", "interval_order"} <= found[2] and "schema" in found[3]


def test_streams_read_tables_stored_as_folders(spark, sf_small, tmp_path):
    for name in ("trips_2023", "trips_2024", "trips_2025", "zone_lookup"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").repartition(2).write.parquet(str(tmp_path / f"{name}.parquet"))
    for stream in (runs.stream_bronze_ingest, runs.stream_silver_dedup, runs.stream_daily_metrics, runs.stream_quality_counts):
        one, several = stream(spark, sf_small), stream(spark, str(tmp_path))
        key = [c for c in one.columns if not c.startswith("avg_")]  # means of doubles depend on the order of rows
        assert one.select(key).exceptAll(several.select(key)).isEmpty() and one.count() == several.count()


def test_every_trip_counts_once_however_often_its_zone_is_listed(spark, sf_small):
    own = runs.M.filter_own_period(runs.deduplicated(spark, sf_small)).count()
    for query in (runs.hourly_demand_by_zone, runs.borough_flows, runs.payment_mix, runs.zone_hourly_rolling_demand):
        assert query(spark, sf_small).agg(F.sum("trips")).first()[0] == own


def test_distinct_trips_are_shuffled_once_into_tasks_of_one_period(spark):
    rows = spark.range(0, 3000, numPartitions=8).selectExpr("2024 AS year", "int(id % 3 + 1) AS month", "id % 500 AS value", "CAST(NULL AS int) AS gap")
    parts = {Period(2024, 1): 2, Period(2024, 2): 1, Period(2024, 3): 1}
    found = dedup_in_parts(rows, parts)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(found.collect()) == sorted(rows.distinct().collect())
    tasks = found.groupBy(F.spark_partition_id().alias("task")).agg(F.collect_set("month").alias("months")).collect()
    assert sorted(r.months for r in tasks) == [[1], [1], [2], [3]]


def test_a_stored_trip_takes_one_shuffle(spark, sf_small, monkeypatch):
    lake, plans, write = runs.new_lake(spark), {}, Lake.write_periods

    def note(self, df, layer, periods, **more):
        plans[layer] = df._jdf.queryExecution().executedPlan().toString(), more.get("rebalance")
        return write(self, df, layer, periods, **more)

    monkeypatch.setattr(Lake, "write_periods", note)
    run(spark, sf_small, lake, (2024, 1), (2024, 2))
    plan, rebalanced = plans["silver"]
    assert plan.count("Exchange ") - plan.count("BroadcastExchange ") == 1 and not rebalanced
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", "0")) == 0


def test_rows_written_are_counted_by_one_aggregate_for_all_periods(spark, monkeypatch):
    months = [Period(y, m) for y in (2021, 2022, 2023, 2024) for m in range(1, 13)]
    rows = spark.range(0, 50_000, numPartitions=16).selectExpr("id", "int(2021 + sqrt(id) % 47 / 12) AS year", "int(sqrt(id) % 47 % 12 + 1) AS month")
    metrics, observe = [], type(rows).observe
    monkeypatch.setattr(type(rows), "observe", lambda self, name, *given: metrics.append(len(given)) or observe(self, name, *given))
    written = runs.new_lake(spark).write_periods(rows, "numbers", months)
    assert written == {p: 0 for p in months} | {Period(r.year, r.month): r["count"] for r in rows.groupBy("year", "month").count().collect()}
    assert written[months[-1]] == 0 < written[months[0]] and metrics == [1]
