"""Queries with no exact SQL statement: estimates, forecasts, schema drift and streams.

Each is checked against an exact or brute-force version, held-out accuracy, or the
batch job it must end equal to.
"""

import uuid
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from farebox.operators import duplicates as D
from farebox.operators import forecast as FC
from farebox.operators import metrics as M
from farebox.operators import profiling as P
from farebox.operators import quality as Q
from farebox.plans import layers, runs
from farebox.sources.lake import scratch_root
from farebox.streaming import jobs as ST
from farebox.trips import PERIOD_COLUMNS, RAW_TABLES, SILVER_COLUMNS


def _by_period(df, value):
    return {(r.year, r.month): r[value] for r in df.collect()}


def test_approx_distinct_rows_within_five_percent(spark, sf_mid):
    conformed = runs.conformed(spark, sf_mid)
    exact = _by_period(D.exact_duplicate_counts(conformed), "distinct_rows")
    est = D.approx_distinct_rows(conformed)
    totals = _by_period(conformed.groupBy(*PERIOD_COLUMNS).count(), "count")
    assert _by_period(est, "total_rows") == totals
    for p, e in _by_period(est, "estimated_distinct_rows").items():
        assert abs(e - exact[p]) <= 0.05 * exact[p], p


def test_approx_distinct_keys_within_five_percent(spark, sf_mid):
    dedup = runs.deduplicated(spark, sf_mid)
    exact = _by_period(D.key_duplicate_counts(dedup), "distinct_keys")
    for p, e in _by_period(D.approx_distinct_keys(dedup), "estimated_keys").items():
        assert abs(e - exact[p]) <= 0.05 * exact[p], p


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trip_duration_quantiles_within_rank_error(spark, data_root, folder):
    silver = runs.silver(spark, str(data_root / folder))
    accuracy = 100
    profile = Q.trip_duration_profile(silver, accuracy=accuracy).collect()
    minutes = F.timestamp_diff("MICROSECOND", F.col("tpep_pickup_datetime"),
                               F.col("tpep_dropoff_datetime")) / F.lit(60_000_000.0)
    exact = {}
    for r in (silver.where(F.col("tpep_dropoff_datetime") >= F.col("tpep_pickup_datetime"))
              .select("year", "month", "vendor_id", minutes.alias("m")).collect()):
        exact.setdefault((r.year, r.month, r.vendor_id), []).append(r.m)
    assert {(r.year, r.month, r.vendor_id) for r in profile} == set(exact)
    for r in profile:
        values = sorted(exact[(r.year, r.month, r.vendor_id)])
        n = len(values)
        assert r.trips == n and r.max_minutes == values[-1]
        tol = n / accuracy + 1
        for name, q in Q.DURATION_QUANTILES.items():
            v = r[name]
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            assert v in values
            assert below <= q * n + tol and at_most >= q * n - tol, (r, name)


def _brute_force_drift(versions):
    """Period-by-period comparison of the schemas, in plain Python."""
    schema_of, periods = {}, []
    for v, df in versions.items():
        fields = {f.name: f.dataType.simpleString() for f in df.schema.fields
                  if f.name not in PERIOD_COLUMNS}
        for r in df.select(*PERIOD_COLUMNS).distinct().collect():
            schema_of[(r.year, r.month)] = fields
            periods.append((r.year, r.month))
    periods.sort()
    out = set()
    for prev, cur in zip(periods, periods[1:]):
        old = {n.lower(): (n, t) for n, t in schema_of[prev].items()}
        new = {n.lower(): (n, t) for n, t in schema_of[cur].items()}
        for key in old.keys() | new.keys():
            (on, ot), (nn, nt) = old.get(key, (None, None)), new.get(key, (None, None))
            if on is None:
                change = "added"
            elif nn is None:
                change = "removed"
            elif on == nn and ot != nt:
                change = "retyped"
            elif on != nn and ot == nt:
                change = "case"
            elif on != nn:
                change = "case_and_type"
            else:
                continue
            out.add((cur[0], cur[1], nn or on, change, on, ot, nt))
    return out


def test_schema_drift_matches_brute_force(spark, sf_mid):
    versions = runs.raw_trips(spark, sf_mid)
    got = {tuple(r) for r in P.schema_drift_report(versions).collect()}
    assert got == _brute_force_drift(versions)
    changes = {(r[2], r[3]) for r in got}
    assert ("Airport_fee", "case") in changes and ("cbd_congestion_fee", "added") in changes
    assert ("VendorID", "retyped") in changes


@pytest.mark.parametrize("held_out_days", [7, 35, 100, 400])
def test_forecast_held_out_error(spark, sf_mid, held_out_days):
    gold = layers.gold_frame(runs.silver(spark, sf_mid))
    daily = gold.groupBy("trip_date").agg(F.sum("total_trips").alias("trips"))
    last = daily.agg(F.max("trip_date")).first()[0]
    cut = last - timedelta(days=held_out_days)
    forecast = FC.daily_trip_forecast(gold.where(F.col("trip_date") <= F.lit(cut)), horizon=7)
    assert forecast.count() == 7
    joined = forecast.join(daily, forecast.forecast_date == daily.trip_date)
    err = joined.agg(F.avg(F.abs(F.col("forecast_trips") - F.col("trips")) / F.col("trips"))).first()[0]
    assert err < 0.3


def _land(spark, raw, folder, first_half: bool):
    """Write raw rows as arriving files: periods up to 2024-06 first, the rest (and a
    re-delivery of 2024-06) second."""
    for v, df in raw.items():
        idx = F.col("year") * 12 + F.col("month")
        cut = 2024 * 12 + 6
        part = df.where(idx <= cut) if first_half else df.where((idx > cut) | (idx == cut))
        part.repartition(3).write.mode("append").parquet(f"{folder}/{v}")


def test_streams_survive_restarts_and_end_equal_to_batch(spark, sf_small):
    raw = runs.raw_trips(spark, sf_small)
    root = scratch_root(spark, "stream-test")
    landing, ckpt = f"{root}/landing", f"{root}/_checkpoints"
    sources = {v: (f"{landing}/{v}", None) for v in RAW_TABLES}
    bronze = {v: f"{root}/bronze/{v}" for v in RAW_TABLES}
    lookup = runs.zone_lookup(spark, sf_small)
    # Versions whose first files land only in the second half start from a declared schema.
    schemas = {v: ST.bronze_schema(df.schema) for v, df in raw.items()}
    for first in (True, False):
        _land(spark, raw, landing, first)
        ST.stream_bronze(spark, sources, f"{root}/bronze", ckpt, "2026-01-01 00:00:00",
                         files_per_batch=2)
        ST.stream_silver(spark, bronze, lookup, f"{root}/silver", f"{ckpt}/silver",
                         files_per_batch=2, schemas=schemas)
        ST.stream_daily_metrics(spark, f"{root}/silver", f"{root}/daily", f"{ckpt}/daily",
                                files_per_batch=4)
        ST.stream_quality_counts(spark, f"{root}/silver", f"{root}/quality",
                                 f"{ckpt}/quality", files_per_batch=4)

    # Bronze keeps every arrival, the re-delivered period twice.
    for v, df in raw.items():
        landed = spark.read.parquet(f"{landing}/{v}")
        stored = spark.read.parquet(bronze[v])
        assert stored.count() == landed.count()

    silver = spark.read.parquet(f"{root}/silver").select(*SILVER_COLUMNS)
    batch = runs.silver(spark, sf_small).select(*SILVER_COLUMNS)
    assert silver.count() == batch.count()
    assert silver.exceptAll(batch).count() == 0 and batch.exceptAll(silver).count() == 0

    daily = ST.latest_snapshot(spark, f"{root}/daily")
    expected = M.daily_metrics(batch)
    # A double mean depends on summation order, which differs between micro-batches
    # and one batch job; every other column must match exactly.
    exact = [c for c in expected.columns if c != "avg_trip_distance"]
    assert daily.select(*exact).exceptAll(expected.select(*exact)).count() == 0
    assert expected.select(*exact).exceptAll(daily.select(*exact)).count() == 0
    pairs = daily.alias("s").join(expected.alias("b"), M.DAILY_KEY)
    off = pairs.where(
        F.abs(F.col("s.avg_trip_distance") - F.col("b.avg_trip_distance"))
        > 1e-9 * F.greatest(F.lit(1.0), F.abs(F.col("b.avg_trip_distance")))
    )
    assert off.count() == 0

    quality = ST.latest_snapshot(spark, f"{root}/quality")
    expected_q = Q.quality_counts(batch)
    assert quality.exceptAll(expected_q).count() == 0
    assert expected_q.exceptAll(quality).count() == 0


def test_stream_bronze_rerun_adds_nothing(spark, sf_small):
    raw = runs.raw_trips(spark, sf_small)
    root = scratch_root(spark, f"stream-rerun-{uuid.uuid4().hex[:6]}")
    sources = {v: (f"{root}/landing/{v}", None) for v in RAW_TABLES}
    _land(spark, raw, f"{root}/landing", True)
    for _ in range(2):
        ST.stream_bronze(spark, sources, f"{root}/bronze", f"{root}/_ckpt", "2026-01-01 00:00:00")
    # A version with no file landed yet has an empty bronze folder: read it with its schema.
    for v, df in raw.items():
        stored = spark.read.schema(ST.bronze_schema(df.schema)).parquet(f"{root}/bronze/{v}")
        assert stored.count() == spark.read.parquet(f"{root}/landing/{v}").count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_streamed_reversal_pairs_end_equal_to_batch(spark, data_root, folder):
    """Reversals arrive after a restart, and a period's rows are delivered twice."""
    raw = runs.raw_trips(spark, str(data_root / folder))
    root = scratch_root(spark, "pairs-test")
    sources = {v: (f"{root}/landing/{v}", None) for v in RAW_TABLES}
    schemas = {v: df.schema for v, df in raw.items()}
    for late in (True, False):
        for v, df in raw.items():
            part = df.where((F.coalesce("total_amount", F.lit(0.0)) < 0) == late)
            part.unionAll(df.where("month = 4")).repartition(2).write.mode("append").parquet(f"{root}/landing/{v}")
        ST.stream_reversal_pairs(spark, sources, f"{root}/pairs", f"{root}/_ckpt", "2026-01-01 00:00:00", files_per_batch=1, schemas=schemas)
    got, expected = ST.found_pairs(spark, f"{root}/pairs"), runs.reversal_pairs(spark, str(data_root / folder))
    assert expected.count() > 0 and got.count() == expected.count() and got.exceptAll(expected).isEmpty()


def test_a_third_row_withdraws_a_streamed_pair(spark, sf_small):
    raw = runs.raw_trips(spark, sf_small)["2024"]
    root = scratch_root(spark, "third-row")
    trip = raw.where("total_amount > 0 AND mta_tax > 0").limit(1).collect()
    first = spark.createDataFrame(trip, raw.schema)
    turned = ["mta_tax", "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee"]
    second = first.withColumns({c: -F.col(c) for c in turned})
    found = []
    for rows in (first, second, first, first.withColumn("tip_amount", F.lit(77.0)), second):
        rows.write.mode("append").parquet(f"{root}/landing")
        ST.stream_reversal_pairs(spark, {"2024": (f"{root}/landing", None)}, f"{root}/pairs", f"{root}/_ckpt", "2026-01-01 00:00:00")
        found.append(ST.found_pairs(spark, f"{root}/pairs").count())
    assert found == [0, 1, 1, 0, 0]
