"""Operator semantics on small hand-built rows, odd values included."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Row
from pyspark.sql import functions as F

from farebox.functions.periods import in_range, month_list
from farebox.operators import conform as C
from farebox.operators import duplicates as D
from farebox.operators import enrich as E
from farebox.operators import metrics as M
from farebox.operators import quality as Q
from farebox.trips import CANONICAL_COLUMNS, SILVER_SCHEMA


def ts(text):
    return datetime.fromisoformat(text)


def silver_rows(spark, rows):
    """Silver-shaped rows: every column NULL unless given."""
    full = []
    for r in rows:
        values = {f.name: None for f in SILVER_SCHEMA.fields}
        values.update(r)
        full.append(tuple(values[f.name] for f in SILVER_SCHEMA.fields))
    return spark.createDataFrame(full, SILVER_SCHEMA)


def test_month_list_crosses_year_end_and_is_empty_when_reversed():
    assert [str(p) for p in month_list((2023, 11), (2024, 2))] == [
        "2023-11", "2023-12", "2024-01", "2024-02"]
    assert month_list((2024, 2), (2023, 11)) == []


def test_range_predicate_selects_inclusive_months(spark):
    df = spark.createDataFrame([(y, m) for y in (2023, 2024) for m in range(1, 13)], "year int, month int")
    got = sorted(tuple(r) for r in df.where(in_range((2023, 11), (2024, 2))).collect())
    assert got == [(2023, 11), (2023, 12), (2024, 1), (2024, 2)]
    assert df.where(in_range((2024, 2), (2023, 11))).count() == 0


def test_integer_codes_truncate_toward_zero(spark):
    df = spark.createDataFrame([(2.7,), (-2.7,), (None,), (3.0,)], "passenger_count double")
    got = [r[0] for r in C.cast_integer_codes(df, ["passenger_count"]).collect()]
    assert got == [2, -2, None, 3]


@pytest.mark.parametrize("value", [float("nan"), 3.0e9, -3.0e9])
def test_integer_codes_fail_on_nan_or_overflow(spark, value):
    df = spark.createDataFrame([(value,)], "passenger_count double")
    with pytest.raises(PySparkException):
        C.cast_integer_codes(df, ["passenger_count"]).collect()


def test_bigint_overflow_fails(spark):
    df = spark.createDataFrame([(2**40,)], "vendor_id bigint")
    with pytest.raises(PySparkException):
        C.cast_integer_codes(df, ["vendor_id"]).collect()


def test_money_rounds_half_away_from_shortest_form(spark):
    df = spark.createDataFrame([(1.005,), (12.344,), (-0.125,), (float("nan"),), (None,)],
                               "fare_amount double")
    got = [r[0] for r in C.cast_money(df, ["fare_amount"]).collect()]
    assert got == [Decimal("1.01"), Decimal("12.34"), Decimal("-0.13"), None, None]


def test_money_with_too_many_digits_fails(spark):
    df = spark.createDataFrame([(123456789.0,)], "fare_amount double")
    with pytest.raises(PySparkException):
        C.cast_money(df, ["fare_amount"]).collect()


def test_rename_is_exact_case_and_idempotent(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0)], "VendorID int, Airport_fee double, AIRPORT_FEE2 double")
    once = C.rename_columns(df)
    assert once.columns == ["vendor_id", "airport_fee", "AIRPORT_FEE2"]
    assert C.rename_columns(once).columns == once.columns
    lower = spark.createDataFrame([(1,)], "vendorid int")
    assert C.rename_columns(lower).columns == ["vendorid"]


def test_fill_adds_only_optional_columns_as_null(spark):
    df = spark.createDataFrame([(1,)], "vendor_id int")
    out = C.fill_missing_columns(df)
    assert out.columns == ["vendor_id", "cbd_congestion_fee"]
    assert out.first()["cbd_congestion_fee"] is None
    same = spark.createDataFrame([(1, 2.5)], "vendor_id int, cbd_congestion_fee double")
    assert C.fill_missing_columns(same).collect() == same.collect()


def test_select_canonical_drops_extra_and_fails_on_missing(spark):
    cols = ", ".join(f"`{c}` string" for c in CANONICAL_COLUMNS)
    df = spark.createDataFrame([tuple("x" for _ in CANONICAL_COLUMNS) + ("y", 1, 2)],
                               f"{cols}, surprise string, year int, month int")
    assert C.select_canonical(df).columns == CANONICAL_COLUMNS + ["year", "month"]
    with pytest.raises(ValueError):
        C.select_canonical(df.drop("source_file"))


def test_conform_twice_changes_nothing(spark, sf_small):
    from farebox.plans import runs

    once = runs.conformed(spark, sf_small)
    twice = C.conform_schema(once)
    assert twice.schema == once.schema
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0


def test_rolling_average_counts_rows_and_restarts_each_period(spark):
    daily = spark.createDataFrame(
        [(2024, 1, date(2024, 1, 1), 2), (2024, 1, date(2024, 1, 2), 4),
         (2024, 1, date(2024, 1, 20), 9), (2024, 2, date(2024, 2, 1), 10)],
        "year int, month int, trip_date date, total_trips bigint",
    )
    got = {r.trip_date: r.rolling_avg_trips_7d for r in M.rolling_avg_trips(daily).collect()}
    assert got == {date(2024, 1, 1): 2.0, date(2024, 1, 2): 3.0, date(2024, 1, 20): 5.0,
                   date(2024, 2, 1): 10.0}


def test_reversal_adds_two_trips_and_no_revenue(spark):
    base = dict(vendor_id=2, tpep_pickup_datetime=ts("2024-01-05 10:00:00"),
                tpep_dropoff_datetime=ts("2024-01-05 10:20:00"), pu_location_id=1,
                do_location_id=2, fare_amount=Decimal("10.00"), trip_distance=2.0,
                year=2024, month=1)
    rows = [dict(base, total_amount=Decimal("15.50"), mta_tax=Decimal("0.50")),
            dict(base, total_amount=Decimal("-15.50"), mta_tax=Decimal("-0.50"))]
    daily = M.daily_metrics(silver_rows(spark, rows)).collect()
    assert len(daily) == 1
    assert daily[0].total_trips == 2 and daily[0].total_revenue == Decimal("0.00")
    pairs = D.reversal_pairs(silver_rows(spark, rows))
    assert [r.abs_total_amount for r in pairs.collect()] == [Decimal("15.50")]


def test_three_rows_never_form_a_reversal_pair(spark):
    base = dict(vendor_id=1, tpep_pickup_datetime=ts("2024-01-05 10:00:00"),
                fare_amount=Decimal("5.00"), year=2024, month=1)
    rows = [dict(base, total_amount=Decimal("5.00"), source_file="a"),
            dict(base, total_amount=Decimal("-5.00"), source_file="a"),
            dict(base, total_amount=Decimal("0.00"), source_file="b")]
    assert D.reversal_pairs(silver_rows(spark, rows)).count() == 0


def test_out_of_period_rows_and_own_period_partition_silver(spark):
    rows = [dict(tpep_pickup_datetime=ts("2024-01-31 23:59:59"), year=2024, month=1),
            dict(tpep_pickup_datetime=ts("2024-02-01 00:00:00"), year=2024, month=1),
            dict(tpep_pickup_datetime=ts("2003-01-15 08:00:00"), year=2024, month=1),
            dict(tpep_pickup_datetime=None, year=2024, month=1)]
    df = silver_rows(spark, rows)
    assert M.filter_own_period(df).count() == 1
    assert M.out_of_period_rows(df).count() == 3


def test_duplicate_key_rows_skip_null_keys_that_duplicate_keys_list(spark):
    base = dict(vendor_id=None, tpep_pickup_datetime=ts("2024-01-05 10:00:00"), year=2024, month=1)
    rows = [dict(base, total_amount=Decimal("1.00")), dict(base, total_amount=Decimal("2.00"))]
    df = silver_rows(spark, rows)
    assert D.duplicate_keys(df).count() == 1
    assert D.duplicate_key_rows(df).count() == 0


def test_dedup_exact_keeps_trips_from_two_files_and_collapses_cast_equals(spark):
    raw = spark.createDataFrame(
        [(1, 1.001, 2024, 1), (1, 1.002, 2024, 1), (1, 1.001, 2024, 2)],
        "vendor_id int, fare_amount double, year int, month int",
    )
    conformed = C.cast_money(raw, ["fare_amount"])
    assert D.dedup_exact(conformed).count() == 2


def test_dedup_by_key_survivor_is_one_input_row_and_repeatable(spark, sf_small):
    from farebox.plans import runs

    dedup = runs.deduplicated(spark, sf_small)
    first = D.dedup_by_key(dedup)
    assert first.count() == D.key_duplicate_counts(dedup).agg(F.sum("distinct_keys")).first()[0]
    assert first.exceptAll(dedup).count() == 0
    assert first.exceptAll(D.dedup_by_key(dedup)).count() == 0


def test_unknown_and_repeated_lookup_ids(spark):
    lookup = spark.createDataFrame(
        [(1, "Queens", "A", "Core Zone"), (1, "Queens", "A2", "Core Zone"), (2, None, "N/A", None)],
        "location_id int, borough string, zone string, service_zone string",
    )
    trips = silver_rows(spark, [dict(pu_location_id=1, do_location_id=2, year=2024, month=1),
                                dict(pu_location_id=999, do_location_id=None, year=2024, month=1)])
    trips = trips.select(*CANONICAL_COLUMNS, "year", "month")
    out = E.enrich_zones(trips, lookup)
    assert out.count() == 3
    cov = Q.lookup_coverage(out).first()
    assert (cov.pu_missing, cov.do_missing) == (1, 3)


def test_checks_hold_at_their_boundaries(spark):
    rows = [dict(vendor_id=1, pu_location_id=1, do_location_id=1,
                 tpep_pickup_datetime=ts("2026-01-01 00:00:00"),
                 tpep_dropoff_datetime=ts("2026-01-01 00:00:00"), year=2024, month=1),
            dict(vendor_id=1, pu_location_id=1, do_location_id=1,
                 tpep_pickup_datetime=ts("2026-01-01 00:00:01"),
                 tpep_dropoff_datetime=ts("2026-01-01 00:00:00"), year=2024, month=1)]
    df = silver_rows(spark, rows)
    table = Q.check_table(df, start=(2024, 1), end=(2024, 2), min_rows=2, max_rows=2)
    got = {(r.year, r.month): r for r in table.collect()}
    jan, feb = got[(2024, 1)], got[(2024, 2)]
    assert jan.future_pickup_observed == 1 and jan.future_dropoff_observed == 0
    assert jan.interval_order_observed == 1 and jan.row_count_passed
    assert feb.rows == 0 and not feb.row_count_passed and feb.not_null_passed
    for lo, hi, ok in [(3, 5, False), (2, 5, True), (1, 2, True), (1, 1, False)]:
        t = Q.check_table(df, start=(2024, 1), end=(2024, 1), min_rows=lo, max_rows=hi).first()
        assert t.row_count_passed is ok


def test_missing_timestamp_fails_checks_instead_of_stopping(spark):
    df = silver_rows(spark, [dict(vendor_id=1, year=2024, month=1)]).drop("tpep_dropoff_datetime")
    report = {r.check: r for r in Q.quality_report(df, start=(2024, 1), end=(2024, 1)).collect()}
    assert not report["schema"].passed and not report["future_dropoff"].passed
    assert not report["interval_order"].passed and report["future_pickup"].passed


def test_schema_check_reads_no_data(spark):
    df = silver_rows(spark, [dict(year=2024, month=1)]).withColumn(
        "vendor_id", F.col("vendor_id").cast("bigint"))
    assert Q.schema_violations(df) == 1
    assert Q.schema_violations(df.drop("pu_location_id")) == 2


def test_load_time_literal_ignores_session_zone(spark):
    from farebox.operators.lineage import stamp_ingestion_time

    df = spark.createDataFrame([Row(a=1)])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shifted = stamp_ingestion_time(df, "2026-01-01 00:00:00").select(
            F.unix_micros("ingestion_timestamp")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert shifted == 1767225600 * 1_000_000


def test_rebalanced_write_gives_each_period_its_own_files(spark):
    import glob

    from farebox.sources.lake import Lake, scratch_root

    # Every one of 8 partitions holds rows of all three periods, as after a shuffle on other keys.
    rows = spark.range(0, 3000, numPartitions=8).select(
        F.lit(2024).cast("int").alias("year"),
        (F.col("id") % 3 + 1).cast("int").alias("month"),
        F.col("id").alias("value"),
    )
    lake = Lake(spark, scratch_root(spark, "rebalance"))
    written = lake.write_periods(rows, "silver", [(2024, 1), (2024, 2), (2024, 3)],
                                 mark=False, rebalance=True)
    assert {(p.year, p.month): n for p, n in written.items()} == {
        (2024, 1): 1000, (2024, 2): 1000, (2024, 3): 1000}
    root = lake.path("silver").removeprefix("file:")
    for month in (1, 2, 3):
        assert len(glob.glob(f"{root}/year=2024/month={month}/*.parquet")) == 1
    stored = spark.read.parquet(lake.path("silver"))
    assert stored.count() == 3000
    assert stored.select("value").distinct().count() == 3000


def test_fare_outliers_flag_zero_distance_and_far_fares_within_their_group(spark):
    from farebox.operators import fares as FA

    def trip(code, fare, miles, minute):
        return {"year": 2024, "month": 1, "vendor_id": 1, "rate_code_id": code,
                "tpep_pickup_datetime": ts(f"2024-01-05T10:{minute:02d}:00"),
                "fare_amount": None if fare is None else Decimal(fare), "trip_distance": miles}

    # Rate code 1: twenty trips near 3.00 per mile and one at 300.00 per mile.
    rows = [trip(1, f"{3 + (i % 5) * 0.1:.2f}", 1.0, i) for i in range(20)]
    rows.append(trip(1, "300.00", 1.0, 20))
    # A positive fare over zero miles, an unpriced trip and a lone trip under a NULL code.
    rows += [trip(1, "12.00", 0.0, 21), trip(1, None, 2.0, 22), trip(None, "900.00", 1.0, 23)]
    out = FA.fare_outliers(silver_rows(spark, rows), z_limit=3.0)
    got = sorted((r.rate_code_id, float(r.fare_amount), r.reason) for r in out.collect())
    assert got == [(1, 12.0, "zero_distance"), (1, 300.0, "high")]


def test_late_row_lag_counts_days_before_the_file_month(spark):
    from farebox.operators import profiling as P

    rows = silver_rows(spark, [
        {"year": 2024, "month": 3, "tpep_pickup_datetime": ts("2024-03-02T08:00:00")},
        {"year": 2024, "month": 3, "tpep_pickup_datetime": ts("2024-02-29T23:59:59")},
        {"year": 2024, "month": 3, "tpep_pickup_datetime": ts("2023-03-01T00:00:00")},
        {"year": 2024, "month": 3, "tpep_pickup_datetime": None},
        {"year": 2024, "month": 4, "tpep_pickup_datetime": ts("2024-04-30T12:00:00")},
    ])
    got = {(r.year, r.month): r for r in P.late_row_lag(rows).collect()}
    march, april = got[(2024, 3)], got[(2024, 4)]
    assert (march.total_rows, march.late_rows) == (4, 2)
    assert (march.min_lag_days, march.max_lag_days) == (1, 366)
    assert march.avg_lag_days == 183.5
    assert (march.late_within_7_days, march.late_over_31_days) == (1, 1)
    assert (april.total_rows, april.late_rows, april.min_lag_days) == (1, 0, None)
