"""Every named run with a SQL statement of what it returns matches DuckDB on that SQL."""

import pytest

from farebox.plans import runs
from farebox.plans import runs_sql as S
from oracle import assert_matches

CASES = [
    (runs.conform_schema, S.CONFORMED_TRIPS, False),
    (runs.scan_period_range, S.PERIOD_RANGE_TRIPS, False),
    (runs.scan_parquet, S.RAW_2024_PERIOD, False),
    (runs.stamp_ingestion_time, S.RAW_2024_WITH_LOAD_TIME, False),
    (runs.stamp_source_file, S.RAW_2024_WITH_SOURCE_FILE, False),
    (runs.rename_columns, S.RAW_2024_RENAMED, False),
    (runs.fill_missing_columns, S.RAW_2024_FILLED, False),
    (runs.cast_integer_codes, S.RAW_2023_INTEGER_CODES, False),
    (runs.cast_money, S.RAW_2025_MONEY, False),
    (runs.select_canonical, S.CANONICAL_2025, False),
    (runs.load_zone_lookup, S.CONFORMED_LOOKUP, False),
    (runs.lookup_for_role, S.PICKUP_ROLE_LOOKUP, False),
    (runs.dedup_exact, S.DEDUPLICATED_TRIPS, False),
    (runs.join_pickup_zone, S.PICKUP_ENRICHED_TRIPS, False),
    (runs.join_dropoff_zone, S.SILVER_TRIPS, False),
    (runs.filter_own_period, S.IN_PERIOD_SILVER_TRIPS, False),
    (runs.out_of_period_rows, S.OUT_OF_PERIOD_SILVER_TRIPS, False),
    (runs.inverted_interval_rows, S.INVERTED_SILVER_TRIPS, False),
    (runs.exact_duplicate_counts, S.EXACT_DUPLICATE_COUNTS, False),
    (runs.key_duplicate_counts, S.KEY_DUPLICATE_COUNTS, False),
    (runs.duplicate_keys, S.DUPLICATE_BUSINESS_KEYS, False),
    (runs.duplicate_key_rows, S.DUPLICATE_KEY_TRIPS, False),
    (runs.first_n_by_key, S.FIRST_DUPLICATE_KEY_TRIPS, True),
    (runs.reversal_pairs, S.REVERSAL_PAIRS, False),
    (runs.cross_file_repeats, S.CROSS_FILE_REPEATS, False),
    (runs.daily_metrics, S.DAILY_METRICS, False),
    (runs.rolling_avg_trips, S.ROLLING_AVG_TRIPS, False),
    (runs.sort_by_date, S.GOLD_DAILY, True),
    (runs.check_schema_contract, S.SCHEMA_CHECK, False),
    (runs.check_not_null, S.NOT_NULL_CHECK, False),
    (runs.check_row_count, S.ROW_COUNT_CHECK, False),
    (runs.check_future_pickup, S.FUTURE_PICKUP_CHECK, False),
    (runs.check_future_dropoff, S.FUTURE_DROPOFF_CHECK, False),
    (runs.check_interval_order, S.INTERVAL_ORDER_CHECK, False),
    (runs.quality_report, S.QUALITY_REPORT, False),
    (runs.lookup_coverage, S.LOOKUP_COVERAGE, False),
    (runs.violations_by_vendor, S.INVERSIONS_BY_VENDOR, False),
    (runs.months_with_inversions, S.MONTHS_WITH_INVERSIONS, False),
    (runs.inversion_gap_by_vendor, S.INVERSION_GAPS_BY_VENDOR, False),
    (runs.unmatched_zone_ids, S.UNMATCHED_ZONE_IDS, False),
    (runs.lookup_duplicate_keys, S.LOOKUP_DUPLICATE_KEYS, False),
    (runs.layer_row_reconciliation, S.LAYER_ROW_RECONCILIATION, False),
    (runs.hourly_demand_by_zone, S.HOURLY_DEMAND_BY_ZONE, False),
    (runs.fare_outliers, S.FARE_OUTLIERS, False),
    (runs.late_row_lag, S.LATE_ROW_LAG, False),
    (runs.borough_flows, S.BOROUGH_FLOWS, False),
    (runs.payment_mix, S.PAYMENT_MIX, False),
    (runs.implausible_pickup_dates, S.IMPLAUSIBLE_PICKUP_DATES, False),
    (runs.zone_hourly_rolling_demand, S.ZONE_HOURLY_ROLLING_DEMAND, False),
    (runs.calendar_daily_series, S.CALENDAR_DAILY_SERIES, False),
    (runs.rides_under_way, S.RIDES_UNDER_WAY, False),
    (runs.next_pickup_wait, S.NEXT_PICKUP_WAIT, False),
    (runs.missing_trip_days, S.MISSING_TRIP_DAYS, False),
    (runs.settle_fees, S.SETTLED_FEES, False),
]


@pytest.mark.parametrize("run,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_run_matches_sql(spark, sf_mid, run, sql, ordered):
    assert_matches(run(spark, sf_mid), sf_mid, sql, ordered=ordered)


@pytest.mark.parametrize("run,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_run_matches_sql_on_odd_rows(spark, odd_rows, run, sql, ordered):
    assert_matches(run(spark, odd_rows), odd_rows, sql, ordered=ordered)


LAYER_CASES = [
    (runs.bronze_job, S.BRONZE_REPORT, False),
    (runs.silver_job, S.SILVER_TRIPS, False),
    (runs.write_audit_count, S.SILVER_ROWS_WRITTEN, False),
    (runs.validate_job, S.SILVER_VERDICTS, False),
    (runs.gold_job, S.GOLD_DAILY, True),
    (runs.quarantine_trips, S.QUARANTINED_TRIPS, False),
    (runs.raw_to_gold_run, S.GOLD_DAILY, True),
]


@pytest.mark.parametrize("run,sql,ordered", LAYER_CASES, ids=[c[0].__name__ for c in LAYER_CASES])
def test_layer_job_matches_sql(spark, sf_small, run, sql, ordered):
    assert_matches(run(spark, sf_small), sf_small, sql, ordered=ordered)
