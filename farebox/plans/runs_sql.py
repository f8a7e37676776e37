"""DuckDB SQL stating what the named runs in ``runs`` return.

The tests run each statement over the same Parquet tables, registered as views
under their table names, and compare the result with the Spark run.  DuckDB
differs from Spark in a few casts, which the SQL spells out: a double becomes an
int by truncation, a double becomes a two-place decimal through its shortest
text form, and the mean of a decimal is rounded to six places.
"""

# Raw rows of one schema version, conformed; {table}, {airport} and {cbd} vary by version.
_CONFORM_ONE = """
SELECT CAST(trunc(VendorID) AS INTEGER) AS vendor_id,
       tpep_pickup_datetime, tpep_dropoff_datetime,
       CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
       trip_distance,
       CAST(trunc(RatecodeID) AS INTEGER) AS rate_code_id,
       store_and_fwd_flag,
       CAST(PULocationID AS INTEGER) AS pu_location_id,
       CAST(DOLocationID AS INTEGER) AS do_location_id,
       CAST(payment_type AS INTEGER) AS payment_type,
       CAST(CAST(fare_amount AS VARCHAR) AS DECIMAL(10,2)) AS fare_amount,
       CAST(CAST(extra AS VARCHAR) AS DECIMAL(10,2)) AS extra,
       CAST(CAST(mta_tax AS VARCHAR) AS DECIMAL(10,2)) AS mta_tax,
       CAST(CAST(tip_amount AS VARCHAR) AS DECIMAL(10,2)) AS tip_amount,
       CAST(CAST(tolls_amount AS VARCHAR) AS DECIMAL(10,2)) AS tolls_amount,
       CAST(CAST(improvement_surcharge AS VARCHAR) AS DECIMAL(10,2)) AS improvement_surcharge,
       CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(10,2)) AS total_amount,
       CAST(CAST(congestion_surcharge AS VARCHAR) AS DECIMAL(10,2)) AS congestion_surcharge,
       CAST(CAST({airport} AS VARCHAR) AS DECIMAL(10,2)) AS airport_fee,
       {cbd} AS cbd_congestion_fee,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS ingestion_timestamp,
       printf('yellow/year=%04d/month=%02d/yellow_tripdata_%04d-%02d.parquet',
              year, month, year, month) AS source_file,
       year, month
FROM {table}
"""

_CBD = "CAST(CAST(cbd_congestion_fee AS VARCHAR) AS DECIMAL(10,2))"
_NO_CBD = "CAST(NULL AS DECIMAL(10,2))"

CONFORMED_CTE = (
    "conformed AS ("
    + _CONFORM_ONE.format(table="trips_2023", airport="airport_fee", cbd=_NO_CBD)
    + " UNION ALL "
    + _CONFORM_ONE.format(table="trips_2024", airport="Airport_fee", cbd=_NO_CBD)
    + " UNION ALL "
    + _CONFORM_ONE.format(table="trips_2025", airport="Airport_fee", cbd=_CBD)
    + ")"
)

LOOKUP_CTE = """lookup AS (
  SELECT CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone,
         service_zone
  FROM zone_lookup)"""

DEDUP_CTE = "dedup AS (SELECT DISTINCT * FROM conformed)"

PICKUP_CTE = """pickup AS (
  SELECT d.* EXCLUDE (year, month), pz.borough AS pu_borough, pz.zone AS pu_zone,
         pz.service_zone AS pu_service_zone, d.year, d.month
  FROM dedup d LEFT JOIN lookup pz ON d.pu_location_id = pz.location_id)"""

SILVER_CTE = """silver AS (
  SELECT p.* EXCLUDE (year, month), dz.borough AS do_borough, dz.zone AS do_zone,
         dz.service_zone AS do_service_zone, p.year, p.month
  FROM pickup p LEFT JOIN lookup dz ON p.do_location_id = dz.location_id)"""

SILVER_WITH = f"WITH {CONFORMED_CTE}, {LOOKUP_CTE}, {DEDUP_CTE}, {PICKUP_CTE}, {SILVER_CTE}"
DEDUP_WITH = f"WITH {CONFORMED_CTE}, {DEDUP_CTE}"

# Each zone id once, so that every trip counts once.
ZONES_CTE = """zones AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY borough DESC NULLS LAST,
                                 zone DESC NULLS LAST, service_zone DESC NULLS LAST) AS n
    FROM lookup)
  WHERE n = 1)"""
PLACED_WITH = (
    f"WITH {CONFORMED_CTE}, {LOOKUP_CTE}, {ZONES_CTE}, {DEDUP_CTE}, "
    + f"{PICKUP_CTE}, {SILVER_CTE}".replace("JOIN lookup", "JOIN zones")
)

DAILY_CTE = """daily AS (
  SELECT year, month, CAST(tpep_pickup_datetime AS DATE) AS trip_date,
         count(*) AS total_trips,
         CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
         CAST(round(avg(fare_amount), 6) AS DECIMAL(14,6)) AS avg_fare_amount,
         avg(trip_distance) AS avg_trip_distance
  FROM silver
  WHERE year(tpep_pickup_datetime) = year AND month(tpep_pickup_datetime) = month
  GROUP BY ALL)"""

PERIODS_CTE = """periods AS (
  SELECT CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month
  FROM range(2023, 2026) t(y), range(1, 13) s(m))"""

BUSINESS_KEY = ("vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, "
                "do_location_id, fare_amount")

CANONICAL = (
    "vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, "
    "rate_code_id, store_and_fwd_flag, pu_location_id, do_location_id, payment_type, "
    "fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, "
    "total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee, "
    "ingestion_timestamp, source_file"
)

# -- sources and conformance --------------------------------------------------

CONFORMED_TRIPS = f"WITH {CONFORMED_CTE} SELECT * FROM conformed"

PERIOD_RANGE_TRIPS = (
    f"WITH {CONFORMED_CTE} SELECT * FROM conformed "
    "WHERE year * 12 + month BETWEEN 2023 * 12 + 11 AND 2024 * 12 + 2"
)

RAW_2024_PERIOD = "SELECT * FROM trips_2024 WHERE year = 2024 AND month = 1"

RAW_2024_WITH_LOAD_TIME = (
    "SELECT *, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS ingestion_timestamp FROM trips_2024"
)

RAW_2024_WITH_SOURCE_FILE = (
    "SELECT *, printf('yellow/year=%04d/month=%02d/yellow_tripdata_%04d-%02d.parquet', "
    "year, month, year, month) AS source_file FROM trips_2024"
)

RAW_2024_RENAMED = """
SELECT VendorID AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
       trip_distance, RatecodeID AS rate_code_id, store_and_fwd_flag,
       PULocationID AS pu_location_id, DOLocationID AS do_location_id, payment_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       total_amount, congestion_surcharge, Airport_fee AS airport_fee, year, month
FROM trips_2024"""

RAW_2024_FILLED = "SELECT *, CAST(NULL AS DOUBLE) AS cbd_congestion_fee FROM trips_2024"

RAW_2023_INTEGER_CODES = """
SELECT CAST(trunc(VendorID) AS INTEGER) AS vendor_id, tpep_pickup_datetime,
       tpep_dropoff_datetime, CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
       trip_distance, CAST(trunc(RatecodeID) AS INTEGER) AS rate_code_id, store_and_fwd_flag,
       CAST(PULocationID AS INTEGER) AS pu_location_id,
       CAST(DOLocationID AS INTEGER) AS do_location_id,
       CAST(payment_type AS INTEGER) AS payment_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       total_amount, congestion_surcharge, airport_fee, year, month
FROM trips_2023"""

RAW_2025_MONEY = """
SELECT VendorID AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
       trip_distance, RatecodeID AS rate_code_id, store_and_fwd_flag,
       PULocationID AS pu_location_id, DOLocationID AS do_location_id, payment_type,
       CAST(CAST(fare_amount AS VARCHAR) AS DECIMAL(10,2)) AS fare_amount,
       CAST(CAST(extra AS VARCHAR) AS DECIMAL(10,2)) AS extra,
       CAST(CAST(mta_tax AS VARCHAR) AS DECIMAL(10,2)) AS mta_tax,
       CAST(CAST(tip_amount AS VARCHAR) AS DECIMAL(10,2)) AS tip_amount,
       CAST(CAST(tolls_amount AS VARCHAR) AS DECIMAL(10,2)) AS tolls_amount,
       CAST(CAST(improvement_surcharge AS VARCHAR) AS DECIMAL(10,2)) AS improvement_surcharge,
       CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(10,2)) AS total_amount,
       CAST(CAST(congestion_surcharge AS VARCHAR) AS DECIMAL(10,2)) AS congestion_surcharge,
       CAST(CAST(Airport_fee AS VARCHAR) AS DECIMAL(10,2)) AS airport_fee,
       CAST(CAST(cbd_congestion_fee AS VARCHAR) AS DECIMAL(10,2)) AS cbd_congestion_fee,
       year, month
FROM trips_2025"""

CANONICAL_2025 = (
    "WITH conformed AS ("
    + _CONFORM_ONE.format(table="trips_2025", airport="Airport_fee", cbd=_CBD)
    + ") SELECT * FROM conformed"
)

CONFORMED_LOOKUP = f"WITH {LOOKUP_CTE} SELECT * FROM lookup"

PICKUP_ROLE_LOOKUP = (
    f"WITH {LOOKUP_CTE} SELECT location_id AS pu_location_id, borough AS pu_borough, "
    "zone AS pu_zone, service_zone AS pu_service_zone FROM lookup"
)

# -- silver and its parts -----------------------------------------------------

DEDUPLICATED_TRIPS = f"{DEDUP_WITH} SELECT * FROM dedup"

PICKUP_ENRICHED_TRIPS = (
    f"WITH {CONFORMED_CTE}, {LOOKUP_CTE}, {DEDUP_CTE}, {PICKUP_CTE} SELECT * FROM pickup"
)

SILVER_TRIPS = f"{SILVER_WITH} SELECT * FROM silver"

IN_PERIOD_SILVER_TRIPS = (
    f"{SILVER_WITH} SELECT * FROM silver "
    "WHERE year(tpep_pickup_datetime) = year AND month(tpep_pickup_datetime) = month"
)

OUT_OF_PERIOD_SILVER_TRIPS = f"""{SILVER_WITH}
SELECT year, month, vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, source_file
FROM silver
WHERE tpep_pickup_datetime IS NULL
   OR NOT (year(tpep_pickup_datetime) = year AND month(tpep_pickup_datetime) = month)"""

INVERTED_SILVER_TRIPS = f"""{SILVER_WITH}
SELECT year, month, vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance,
       fare_amount
FROM silver WHERE tpep_dropoff_datetime < tpep_pickup_datetime"""

# -- duplicates ---------------------------------------------------------------

EXACT_DUPLICATE_COUNTS = f"""WITH {CONFORMED_CTE},
per_row AS (SELECT year, month, count(*) AS n FROM conformed GROUP BY year, month, {CANONICAL})
SELECT year, month, CAST(sum(n) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS duplicate_rows
FROM per_row GROUP BY year, month"""

KEY_DUPLICATE_COUNTS = f"""{DEDUP_WITH},
per_key AS (SELECT year, month, {BUSINESS_KEY}, count(*) AS n FROM dedup GROUP BY ALL)
SELECT year, month, CAST(sum(n) AS BIGINT) AS total_rows, count(*) AS distinct_keys,
       CAST(sum(n) - count(*) AS BIGINT) AS surplus_rows
FROM per_key GROUP BY year, month"""

DUPLICATE_BUSINESS_KEYS = f"""{DEDUP_WITH}
SELECT year, month, {BUSINESS_KEY}, count(*) AS rows
FROM dedup GROUP BY ALL HAVING count(*) >= 2"""

DUPLICATE_KEY_TRIPS = f"""{DEDUP_WITH},
repeated AS (SELECT year, month, {BUSINESS_KEY} FROM dedup GROUP BY ALL HAVING count(*) >= 2)
SELECT d.* FROM dedup d SEMI JOIN repeated r USING (year, month, {BUSINESS_KEY})"""

# Period, business key, total, then the other canonical columns; NULLs first in each.
_FIRST_N_ORDER = ", ".join(
    f"{c} NULLS FIRST"
    for c in ["year", "month", *BUSINESS_KEY.split(", "), "total_amount", "passenger_count",
              "trip_distance", "rate_code_id", "store_and_fwd_flag", "payment_type", "extra",
              "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
              "congestion_surcharge", "airport_fee", "cbd_congestion_fee",
              "ingestion_timestamp", "source_file"]
)

FIRST_DUPLICATE_KEY_TRIPS = DUPLICATE_KEY_TRIPS + f"""
ORDER BY {_FIRST_N_ORDER}
LIMIT 10"""

REVERSAL_PAIRS = f"""{DEDUP_WITH}
SELECT year, month, {BUSINESS_KEY},
       CAST(max(abs(total_amount)) AS DECIMAL(10,2)) AS abs_total_amount
FROM dedup GROUP BY ALL
HAVING count(*) = 2
   AND ((count(mta_tax) = 2 AND sum(mta_tax) = 0) OR count(mta_tax) = 0)
   AND ((count(improvement_surcharge) = 2 AND sum(improvement_surcharge) = 0)
        OR count(improvement_surcharge) = 0)
   AND ((count(total_amount) = 2 AND sum(total_amount) = 0) OR count(total_amount) = 0)
   AND ((count(congestion_surcharge) = 2 AND sum(congestion_surcharge) = 0)
        OR count(congestion_surcharge) = 0)
   AND ((count(airport_fee) = 2 AND sum(airport_fee) = 0) OR count(airport_fee) = 0)
   AND count(*) FILTER (WHERE mta_tax <> 0 OR improvement_surcharge <> 0
                        OR total_amount <> 0 OR congestion_surcharge <> 0
                        OR airport_fee <> 0) > 0"""

CROSS_FILE_REPEATS = f"""{DEDUP_WITH},
held AS (
  SELECT DISTINCT year, month, vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime,
         passenger_count, trip_distance, rate_code_id, store_and_fwd_flag, pu_location_id,
         do_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
         improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
         cbd_congestion_fee
  FROM dedup),
counted AS (
  SELECT *, count(*) OVER (PARTITION BY vendor_id, tpep_pickup_datetime,
      tpep_dropoff_datetime, passenger_count, trip_distance, rate_code_id,
      store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount, extra,
      mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
      congestion_surcharge, airport_fee, cbd_congestion_fee) AS periods
  FROM held)
SELECT year, month, {BUSINESS_KEY}, total_amount, periods FROM counted WHERE periods >= 2"""

# -- metrics ------------------------------------------------------------------

DAILY_METRICS = f"{SILVER_WITH}, {DAILY_CTE} SELECT * FROM daily"

ROLLING_AVG_TRIPS = f"""{SILVER_WITH}, {DAILY_CTE}
SELECT year, month, trip_date, total_trips,
       avg(total_trips) OVER (PARTITION BY year, month ORDER BY trip_date
                              ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_avg_trips_7d
FROM daily"""

GOLD_DAILY = f"""{SILVER_WITH}, {DAILY_CTE}
SELECT *,
       avg(total_trips) OVER (PARTITION BY year, month ORDER BY trip_date
                              ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_avg_trips_7d
FROM daily ORDER BY year, month, trip_date"""

# -- quality ------------------------------------------------------------------

_COUNTS_CTE = """counts AS (
  SELECT year, month, count(*) AS rows,
    count(*) FILTER (WHERE vendor_id IS NULL OR pu_location_id IS NULL
                     OR do_location_id IS NULL OR tpep_pickup_datetime IS NULL
                     OR tpep_dropoff_datetime IS NULL) AS not_null,
    count(*) FILTER (WHERE tpep_pickup_datetime > TIMESTAMP '2026-01-01 00:00:00')
      AS future_pickup,
    count(*) FILTER (WHERE tpep_dropoff_datetime > TIMESTAMP '2026-01-01 00:00:00')
      AS future_dropoff,
    count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS interval_order
  FROM silver GROUP BY year, month)"""

_CHECKS_CTE = """checks AS (
  SELECT p.year, p.month, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows,
    CAST(0 AS BIGINT) AS schema_o,
    CAST(coalesce(c.not_null, 0) AS BIGINT) AS not_null_o,
    CAST(coalesce(c.rows, 0) AS BIGINT) AS row_count_o,
    CAST(coalesce(c.future_pickup, 0) AS BIGINT) AS future_pickup_o,
    CAST(coalesce(c.future_dropoff, 0) AS BIGINT) AS future_dropoff_o,
    CAST(coalesce(c.interval_order, 0) AS BIGINT) AS interval_order_o
  FROM periods p LEFT JOIN counts c USING (year, month))"""

QUALITY_WITH = f"{SILVER_WITH}, {PERIODS_CTE}, {_COUNTS_CTE}, {_CHECKS_CTE}"


def _single(name: str, passed: str) -> str:
    return (f"{QUALITY_WITH} SELECT year, month, {name}_o AS observed, {passed} AS passed "
            "FROM checks")


SCHEMA_CHECK = _single("schema", "schema_o = 0")
NOT_NULL_CHECK = _single("not_null", "not_null_o = 0")
ROW_COUNT_CHECK = _single("row_count", "row_count_o BETWEEN 1000000 AND 6000000")
FUTURE_PICKUP_CHECK = _single("future_pickup", "future_pickup_o = 0")
FUTURE_DROPOFF_CHECK = _single("future_dropoff", "future_dropoff_o = 0")
INTERVAL_ORDER_CHECK = _single("interval_order", "interval_order_o = 0")

QUALITY_REPORT = f"""{QUALITY_WITH}
SELECT year, month, 'schema' AS "check", schema_o AS observed, schema_o = 0 AS passed
FROM checks
UNION ALL SELECT year, month, 'not_null', not_null_o, not_null_o = 0 FROM checks
UNION ALL SELECT year, month, 'row_count', row_count_o,
                 row_count_o BETWEEN 1000000 AND 6000000 FROM checks
UNION ALL SELECT year, month, 'future_pickup', future_pickup_o, future_pickup_o = 0 FROM checks
UNION ALL SELECT year, month, 'future_dropoff', future_dropoff_o, future_dropoff_o = 0
          FROM checks
UNION ALL SELECT year, month, 'interval_order', interval_order_o, interval_order_o = 0
          FROM checks"""

SILVER_VERDICTS = f"""{QUALITY_WITH}
SELECT year, month, len(failed) = 0 AS success, failed AS failed_checks, rows
FROM (
  SELECT year, month, rows, list_filter([
      CASE WHEN schema_o <> 0 THEN 'schema' END,
      CASE WHEN not_null_o <> 0 THEN 'not_null' END,
      CASE WHEN NOT (row_count_o BETWEEN 1000000 AND 6000000) THEN 'row_count' END,
      CASE WHEN future_pickup_o <> 0 THEN 'future_pickup' END,
      CASE WHEN future_dropoff_o <> 0 THEN 'future_dropoff' END,
      CASE WHEN interval_order_o <> 0 THEN 'interval_order' END], lambda x: x IS NOT NULL) AS failed
  FROM checks)"""

SILVER_QUALITY_COUNTS = f"""{SILVER_WITH}, {_COUNTS_CTE}
SELECT year, month, rows, not_null AS null_required_rows, future_pickup AS future_pickups,
       future_dropoff AS future_dropoffs, interval_order AS inverted_rows
FROM counts"""

LOOKUP_COVERAGE = f"""{SILVER_WITH}
SELECT year, month, count(*) FILTER (WHERE pu_borough IS NULL) AS pu_missing,
       count(*) FILTER (WHERE do_borough IS NULL) AS do_missing
FROM silver GROUP BY year, month"""

INVERSIONS_BY_VENDOR = f"""{SILVER_WITH}
SELECT year, month, vendor_id, count(*) AS inverted_rows
FROM silver WHERE tpep_dropoff_datetime < tpep_pickup_datetime GROUP BY ALL"""

MONTHS_WITH_INVERSIONS = f"""{SILVER_WITH},
per_vendor AS (
  SELECT year, month, vendor_id,
         count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS n
  FROM silver GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year, month
                               ORDER BY n DESC, vendor_id ASC NULLS LAST) AS r
  FROM per_vendor WHERE n > 0)
SELECT t.year, t.month, t.inverted_rows, r.vendor_id AS top_vendor_id, r.n AS top_vendor_rows
FROM (SELECT year, month, CAST(sum(n) AS BIGINT) AS inverted_rows FROM per_vendor
      GROUP BY ALL) t
LEFT JOIN ranked r ON r.year = t.year AND r.month = t.month AND r.r = 1"""

INVERSION_GAPS_BY_VENDOR = f"""{SILVER_WITH},
gaps AS (
  SELECT year, month, vendor_id,
         epoch_us(tpep_pickup_datetime) - epoch_us(tpep_dropoff_datetime) AS us
  FROM silver WHERE tpep_dropoff_datetime < tpep_pickup_datetime)
SELECT year, month, vendor_id, count(*) AS inverted_rows,
       min(us) / 1e6 AS min_gap_seconds, max(us) / 1e6 AS max_gap_seconds,
       avg(us) / 1e6 AS avg_gap_seconds
FROM gaps GROUP BY ALL"""

# -- profiles -----------------------------------------------------------------

UNMATCHED_ZONE_IDS = f"""{DEDUP_WITH}, {LOOKUP_CTE},
roles AS (
  SELECT 'pickup' AS role, pu_location_id AS location_id FROM dedup
  UNION ALL SELECT 'dropoff', do_location_id FROM dedup)
SELECT role, location_id, count(*) AS trips FROM roles
WHERE location_id IS NULL OR location_id NOT IN (SELECT location_id FROM lookup)
GROUP BY ALL"""

LOOKUP_DUPLICATE_KEYS = f"""WITH {LOOKUP_CTE}
SELECT location_id, count(*) AS listings, count(DISTINCT zone) AS distinct_zones
FROM lookup GROUP BY location_id HAVING count(*) >= 2"""

LAYER_ROW_RECONCILIATION = f"""{SILVER_WITH}, {DAILY_CTE},
raw AS (SELECT year, month, count(*) AS raw_rows FROM conformed GROUP BY ALL),
d AS (SELECT year, month, count(*) AS n FROM dedup GROUP BY ALL),
s AS (SELECT year, month, count(*) AS silver_rows,
             count(*) FILTER (WHERE tpep_pickup_datetime IS NULL
               OR NOT (year(tpep_pickup_datetime) = year
                       AND month(tpep_pickup_datetime) = month)) AS out_of_period_rows
      FROM silver GROUP BY ALL),
g AS (SELECT year, month, sum(total_trips) AS gold_trips FROM daily GROUP BY ALL)
SELECT raw.year, raw.month, raw.raw_rows,
       CAST(raw.raw_rows - coalesce(d.n, 0) AS BIGINT) AS duplicates_removed,
       CAST(coalesce(s.silver_rows, 0) AS BIGINT) AS silver_rows,
       CAST(coalesce(s.out_of_period_rows, 0) AS BIGINT) AS out_of_period_rows,
       CAST(coalesce(g.gold_trips, 0) AS BIGINT) AS gold_trips
FROM raw LEFT JOIN d USING (year, month) LEFT JOIN s USING (year, month)
LEFT JOIN g USING (year, month)"""

# -- layer jobs ---------------------------------------------------------------

BRONZE_REPORT = """
SELECT year, month,
       printf('yellow/year=%04d/month=%02d/yellow_tripdata_%04d-%02d.parquet',
              year, month, year, month) AS source_file,
       count(*) AS rows_written, CAST(21 AS INTEGER) AS columns_written
FROM trips_2023 GROUP BY year, month
UNION ALL
SELECT year, month,
       printf('yellow/year=%04d/month=%02d/yellow_tripdata_%04d-%02d.parquet',
              year, month, year, month), count(*), CAST(21 AS INTEGER)
FROM trips_2024 GROUP BY year, month
UNION ALL
SELECT year, month,
       printf('yellow/year=%04d/month=%02d/yellow_tripdata_%04d-%02d.parquet',
              year, month, year, month), count(*), CAST(22 AS INTEGER)
FROM trips_2025 GROUP BY year, month"""

SILVER_ROWS_WRITTEN = f"""{SILVER_WITH}
SELECT year, month, count(*) AS rows_written FROM silver GROUP BY year, month"""

# -- demand, fares and late rows ----------------------------------------------

HOURLY_DEMAND_BY_ZONE = f"""{PLACED_WITH}
SELECT year, month, pu_location_id, pu_borough, pu_zone,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       count(*) AS trips, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM silver
WHERE year(tpep_pickup_datetime) = year AND month(tpep_pickup_datetime) = month
GROUP BY ALL"""

FARE_OUTLIERS = f"""{DEDUP_WITH},
scored AS (
  SELECT *, CASE WHEN fare_amount > 0 AND trip_distance > 0
                 THEN ln(CAST(fare_amount AS DOUBLE) / trip_distance) END AS lfpm
  FROM dedup),
stats AS (
  SELECT year, month, rate_code_id, avg(lfpm) AS mu, stddev_samp(lfpm) AS sd
  FROM scored GROUP BY ALL),
z AS (
  SELECT s.year, s.month, vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime,
         pu_location_id, do_location_id, s.rate_code_id, trip_distance, fare_amount,
         CASE WHEN trip_distance > 0 THEN CAST(fare_amount AS DOUBLE) / trip_distance END
           AS fare_per_mile,
         CASE WHEN t.sd > 0 THEN (lfpm - t.mu) / t.sd END AS z_score
  FROM scored s JOIN stats t
    ON s.year = t.year AND s.month = t.month AND s.rate_code_id IS NOT DISTINCT FROM t.rate_code_id)
SELECT * FROM (
  SELECT *, CASE WHEN fare_amount > 0 AND trip_distance = 0 THEN 'zero_distance'
                 WHEN z_score > 4 THEN 'high' WHEN z_score < -4 THEN 'low' END AS reason
  FROM z)
WHERE reason IS NOT NULL"""

LATE_ROW_LAG = f"""{DEDUP_WITH},
lagged AS (
  SELECT year, month,
         CASE WHEN CAST(tpep_pickup_datetime AS DATE) < make_date(year, month, 1)
              THEN CAST(date_diff('day', CAST(tpep_pickup_datetime AS DATE),
                                  make_date(year, month, 1)) AS INTEGER) END AS lag
  FROM dedup)
SELECT year, month, count(*) AS total_rows, count(lag) AS late_rows,
       min(lag) AS min_lag_days, avg(lag) AS avg_lag_days, max(lag) AS max_lag_days,
       count_if(lag <= 7) AS late_within_7_days, count_if(lag > 31) AS late_over_31_days
FROM lagged GROUP BY ALL"""

BOROUGH_FLOWS = f"""{PLACED_WITH}
SELECT year, month, pu_borough, do_borough, count(*) AS trips,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
       avg(trip_distance) AS avg_trip_distance
FROM silver
WHERE year(tpep_pickup_datetime) = year AND month(tpep_pickup_datetime) = month
GROUP BY ALL"""

PAYMENT_MIX = f"""{PLACED_WITH},
per_type AS (
  SELECT year, month, payment_type, count(*) AS trips,
         CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
         CAST(sum(tip_amount) AS DECIMAL(20,2)) AS total_tips,
         avg(CASE WHEN fare_amount > 0
                  THEN CAST(tip_amount AS DOUBLE) / CAST(fare_amount AS DOUBLE) END) AS avg_tip_share
  FROM silver
  WHERE year(tpep_pickup_datetime) = year AND month(tpep_pickup_datetime) = month
  GROUP BY year, month, payment_type)
SELECT year, month, payment_type, trips,
       CAST(trips AS DOUBLE) / sum(trips) OVER (PARTITION BY year, month) AS trip_share,
       total_revenue, total_tips, avg_tip_share
FROM per_type"""

IMPLAUSIBLE_PICKUP_DATES = f"""{SILVER_WITH}
SELECT year, month, vendor_id,
       count(*) FILTER (WHERE tpep_pickup_datetime < make_timestamp(year - 1, month, 1, 0, 0, 0)) AS observed,
       count(*) FILTER (WHERE tpep_pickup_datetime < make_timestamp(year - 1, month, 1, 0, 0, 0)) = 0 AS passed
FROM silver GROUP BY year, month, vendor_id"""

ZONE_HOURLY_ROLLING_DEMAND = f"""{DEDUP_WITH},
hourly AS (
  SELECT year, month, pu_location_id, date_trunc('hour', tpep_pickup_datetime) AS pickup_hour,
         date_diff('hour', make_timestamp(year, month, 1, 0, 0, 0), date_trunc('hour', tpep_pickup_datetime)) AS h,
         count(*) AS trips
  FROM dedup
  WHERE year(tpep_pickup_datetime) = year AND month(tpep_pickup_datetime) = month
  GROUP BY ALL)
SELECT year, month, pu_location_id, pickup_hour, trips,
       CASE WHEN h > 0 THEN CAST(coalesce(sum(trips) OVER (
              PARTITION BY year, month, pu_location_id ORDER BY h RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING), 0) AS DOUBLE)
            / least(h, 24) END AS rolling_avg_trips_24h
FROM hourly"""

_NULL_REQUIRED = ("vendor_id IS NULL OR pu_location_id IS NULL OR do_location_id IS NULL "
                  "OR tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL")
_AS_OF = "TIMESTAMP '2026-01-01 00:00:00'"

QUARANTINED_TRIPS = f"""{SILVER_WITH},
judged AS (
  SELECT *, list_filter([
      CASE WHEN {_NULL_REQUIRED} THEN 'not_null' END,
      CASE WHEN tpep_pickup_datetime > {_AS_OF} THEN 'future_pickup' END,
      CASE WHEN tpep_dropoff_datetime > {_AS_OF} THEN 'future_dropoff' END,
      CASE WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'interval_order' END,
      CASE WHEN tpep_pickup_datetime < make_timestamp(year - 1, month, 1, 0, 0, 0) THEN 'old_pickup' END],
    lambda r: r IS NOT NULL) AS reasons
  FROM silver)
SELECT year, month, source_file, vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime,
       pu_location_id, do_location_id, fare_amount, total_amount, reasons
FROM judged WHERE len(reasons) > 0"""

CALENDAR_DAILY_SERIES = f"""{DEDUP_WITH},
trips AS (
  SELECT * EXCLUDE (ingestion_timestamp, source_file, year, month),
         max(CAST(year(tpep_pickup_datetime) = year AND month(tpep_pickup_datetime) = month AS INTEGER)) AS own
  FROM dedup WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL),
daily AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, count(*) AS n, count(*) FILTER (WHERE own = 0) AS other,
         sum(coalesce(total_amount, 0)) AS revenue
  FROM trips GROUP BY 1),
dates AS (SELECT CAST(d AS DATE) AS trip_date FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)),
series AS (
  SELECT trip_date, coalesce(n, 0) AS total_trips, coalesce(other, 0) AS other_file_trips,
         CAST(coalesce(revenue, 0) AS DECIMAL(20,2)) AS total_revenue
  FROM dates LEFT JOIN daily USING (trip_date))
SELECT *, avg(total_trips) OVER (ORDER BY trip_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_avg_trips_7d
FROM series"""

# Counted by joining every hour with the rides that touch it.
RIDES_UNDER_WAY = f"""{DEDUP_WITH},
hours AS (
  SELECT h AS ride_hour, h + INTERVAL 1 HOUR AS hour_end
  FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 HOUR) t(h)),
rides AS (
  SELECT DISTINCT {BUSINESS_KEY} FROM dedup WHERE tpep_pickup_datetime < tpep_dropoff_datetime),
parts AS (
  SELECT ride_hour, greatest(tpep_pickup_datetime, ride_hour) AS p, least(tpep_dropoff_datetime, hour_end) AS d
  FROM hours JOIN rides ON tpep_pickup_datetime < hour_end AND tpep_dropoff_datetime > ride_hour),
moments AS (
  SELECT ride_hour, t, sum(sum(change)) OVER (PARTITION BY ride_hour ORDER BY t) AS n
  FROM (SELECT ride_hour, p AS t, 1 AS change FROM parts UNION ALL SELECT ride_hour, d, -1 FROM parts)
  GROUP BY ride_hour, t),
peaks AS (SELECT ride_hour, max(n) AS peak FROM moments GROUP BY 1),
means AS (SELECT ride_hour, sum(date_diff('microsecond', p, d)) / 3600000000.0 AS mean FROM parts GROUP BY 1)
SELECT ride_hour, CAST(coalesce(peak, 0) AS BIGINT) AS peak_rides, CAST(coalesce(mean, 0) AS DOUBLE) AS avg_rides
FROM hours LEFT JOIN peaks USING (ride_hour) LEFT JOIN means USING (ride_hour)"""

# Every dropoff joined to the first later pickup in its zone.
NEXT_PICKUP_WAIT = f"""{DEDUP_WITH},
rides AS (
  SELECT DISTINCT {BUSINESS_KEY} FROM dedup WHERE tpep_pickup_datetime <= tpep_dropoff_datetime),
pickups AS (
  SELECT DISTINCT pu_location_id AS location_id, tpep_pickup_datetime AS p FROM rides
  WHERE tpep_pickup_datetime >= TIMESTAMP '2023-01-01' AND tpep_pickup_datetime < TIMESTAMP '2026-01-01'),
dropoffs AS (
  SELECT do_location_id AS location_id, tpep_dropoff_datetime AS d FROM rides
  WHERE tpep_dropoff_datetime >= TIMESTAMP '2023-01-01' AND tpep_dropoff_datetime < TIMESTAMP '2026-01-01'
    AND do_location_id IS NOT NULL),
waits AS (
  SELECT d.location_id, d.d, date_diff('microsecond', d.d, p.p) / 60000000.0 AS wait
  FROM dropoffs d ASOF LEFT JOIN pickups p ON d.location_id = p.location_id AND d.d < p.p)
SELECT location_id, CAST(hour(d) AS INTEGER) AS dropoff_hour, count(*) AS dropoffs,
       count(*) FILTER (WHERE wait IS NULL) AS without_next,
       count(*) FILTER (WHERE wait <= 15) AS within_15_minutes, avg(wait) AS avg_wait_minutes
FROM waits GROUP BY ALL"""

# Each date compared by a join with the same weekday of the weeks around it.
MISSING_TRIP_DAYS = f"""{DEDUP_WITH},
trips AS (SELECT DISTINCT * EXCLUDE (ingestion_timestamp, source_file, year, month) FROM dedup),
daily AS (
  SELECT vendor_id, CAST(tpep_pickup_datetime AS DATE) AS trip_date, count(*) AS n FROM trips
  WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2025-12-31' GROUP BY ALL),
series AS (
  SELECT v.vendor_id, CAST(t.d AS DATE) AS trip_date, coalesce(n, 0) AS trips
  FROM (SELECT vendor_id, min(trip_date) AS first FROM daily GROUP BY 1) v
  JOIN range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d) ON t.d >= v.first
  LEFT JOIN daily ON daily.vendor_id IS NOT DISTINCT FROM v.vendor_id AND daily.trip_date = t.d),
usual AS (
  SELECT s.vendor_id, s.trip_date, any_value(s.trips) AS trips, CAST(median(o.trips) AS DOUBLE) AS usual_trips
  FROM series s LEFT JOIN series o ON o.vendor_id IS NOT DISTINCT FROM s.vendor_id
    AND abs(date_diff('day', s.trip_date, o.trip_date)) IN (7, 14, 21, 28)
  GROUP BY 1, 2)
SELECT *, coalesce(trips < usual_trips / 2, false) AS suspicious FROM usual"""

SETTLED_FEES = f"""{DEDUP_WITH},
trips AS (
  SELECT * EXCLUDE (ingestion_timestamp, source_file, year, month), min(year * 12 + month) AS delivered
  FROM dedup GROUP BY ALL),
fees AS (
  SELECT vendor_id, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS trip_month, fee, amount,
         delivered <= year(tpep_pickup_datetime) * 12 + month(tpep_pickup_datetime) AS on_time
  FROM (UNPIVOT trips ON mta_tax, improvement_surcharge, congestion_surcharge, airport_fee, cbd_congestion_fee
        INTO NAME fee VALUE amount)
  WHERE tpep_pickup_datetime >= TIMESTAMP '2023-01-01' AND tpep_pickup_datetime < TIMESTAMP '2026-01-01')
SELECT vendor_id, trip_month, fee, CAST(coalesce(sum(amount) FILTER (WHERE on_time), 0) AS DECIMAL(20,2)) AS at_close,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT on_time), 0) AS DECIMAL(20,2)) AS later_change,
       CAST(sum(amount) AS DECIMAL(20,2)) AS due
FROM fees GROUP BY ALL"""
