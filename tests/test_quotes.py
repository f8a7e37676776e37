"""Fares quoted before a ride, from usual fares learned from earlier ones."""

from statistics import median

from pyspark.sql import functions as F

from farebox.operators.quotes import distance_band, learn_fares, quote_fares
from farebox.plans import runs

RIDE = "rate_code_id int, trip_distance double, fare_amount decimal(10,2)"


def test_quotes_are_nearer_than_the_median_fare(spark, sf_mid):
    quoted = runs.quote_fares(spark, sf_mid)
    rows = quoted.collect()
    trips = runs.deduplicated(spark, sf_mid)
    assert len(rows) == trips.where("year > 2024").count()
    usual = trips.where("year <= 2024").agg(F.median("fare_amount")).first()[0]
    charged = [(float(r.fare_amount), r.quoted_fare) for r in rows if r.fare_amount is not None]
    assert median(abs(f - q) for f, q in charged) <= median(abs(f - usual) for f, _ in charged) * 2 / 3


def test_every_odd_ride_gets_a_quote(spark, odd_rows):
    rows = runs.quote_fares(spark, odd_rows)
    assert rows.count() == runs.deduplicated(spark, odd_rows).where("year > 2024").count()
    assert rows.where("quoted_fare IS NULL OR isnan(quoted_fare) OR quoted_fare < 0 OR quoted_fare > 1e6").isEmpty()


def test_the_most_specific_supported_fare_is_quoted(spark):
    # Made up rides: ten of a rate code and distance, two of another code, one far away.
    past = spark.createDataFrame([(1, 2.0, 10)] * 10 + [(2, 2.0, 50)] * 2 + [(1, 900.0, -5), (1, 2.0, None)], "a int, b double, c int").select(
        F.col("a").alias("rate_code_id"), F.col("b").alias("trip_distance"), F.col("c").cast("decimal(10,2)").alias("fare_amount"))
    rides = spark.createDataFrame([(1, 2.0), (2, 2.0), (None, 2.0), (1, float("nan")), (1, -1.0), (7, float("inf")), (1, None)],
                                  "rate_code_id int, trip_distance double")
    quotes = lambda table: [r.quoted_fare for r in quote_fares(rides, table).collect()]
    assert set(quotes(learn_fares(past, min_rides=3))) == {10.0}
    assert sorted(quotes(learn_fares(past, min_rides=1))) == [10.0] * 6 + [50.0]
    assert quotes(learn_fares(past.where("false"))) == [0.0] * 7
    assert rides.select(distance_band().alias("band")).where("band IS NOT NULL").count() == 3
