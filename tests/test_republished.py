"""Monthly files published anew: changed months are rebuilt in every layer, the others keep their files."""

import pytest
from pyspark.sql import functions as F

from farebox.functions.periods import Period
from farebox.plans import layers, runs
from farebox.plans.layers import RunSettings
from farebox.plans.republished import changed_rows, take_in_republished_files
from farebox.sources.lake import Lake
from test_layers import files
from test_upkeep import land

SETTINGS = RunSettings(start=(2024, 1), end=(2024, 4))
MONTHS = [Period(2024, m) for m in (1, 2, 3, 4)]


@pytest.fixture()
def published(spark, sf_small, tmp_path):
    """Three built months of four, and new files: January as it was, February with other types and fewer trips, March with
    no trip left, April for the first time."""
    lake, trips, folder = runs.new_lake(spark), runs.raw_trips(spark, sf_small)["2024"], str(tmp_path)
    built = RunSettings(start=(2024, 1), end=(2024, 3))
    layers.raw_to_gold_run(spark, {"2024": trips}, runs.zone_lookup(spark, sf_small), lake, built)
    february = trips.where("month = 2 AND VendorID = 2").withColumn("VendorID", F.col("VendorID").cast("bigint"))
    new = [trips.where("month = 1").orderBy(F.desc("tpep_dropoff_datetime")).coalesce(1), february, trips.where("month = 3 AND false"), trips]
    for rows, period in zip(new, MONTHS):
        land(rows, folder, period)
    return lake, trips, folder


def take_in(spark, sf_small, lake, folder):
    report = take_in_republished_files(spark, folder, runs.zone_lookup(spark, sf_small), lake, SETTINGS).collect()
    assert all(r.old_rows - r.rows_removed + r.rows_added == r.new_rows for r in report) and [r.month for r in report] == [1, 2, 3, 4]
    return report


def check_layers(spark, sf_small, lake, trips):
    """Every layer holds what a first build of the new rows gives."""
    fresh, rows = runs.new_lake(spark), trips.where("month IN (1, 4) OR month = 2 AND VendorID = 2")
    layers.raw_to_gold_run(spark, {"2024": rows}, runs.zone_lookup(spark, sf_small), fresh, SETTINGS)
    for read in (layers.read_silver, layers.read_gold):
        found, wanted = (sorted(map(repr, read(spark, x, SETTINGS.start, SETTINGS.end).collect())) for x in (lake, fresh))
        assert found == wanted


def test_only_changed_months_are_rebuilt(spark, sf_small, published):
    lake, trips, folder = published
    stored = files(lake)
    january, february, march, april = take_in(spark, sf_small, lake, folder)
    assert not january.rebuilt and january.old_rows == january.new_rows and january.gold_trips > 0
    assert february.rebuilt and february.rows_removed > 0 == february.rows_added
    assert march.rebuilt and march.rows_removed == march.old_rows and march.new_rows == march.gold_trips == 0
    assert april.rebuilt and april.old_rows == 0 < april.gold_trips
    assert {f: t for f, t in stored.items() if "month=1/" in f}.items() <= files(lake).items()
    check_layers(spark, sf_small, lake, trips)
    stored = files(lake)
    assert not any(r.rebuilt for r in take_in(spark, sf_small, lake, folder)) and files(lake) == stored


@pytest.mark.parametrize("step,call", [("write_periods", 1), ("write_periods", 2), ("clear", 3), ("mark", 2), ("mark", 3)])
def test_a_stopped_run_is_finished_by_the_next(spark, sf_small, published, monkeypatch, step, call):
    lake, trips, folder = published
    calls, real = [], getattr(Lake, step)

    def stop(self, *args, **options):
        calls.append(step)
        if len(calls) == call:
            raise RuntimeError("stopped")
        return real(self, *args, **options)

    monkeypatch.setattr(Lake, step, stop)
    with pytest.raises(RuntimeError, match="stopped"):
        take_in(spark, sf_small, lake, folder)
    monkeypatch.setattr(Lake, step, real)
    take_in_republished_files(spark, folder, runs.zone_lookup(spark, sf_small), lake, SETTINGS)
    check_layers(spark, sf_small, lake, trips)


def test_rows_count_as_often_as_they_occur(spark):
    old = spark.createDataFrame([(2024, 1, 1, None)] * 3 + [(2024, 1, 2, "x")], "year int, month int, a int, b string")
    new = spark.createDataFrame([(2024, 1, 1.0)] * 2 + [(2024, 1, 2.0)], "year int, month int, a double")
    assert [tuple(r) for r in changed_rows([old], [new]).collect()] == [(2024, 1, 4, 3, 2, 1)]
    assert changed_rows([], [new]).first().rows_added == 3


def test_rows_are_compared_by_digests_that_tell_where_a_null_stands(spark):
    rows = spark.createDataFrame([(2024, 1, None, "x"), (2024, 1, "x", None)], "year int, month int, a string, b string")
    found = changed_rows([rows.where("a IS NULL")], [rows.where("b IS NULL")])
    assert [tuple(r) for r in found.collect()] == [(2024, 1, 1, 1, 1, 1)]
    shuffles = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line]
    assert shuffles and not any(" a#" in line or " b#" in line for line in shuffles)
