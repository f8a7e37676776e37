"""Small files of a layer packed into large ones: same rows, fewer files, whenever a run stops."""

import pytest

from farebox.functions.periods import Period
from farebox.plans import layers, packing, runs
from farebox.plans.layers import RunSettings
from farebox.sources.lake import FolderSize, Lake
from test_layers import files

SETTINGS = RunSettings(start=(2024, 1), end=(2024, 3))
MONTHS = [Period(2024, m) for m in (1, 2, 3)]


def silver_rows(spark, lake):
    return sorted(map(repr, layers.read_silver(spark, lake, SETTINGS.start, SETTINGS.end).collect()))


@pytest.fixture()
def lake(spark, sf_small):
    """Two months of silver in about ten files each, and one in a single file; some rows occur twice."""
    lake = runs.new_lake(spark)
    rows = runs.silver(spark, sf_small).where("year = 2024 AND month <= 3")
    rows = rows.unionAll(rows.where("vendor_id = 2"))
    lake.write_periods(rows.repartition(10), "silver", MONTHS[:2])
    lake.write_periods(rows.coalesce(1), "silver", MONTHS[2:])
    return lake


def test_only_crowded_periods_are_rewritten(spark, lake):
    rows, stored, marked = silver_rows(spark, lake), files(lake), lake.markers().where("layer = 'silver'").count()
    report = {r.month: (r.files_before, r.files_after) for r in packing.compact_layer(spark, lake, settings=SETTINGS).collect()}
    assert report == {1: (10, 1), 2: (10, 1), 3: (1, 1)}
    assert silver_rows(spark, lake) == rows and lake.markers().where("layer = 'silver'").count() == marked
    march = lambda found: {k: v for k, v in found.items() if "silver/" in k and "month=3" in k}
    assert march(files(lake)) == march(stored) != {}
    packed = files(lake)
    packing.compact_layer(spark, lake, settings=SETTINGS)
    assert files(lake) == packed


def test_large_periods_get_several_files(spark, lake):
    rows, size = silver_rows(spark, lake), lake.folder_sizes("silver", MONTHS)[MONTHS[0]].bytes
    report = {r.month: r.files_after for r in packing.compact_layer(spark, lake, settings=SETTINGS, target_bytes=size // 4 + 1).collect()}
    assert 1 < report[1] <= 8 and silver_rows(spark, lake) == rows
    assert not packing.is_crowded(FolderSize(8, 4 * 100), 100) and packing.is_crowded(FolderSize(9, 4 * 100), 100)


def test_packing_shuffles_no_row(spark, lake):
    for parts in ({MONTHS[0]: 2, MONTHS[1]: 1}, dict.fromkeys(MONTHS, 1)):
        packed = packing.pack(lake.read("silver", *MONTHS[::2]), parts)
        assert "Exchange" not in packed._jdf.queryExecution().executedPlan().toString()
        assert packed.rdd.getNumPartitions() == 3


@pytest.mark.parametrize("step,call", [("write_periods", 1), ("write_periods", 2), ("mark", 1), ("mark", 2), ("clear_all", 1)])
def test_a_stopped_run_is_made_good_by_the_next(spark, lake, monkeypatch, step, call):
    rows, calls, real = silver_rows(spark, lake), [], getattr(Lake, step)

    def stop(self, *args, **options):
        calls.append(step)
        if len(calls) == call:
            if step == "write_periods" and call == 2:
                # Half of a period is all that the replacement has stored so far.
                real(self, args[0].where("vendor_id = 1"), *args[1:], **options)
            raise RuntimeError("stopped")
        return real(self, *args, **options)

    monkeypatch.setattr(Lake, step, stop)
    with pytest.raises(RuntimeError, match="stopped"):
        packing.compact_layer(spark, lake, settings=SETTINGS)
    monkeypatch.undo()
    report = packing.compact_layer(spark, lake, settings=SETTINGS)
    assert {r.files_after for r in report.collect()} == {1} and silver_rows(spark, lake) == rows


def test_a_stream_s_folder_is_refused(spark, lake):
    spark.range(1).write.parquet(f"{lake.path('silver')}/_spark_metadata")
    with pytest.raises(ValueError, match="stream"):
        packing.compact_layer(spark, lake, settings=SETTINGS)
