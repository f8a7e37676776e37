"""Packing the many small files of a stored layer into few large ones.

Layers that grow by small batches end up with thousands of files a month, and a job then spends
its time on opening them.  ``compact_layer`` rewrites the months that hold too many.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.periods import Period, in_periods
from farebox.plans.layers import RunSettings
from farebox.sources.lake import FolderSize, Lake, path_exists

TARGET_BYTES = 128 << 20


def files_needed(size: FolderSize, target_bytes: int) -> int:
    return max(1, ceil(size.bytes / target_bytes))


def is_crowded(size: FolderSize, target_bytes: int) -> bool:
    """Whether a period has more than the one file it needs, or more than twice the several it needs."""
    needed = files_needed(size, target_bytes)
    return size.files > (1 if needed == 1 else 2 * needed)


def pack(rows: DataFrame, parts: dict[Period, int]) -> DataFrame:
    """Have the stored rows of each period read by so many tasks, none of which holds two periods.

    Each task reads whole files or splits one after the other, so no row is shuffled.
    """
    dealt = [rows.where(in_periods([p])).coalesce(n) for p, n in sorted(parts.items())]
    # Spark runs a union of single tasks as one task unless another branch differs; this one has no task.
    spark = rows.sparkSession
    return reduce(DataFrame.unionAll, dealt, spark.createDataFrame(spark.sparkContext.emptyRDD(), rows.schema))


def compact_layer(
    spark: SparkSession, lake: Lake, layer: str = "silver", settings: RunSettings = RunSettings(), target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Rewrite the periods of a layer that lie in too many files, each into files of about ``target_bytes``.

    Returns ``files_before`` and ``files_after`` of every period with rows.  Rows, columns and
    completion markers stay as they are, so later layers are not stale afterwards.  Periods
    with few enough files keep them, and a second run writes nothing.

    The packed rows are first stored beside the layer and marked there, and then replace it.  A
    run stopped before the mark is started afresh by the next one; one stopped later is finished.

    A folder that a stream still writes to can't be packed: its readers follow the stream's own
    list of files.
    """
    if path_exists(spark, f"{lake.path(layer)}/_spark_metadata"):
        raise ValueError(f"{lake.path(layer)} belongs to a stream; store its rows in a layer first")
    staged, finished = f"packed/{layer}", f"packing/{layer}"
    markers = lake.latest_markers(settings.start, settings.end)
    held = [p for p, m in markers[layer].items() if m.rows != 0]
    before = lake.folder_sizes(layer, held)
    # Rows staged after the layer and the last packing were marked may be all that is left of a period.
    stopped = {p for p in held if p in markers[staged] and markers[staged][p].at > max(
        markers[name][p].at for name in (layer, finished) if p in markers[name])}
    fresh = {p: files_needed(size, target_bytes) for p, size in before.items() if p not in stopped and is_crowded(size, target_bytes)}
    if fresh:
        lake.write_periods(pack(lake.read(layer, settings.start, settings.end), fresh), staged, fresh)
    todo = stopped.union(fresh)
    if todo:
        # Packed files are smaller than the many before, so the number needed is taken from them.
        parts = {p: files_needed(size, target_bytes) for p, size in lake.folder_sizes(staged, todo).items()}
        written = lake.write_periods(pack(lake.read(staged, settings.start, settings.end), parts), layer, todo, mark=False)
        lake.mark(finished, written)
        lake.clear_all(staged)
    after = lake.folder_sizes(layer, held)
    rows = [(p.year, p.month, before[p].files if p in before else 0, after[p].files) for p in sorted(after)]
    return spark.createDataFrame(rows, "year int, month int, files_before bigint, files_after bigint")
