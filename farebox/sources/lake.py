"""The layered lake: period-partitioned Parquet layers plus a completion-marker table.

Layout below a root folder (any Hadoop URI)::

    bronze/<version>/year=YYYY/month=M/part-*.parquet   one table per raw schema version
    silver/year=YYYY/month=M/...
    gold/year=YYYY/month=M/...
    validation/year=YYYY/month=M/...                    one verdict row per period
    _markers/part-*.parquet                              layer, year, month, marked_at, rows

Writes use Spark's dynamic partition overwrite: every period present in the
written DataFrame is replaced as a whole when the job commits (a rerun, or a
rebuild after a stop part-way, leaves no old row of that period behind) while
periods that aren't written are left untouched.  A period's marker row is appended
only after the write that produced it has committed, so a period without a
marker is never considered finished.  Readers only return marked periods whose
last marked write produced rows, which hides the leftovers of a stopped run.
"""

from __future__ import annotations

import tempfile
import uuid
from collections import defaultdict
from contextlib import contextmanager, nullcontext
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.periods import Period, in_periods, in_range, parse_period, period_index

LAYERS = ("bronze", "silver", "gold")

MARKER_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("marked_at", T.TimestampType()),
        T.StructField("rows", T.LongType()),
    ]
)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint directory, which ``DataFrame.checkpoint`` writes to.

    On a cluster it must name shared storage and is read from the session.  Only a
    local-mode session without one gets a fresh local folder, as in tests.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="farebox-ckpt-"))
        base = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base


def scratch_root(spark: SparkSession, name: str = "farebox") -> str:
    """A new, unique folder below the session's shared checkpoint directory."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it knows it."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right below a path, sorted; none when it does not exist."""
    fs, hpath = _file_system(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def _exists_read(reader, path: str, spark: SparkSession):
    """Read a Parquet folder, or ``None`` when it does not exist yet."""
    fs, hpath = _file_system(spark, path)
    if not fs.exists(hpath):
        return None
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        # A folder without data files, such as one that a stopped first write left behind.
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


@contextmanager
def unsorted_writes(spark: SparkSession, periods: int = 12):
    """Let tasks that hold at most so many periods write them side by side, without sorting rows by period.

    Otherwise Spark sorts all rows of a task, which spills them to disk when a task reads a large file.
    A setting of the session's own is left alone.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    if int(spark.conf.get(name, "0")) > 0:
        yield
        return
    spark.conf.set(name, periods)
    try:
        yield
    finally:
        spark.conf.unset(name)


def rows_per_period(periods: int) -> Column:
    """Rows of each of at most so many periods, as one aggregate: a row costs the same however many there are.

    A histogram with a bin for every value counts exactly.  Bins stand half-way between two periods'
    numbers, so that rounding never moves one to another period; a period may have several bins.
    """
    return F.histogram_numeric(period_index() + F.lit(0.5).cast("double"), F.lit(max(2, periods))).alias("rows")


class Marker(NamedTuple):
    """Rows of a marked write, where known, and when it was marked, in microseconds."""

    rows: int | None
    at: int


class FolderSize(NamedTuple):
    """How many files a folder holds, and their bytes."""

    files: int
    bytes: int


class Lake:
    """Period-partitioned layers below ``root`` with a completion-marker table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths -----------------------------------------------------------------
    def path(self, layer: str, version: str | None = None) -> str:
        return f"{self.root}/{layer}" + (f"/{version}" if version else "")

    @property
    def markers_path(self) -> str:
        return f"{self.root}/_markers"

    # -- markers ---------------------------------------------------------------
    def markers(self) -> DataFrame:
        df = _exists_read(self.spark.read.schema(MARKER_SCHEMA), self.markers_path, self.spark)
        return df if df is not None else self.spark.createDataFrame([], MARKER_SCHEMA)

    def seed_markers(self, markers: DataFrame) -> None:
        """Append existing completion markers (layer, year, month, marked_at[, rows])."""
        cols = [F.col("layer"), F.col("year").cast("int"), F.col("month").cast("int"),
                F.col("marked_at").cast("timestamp")]
        rows = F.col("rows").cast("long") if "rows" in markers.columns else F.lit(None).cast("long")
        markers.select(*cols, rows.alias("rows")).write.mode("append").parquet(self.markers_path)

    def latest_markers(self, start, end) -> dict[str, dict[Period, Marker]]:
        """The latest marker of every marked period of every layer within a range.

        The result is bounded by the months of the range, so it is collected.
        """
        latest = (
            self.markers()
            .where(in_range(start, end))
            .groupBy("layer", "year", "month")
            .agg(F.max_by("rows", "marked_at").alias("rows"), F.max(F.unix_micros("marked_at")).alias("at"))
        )
        found: dict[str, dict[Period, Marker]] = defaultdict(dict)
        for r in latest.collect():
            found[r.layer][Period(r.year, r.month)] = Marker(r.rows, r.at)
        return found

    def marked_periods(self, layer: str, start, end) -> dict[Period, int | None]:
        """Marked periods of a layer within a range, with the rows of the latest marker."""
        return {p: m.rows for p, m in self.latest_markers(start, end)[layer].items()}

    def mark(self, layer: str, written: dict[Period, int]) -> None:
        """Append one marker per committed period; call only after the write committed.

        A marker is always newer than those already there, whatever the clock of this machine
        says, so that the order of markers is the order of writes.
        """
        if not written:
            return
        newest = self.markers().agg(F.max(F.unix_micros("marked_at"))).first()[0]
        now = F.timestamp_micros(F.greatest(F.unix_micros(F.current_timestamp()), F.lit(newest).cast("bigint") + 1))
        rows = [(layer, p.year, p.month, int(n)) for p, n in sorted(written.items())]
        (
            self.spark.createDataFrame(rows, "layer string, year int, month int, rows bigint")
            .select("layer", "year", "month", now.alias("marked_at"), "rows")
            .write.mode("append")
            .parquet(self.markers_path)
        )

    # -- writes ----------------------------------------------------------------
    def write_periods(
        self,
        df: DataFrame,
        layer: str,
        periods,
        version: str | None = None,
        sort_within: list[str] | None = None,
        mark: bool = True,
        rebalance: bool = False,
    ) -> dict[Period, int]:
        """Write the given periods of ``df`` to a layer, replacing exactly those periods.

        Rows per period are counted by an observation in the stage that writes, after
        any shuffle, so no second pass over the input runs.  Returns ``{period: rows_written}`` for
        every requested period (0 when it had no rows, and then none are left stored) and,
        with ``mark``, appends their markers after the commit.

        With ``rebalance`` the rows are first shuffled by period with adaptive
        rebalancing: each write task then holds one period, a large period is split
        into tasks of ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` and small
        ones are merged.  Without it, input that mixes periods in every partition
        (the output of a shuffle on other keys) writes one small file per task and
        period.
        """
        periods = sorted({parse_period(p) for p in periods})
        if not periods:
            return {}
        df = df.where(in_periods(periods))
        observation = Observation(f"write-{layer}-{uuid.uuid4().hex[:8]}")
        out = df.hint("rebalance", "year", "month") if rebalance else df
        out = out.observe(observation, rows_per_period(len(periods)))
        if sort_within:
            out = out.sortWithinPartitions("year", "month", *sort_within)
        with nullcontext() if sort_within else unsorted_writes(self.spark):
            (
                out.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("year", "month")
                .parquet(self.path(layer, version))
            )
        written = dict.fromkeys(periods, 0)
        for bin in observation.get["rows"] or []:
            written[Period.from_index(int(bin.x))] += int(bin.y)
        self.clear(layer, [p for p, n in written.items() if n == 0], version)
        if mark:
            self.mark(layer, written)
        return written

    def clear(self, layer: str, periods, version: str | None = None) -> None:
        """Replace the stored rows of some periods by none; periods that aren't stored stay absent.

        An overwrite by partition leaves a period alone that has no new rows.
        """
        for p in self.held_periods(layer, version).intersection(periods):
            folder = f"{self.path(layer, version)}/year={p.year}/month={p.month}"
            old = _exists_read(self.spark.read, folder, self.spark)
            if old is not None:
                self.spark.createDataFrame([], old.schema).write.mode("overwrite").parquet(folder)

    def clear_all(self, layer: str) -> None:
        """Replace all rows of a layer by none, in one write."""
        old = _exists_read(self.spark.read, self.path(layer), self.spark)
        if old is not None:
            none = self.spark.createDataFrame([], old.schema).write.mode("overwrite").option("partitionOverwriteMode", "static")
            none.partitionBy("year", "month").parquet(self.path(layer))

    # -- reads -----------------------------------------------------------------
    def held_periods(self, layer: str, version: str | None = None) -> set[Period]:
        """The periods that have a folder, whether or not they are marked; reads no file."""
        path = self.path(layer, version)
        return {
            Period(int(year.removeprefix("year=")), int(month.removeprefix("month=")))
            for year in subfolders(self.spark, path) if year.startswith("year=")
            for month in subfolders(self.spark, f"{path}/{year}") if month.startswith("month=")
        }

    def folder_sizes(self, layer: str, periods) -> dict[Period, FolderSize]:
        """Files and bytes of those of the given periods that have a folder; reads no file."""
        found = {}
        for p in self.held_periods(layer).intersection(periods):
            fs, folder = _file_system(self.spark, f"{self.path(layer)}/year={p.year}/month={p.month}")
            size = fs.getContentSummary(folder)
            found[p] = FolderSize(size.getFileCount(), size.getLength())
        return found

    def read(
        self,
        layer: str,
        start,
        end,
        version: str | None = None,
        schema: T.StructType | None = None,
        only_marked: bool = True,
    ) -> DataFrame | None:
        """Rows of a layer within a period range; ``None`` when nothing is stored.

        With ``only_marked`` only periods whose latest marker reports rows are
        read, so output of an unfinished write is never returned.
        """
        reader = self.spark.read.option("basePath", self.path(layer, version))
        if schema is not None:
            reader = reader.schema(schema)
        df = _exists_read(reader, self.path(layer, version), self.spark)
        if df is None:
            return None
        df = df.where(in_range(start, end))
        if only_marked:
            done = [p for p, n in self.marked_periods(layer, start, end).items() if n != 0]
            df = df.where(in_periods(done))
        return df

    def stored_schemas(self, layer: str, periods) -> dict[str, tuple[T.StructType, list[Period]]]:
        """The schemas in which the given periods of a layer are stored, each with its periods.

        Only file footers are read, one folder per period.
        """
        found: dict[str, tuple[T.StructType, list[Period]]] = {}
        for p in periods:
            path = f"{self.path(layer)}/year={p.year}/month={p.month}"
            df = _exists_read(self.spark.read.option("basePath", self.path(layer)), path, self.spark)
            if df is not None:
                found.setdefault(df.schema.json(), (df.schema, []))[1].append(p)
        return found

    def read_versions(self, layer: str, start, end) -> dict[str, DataFrame]:
        """One DataFrame per schema version that a layer (bronze) holds, whatever its name."""
        out = {}
        for v in subfolders(self.spark, self.path(layer)):
            df = self.read(layer, start, end, version=v, only_marked=False)
            if df is not None:
                out[v] = df
        done = [p for p, n in self.marked_periods(layer, start, end).items() if n != 0]
        return {v: df.where(in_periods(done)) for v, df in out.items()}
