"""Structured Streaming jobs over arriving trip files.

* Bronze: each raw schema version is a file stream; rows get lineage and are
  appended by the Parquet file sink, whose commit log makes every micro-batch
  land exactly once across restarts (the checkpoint records consumed files).
* Silver: bronze sink folders are read back as streams, conformed per version,
  unioned, deduplicated with streaming ``dropDuplicates`` over the period and a
  digest of the whole row (so repeats are dropped within their period whenever
  they arrive) and joined to the static, broadcast zone lookup.  Deduplication
  state holds one digest per distinct row; with no event-time bound on late
  files it cannot be expired, so the RocksDB state store is used, which keeps
  state on local disk and checkpoints it incrementally.
* Daily metrics and quality counts: streaming aggregations whose state holds
  one row per period and day (or period).  Each micro-batch writes the
  complete, small result table as a new snapshot ``epoch=<batch id>``; replaying
  a batch after a failure rewrites the same snapshot, and readers take the
  newest one.  No row is dropped as late: there is no watermark.
* Reversal pairs: one streaming aggregation that keeps a few numbers per business key,
  however many rows carry it, and reports the keys that became a pair or ceased to be one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators.conform import conform_lookup, conform_schema
from farebox.operators.enrich import enrich_zones
from farebox.operators.lineage import stamp_lineage
from farebox.operators.metrics import daily_metrics
from farebox.operators.quality import quality_counts
from farebox.sources.lake import path_exists
from farebox.trips import BUSINESS_KEY, DEFAULT_AS_OF, PERIOD_COLUMNS, REVERSAL_AMOUNTS, SILVER_COLUMNS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Files read per micro-batch: bounds the work of one batch while keeping batches few.
FILES_PER_BATCH = 1000


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def bronze_schema(raw_schema: T.StructType) -> T.StructType:
    """The schema a bronze sink folder reads back with: raw columns, lineage, then the period.

    Declaring it lets a silver stream start before any file of a version has landed.
    """
    content = [f for f in raw_schema.fields if f.name not in PERIOD_COLUMNS]
    lineage = [T.StructField("ingestion_timestamp", T.TimestampType()),
               T.StructField("source_file", T.StringType())]
    period = [T.StructField(c, T.IntegerType()) for c in PERIOD_COLUMNS]
    return T.StructType(content + lineage + period)


def _file_stream(
    spark: SparkSession, path: str, files_per_batch: int | None, pattern: str | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """A file stream over a directory, optionally only over file names matching ``pattern``.

    Without a declared ``schema`` it comes from the stored files' footers, read once when
    the query starts.
    """
    batch = spark.read
    stream = spark.readStream
    if pattern:
        batch = batch.option("pathGlobFilter", pattern)
        stream = stream.option("pathGlobFilter", pattern)
    stream = stream.schema(schema if schema is not None else batch.parquet(path).schema)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(path)


def row_digest(rows: DataFrame) -> Column:
    """SHA-256 of a whole row: equal for equal rows, and a NULL differs from every value.

    Adding 0 turns a negative zero into the zero that it equals.  Times are written with all
    their digits, which JSON would cut off after the milliseconds.
    """
    values = [(F.col(n) + F.lit(0.0) if t == "double" else F.col(n).cast("string") if t.startswith("timestamp") else F.col(n)).alias(n)
              for n, t in rows.dtypes]
    return F.unhex(F.sha2(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}), 256))


def _run(writer, path: str | None = None) -> None:
    query = writer.trigger(availableNow=True).start(path) if path else \
        writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_bronze(
    spark: SparkSession,
    raw_sources: dict[str, tuple[str, str | None]],
    bronze_root: str,
    checkpoint_root: str,
    load_time,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> None:
    """Append every arriving raw file to bronze, one stream per schema version.

    ``raw_sources`` maps a version to its landing directory and an optional
    file-name pattern.  Runs until the files present at start are consumed (``availableNow``); a
    later run resumes after the last committed batch.
    """
    for version, (path, pattern) in raw_sources.items():
        stamped = stamp_lineage(_file_stream(spark, path, files_per_batch, pattern), load_time)
        writer = (
            stamped.writeStream.format("parquet")
            .partitionBy("year", "month")
            .option("checkpointLocation", f"{checkpoint_root}/bronze-{version}")
        )
        _run(writer, f"{bronze_root}/{version}")


def stream_silver(
    spark: SparkSession,
    bronze_paths: dict[str, str],
    lookup: DataFrame,
    silver_path: str,
    checkpoint: str,
    load_time=None,
    files_per_batch: int | None = FILES_PER_BATCH,
    schemas: dict[str, T.StructType] | None = None,
) -> None:
    """Build silver continuously from bronze streams: conform, drop exact repeats, enrich.

    ``schemas`` maps a version to its bronze schema (see ``bronze_schema``); a version
    without one takes it from the files already in its folder.
    """
    _use_rocksdb(spark)
    schemas = schemas or {}
    frames = [conform_schema(_file_stream(spark, p, files_per_batch, schema=schemas.get(v)),
                             load_time)
              for v, p in bronze_paths.items()]
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    deduped = rows.withColumn("_digest", row_digest(rows)).dropDuplicates([*PERIOD_COLUMNS, "_digest"]).drop("_digest")
    silver = enrich_zones(deduped, conform_lookup(lookup)).select(*SILVER_COLUMNS)
    writer = (
        silver.writeStream.format("parquet")
        .partitionBy("year", "month")
        .option("checkpointLocation", checkpoint)
    )
    _run(writer, silver_path)


def _snapshots(result: DataFrame, path: str, checkpoint: str) -> None:
    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/epoch={batch_id}")

    writer = (
        result.writeStream.outputMode("complete")
        .foreachBatch(write_snapshot)
        .option("checkpointLocation", checkpoint)
    )
    _run(writer)


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete result written by a snapshot stream."""
    snaps = spark.read.parquet(path)
    newest = snaps.agg(F.max("epoch").alias("m")).first()["m"]
    return snaps.where(F.col("epoch") == newest).drop("epoch")


def stream_daily_metrics(
    spark: SparkSession, silver_path: str, out_path: str, checkpoint: str,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> None:
    """Keep the per-period daily metrics up to date as silver files arrive."""
    silver = _file_stream(spark, silver_path, files_per_batch)
    _snapshots(daily_metrics(silver), out_path, checkpoint)


def stream_quality_counts(
    spark: SparkSession, silver_path: str, out_path: str, checkpoint: str,
    as_of: str = DEFAULT_AS_OF, files_per_batch: int | None = FILES_PER_BATCH,
) -> None:
    """Keep per-period row and fault counts up to date as silver files arrive."""
    silver = _file_stream(spark, silver_path, files_per_batch)
    _snapshots(quality_counts(silver, as_of), out_path, checkpoint)


# -- reversal pairs -------------------------------------------------------------

def distinct_rows(words: list[str]) -> tuple[Column, Column]:
    """Whether a group has two or more distinct rows, and whether it has exactly two.

    ``words`` are columns with independent hashes of the row.  Least, greatest, AND and OR of a
    hash don't change when a row comes again.  They tell two rows from more: any third hash
    would have to agree with both others in every bit that those share.
    """
    several, two = F.lit(False), F.lit(True)
    for w in words:
        low, high = F.min(w), F.max(w)
        several = several | (low < high)
        two = two & (F.bit_and(w) == low.bitwiseAND(high)) & (F.bit_or(w) == low.bitwiseOR(high))
    return several, several & two


def pair_changes(rows: DataFrame) -> DataFrame:
    """Per period and business key with several distinct rows: whether they are a charge and its reversal.

    Every aggregate is of fixed size and ignores repeated rows, so exact repeats count once
    without a state of their own.
    """
    digest = F.hex(row_digest(rows))
    words = {f"_w{i}": F.conv(F.substring(digest, 1 + 15 * i, 15), 16, 10).cast("bigint") for i in range(2)}
    several, two = distinct_rows(list(words))
    cancels, charged = F.lit(True), F.lit(False)
    for a in REVERSAL_AMOUNTS:
        low, high, missing = F.min(a), F.max(a), F.max(F.isnull(a))
        cancels = cancels & (low.isNull() | (~missing & (low + high == 0)))
        charged = charged | F.coalesce((low != 0) | (high != 0), F.lit(False))
    return (
        rows.withColumns(words).groupBy(*PERIOD_COLUMNS, *BUSINESS_KEY)
        .agg(several.alias("several"), (two & cancels & charged).alias("is_pair"),
             F.max(F.abs("total_amount")).cast("decimal(10,2)").alias("abs_total_amount"))
        .where("several").drop("several")
    )


def stream_reversal_pairs(
    spark: SparkSession, raw_sources: dict[str, tuple[str, str | None]], out_path: str, checkpoint: str, load_time,
    files_per_batch: int | None = FILES_PER_BATCH, schemas: dict[str, T.StructType] | None = None,
) -> None:
    """Find charges and their reversals among arriving raw trips, however far apart the two rows come.

    ``raw_sources`` is as in ``stream_bronze``; ``schemas`` gives the schema of versions without
    files yet.  Each micro-batch writes what changed to ``epoch=<batch id>``: new pairs, and
    keys that a further row made no pair.  Read the result with ``found_pairs``.
    """
    _use_rocksdb(spark)
    schemas = schemas or {}
    rows = None
    for version, (path, pattern) in raw_sources.items():
        trips = conform_schema(_file_stream(spark, path, files_per_batch, pattern, schemas.get(version)), load_time)
        rows = trips if rows is None else rows.unionByName(trips)

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/epoch={batch_id}")

    _run(pair_changes(rows).writeStream.outputMode("update").foreachBatch(write_changes).option("checkpointLocation", checkpoint))


def found_pairs(spark: SparkSession, path: str) -> DataFrame | None:
    """The pairs that hold after all changes written so far; ``None`` before the first batch."""
    if not path_exists(spark, path):
        return None
    key = [*PERIOD_COLUMNS, *BUSINESS_KEY]
    last = F.max(F.struct("epoch", "is_pair", "abs_total_amount")).alias("last")
    return (spark.read.parquet(path).groupBy(*key).agg(last).where("last.is_pair")
            .select(*key, F.col("last.abs_total_amount").alias("abs_total_amount")))
