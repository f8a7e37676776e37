"""Shards of nearly equal bytes whose documents have similar metadata.

A k-d tree over the metadata splits the documents at weighted medians, each time along the
dimension in which they are spread widest, until the leaves have the wanted size.  The spread
is the deviation of the node's bytes from their mean, so a single outlier doesn't widen it.  Documents
with equal texts are weighed and placed together, so copies meet in one shard.

A text whose copies weigh much of a shard would upset the medians.  Such texts are placed
first, largest first, each where most room is left, and the tree divides the rest by the room
that remains.  Only copies that fit into no shard are spread over several.

Medians are found by counting bytes over ranges of keys, then over ranges of the range that
holds the median.  The driver sees one row for each node of a level, whatever the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from heapq import heapify, heapreplace
from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.storage import stored

#: Copies that weigh more than this part of a shard are placed before the rest.
HEAVY = 1 / 256
#: How far a median may miss, as a part of a shard.
TOLERANCE = 1 / 2000
STEP_BITS, KEY_BITS, SCALE = 12, 62, 30
LAST_KEY = (1 << 63) - 1
ROWS_PER_BLOCK, LEAST_BLOCKS = 100_000, 64
CONTENT = ["text_hash", "text_crc32"]


@dataclass
class Tree:
    """A binary tree over shards, level by level: node ``i`` of a level has the children ``2i`` and ``2i + 1``.

    A level gives each node's dimension and border; keys up to the border go to the first child.
    ``parts`` are the shards (first, last excluded) that the nodes below the last level share.
    """

    parts: list[tuple[int, int]]
    levels: list[tuple[list[int], list[int]]] = field(default_factory=list)

    def node(self) -> Column:
        """The number of the node below the last level that a row with ``keys`` belongs to."""
        at = F.lit(0)
        if self.levels:
            dimensions, borders = (F.array(*[F.array(*map(F.lit, level[k])) for level in self.levels]) for k in (0, 1))
            at = F.aggregate(F.sequence(F.lit(0), F.lit(len(self.levels) - 1)), at, lambda node, level: 2 * node + F.when(
                F.get("keys", F.get(F.get(dimensions, level), node)) > F.get(F.get(borders, level), node), 1).otherwise(0))
        return at

    def shard(self) -> Column:
        return F.get(F.array(*[F.lit(first) for first, _ in self.parts]), self.node())

    def split(self, dimensions: list[int], borders: list[int]) -> None:
        self.levels.append((dimensions, borders))
        self.parts = [half for first, last in self.parts for half in ((first, middle(first, last)), (middle(first, last), last))]


def middle(first: int, last: int) -> int:
    """Where a node's shards are divided; a single shard goes to the first child."""
    return (first + last + 1) // 2


def describe(docs: DataFrame, dimensions: list[str], id_col: str, text_col: str) -> DataFrame:
    """Id, size, checksums and coordinates of every document, without its text.

    Numbers and times are coordinates themselves.  Names are placed by their hash: equal ones
    together, others anywhere.  A null lies at 0.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    columns = []
    for i, name in enumerate(dimensions):
        kind, value = docs.schema[name].dataType, F.col(name)
        if isinstance(kind, T.NumericType):
            value = value.cast("double")
        elif isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            value = F.unix_timestamp(value.cast("timestamp")).cast("double")
        else:
            value = F.pmod(F.xxhash64(value.cast("string")), F.lit(1 << SCALE)).cast("double")
        columns.append(F.coalesce(F.nanvl(value, F.lit(0.0)), F.lit(0.0)).alias(f"at{i}"))
    return docs.select(F.col(id_col).alias("id"), (F.octet_length(text).cast("bigint") + 1).alias("size"),
                       F.xxhash64(text).alias("text_hash"), F.crc32(text).alias("text_crc32"), *columns)


def weigh(sized: DataFrame, n: int) -> DataFrame:
    """Bytes and copies of every distinct text, with ``keys``, a sortable one per dimension.

    A key holds the coordinate, scaled to the corpus, above bits of the text's hash that
    put equal coordinates in some order.
    """
    groups = stored(sized.groupBy(*CONTENT).agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("copies"),
                                                *[F.min(f"at{i}").alias(f"at{i}") for i in range(n)]), "texts")
    ends = groups.agg(*[f(f"at{i}") for i in range(n) for f in (F.min, F.max)]).first()
    keys = []
    for i in range(n):
        low, high = ends[2 * i] or 0.0, ends[2 * i + 1] or 0.0
        scaled = (F.col(f"at{i}") - low) / ((high - low) or 1.0) * float((1 << SCALE) - 1)
        keys.append((F.shiftleft(scaled.cast("bigint"), 32) + F.shiftrightunsigned("text_hash", 32)))
    return groups.select(*CONTENT, "bytes", "copies", F.array(*keys).alias("keys"))


def place_heavy(heavy: list, room: list[float]) -> tuple[list, list]:
    """Place the heaviest texts where most room is left, and take it from ``room``.

    Returns (text, shard) for those that fit somewhere and (text, shard, first, last copy) for
    the pieces of those that don't.
    """
    whole, pieces = [], []
    free = [(-left, shard) for shard, left in enumerate(room)]
    heapify(free)

    def take(size: float) -> int:
        shard = free[0][1]
        room[shard] -= size
        heapreplace(free, (-room[shard], shard))
        return shard

    for row in sorted(heavy, key=lambda r: (-r.bytes, r.text_hash)):
        if row.bytes <= -free[0][0] * (1 + TOLERANCE):
            whole.append((row.text_hash, row.text_crc32, take(row.bytes)))
            continue
        size, at = row.bytes / row.copies, 0
        while at < row.copies:
            count = min(row.copies - at, max(1, round(-free[0][0] / size)))
            pieces.append((row.text_hash, row.text_crc32, take(count * size), at, at + count - 1))
            at += count
    return whole, pieces


def deviation(dimension: int) -> Column:
    """The weighted deviation of a group's coordinates, as a part of the corpus's range."""
    at, weight = F.shiftright(F.get("keys", F.lit(dimension)), 32) / float(1 << SCALE), F.col("bytes")
    mean = F.sum(at * weight) / F.sum(weight)
    return F.round(F.sqrt(F.greatest(F.sum(at * at * weight) / F.sum(weight) - mean * mean, F.lit(0.0))), 6)


def grow_tree(texts: DataFrame, room: list[float], n: int) -> Tree:
    """Split at weighted medians along the widest dimension until each leaf is one shard."""
    tree = Tree([(0, len(room))])
    tolerance = TOLERANCE * max(sum(room) / len(room), 1)
    for _ in range(ceil(log2(len(room)))):
        at = texts.withColumn("node", tree.node())
        spread = F.array(*map(deviation, range(n)))
        widest = F.array_position(spread, F.array_max(spread)) - 1
        facts = {r.node: r for r in at.groupBy("node").agg(F.sum("bytes").alias("bytes"), widest.cast("int").alias("widest")).collect()}
        dimensions = [facts[i].widest if i in facts else 0 for i in range(len(tree.parts))]
        wanted = []
        for i, (first, last) in enumerate(tree.parts):
            share = sum(room[first : middle(first, last)]) / (sum(room[first:last]) or 1)
            wanted.append(share * (facts[i].bytes if i in facts else 0))
        key = F.get("keys", F.get(F.array(*map(F.lit, dimensions)), F.col("node")))
        borders = _weighted_medians(at.select("node", "bytes", key.alias("key")), wanted, tolerance)
        for i, (first, last) in enumerate(tree.parts):
            if last - first <= 1:
                borders[i] = LAST_KEY
        tree.split(dimensions, borders)
    return tree


def _weighted_medians(rows: DataFrame, wanted: list[float], tolerance: float) -> list[int]:
    """For each node, the key up to which its rows have the wanted bytes."""
    start, below, borders = [0] * len(wanted), list(wanted), [LAST_KEY] * len(wanted)
    given = lambda values: F.get(F.array(*map(F.lit, values)), F.col("node"))
    for shift in range(KEY_BITS - STEP_BITS, -1, -STEP_BITS):
        inside = rows.where(F.shiftright("key", shift + STEP_BITS) == given(start))
        sums = inside.groupBy("node", F.shiftright("key", shift).alias("part")).agg(F.sum("bytes").alias("bytes"))
        earlier = Window.partitionBy("node").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        left = given(below) - F.coalesce(F.sum("bytes").over(earlier), F.lit(0))
        found = (sums.withColumn("left", left).where("left < bytes").groupBy("node")
                 .agg(F.min(F.struct("part", "left", "bytes")).alias("at")).select("node", "at.*").collect())
        start = [-1] * len(wanted)
        for r in found:
            if min(r.left, r.bytes - r.left) <= tolerance or shift < STEP_BITS:
                borders[r.node] = ((r.part + (2 * r.left > r.bytes)) << shift) - 1
            else:
                start[r.node], below[r.node] = r.part, r.left
        if max(start) < 0:
            break
    return borders


def number_rows(rows: DataFrame, by: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, without gathering a group in one task.

    Rows are dealt into blocks by hash, numbered within a block, and moved up by the rows in
    the group's earlier blocks.
    """
    blocks = max(LEAST_BLOCKS, rows.count() // ROWS_PER_BLOCK)
    dealt = rows.withColumn("_block", F.pmod(F.xxhash64("id", *CONTENT, F.lit(name)), F.lit(blocks)))
    counts = dealt.groupBy(*by, "_block").count()
    earlier = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(counts.select(*by, "_block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start")), "starts")
    within = F.row_number().over(Window.partitionBy(*by, "_block").orderBy("id", *CONTENT))
    return dealt.withColumn("_at", within).join(starts, [*by, "_block"]).withColumn(
        name, F.col("_start") + F.col("_at") - 1).drop("_block", "_at", "_start")


def assign_shards(docs: DataFrame, dimensions: list[str], shards: int | None = None, target_bytes: int | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A shard and a place in it for every document.

    Give the number of ``shards`` or the ``target_bytes`` of one.  Returns ``id_col``, ``size``
    (UTF-8 bytes and one more), ``text_crc32``, ``shard`` and ``slot``, gapless from 0 in each
    shard.  Null texts are as large as empty ones.  Repeated rows each get a slot.
    """
    n = len(dimensions)
    sized = stored(describe(docs, dimensions, id_col, text_col), "sized")
    texts = weigh(sized, n)
    total = texts.agg(F.sum("bytes")).first()[0] or 0
    shards = shards or max(1, round(total / target_bytes))
    target = total / shards
    texts = stored(texts, "weighed")
    heavy = texts.where(F.col("bytes") > HEAVY * target).select(*CONTENT, "bytes", "copies").collect()
    room = [target] * shards
    whole, pieces = place_heavy(heavy, room)
    light = texts.where(F.col("bytes") <= HEAVY * target)
    tree = grow_tree(light, room, n)
    spark, place = docs.sparkSession, "text_hash bigint, text_crc32 bigint, shard int"
    by_text = stored(light.select(*CONTENT, tree.shard().alias("shard"))
                     .unionByName(spark.createDataFrame(whole, place)), "places")
    columns = ["id", "size", "text_crc32", "text_hash", "shard"]
    placed = sized.join(by_text, CONTENT).select(*columns)
    if pieces:
        parts = F.broadcast(spark.createDataFrame(pieces, place + ", first bigint, last bigint"))
        spread = stored(sized.join(F.broadcast(parts.select(*CONTENT).distinct()), CONTENT, "left_semi"), "spread")
        copies = number_rows(spread, CONTENT, "copy")
        placed = placed.unionByName(
            copies.join(parts, CONTENT).where(F.col("copy").between(F.col("first"), F.col("last"))).select(*columns))
    return number_rows(stored(placed, "placed"), ["shard"], "slot").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot")


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, id_col: str = "doc_id", rows_per_file: int = 100_000) -> None:
    """Write the documents below ``path``, a folder per shard, in files of successive slots.

    Ids must be unique.
    """
    rows = docs.join(assigned.select(id_col, "shard", "slot"), id_col)
    part = F.floor(F.col("slot") / rows_per_file)
    (rows.repartition("shard", part).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))
