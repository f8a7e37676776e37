"""Near-duplicate documents by SimHash fingerprints and generalised pigeonhole search.

A fingerprint holds 64 majority votes of the hashes of a text's word shingles.  Texts whose
fingerprints differ in few bits are near copies.  To find all such pairs without comparing
every pair, the 64 bits are cut into parts.  If the thresholds of ``m`` parts add up to
``d - m + 1``, any two fingerprints within ``d`` bits lie within the threshold in at least
one part; a part with threshold -1 needs no search.  Bits that agree with each other go to
the same part, and a dynamic program gives each part the threshold that keeps the expected
number of candidates lowest.  Both follow from counts over all fingerprints, so a corpus of
another size or make-up gets another plan, with the same result.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, islice, repeat
from math import comb, inf

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.graph import connected_components
from farebox.llm.storage import stored
from farebox.llm.words import each

SEED = 42
BITS = 64
BLOCK = 1 << 16
# Cost of looking up one probe, in compared pairs.
PROBE_COST = 8
# Up to so many ids of copies are sent to every task; more are joined with the documents by shuffle.
BROADCAST_IDS = 1_000_000


def simhash(text: bytes | None, shingle: int) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit integer.

    Letters A-Z count as a-z, words end at ASCII white space, and repeated shingles count
    each time.  A text with fewer words than a shingle is one shingle; without words, 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
    ones, total = np.zeros(BITS, np.int64), 0
    while block := list(islice(shingles, BLOCK)):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, block, repeat(SEED)), "<u8", len(block))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(block)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """The fingerprint of a text column (bigint); null texts count as empty."""

    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t, shingle) for t in each(texts.cast(pa.binary()))], pa.int64())

    return prints(text)


@dataclass(frozen=True)
class Part:
    """Some of the 64 bits, and how many of them may differ between a candidate pair."""

    bits: tuple[int, ...]
    threshold: int

    @property
    def mask(self) -> int:
        return _signed(sum(1 << b for b in self.bits))

    @property
    def flips(self) -> list[int]:
        """What to XOR a value with to reach every value within the threshold."""
        return [_signed(sum(1 << b for b in chosen))
                for k in range(self.threshold + 1) for chosen in combinations(self.bits, k)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def shared_ones(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have both bits set, for every two bits (the diagonal: one bit)."""

    def count(batches):
        total = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            bits = bits.astype(np.float32)
            total += (bits.T @ bits).astype(np.int64)
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "n"])

    rows = (prints.select("fingerprint").mapInArrow(count, "i bigint, j bigint, n bigint")
            .groupBy("i", "j").agg(F.sum("n").alias("n")).collect())
    out = np.zeros((BITS, BITS))
    for r in rows:
        out[r.i, r.j] = r.n
    return out


def group_bits(ones: np.ndarray, total: int, parts: int) -> list[tuple[int, ...]]:
    """Cut the bits into equal parts, each grown from a free bit by its closest correlates."""
    p = np.diag(ones) / total
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    likeness = np.abs((ones / total - np.outer(p, p)) / np.outer(spread, spread))
    free, out = list(range(BITS)), []
    for left in range(parts, 0, -1):
        size = len(free) // left
        group = [free.pop(int(np.argmax(likeness[free][:, free].sum(axis=1))))]
        while len(group) < size:
            group.append(free.pop(int(np.argmax(likeness[free][:, group].sum(axis=1)))))
        out.append(tuple(sorted(group)))
    return out


def choose_thresholds(costs: list[dict[int, float]], total: int) -> tuple[float, list[int]]:
    """The cheapest thresholds, one per part, that add up to ``total``."""
    best = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for reached, (spent, chosen) in best.items():
            for threshold, extra in cost.items():
                at = reached + threshold
                if spent + extra < step.get(at, (inf,))[0]:
                    step[at] = (spent + extra, [*chosen, threshold])
        best = step
    return best[total]


def plan_parts(prints: DataFrame, max_distance: int) -> list[Part]:
    """The cheapest search plan for distinct fingerprints, from counts over all of them.

    The pairs that agree in a whole part are counted.  Those that differ in a few of its bits
    follow from how often each bit differs.
    """
    total = prints.count()
    if total < 2:
        return []
    ones = shared_ones(prints)
    p = np.diag(ones) / total
    differ = np.clip(2 * p * (1 - p), 1e-6, 1 - 1e-6)
    odds = differ / (1 - differ)
    layouts = {m: group_bits(ones, total, m) for m in range(2, max_distance + 2)} or {1: [tuple(range(BITS))]}
    masks = [(m, i, Part(bits, 0).mask) for m, groups in layouts.items() for i, bits in enumerate(groups)]
    keys = F.explode(F.array(*[
        F.struct(F.lit(m).alias("m"), F.lit(i).alias("i"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("key"))
        for m, i, mask in masks]))
    counted = (prints.select(keys.alias("part")).groupBy("part").agg(F.count(F.lit(1)).cast("double").alias("n"))
               .groupBy("part.m", "part.i").agg(F.sum(F.expr("n * (n - 1) / 2")).alias("pairs")).collect())
    equal = {(r.m, r.i): r.pairs for r in counted}
    plans = []
    for m, groups in layouts.items():
        costs = []
        for i, bits in enumerate(groups):
            patterns = np.ones(1)  # coefficient k: expected pairs with k bits apart, per equal pair
            for b in bits:
                patterns = np.convolve(patterns, [1, odds[b]])[: max_distance + 1]
            cost, probes = {-1: 0.0}, 0
            for k in range(max_distance + 1):
                probes += comb(len(bits), k)
                cost[k] = (equal[m, i] + 1) * patterns[: k + 1].sum() + PROBE_COST * total * probes
            costs.append(cost)
        spent, thresholds = choose_thresholds(costs, max_distance - m + 1)
        plans.append((spent, [Part(b, t) for b, t in zip(groups, thresholds) if t >= 0]))
    return min(plans, key=lambda plan: plan[0])[1]


def similar_fingerprints(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints that differ in at most ``max_distance`` bits.

    A pair may come up once per part that finds it.  A fingerprint has at most as many
    partners as there are values within the distance, whatever the number of copies.
    """
    parts = plan_parts(prints, max_distance)
    value = F.col("fingerprint")
    home = probes = None
    for i, part in enumerate(parts):
        key = value.bitwiseAND(F.lit(part.mask))
        at = prints.select(F.lit(i).alias("part"), key.alias("key"), value.alias("a"))
        flip = F.explode(F.array(*map(F.lit, part.flips))).alias("flip")
        near = prints.select(value.alias("b"), flip).select(
            F.lit(i).alias("part"), F.col("b").bitwiseAND(F.lit(part.mask)).bitwiseXOR(F.col("flip")).alias("key"), "b")
        home = at if home is None else home.unionByName(at)
        probes = near if probes is None else probes.unionByName(near)
    if home is None:
        return prints.select(value.alias("a"), value.alias("b")).limit(0)
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return home.join(probes, ["part", "key"]).where((F.col("a") < F.col("b")) & (apart <= max_distance)).select("a", "b")


def find_groups(docs: DataFrame, id_col: str, text_col: str, shingle: int, max_distance: int) -> tuple[DataFrame, DataFrame]:
    """Every document's ``id`` and ``fingerprint``, and the ``root`` and smallest id (``component_id``) of every fingerprint's group."""
    prints = stored(docs.select(F.col(id_col).alias("id"), fingerprint(text_col, shingle).alias("fingerprint")), "prints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct")
    roots = stored(connected_components(similar_fingerprints(distinct, max_distance)), "roots")
    linked = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    names = linked.where(F.col("root").isNotNull()).groupBy("root").agg(F.min("least").alias("component_id"))
    return prints, stored(linked.join(names, "root").select("fingerprint", "root", "component_id"), "groups")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """Fingerprint every document and name its group of near copies.

    Returns ``id_col``, ``fingerprint`` (bigint) and ``component_id``: the smallest id
    reachable over links between fingerprints at most ``max_distance`` bits apart, the
    document's own included.  Equal fingerprints collapse before the search.  One row comes
    back per input row.  Null and empty texts share fingerprint 0 and are linked like any
    other; a null id never names a group, so a group of null ids has a null ``component_id``.
    """
    prints, groups = find_groups(docs, id_col, text_col, shingle, max_distance)
    return prints.join(groups, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """The documents without near copies: of each group, the one with the smallest id stays.

    Documents without an id can't be named as copies and stay.  Of several rows with the
    same id, one stays in each group, so different texts that share an id are all kept.
    """
    prints, groups = find_groups(docs, id_col, text_col, shingle, max_distance)
    repeated = prints.where("id IS NOT NULL").groupBy("id").count().where("count > 1")
    if repeated.isEmpty():
        found = stored(prints.join(groups, "fingerprint").select(F.col("id").alias(id_col), "component_id"), "found")
        copies = found.where(F.col(id_col) != F.col("component_id")).select(id_col)
        if copies.count() <= BROADCAST_IDS:
            copies = F.broadcast(copies)
        return docs.join(copies, id_col, "left_anti").select(*docs.columns)
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), fingerprint(text_col, shingle).alias("fingerprint"))
    first = rows.where("id IS NOT NULL").join(groups, "fingerprint").where("id = component_id").dropDuplicates(["id", "root"])
    return first.select("row.*").unionByName(docs.where(F.col(id_col).isNull()))
