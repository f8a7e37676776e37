"""Groups the spelling variants of a vocabulary: words one edit apart, and the form that prevails.

Two words are one edit apart if their common beginning and their common end together reach the
length of the longer one minus one.  This is tested on matrices of code points, block against
block.  An edit leaves one half of a word as it is, so only words that share their first or last
half, counted on the longer word, meet in a block.  Halves that very many words share are cut into
several blocks, and every two of these are compared.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import stored
from farebox.llm.words import each

#: Letters of the Latin alphabet, accented ones included, and the two signs between them.
RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Words of one block, and cells of the comparison matrices held at once.
BLOCK = 512
CELLS = 1 << 22


def count_words(docs: DataFrame, text_col: str = "text", least_length: int = 7, least_count: int = 2) -> DataFrame:
    """The words of all texts with how often each occurs, as columns ``word`` and ``n``.

    Words are the longest runs of letters, with A-Z as a-z.  Shorter and rarer ones than asked for
    are left out.  Null texts have no words.  Each task adds up its own words before the shuffle.
    """

    def count(batches):
        for batch in batches:
            words: Counter = Counter()
            for text in each(batch.column(0)):
                words.update(w for w in RUN.findall((text or "").translate(LOWER)) if len(w) >= least_length)
            yield pa.record_batch([pa.array(words, pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

    counted = docs.select(text_col).mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def one_edit(left: np.ndarray, right: np.ndarray, length: int, by_end: bool) -> np.ndarray:
    """Which words of ``left`` and ``right`` are one edit apart, the longer one having ``length`` letters.

    Both hold code points as (blocks, words, length), filled up with zeros behind the last letter;
    a word has ``length`` letters or one less, or none where a block isn't full.  Blocks of words
    with a common end leave out the pairs that a common first half brings together as well.
    """
    shape = left.shape[0], left.shape[1], right.shape[1]
    begin, same = np.zeros(shape, np.uint8 if length < 128 else np.int32), np.ones(shape, bool)
    for i in range(length):
        same &= left[:, :, None, i] == right[:, None, :, i]
        begin += same
    end, same = np.zeros_like(begin), np.ones(shape, bool)
    for i in range(length - 1, 0, -1):
        same &= _from_end(left, i)[:, :, None] == _from_end(right, i)[:, None, :]
        end += same
    whole = (left[:, :, None, -1] != 0) | (right[:, None, :, -1] != 0)
    filled = (left[:, :, None, 0] != 0) & (right[:, None, :, 0] != 0)
    near = whole & filled & (begin < length) & (begin + end >= length - 1)
    return near & (begin < length // 2) if by_end else near


def _from_end(words: np.ndarray, i: int) -> np.ndarray:
    """Letter ``i`` of words that are moved to end together."""
    return np.where(words[:, :, -1] != 0, words[:, :, i], words[:, :, i - 1])


def near_words(words: DataFrame) -> DataFrame:
    """For every word with others one edit away: ``n_near``, how many, and ``best``, the most frequent.

    ``words`` holds distinct words and their counts ``n``.  ``best`` is a struct of the negative
    count and the word, so that the smallest is the one wanted.  No pair of words leaves a task.
    """
    size, value = F.length("word"), F.struct((-F.col("n")).alias("less"), "word")
    halves = []
    for n in (size, size + 1):
        begin = (n / 2).cast("int")
        for by_end, half in ((False, F.substring("word", F.lit(1), begin)), (True, F.substring("word", size - n + begin + 1, size))):
            halves.append(F.struct(n.alias("length"), F.lit(by_end).alias("by_end"), F.xxhash64(half).alias("half")))
    key = ["length", "by_end", "half"]
    shared = words.select(value.alias("value"), F.explode(F.array(*halves)).alias("key")).select("key.*", "value")
    hot = stored(shared.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1"), "hot-halves")
    own = F.pmod(F.xxhash64("value.word", F.lit(1)), F.col("blocks")).cast("int")
    dealt = shared.join(hot, key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("own", own)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tiles = (dealt.select(*key, "value", "own", other.alias("other"))
             .groupBy(*key, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
             .agg(F.array_sort(F.collect_list(F.when(F.col("own") <= F.col("other"), F.col("value")))).alias("left"),
                  F.array_sort(F.collect_list(F.when(F.col("own") > F.col("other"), F.col("value")))).alias("right"))
             .where("size(left) > 0 AND size(right) > 0 OR i = j AND size(left) > 1"))
    found = tiles.select("length", "by_end", "left", "right").mapInArrow(
        compare_tiles, "word string, n_near bigint, less bigint, best string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", F.col("best").alias("word"))).alias("best"))


def compare_tiles(batches):
    """Compare the blocks ``left`` and ``right`` of each row, or ``left`` with itself where ``right`` is empty."""
    for batch in batches:
        lengths, by_end = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
        sides = [_Blocks(batch.column(i)) for i in (2, 3)]
        widest = np.maximum(sides[0].sizes, sides[1].sizes)
        kinds = np.stack([lengths, by_end, np.ceil(np.log2(widest)), sides[1].sizes > 0], axis=1).astype(np.int64)
        for length, ending, power, two in np.unique(kinds, axis=0):
            alike = np.flatnonzero((kinds == (length, ending, power, two)).all(axis=1))
            step = max(1, CELLS >> (2 * power))
            for at in range(0, len(alike), step):
                rows = alike[at:at + step]
                left, places = sides[0].letters(rows, int(length), 1 << power)
                right, others = sides[1].letters(rows, int(length), 1 << power) if two else (left, places)
                near = one_edit(left, right, int(length), bool(ending))
                yield _summary(near, sides[0], places, sides[int(two)], others)
                if two:
                    yield _summary(near.transpose(0, 2, 1), sides[1], others, sides[0], places)


class _Blocks:
    """A column of lists of words, each list with the most frequent word first."""

    def __init__(self, lists: pa.Array):
        values = lists.flatten()
        self.sizes = np.diff(lists.offsets.to_numpy())
        self.first = np.concatenate([[0], np.cumsum(self.sizes)])
        self.less, self.words = values.field(0), values.field(1)

    def letters(self, rows: np.ndarray, length: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Code points of the words of some lists, filled up to ``width`` words, and where the words stand."""
        slot = np.arange(width)
        places = np.where(slot < self.sizes[rows, None], self.first[rows, None] + slot, -1)
        taken = places[places >= 0]
        points = np.zeros((*places.shape, length), np.uint32)
        points[places >= 0] = np.array(self.words.take(pa.array(taken)).to_pylist(), f"U{length}").view(np.uint32).reshape(-1, length)
        return points, places


def _summary(near: np.ndarray, side: _Blocks, places: np.ndarray, other: _Blocks, others: np.ndarray) -> pa.RecordBatch:
    """Every word with near ones, how many it has, and the first of them."""
    count = near.sum(axis=2)
    row, slot = np.nonzero(count)
    best = pa.array(others[row, near.argmax(axis=2)[row, slot]])
    return pa.record_batch(
        [side.words.take(pa.array(places[row, slot])), pa.array(count[row, slot], pa.int64()), other.less.take(best), other.words.take(best)],
        ["word", "n_near", "less", "best"])


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Every word with its prevailing form and the root at the end of the chain of forms.

    ``words`` has columns ``word`` and ``n``; rows of the same word are added up, null words left
    out, other columns ignored.  A word's ``form`` is its most frequent neighbour at one edit (of
    equally frequent ones the first by code points), if that occurs at least ``ratio`` times as
    often; else null.  ``root`` follows the forms to the last, and is the word itself without one.
    ``n_near`` counts the neighbours, ``form_n`` the form's occurrences.  An empty table gives none.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent, or forms could go in circles")
    words = stored(words.where("word IS NOT NULL AND word != '' AND n > 0").groupBy("word").agg(F.sum("n").alias("n")), "words")
    best_n = -F.col("best.less")
    prevails = best_n >= F.col("n") * ratio
    formed = stored(words.join(near_words(words), "word", "left").select(
        "word", F.when(prevails, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(prevails, best_n).alias("form_n")), "forms")
    # Counts grow by the ratio with every step, so chains are short: 63 bits hold at most 19 tenfold steps.
    chains = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(chains.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "chains")
        chains = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            break
    return formed.join(chains, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
