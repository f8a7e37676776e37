"""Benchmark passages in training documents, found by edit distance.

A leaked passage may have lost, gained or changed a few words.  Comparing every document with
every passage is out of the question, so candidates come from hashing:

1. Passages are put into classes of similar length.  For each class, windows of about the passages'
   length are laid over each document, a fraction of their length apart, and at every word over the
   passages themselves.
2. The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) walks through a window: at each
   step it writes down the current word and, by a random function of step and word, stays or
   moves on.  Few edits change few places of the written sequence, so edit distance becomes
   Hamming distance.
3. A few random places of the sequence form a key.  Equal keys make a candidate.  Long windows
   hold many edits, after each of which the walks may drift apart, so the places are drawn from the
   first steps, and the walk stops there.  Enough repetitions with other walks and places reach the
   wanted recall, which is measured for each class on edited copies of its passages.
4. Where they don't reach it, the search is exact instead: a passage with k edits holds one of
   k + 1 pieces unchanged, so every piece is looked up.

Every candidate is then verified: the exact edit distance in words between the passage and the
best-matching part of the document must leave the wanted similarity.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, reduce
from itertools import accumulate, chain, islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.words import each, split_words

MIN_SIMILARITY = 0.8
RECALL = 0.95
MAX_REPETITIONS = 40
PLACES = 6
#: Places are drawn from so many first steps of a walk.
REACH = 24
#: Edited copies on which the recall of a class is measured.
TRIALS = 500
#: Passages are searched for in blocks of about this many bytes.  Every task holds one with its keys, which take up to ten times as much.
BLOCK_BYTES = 4 << 20
#: Shorter passages are looked up by their pieces, or word for word if they may have no edit.
MIN_WINDOW = 8
TEXT_BLOCK = 4 << 20
STRIP = 1 << 14
FILTER_BITS = 18

#: Sorted keys, the passage and the word of it that each stands for, and a filter of the keys' first bits.
Table = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

LEAKS = "array<struct<item:int,first_word:bigint,end_word:bigint,distance:int>>"


def closest_part(wanted: list[bytes], words: list[bytes]) -> tuple[int, int]:
    """The least edit distance between ``wanted`` and any part of ``words``, and where that part ends.

    Myers' bit-parallel algorithm: one step per word, whatever the length of ``wanted``.
    """
    places: dict[bytes, int] = {}
    for i, word in enumerate(wanted):
        places[word] = places.get(word, 0) | 1 << i
    full, last = (1 << len(wanted)) - 1, 1 << len(wanted) - 1
    up, down, distance = full, 0, len(wanted)
    best = (distance, 0)
    for end, word in enumerate(words, 1):
        same = places.get(word, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up, right_down = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(right_up & last) - bool(right_down & last)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up, down = right_down | ~(same | down | right_up) & full, right_up & (same | down)
        best = min(best, (distance, end))
    return best


def word_codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, words), np.uint32, len(words))


def run_keys(codes: np.ndarray, length: int) -> np.ndarray:
    """A key of every run of ``length`` words."""
    keys = np.zeros(max(0, len(codes) - length + 1), np.uint64)
    for i in range(length):
        keys = (keys ^ codes[i : i + len(keys)]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys * np.uint64(0xBF58476D1CE4E5B9)


def key_table(found: list[tuple]) -> Table:
    """A table of keys, passages and words of the passages."""
    keys, items, offsets = map(np.concatenate, zip(*found))
    order = np.argsort(keys, kind="stable")
    present = np.zeros(1 << FILTER_BITS, bool)
    present[(keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True
    return keys[order], items[order], offsets[order], present


def equal_keys(table: Table, keys: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The places in ``keys`` that the table knows, each with passage and word of the passage."""
    known, items, offsets, present = table
    maybe = np.flatnonzero(present[(keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
    first = np.searchsorted(known, keys[maybe], "left")
    for at, a, b in zip(maybe, first, np.searchsorted(known, keys[maybe], "right")):
        for i in range(a, b):
            yield int(at), int(items[i]), int(offsets[i])


@dataclass
class Windows:
    """Windows of one size for passages of similar length, the walks through them, and the passages' keys."""

    size: int
    stride: int
    steps: list[np.ndarray] = field(default_factory=list)
    places: list[np.ndarray] = field(default_factory=list)
    tables: list[Table] = field(default_factory=list)

    @classmethod
    def within(cls, words: int) -> Windows:
        """Windows of three quarters of so many words; at least two of them lie whole in any passage that long."""
        return cls(words - words // 4, max(1, words // 8))

    def add(self, passages: dict[int, np.ndarray], rng: np.random.Generator) -> None:
        """Draw one more walk and its places, and store the key of every window of the passages."""
        walk = min(self.size, REACH)  # at most a word a step, so it stays within the window
        self.steps.append(rng.integers(1 << 31, size=walk, dtype=np.uint32) * np.uint32(2) + np.uint32(1))
        self.places.append(np.isin(np.arange(walk), rng.choice(walk, PLACES, replace=False)))
        lengths = np.fromiter(map(len, passages.values()), np.int64, len(passages))
        items = np.repeat(np.fromiter(passages, np.int32, len(passages)), lengths)
        offsets = np.arange(len(items)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        whole = np.flatnonzero(offsets + self.size <= np.repeat(lengths, lengths))
        keys = self.keys(np.concatenate(list(passages.values())), 1, len(self.steps) - 1)
        self.tables.append(key_table([(keys[whole], items[whole], offsets[whole].astype(np.int32))]))

    def keys(self, codes: np.ndarray, stride: int, repetition: int) -> np.ndarray:
        """The key of every window, ``stride`` words apart."""
        if len(codes) < self.size:
            return np.zeros(0, np.uint64)
        starts = np.arange(0, len(codes) - self.size + 1, stride)
        return np.concatenate([self._walk(codes, starts[i : i + STRIP], repetition) for i in range(0, len(starts), STRIP)])

    def _walk(self, codes: np.ndarray, starts: np.ndarray, repetition: int) -> np.ndarray:
        at, keys = starts.copy(), np.zeros(len(starts), np.uint64)
        for step, kept in zip(self.steps[repetition], self.places[repetition]):
            word = codes[at]
            if kept:
                keys = (keys ^ word) * np.uint64(0x9E3779B97F4A7C15)
                keys ^= keys >> np.uint64(29)
            at += (word * step) >> np.uint32(31)
        return keys * np.uint64(0xBF58476D1CE4E5B9)

    def candidates(self, codes: np.ndarray, repetition: int) -> Iterator[tuple[int, int, int]]:
        """Windows with the key of a passage's window: word, passage, and word of the passage."""
        for window, item, offset in equal_keys(self.tables[repetition], self.keys(codes, self.stride, repetition)):
            yield window * self.stride, item, offset


def length_classes(lengths: dict[int, int]) -> list[list[int]]:
    """Passages grouped by their number of words, none a third longer than the shortest of its class."""
    classes: list[list[int]] = []
    for item in sorted(lengths, key=lengths.get):
        if not classes or 3 * lengths[item] >= 4 * lengths[classes[-1][0]]:
            classes.append([])
        classes[-1].append(item)
    return classes


@dataclass
class PassageIndex:
    """A block of passages, with the keys by which they are searched for."""

    passages: list[list[bytes]]
    similarity: float = MIN_SIMILARITY
    windows: list[Windows] = field(default_factory=list)
    pieces: dict[int, Table] = field(default_factory=dict)

    @classmethod
    def build(cls, passages: list[list[bytes]], similarity: float = MIN_SIMILARITY, recall: float = RECALL, seed: int = 11) -> PassageIndex:
        """Add repetitions for each class of lengths until edited copies are found with the wanted recall.

        If ``MAX_REPETITIONS`` don't reach it, pieces of the passages take their place.  Passages
        too short for a window but long enough for an edit are always searched for by pieces.
        """
        out, rng = cls(passages, similarity), np.random.default_rng(seed)
        by_piece = [i for i, p in enumerate(passages) if len(p) < MIN_WINDOW and out.allowed(len(p))]
        for items in length_classes({i: len(p) for i, p in enumerate(passages) if len(p) >= MIN_WINDOW}):
            windows = Windows.within(len(passages[items[0]]))
            codes = {i: word_codes(passages[i]) for i in items}
            trials = [(i, out._trial(codes[i], windows.stride, rng)) for i in rng.choice(items, TRIALS)]
            missed = np.ones(TRIALS, bool)
            while len(windows.tables) < MAX_REPETITIONS and missed.mean() > 1 - recall:
                windows.add(codes, rng)
                for t in np.flatnonzero(missed):
                    item, text = trials[t]
                    missed[t] = not any(i == item for _, i, _ in windows.candidates(text, len(windows.tables) - 1))
            if missed.mean() > 1 - recall:
                by_piece += items
            else:
                out.windows.append(windows)
        out._add_pieces(by_piece)
        return out

    def allowed(self, words: int) -> int:
        """How many edits a passage of so many words may have."""
        return int(words * (1 - self.similarity) + 1e-9)

    def _add_pieces(self, items: list[int]) -> None:
        """Cut each passage into one piece more than it may have edits."""
        found: dict[int, list[tuple]] = {}
        for item in items:
            codes = word_codes(self.passages[item])
            pieces = min(self.allowed(len(codes)) + 1, len(codes))
            cuts = [len(codes) * i // pieces for i in range(pieces + 1)]
            for a, b in zip(cuts, cuts[1:]):
                found.setdefault(b - a, []).append((run_keys(codes[a:b], b - a), [item], [a]))
        self.pieces = {length: key_table(some) for length, some in found.items()}

    def _trial(self, passage: np.ndarray, stride: int, rng: np.random.Generator) -> np.ndarray:
        """A passage with as many random edits as the similarity allows, between other words."""
        codes = list(passage)
        for _ in range(self.allowed(len(codes))):
            at, kind = int(rng.integers(len(codes))), int(rng.integers(3))
            codes[at : at + (kind != 0)] = [] if kind == 1 else [np.uint32(rng.integers(1 << 32))]
        before, after = (rng.integers(1 << 32, size=n, dtype=np.uint32) for n in (len(passage) + int(rng.integers(stride)), len(passage)))
        return np.concatenate([before, np.array(codes, np.uint32), after])

    def search(self, texts: list[list[bytes]]) -> list[list[dict]]:
        """The leaks in each text: the best match of every passage that is similar enough."""
        ends = list(accumulate(map(len, texts)))
        codes = word_codes([w for t in texts for w in t])
        near = set()
        hits = [windows.candidates(codes, repetition) for windows in self.windows for repetition in range(len(windows.tables))]
        hits += [equal_keys(table, run_keys(codes, length)) for length, table in self.pieces.items()]
        for word, item, offset in chain.from_iterable(hits):
            text = bisect_right(ends, word)
            near.add((text, item, (word - offset - ends[text] + len(texts[text])) // len(self.passages[item])))
        best: dict[tuple[int, int], dict] = {}
        for text, item, at in sorted(near):
            self._verify(texts[text], text, item, at * len(self.passages[item]), best)
        for text, words in enumerate(texts):
            self._look_up(words, text, best)
        out: list[list[dict]] = [[] for _ in texts]
        for (text, _), leak in sorted(best.items()):
            out[text].append(leak)
        return out

    def _verify(self, words: list[bytes], text: int, item: int, at: int, best: dict) -> None:
        passage, known = self.passages[item], best.get((text, item))
        if known and not known["distance"]:
            return
        allowed = self.allowed(len(passage))
        low = max(0, at - allowed)
        part = words[low : at + 2 * len(passage) + allowed]
        if len(set(passage) - set(part)) > allowed:
            return
        distance, end = closest_part(passage, part)
        if distance <= allowed and (known is None or distance < known["distance"]):
            _, back = closest_part(passage[::-1], part[:end][::-1])
            best[text, item] = {"item": item, "first_word": low + end - back, "end_word": low + end, "distance": distance}

    @cached_property
    def short(self) -> dict[int, dict[tuple[bytes, ...], list[int]]]:
        """The passages too short for any edit, by their number of words and the words themselves."""
        out: dict[int, dict[tuple[bytes, ...], list[int]]] = {}
        for item, passage in enumerate(self.passages):
            if 0 < len(passage) < MIN_WINDOW and not self.allowed(len(passage)):
                out.setdefault(len(passage), {}).setdefault(tuple(passage), []).append(item)
        return out

    def _look_up(self, words: list[bytes], text: int, best: dict) -> None:
        """Add the first place of every passage too short for any edit in ``words``."""
        for n, passages in self.short.items():
            for at, part in enumerate(zip(*(islice(words, i, None) for i in range(n)))):
                for item in passages.get(part, ()):
                    best.setdefault((text, item), {"item": item, "first_word": at, "end_word": at + n, "distance": 0})


def find_passages(text: Column | str, index: PassageIndex) -> Column:
    """The leaks of a text column; null texts have none."""
    leak = pa.struct([("item", pa.int32()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("distance", pa.int32())])

    @F.arrow_udf(LEAKS)
    def search(texts: pa.Array) -> pa.Array:
        out, block, size = [], [], 0
        for value in each(texts.cast(pa.binary())):
            block.append(split_words(value or b""))
            size += len(value or b"")
            if size >= TEXT_BLOCK:
                out += index.search(block)
                block, size = [], 0
        return pa.array(out + index.search(block), pa.list_(leak))

    return search(text)


def passage_blocks(items: DataFrame, similarity: float, recall: float) -> Iterator[tuple[list, PassageIndex]]:
    """The rows (``id``, ``text``) of the passages in blocks of bounded size, each with its index."""
    items = items.where("text IS NOT NULL").distinct()
    blocks = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES) + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).orderBy("id", "text").collect()
        yield rows, PassageIndex.build([split_words(r.text.encode()) for r in rows], similarity, recall)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", similarity: float = MIN_SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per document and benchmark passage that it holds, at least ``similarity`` alike.

    Returns ``id_col``, ``item_col``, ``first_word``, ``end_word`` (excluded), ``distance`` in
    words and ``similarity``, for the best match.  Case and punctuation don't count.  Passages
    without words match nothing.  The passages are searched for in blocks of bounded size, each
    against all documents.
    """
    items = benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text"))
    kind, found = items.schema["id"].dataType.simpleString(), []
    for rows, index in passage_blocks(items, similarity, recall):
        names = docs.sparkSession.createDataFrame(
            [(i, r.id, len(p)) for i, (r, p) in enumerate(zip(rows, index.passages))], f"item int, item_name {kind}, words int")
        leaks = docs.select(F.col(id_col).alias("doc"), F.explode(find_passages(text_col, index)).alias("leak")).select("doc", "leak.*")
        found.append(leaks.join(F.broadcast(names), "item").select(
            F.col("doc").alias(id_col), F.col("item_name").alias(item_col), "first_word", "end_word", "distance",
            (1 - F.col("distance") / F.col("words")).alias("similarity")))
    return reduce(DataFrame.unionByName, found)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_text_col: str = "text",
               similarity: float = MIN_SIMILARITY, recall: float = RECALL) -> DataFrame:
    """The documents that hold no benchmark passage, with their own columns."""
    items = benchmark.select(F.lit(0).alias("id"), F.col(item_text_col).alias("text"))
    for _, index in passage_blocks(items, similarity, recall):
        docs = docs.where(F.size(find_passages(text_col, index)) == 0)
    return docs
