"""Passages that an earlier document holds already, cut out of every later one.

A window is a fixed number of consecutive words.  A word goes if a window that covers it starts
in a document with a smaller id as well:

1. Every window and every half of one get a Rabin-Karp hash.  A window is known by the smallest
   hash among its halves: equal windows have equal ones, and neighbours mostly share theirs, so
   about one hash for every thirteen words is counted.
2. Windows whose half stands in several documents are counted by their own hash of 96 bits.
   Most other windows occur once and never leave their task.
3. The places of repeated windows return to their documents, merge into intervals of the
   greatest length, and are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import stored

#: Bytes of text whose words are hashed at once; a longer text is taken whole.
CHUNK = 1 << 20
#: What is known of single documents is sent to every task up to this size, and joined by shuffle beyond it.
BROADCAST_BYTES = 64 << 20

SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: Odd multipliers of the hashes: of bytes in a word, of words in a window, and of its second hash.
BYTE_BASE, WORD_BASE, CHECK_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9

CUT = "struct<n_words:bigint,n_removed:bigint,removed:array<struct<start:int,end:int>>,kept_text:string>"
CUT_TYPE = pa.struct({"n_words": pa.int64(), "n_removed": pa.int64(), "kept_text": pa.string(),
                      "removed": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))})


def running_sums(values: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums of ``values[i] * base**i`` before every place, and ``base**-i``, all modulo 2**64.

    The difference of two sums times the power at the first place is the Rabin-Karp hash of
    what lies between, wherever it stands.
    """
    powers, inverse = (np.full(len(values) + 1, b, np.uint64) for b in (base, pow(base, -1, 1 << 64)))
    for p in (powers, inverse):
        p[0] = 1
        np.multiply.accumulate(p, out=p)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=sums[1:])
    return sums, inverse


def window_hashes(codes: np.ndarray, length: int, base: int = WORD_BASE) -> np.ndarray:
    """The Rabin-Karp hash of every run of ``length`` codes."""
    sums, inverse = running_sums(codes, base)
    return (sums[length:] - sums[:-length]) * inverse[:len(codes) - length + 1]


def smallest_in(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of every ``length`` consecutive values."""
    width = 1
    while 2 * width <= length:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    rest = length - width
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def word_codes(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, and the text that it stands in.

    ``data`` holds the bytes of texts that begin at ``begins``.  Words end at white space and
    at the end of their text.
    """
    space, opens = SPACE[data], np.zeros(len(data) + 1, bool)
    opens[begins], opens[-1] = True, True
    first = np.flatnonzero(~space & (opens[:-1] | np.roll(space, 1)))
    end = np.flatnonzero(~space & (opens[1:] | np.roll(space, -1))) + 1
    sums, inverse = running_sums(data.astype(np.uint64) + np.uint64(1), BYTE_BASE)
    codes = (sums[end] - sums[first]) * inverse[first]
    for shift in (32, 29):
        codes = (codes ^ (codes >> np.uint64(shift))) * np.uint64(CHECK_BASE)
    return codes ^ (codes >> np.uint64(32)), np.searchsorted(begins, first, "right") - 1


def text_windows(texts: pa.Array, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Codes of the words of some texts at a time, where windows begin, in which row, at which word of it."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK, "right")) - 1)
        codes, owner = word_codes(data[offsets[row]:offsets[end]], offsets[row:end] - offsets[row])
        if len(codes) >= length:
            at = np.flatnonzero(owner[:len(codes) - length + 1] == owner[length - 1:])
            yield codes, at, owner[at] + row, at - np.searchsorted(owner, owner[at])
        row = end


def known_by(codes: np.ndarray, length: int) -> np.ndarray:
    """For every window the smallest hash among its halves."""
    half = length // 2
    return smallest_in(window_hashes(codes, half), length - half + 1)


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """``docs`` with what is left of every text once passages of earlier documents are cut out.

    Added are ``n_words``, ``n_removed``, ``removed`` (the intervals cut out, in words from 0) and
    ``kept_text``, the words left, joined by one space; input columns of these names are replaced.
    Words are runs without white space and compared as they are.  Repeats are judged on the texts
    as given, and every row stays.  Rows with the same id never cut each other, rows without an id
    neither cut nor are cut, and null or empty texts have no words.
    """
    if length < 2:
        raise ValueError("a window has two words at least")
    doc, version = F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("version")
    texts = docs.select(doc, version, F.col(text_col).alias("text")).where("doc IS NOT NULL AND text IS NOT NULL")
    key = f"doc {docs.schema[id_col].dataType.simpleString()}, version bigint"

    def parts_of(batches):
        for batch in batches:
            for codes, at, row, _ in text_windows(batch.column(2), length):
                part = known_by(codes, length)[at]
                new = np.concatenate([[True], (part[1:] != part[:-1]) | (row[1:] != row[:-1])])[:len(at)]
                yield pa.record_batch([*_rows(batch, row[new]), pa.array(part[new].view(np.int64))], ["doc", "version", "part"])

    def windows_of(batches):
        for batch in batches:
            wanted = batch.column(3)
            marks = _marked(wanted.flatten().to_numpy().view(np.uint64), np.repeat(np.arange(len(batch)), np.diff(wanted.offsets)))
            for codes, at, row, word in text_windows(batch.column(2), length):
                found = np.isin(_marked(known_by(codes, length)[at], row), marks)
                at, row, word = at[found], row[found], word[found]
                hashes = window_hashes(codes, length)[at].view(np.int64)
                checks = (window_hashes(codes, length, CHECK_BASE)[at] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                yield pa.record_batch([*_rows(batch, row), pa.array(hashes), pa.array(checks), pa.array(word.astype(np.int32))],
                                      ["doc", "version", "hash", "check", "word"])

    parts = stored(texts.mapInArrow(parts_of, f"{key}, part bigint"), "parts")
    held = stored(parts.join(_in_several(parts, "part"), "part").groupBy("doc", "version").agg(F.collect_set("part").alias("parts")), "held")
    windows = texts.join(_sized(held, "parts", 8), ["doc", "version"]).select("doc", "version", "text", "parts").mapInArrow(
        windows_of, f"{key}, hash bigint, check int, word int")
    later = windows.join(_in_several(windows, "hash", "check"), ["hash", "check"]).where("doc > first")
    starts = stored(later.groupBy("doc", "version").agg(F.collect_set("word").alias("starts")), "starts")

    @F.arrow_udf(CUT)
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        return pa.array((cut_text(t.as_py(), s.as_py(), length) for t, s in zip(texts, starts)), CUT_TYPE)

    kept = [F.col(c) for c in docs.columns if c not in CUT_TYPE.names]
    found = docs.select(F.struct(*kept).alias("row"), doc, version, F.col(text_col).alias("text")).join(
        _sized(starts, "starts", 4), ["doc", "version"], "left")
    return found.select("row", cut("text", "starts").alias("cut")).select("row.*", "cut.*")


def cut_text(text: str | None, starts: list[int] | None, length: int) -> dict:
    """``text`` without the windows of ``length`` words that begin at ``starts``."""
    words, removed = (text or "").encode().split(), []
    for start in sorted(starts or ()):
        if removed and start <= removed[-1]["end"]:
            removed[-1]["end"] = start + length
        else:
            removed.append({"start": start, "end": start + length})
    kept, at = [], 0
    for gap in removed:
        kept += words[at:gap["start"]]
        at = gap["end"]
    kept += words[at:]
    return {"n_words": len(words), "n_removed": len(words) - len(kept), "removed": removed, "kept_text": b" ".join(kept).decode()}


def _rows(batch: pa.RecordBatch, rows: np.ndarray) -> list[pa.Array]:
    """Id and version of some rows of a batch."""
    return [batch.column(i).take(pa.array(rows)) for i in (0, 1)]


def _marked(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes that differ from row to row."""
    return values ^ (rows.astype(np.uint64) + np.uint64(1)) * np.uint64(BYTE_BASE)


def _in_several(found: DataFrame, *key: str) -> DataFrame:
    """The keys that stand in several documents, with the first of these."""
    return stored(found.groupBy(*key).agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
                  .where("first < last").drop("last"), "repeated")


def _sized(found: DataFrame, lists: str, width: int) -> DataFrame:
    """A stored table, marked for broadcast if its lists, of so many bytes a value, are small enough."""
    size = found.agg(F.sum(F.size(lists) * width + 64)).first()[0] or 0
    return F.broadcast(found) if size <= BROADCAST_BYTES else found
