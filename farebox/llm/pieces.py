"""Encoding and decoding with SentencePiece models through the tokenizers library.

The model file is a protocol buffer.  Its normaliser, word-start marker, pieces, scores and
byte fallback are rebuilt as a ``tokenizers`` tokenizer, which encodes whole batches on all
threads of a task.  Models of both kinds work: unigram models keep their scores, and BPE
models get the merges that their scores imply.  The SentencePiece library checks every
text, and the result says whether both agree.  With BPE models it encodes each distinct word once.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from farebox.llm.words import each

SPACE = "▁"  # the word-start marker
NORMAL, USER, BYTE = 1, 4, 6  # kinds of pieces
UNIGRAM = 1  # kind of model; 2 is BPE
CACHED_WORDS = 500_000
WORDS_AT_ONCE = 10_000
WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")

ENCODED = "struct<ids:array<int>,round_trip:boolean,verified:boolean>"


@dataclass(frozen=True)
class PieceModel:
    """What a SentencePiece model file says."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    unigram: bool
    byte_fallback: bool
    unknown: int
    charsmap: bytes
    prefix: bool
    squeeze: bool
    proto: bytes

    @classmethod
    def parse(cls, proto: bytes) -> PieceModel:
        m = sentencepiece_model_pb2.ModelProto.FromString(proto)
        t, n = m.trainer_spec, m.normalizer_spec
        if t.treat_whitespace_as_suffix or not n.escape_whitespaces or t.model_type not in (1, 2):
            raise ValueError("only unigram and BPE models with marked word starts can be rebuilt")
        return cls(tuple(p.piece for p in m.pieces), tuple(p.score for p in m.pieces), tuple(p.type for p in m.pieces),
                   t.model_type == UNIGRAM, t.byte_fallback, t.unk_id, n.precompiled_charsmap, n.add_dummy_prefix,
                   n.remove_extra_whitespaces, proto)

    @cached_property
    def words_apart(self) -> bool:
        """Whether no piece reaches from one word into the next, so that words can be encoded alone."""
        return not any(re.search(f"[^{SPACE}]{SPACE}", p) for p, k in zip(self.pieces, self.kinds) if k in (NORMAL, USER))

    @cached_property
    def words_checked(self) -> bool:
        """Whether SentencePiece gives a text the ids of its words.

        Unigram models add up scores over the whole text, so rounding can change a later word.
        Without a piece for the word-start marker, unknown characters join across words.
        """
        return self.words_apart and not self.unigram and SPACE in self.pieces

    def library(self, normalized: bool = False) -> sentencepiece.SentencePieceProcessor:
        """The SentencePiece library with this model, for plain or for normalised texts."""
        m = sentencepiece_model_pb2.ModelProto.FromString(self.proto)
        if normalized:
            m.normalizer_spec.precompiled_charsmap = b""
            m.normalizer_spec.add_dummy_prefix = m.normalizer_spec.remove_extra_whitespaces = False
        return sentencepiece.SentencePieceProcessor(model_proto=m.SerializeToString())

    def normalizer(self) -> normalizers.Sequence:
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.squeeze:
            steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Replace(Regex("^ | $"), "")]
        steps += [normalizers.Prepend(" ")] if self.prefix else []
        return normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])

    def _merges(self) -> list[tuple[str, str]]:
        """Every way to join two pieces into a third, the highest-scored result first."""
        ids = {p: i for i, (p, k) in enumerate(zip(self.pieces, self.kinds)) if k == NORMAL}
        found = [(-self.scores[i], ids[p[:cut]], ids[p[cut:]], p[:cut], p[cut:]) for p, i in ids.items()
                 for cut in range(1, len(p)) if p[:cut] in ids and p[cut:] in ids]
        return [(a, b) for *_, a, b in sorted(found)]

    def tokenizer(self) -> Tokenizer:
        if self.unigram:
            model = models.Unigram(list(zip(self.pieces, self.scores)), self.unknown, self.byte_fallback)
        else:
            model = models.BPE({p: i for i, p in enumerate(self.pieces)}, self._merges(), unk_token=self.pieces[self.unknown],
                               fuse_unk=True, byte_fallback=self.byte_fallback)
        out = Tokenizer(model)
        out.normalizer = self.normalizer()
        if self.words_apart:
            out.pre_tokenizer = pre_tokenizers.Split(Regex(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+"), "isolated")
        out.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(),
                                         *([decoders.Strip(" ", 1, 0)] if self.prefix else [])])
        return out


def read_model(spark, path: str) -> PieceModel:
    """Read a model file from any store that Spark reaches; it may have up to 64 MB."""
    found = spark.read.format("binaryFile").load(path).select("content", "length").first()
    if found is None or found["length"] > 64 << 20:
        raise ValueError(f"{path} is missing or too large for a tokenizer model")
    return PieceModel.parse(bytes(found["content"]))


def word_splitter(model: PieceModel) -> Callable[[str], list[str]]:
    """A function that normalises a text and cuts it before each word-start marker."""
    normalizer = model.normalizer()
    plain = model.prefix and not model.squeeze and not model.charsmap

    def split(text: str) -> list[str]:
        if plain and text:
            return WORD.findall(SPACE + text.replace(" ", SPACE))
        return WORD.findall(normalizer.normalize_str(text))

    return split


class Codec:
    """Encodes and decodes texts, remembering the tokens of words it has met."""

    def __init__(self, model: PieceModel, cached_words: int = CACHED_WORDS):
        self.cached_words = cached_words
        self.tokenizer, self.by_word, self.split = model.tokenizer(), model.words_apart, word_splitter(model)
        if self.by_word:
            self.tokenizer = Tokenizer(self.tokenizer.model)  # the words that it gets are normalised already
        self.known: dict[str, bytes] = {}
        self.differing: set[str] = set()  # known words to which SentencePiece gives other ids
        self.model = model
        self.prefix = model.prefix
        self.bytes = [bytes([int(p[3:5], 16)]) if k == BYTE else p.replace(SPACE, " ").encode() if k in (NORMAL, USER) else b""
                      for p, k in zip(model.pieces, model.kinds)]

    @cached_property
    def library(self) -> sentencepiece.SentencePieceProcessor:
        return self.model.library()

    @cached_property
    def word_library(self) -> sentencepiece.SentencePieceProcessor:
        return self.model.library(normalized=True)

    def close(self) -> None:
        """Free the model and all that was remembered; nothing works afterwards.

        A Python worker may keep a finished task's functions, and with them the codec, through later tasks.
        """
        vars(self).clear()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        return [ids for ids, _ in self.encode_verified(texts)]

    def encode_verified(self, texts: list[str]) -> list[tuple[np.ndarray, bool]]:
        """The token ids of each text, and whether SentencePiece finds the same."""
        if not self.by_word:
            found = [np.array(e.ids, "<i4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            return [(ids, self._same(text, ids)) for text, ids in zip(texts, found)]
        split = list(map(self.split, texts))
        words = set().union(*split)
        fresh = [w for w in words if w not in self.known]
        if len(self.known) + len(fresh) > self.cached_words:
            self.known.clear()
            self.differing.clear()
            fresh = list(words)
        for i in range(0, len(fresh), WORDS_AT_ONCE):
            some = fresh[i : i + WORDS_AT_ONCE]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            self.known.update((word, array("i", ids).tobytes()) for word, ids in zip(some, found))
            if self.model.words_checked:
                theirs = self.word_library.encode(some, num_threads=1)
                self.differing.update(word for word, a, b in zip(some, found, theirs) if a != b)
        out = []
        for text, words in zip(texts, split):
            ids = np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<i4")
            if self.model.words_checked:
                same = self.differing.isdisjoint(words) and self.library.normalize(text) == "".join(words)
            else:
                same = self._same(text, ids)
            out.append((ids, same))
        return out

    def _same(self, text: str, ids: np.ndarray) -> bool:
        return self.library.encode(text) == ids.tolist()

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that form no character become replacement characters."""
        text = b"".join(map(self.bytes.__getitem__, ids.tolist())).decode(errors="replace")
        return text[1:] if self.prefix and text[:1] == " " else text


def blocks(texts: pa.Array, most: int = 1 << 20) -> Iterator[list[str]]:
    """Runs of texts with about ``most`` characters, nulls as empty texts."""
    block, size = [], 0
    for text in each(texts):
        block.append(text or "")
        size += len(block[-1])
        if size >= most:
            yield block
            block, size = [], 0
    yield block


def encode(text: Column | str, model: PieceModel, cached_words: int = CACHED_WORDS) -> Column:
    """Token ids of a text column, whether decoding them gives the text back, and whether
    SentencePiece finds the same ids.

    A null text has a null result, an empty one no ids.  A text that
    holds the word-start marker itself decodes to spaces there, as with SentencePiece.
    """
    codec = Codec(model, cached_words)

    @F.arrow_udf(ENCODED)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        os.environ["RAYON_NUM_THREADS"] = str(TaskContext.get().cpus())  # as many threads as the task has CPUs
        for batch in batches:
            empty, at = batch.is_null(), 0
            for block in blocks(batch):  # each goes back alone, so that neither side holds the ids of a whole batch
                found, agreed = zip(*codec.encode_verified(block)) if block else ((), ())
                same = [codec.decode(ids) == text for text, ids in zip(block, found)]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, "<i4"), *found])))
                yield pa.StructArray.from_arrays([lists, pa.array(same, pa.bool_()), pa.array(agreed, pa.bool_())],
                                                 ["ids", "round_trip", "verified"], mask=empty.slice(at, len(block)))
                at += len(block)
        codec.close()

    return run(text)


def encode_documents(docs: DataFrame, model: PieceModel, text_col: str = "text", cached_words: int = CACHED_WORDS) -> DataFrame:
    """``docs`` with ``token_ids``, ``round_trip`` (decoding gives the text back) and ``verified``
    (SentencePiece finds the same ids).

    Columns so named are replaced.  All three are null for a null text.  Remembering fewer
    words (``cached_words``) takes less memory and more time.
    """
    kept = [F.col(c) for c in docs.columns if c not in ("token_ids", "round_trip", "verified")]
    found = docs.select(F.struct(*kept).alias("row"), encode(text_col, model, cached_words).alias("found"))
    return found.select("row.*", F.col("found.ids").alias("token_ids"), "found.round_trip", "found.verified")
