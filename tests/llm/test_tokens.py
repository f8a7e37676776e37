import random

import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from farebox.llm import pieces, token_counts
from farebox.llm.pieces import Codec, PieceModel, word_splitter
from farebox.llm.token_counts import TokenCounter


@pytest.fixture(scope="module")
def strings(texts):
    rng = random.Random(1)
    odd = ["", "  ", " a", "a  b   c ", "\n\n\tx", "<s> </s> <0x0A>", "日本語テキスト 😀 ﬁ", "▁▁a▁b", "a" * 3000]
    return odd + ["".join(rng.choice("ab é日\n\t <>x😀") for _ in range(60)) for _ in range(300)] + [t for _, t in texts]


@pytest.fixture(scope="module")
def bpe(tokenizer_path):
    with open(tokenizer_path, "rb") as f:
        return f.read()


def as_unigram(proto):
    """The same pieces as a unigram model, with invented scores that no two segmentations share."""
    model = sentencepiece_model_pb2.ModelProto.FromString(proto)
    model.trainer_spec.model_type = 1
    rng = random.Random(4)
    for piece in model.pieces:
        if piece.type == pieces.NORMAL:
            piece.score = -rng.uniform(4, 14)
    return model.SerializeToString()


def test_ids_and_texts_equal_those_of_the_library(bpe, strings):
    library, codec = sentencepiece.SentencePieceProcessor(model_proto=bpe), Codec(PieceModel.parse(bpe))
    ids = codec.encode(strings)
    assert [i.tolist() for i in ids] == library.encode(strings)
    assert [codec.decode(i) for i in ids] == [t.replace("▁", " ") for t in strings]


@pytest.mark.parametrize("change", [bytes, as_unigram])
def test_counts_equal_those_of_the_library(bpe, strings, change):
    proto = change(bpe)
    library, model = sentencepiece.SentencePieceProcessor(model_proto=proto), PieceModel.parse(proto)
    counter, split = TokenCounter(model), word_splitter(model)
    counter.learn({w for t in strings for w in split(t)})
    wrong = sum(sum(counter.counts[w] for w in split(t)) != len(i) for t, i in zip(strings, library.encode(strings)))
    assert wrong <= (0 if proto == bpe else 2)  # the library adds scores in single precision


def test_odd_documents(spark, odd_documents, tokenizer_path):
    model = pieces.read_model(spark, tokenizer_path)
    rows = pieces.encode_documents(odd_documents, model).select("doc_id", "token_ids", "round_trip", token_counts.count_tokens("text", model).alias("n"))
    for r in rows.collect():
        assert (r.doc_id == 3) == (r.token_ids is None) == (r.n is None) == (r.round_trip is None)
        assert r.n is None or r.n == len(r.token_ids)
        assert r.round_trip is not False or r.doc_id == 7  # that text holds the word-start marker
    assert pieces.encode_documents(odd_documents.limit(0), model).count() == 0


def test_every_text_is_verified(spark, sf_small, tokenizer_path):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    docs = docs.union(docs.withColumn("text", F.reverse("text")))
    counts = dict(pieces.encode_documents(docs, pieces.read_model(spark, tokenizer_path)).groupBy("verified").count().collect())
    assert counts == {True: docs.count()}


@pytest.mark.parametrize("change", [bytes, as_unigram])
def test_verification_equals_a_comparison_of_whole_texts(bpe, strings, change):
    model = PieceModel.parse(change(bpe))
    library, codec = model.library(), Codec(model)
    word = codec.split("some other words")[1]
    codec.encode(["some other words"])
    found = codec.encode_verified(strings)
    assert [same for _, same in found] == [library.encode(t) == ids.tolist() for t, (ids, _) in zip(strings, found)]
    codec.known[word] = b""
    codec.differing.add(word)
    assert [same for _, same in codec.encode_verified(["some other words", "some words"])] == [False, True]
