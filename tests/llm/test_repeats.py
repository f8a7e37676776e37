import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from farebox.llm import queries, repeats


def plain(rows, length):
    """What every document keeps, found by comparing the windows themselves."""
    words = [(doc, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc, text in rows]
    first = {}
    for doc, w in words:
        for i in range(len(w) - length + 1 if doc is not None else 0):
            window = tuple(w[i:i + length])
            first[window] = min(first.get(window, doc), doc)
    for doc, w in words:
        gone = {i + j for i in range(len(w) - length + 1 if doc is not None else 0)
                if first[tuple(w[i:i + length])] < doc for j in range(length)}
        yield doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)


def test_cuts_equal_those_of_comparing_every_window(spark, monkeypatch):
    """Made-up texts of few words, so that windows overlap, touch, and repeat within a text."""
    dice = random.Random(3)
    passages = [" ".join(dice.choices("a b ab é 😀 B".split(), k=dice.randint(1, 40))) for _ in range(40)]
    rows = [(i, dice.choice(" \n\t ").join(dice.choices(passages, k=dice.randint(0, 6)))) for i in range(300)]
    rows += [(7, rows[0][1]), (7, passages[0]), (None, rows[0][1]), (None, None), (900, None), (901, "  "), (902, rows[5][1]), (902, rows[5][1])]
    for length, chunk in ((2, 1 << 20), (9, 1 << 20), (10, 50)):
        monkeypatch.setattr(repeats, "CHUNK", chunk)
        found = repeats.drop_repeats(spark.createDataFrame(rows, "doc_id int, text string"), length=length)
        got = [(r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in found.collect()]
        assert sorted(got, key=repr) == sorted(plain(rows, length), key=repr)


def test_the_same_cuts_without_broadcast(spark, sf_small, monkeypatch):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    sent = repeats.drop_repeats(docs)
    monkeypatch.setattr(repeats, "BROADCAST_BYTES", -1)
    assert sent.exceptAll(repeats.drop_repeats(docs)).isEmpty() and not sent.where("n_removed > 0").isEmpty()
    assert sent.where(F.aggregate("removed", F.lit(0), lambda n, gap: n + gap["end"] - gap["start"]) != F.col("n_removed")).isEmpty()


def test_odd_rows_stay(odd_documents):
    found = repeats.drop_repeats(odd_documents.withColumn("n_words", F.lit("old")), length=3)
    assert set(found.columns) == set(odd_documents.columns) | {"n_words", "n_removed", "removed", "kept_text"}
    assert found.select(odd_documents.columns).exceptAll(odd_documents).isEmpty() and found.count() == odd_documents.count()
    assert repeats.drop_repeats(odd_documents.limit(0)).count() == 0


def test_digests_of_the_documents(spark, data_root):
    folder = str(data_root / "odd")
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    expected = {(d, n, gone, sha256(kept.encode()).hexdigest()) for d, n, gone, kept in plain(rows, 50)}
    assert {tuple(r) for r in queries.without_repeats(spark, folder).collect()} == expected
