import random
import re
from collections import Counter
from math import floor, log

from pyspark.sql import functions as F

from farebox.llm import lexical_search, queries


def plain(docs, items, best=20):
    """Every document scored against every item, one by one."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = lambda text: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower)))
    bags = [(doc, terms(text)) for doc, text in docs]
    n_docs, total = sum(bool(b) for _, b in bags), sum(sum(b.values()) for _, b in bags)
    df = Counter(w for _, b in bags for w in b)
    out = []
    for item, text in items:
        ranked = []
        for doc, bag in bags:
            m = 75 + 25 * sum(bag.values()) * n_docs // max(1, total)
            score = sum(k * floor(1000 * log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * bag[w] // (1000 * bag[w] + 12 * m))
                        for w, k in terms(text).items() if w in bag)
            if score:
                ranked.append((-score, doc is None, doc))
        out += [(item, i, doc, -score) for i, (score, _, doc) in enumerate(sorted(ranked)[:best], 1)]
    return sorted(out, key=repr)


def test_ranks_equal_those_of_scoring_every_pair(spark, monkeypatch):
    """Made-up texts of few words, so that many documents share a class or a score."""
    dice, words = random.Random(9), "a A b-c é 😀 7 dd ee ff gg".split()
    text = lambda most: " ".join(dice.choices(words, k=dice.randint(0, most)))
    docs = [(i, text(4)) for i in range(400)] + [(3, "gg"), (3, "gg"), (None, "gg gg"), (500, None), (501, "x" * 10**6), (502, "dd " * 10**5)]
    items = [(i, text(6)) for i in range(30)] + [(4, "gg dd"), (None, "gg x"), (40, None), (41, ""), (42, "nowhere")]
    frames = spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id string, text string")
    expected = plain(docs, [(None if i is None else str(i), t) for i, t in items], 7)
    for cells, size in ((1 << 21, 1 << 20), (60, 50)):
        monkeypatch.setattr(lexical_search, "CELLS", cells)
        found = [tuple(r) for r in lexical_search.rank_documents(*frames, best=7).collect()]
        assert sorted(found, key=repr) == expected


def test_items_in_several_blocks_get_the_same_ranks(spark, sf_small, monkeypatch):
    whole = queries.best_documents(spark, sf_small)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 3000)
    assert whole.exceptAll(queries.best_documents(spark, sf_small)).isEmpty() and whole.count() > 100


def test_odd_tables(spark, odd_documents):
    items = spark.createDataFrame([(1, "plain words", "x"), (1, "plain words", "x")], "item_id int, text string, score string")
    found = lexical_search.rank_documents(odd_documents.withColumn("bag", F.lit(1)), items)
    assert found.columns == ["item_id", "rank", "doc_id", "score"] and {r.doc_id for r in found.collect()} == {1, 2}
    for docs, wanted in ((odd_documents.limit(0), items), (odd_documents, items.limit(0)), (odd_documents, items.withColumn("text", F.lit("--")))):
        assert lexical_search.rank_documents(docs, wanted).count() == 0


def test_ranks_of_the_documents(spark, data_root):
    folder = str(data_root / "odd")
    rows = [[tuple(r) for r in queries.table(spark, folder, name).select(key, "text").collect()]
            for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))]
    assert sorted(map(tuple, queries.best_documents(spark, folder).collect()), key=repr) == plain(*rows)
