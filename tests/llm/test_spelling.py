import random
import re
from collections import Counter

import pytest

from farebox.llm import spelling


def edits(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(words, ratio):
    forms = {}
    for w, n in words.items():
        near = [v for v in words if edits(w, v)]
        best = min(near, key=lambda v: (-words[v], v), default=None)
        forms[w] = (best if best and words[best] >= ratio * n else None, len(near))
    out = set()
    for w, (form, n_near) in forms.items():
        root = w
        while forms[root][0]:
            root = forms[root][0]
        out.add((w, form, root, words[w], n_near, words[form] if form else None))
    return out


@pytest.fixture()
def vocabulary():
    """Made-up words over few letters, so that many are one edit apart, some beyond the basic plane or very long."""
    dice = random.Random(5)
    words = {"".join(dice.choices("abé😀", k=dice.randint(1, 6))) for _ in range(500)} | {"x" * 999, "x" * 1000, "x" * 998 + "y", "aa", "aaa", "aaaa"}
    return {w: dice.choice([1, 2, 20, 30, 400, 9000]) for w in words}


@pytest.mark.parametrize("block", [512, 8])
def test_variants_equal_those_of_comparing_every_pair(spark, vocabulary, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    found = spelling.group_variants(spark.createDataFrame(list(vocabulary.items()), "word string, n long"))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(vocabulary) and set(rows) == plain(vocabulary, 10)


def test_words_of_whole_texts_are_counted(spark, odd_documents):
    docs = spark.createDataFrame([("Ünder UNDER under-under\x00 naïveté×a", ), (None,), ("",)], "text string")
    words = {r.word: r.n for r in spelling.count_words(docs, least_length=1, least_count=1).collect()}
    assert words == {"Ünder": 1, "under": 3, "naïveté×a": 1}
    counted = spelling.count_words(odd_documents, least_length=4)
    texts = [r.text or "" for r in odd_documents.select("text").collect()]
    plain_counts = Counter(w for t in texts for w in re.findall("[a-z]{4,}", t))
    assert {r.word: r.n for r in counted.collect()} == {w: n for w, n in plain_counts.items() if n > 1}


def test_odd_vocabularies(spark):
    rows = [("colour", 5), ("colour", 15), ("color", 2), (None, 4), ("", 4), ("gone", None)]
    found = spelling.group_variants(spark.createDataFrame(rows, "word string, n long"))
    assert {tuple(r) for r in found.collect()} == {("colour", None, "colour", 20, 1, None), ("color", "colour", "colour", 2, 1, 20)}
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0
    with pytest.raises(ValueError):
        spelling.group_variants(found, ratio=1)
