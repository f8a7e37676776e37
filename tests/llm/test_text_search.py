import random
import re

import pytest

from farebox.llm import decontaminate, licenses
from farebox.llm.decontaminate import PassageIndex, closest_part
from farebox.llm.licenses import Automaton
from farebox.llm.words import split_words


def found(template, text):
    return Automaton.compile(template).find_all(split_words(text.encode()))


def test_templates_ask_for_their_exact_wording():
    template = "Copyright <<var>> may be used <<beginOptional>>freely and<<endOptional>> without limits"
    assert found(template, "x (c) COPYRIGHT Ann B. may be used, without limits!") == [(2, 10)]
    assert found(template, "copyright ann may be used freely and without limits") == [(0, 9)]
    assert found(template, "copyright may be used without limits") == []
    assert found(template, "copyright ann may be used freely without limits") == []
    assert found(template, "copyright ann may not be used without limits") == []
    with pytest.raises(ValueError):
        Automaton.compile("<<var>> at the start")


def test_notices_and_phrases_in_documents(spark, odd_documents):
    texts = ["Released under the MIT License.", "all rights all rights reserved", "licensed under CC BY-NC 4.0", "CC-BY", "the MIT License", None]
    rows = licenses.scan(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    got = {r.text: ([p.word for p in r.licenses.places], [m.label for m in r.licenses.matches]) for r in rows}
    assert [got[t] for t in texts] == [([], ["mit"]), ([2], []), ([2], ["cc-by-nc-4.0"]), ([0], []), ([], []), ([], [])]
    assert all(not r.licenses.matches for r in licenses.scan(odd_documents).collect())


def test_variable_parts_have_any_length():
    template = "Copyright <<var>> may be used <<beginOptional>>freely and<<endOptional>> without limits"
    names = " ".join(f"holder{i}" for i in range(500))
    assert found(template, f"copyright {names} may be used without limits") == [(0, 506)]
    # The nearest beginning counts, and a broken ending does not hide a later right one.
    assert found(template, "copyright a b copyright c may be used within limits d may be used without limits") == [(3, 16)]
    assert found(template, 2 * "copyright c may be used without limits ") == [(0, 7), (7, 14)]


def plain_matches(template, words):
    """Every part of ``words`` that the template allows, by a regular expression over whole words."""
    parts = re.split(r"<<(\w+)>>", template)
    marks = {"beginOptional": "(?:", "endOptional": ")?", "var": r"(?:\S+ )+"}
    rule = "".join(marks[p] if i % 2 else "".join(f"{w} " for w in p.split()) for i, p in enumerate(parts))
    return {(a, b) for a in range(len(words)) for b in range(a + 1, len(words) + 1) if re.fullmatch(rule, "".join(f"{w} " for w in words[a:b]))}


@pytest.mark.parametrize("template", [
    "a <<var>> b", "a b <<beginOptional>>c<<endOptional>> a", "a <<beginOptional>>b <<var>><<endOptional>> c", "<<beginOptional>>a<<endOptional>> b <<var>> c a",
])
def test_matches_equal_a_search_of_every_part(template):
    pick = random.Random(5)
    for _ in range(300):
        words = pick.choices("abcd", k=pick.randrange(12))
        wanted, free, allowed = [], 0, plain_matches(template, words)
        while ends := [(b, -a) for a, b in allowed if a >= free]:
            free, start = min(ends)
            wanted.append((-start, free))
        assert found(template, " ".join(words)) == wanted


def test_altered_conditions_have_no_label():
    def labels(text):
        words = split_words(text.encode())
        return {label for label, several in licenses.TEMPLATES.items() for t in several if Automaton.compile(t).find_all(words)}

    filled = {label: re.sub("<<(begin|end)Optional>>", "", several[-1]).replace("<<var>>", "Ann Example and others") for label, several in licenses.TEMPLATES.items()}
    for label in ("mit", "isc", "bsd-2-clause", "bsd-3-clause"):
        assert labels(f"Copyright Ann Example. {filled[label]} More text.") == {label}
        assert labels(filled[label].replace("above copyright notice", "copyright notice")) == set()
    with_fee = filled["bsd-2-clause"].replace("with the distribution.", "with the distribution. You pay us a fee for each copy.")
    assert with_fee != filled["bsd-2-clause"] and labels(with_fee) == set()
    assert labels(licenses.BSD_START) == set()


def plain_distance(a, b):
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return min((d, end) for end, d in enumerate(row))


def test_closest_part_equals_the_plain_table():
    rng = random.Random(2)
    for _ in range(2000):
        a, b = ([rng.choice("abcd") for _ in range(n)] for n in (rng.randint(1, 12), rng.randint(0, 20)))
        assert closest_part(a, b) == plain_distance(a, b)


def edited(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        at, kind = rng.randrange(len(words)), rng.randrange(3)
        words[at : at + (kind != 0)] = [] if kind == 1 else [f"new{rng.random()}"]
    return words


def test_edited_passages_are_found_and_other_texts_are_not(spark, sf_mid):
    rng = random.Random(9)
    items = [split_words(r.text.encode()) for r in spark.read.parquet(f"{sf_mid}/benchmark.parquet").collect()]
    index = PassageIndex.build(items)
    filler = [w for item in items for w in item]
    hits = tries = 0
    for _ in range(10):
        for i, item in enumerate(items):
            text = [rng.choice(filler) for _ in range(200)]
            assert index.search([text]) == [[]]
            leak = edited([w.decode() for w in item], len(item) // 5, rng)
            text[100:100] = [w.encode() for w in leak]
            tries += 1
            hits += any(x["item"] == i for x in index.search([text])[0])
    assert hits >= 0.93 * tries


@pytest.mark.parametrize("length", [10, 20, 50, 100, 300])
def test_embedding_finds_edited_copies_of_any_length(length):
    rng = random.Random(length)
    items = [[b"w%d" % rng.randrange(3000) for _ in range(rng.randint(length, length * 3 // 2))] for _ in range(400)]
    index = PassageIndex.build(items)
    assert index.windows and not index.pieces
    size = sum(part.nbytes for windows in index.windows for table in windows.tables for part in table[:3])
    assert size < 10 * sum(len(word) + 1 for item in items for word in item)
    leaks = [[w.encode() for w in edited([w.decode() for w in item], len(item) // 5, rng)] for item in items]
    found = index.search([[b"before"] * rng.randrange(40) + leak + [b"after"] * 30 for leak in leaks])
    assert sum(any(x["item"] == i for x in leaks) for i, leaks in enumerate(found)) >= 0.93 * len(items)


def test_few_long_passages_among_short_ones_are_found():
    long = [b"w%d" % i for i in range(30)]
    index = PassageIndex.build([[b"answer%d" % i] for i in range(20_000)] + [long])
    assert [x["item"] for x in index.search([[b"before", *long, b"after"]])[0]] == [20_000]


def test_leaks_with_their_places(spark, odd_documents):
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    items = spark.createDataFrame([("a", passage), ("b", "tiny one"), ("c", None), ("d", "")], "item_id string, text string")
    docs = spark.createDataFrame([(1, "Before: " + passage.upper().replace(" ", ", ") + " after"), (2, passage.replace("delta ", "")),
                                  (3, "a tiny one"), (4, "alpha beta and nothing more"), (5, None)], "doc_id int, text string")
    rows = sorted(tuple(r)[:5] for r in decontaminate.find_leaks(docs, items).collect())
    assert rows == [(1, "a", 1, 13, 0), (2, "a", 0, 11, 1), (3, "b", 1, 3, 0)]
    assert sorted(r.doc_id for r in decontaminate.drop_leaks(docs, items).collect()) == [4, 5]
    assert decontaminate.find_leaks(odd_documents, items).count() == 0 == decontaminate.find_leaks(docs, items.limit(0)).count()
    assert decontaminate.drop_leaks(odd_documents, items).count() == odd_documents.count()


def test_short_passages_with_one_edit():
    items = [s.split() for s in (b"a b c d e", b"f g h i j k l", b"m n o p")]
    texts = [s.split() for s in (b"x a b new d e x", b"f g h i j l", b"x f g new h i j k l", b"a b new d new", b"m n o x p", b"x m n o p")]
    for others in ([], [[b"w%d" % i for i in range(20)]]):
        found = PassageIndex.build(items + others).search(texts)
        assert [[(x["item"], x["distance"]) for x in leaks] for leaks in found] == [[(0, 1)], [(1, 1)], [(1, 1)], [], [], [(2, 0)]]


def test_short_passages_in_a_long_text():
    index = PassageIndex.build([[b"a", b"b"], [b"a"], [b"a", b"b"], [b"b", b"a", b"c"], []])
    text = [b"a"] * 300_000 + [b"b", b"a"]
    places = {x["item"]: (x["first_word"], x["end_word"]) for x in index.search([[], text])[1]}
    assert places == {0: (299_999, 300_001), 1: (0, 1), 2: (299_999, 300_001)}
