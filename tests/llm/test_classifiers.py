import random

import numpy as np

from farebox.llm import quality_rules, toxicity
from farebox.llm.quality_rules import COUNTS, text_statistics

WORDS = "the of and river stone walks quickly under green hills while morning light falls over quiet houses near old roads".split()


def made_up_documents(spark, n=1500):
    """Random sentences, an eighth of them with invented insults aimed at the reader."""
    rng, rows = random.Random(5), []
    for i in range(n):
        words, toxic = [rng.choice(WORDS) for _ in range(60)], i % 8 == 0
        if toxic:
            for at in rng.sample(range(60), 3):
                words[at] = "you " + rng.choice(["grobble", "snarfwit", "blunderkin"])
        rows.append((i, " ".join(words), int(toxic)))
    frame = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    return frame.select("doc_id", "text"), frame.select("doc_id", "toxic")


def test_toxic_texts_score_higher_on_unseen_documents(spark, odd_documents):
    docs, labels = made_up_documents(spark)
    model = toxicity.fit(docs, labels, where="doc_id % 5 != 0", rounds=5)
    rows = model.score(docs.where("doc_id % 5 = 0")).join(labels, "doc_id").collect()
    assert all((r.score >= 0.5) == (r.toxic == 1) for r in rows) and len(rows) == 300
    scored = model.score(odd_documents)
    assert scored.columns == [*odd_documents.columns, "score"] and all(0 <= r.score < 0.5 for r in scored.collect())
    assert scored.count() == odd_documents.count()


def test_without_both_labels_the_score_is_the_share(spark):
    docs, labels = made_up_documents(spark, 40)
    assert {r.score for r in toxicity.fit(docs, labels.where("toxic = 0")).score(docs).collect()} == {0.0}
    assert {r.score for r in toxicity.fit(docs, labels.limit(0)).score(docs).collect()} == {0.0}


def plain_counts(text):
    words = [w for w in "".join(" " if c in "\t\n\r\x0b\x0c" else c for c in text or "").split(" ") if w]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\r\x0b\x0c")]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(covered))


def test_statistics_follow_their_definition():
    rng = random.Random(1)
    texts = [None, "", " \n ", "#", "é a é a é a\n\né a\n"] + ["".join(rng.choice("ab é\n#") for _ in range(rng.randint(1, 80))) for _ in range(300)]
    for text in texts:
        assert text_statistics(None if text is None else text.encode())[: len(COUNTS)] == plain_counts(text)


def test_rules_find_the_thresholds_behind_the_labels():
    rng = np.random.default_rng(2)
    values = {"a": rng.random(3000), "b": rng.random(3000), "noise": rng.random(3000)}
    bad = (values["a"] > 0.8) & (values["b"] <= 0.5) | (values["b"] > 0.95)
    rules = quality_rules.learn_rules(values, bad)
    caught = np.any([r.holds(values) for r in rules], axis=0)
    assert (caught & ~bad).sum() <= 0.02 * bad.sum() and (caught & bad).sum() >= 0.95 * bad.sum()
    assert quality_rules.learn_rules(values, np.zeros(3000, bool)) == [] == quality_rules.learn_rules({"a": np.zeros(0)}, np.zeros(0, bool))


def test_only_good_documents_stay(spark, odd_documents):
    plain = " ".join(f"{w}{i}" for i, w in enumerate(WORDS * 4))
    docs = spark.createDataFrame([(i, plain.replace(" ", " | ") if i % 4 == 0 else f"{plain} {i}") for i in range(400)], "doc_id int, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 4 != 0) AS quality")
    assert {r.doc_id % 4 for r in quality_rules.keep_good(docs, labels).collect()} == {1, 2, 3}
    assert quality_rules.keep_good(odd_documents, labels).count() == 0  # too short or repeated throughout
    judged = quality_rules.judge(odd_documents, [])
    assert judged.where("NOT base_failed").isEmpty() and judged.count() == odd_documents.count()
