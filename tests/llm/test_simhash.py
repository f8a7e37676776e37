import random

import xxhash
from pyspark.sql import functions as F

from farebox.llm import graph, simhash


def plain_fingerprint(text, n=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def roots(values, linked):
    """Smallest reachable index for each value, by trying every pair."""
    out = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if linked(a, b) and out[j] < out[i]:
                    out[i], changed = out[j], True
    return out


def test_fingerprints_follow_the_definition(texts):
    for _, text in texts[:60] + [(0, None), (0, ""), (0, "One"), (0, "ONE two"), (0, "É é x y z")]:
        assert simhash.simhash(None if text is None else text.encode(), 3) == plain_fingerprint(text)


def test_near_copies_are_linked_over_several_steps(spark):
    rng = random.Random(3)
    values = [rng.getrandbits(63) for _ in range(60)]
    for _ in range(140):  # chains of near copies, some of them far apart from the first
        value = rng.choice(values)
        for bit in rng.sample(range(63), rng.randint(0, 4)):
            value ^= 1 << bit
        values.append(value)
    values = sorted(set(values))
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    pairs = {tuple(r) for r in simhash.similar_fingerprints(frame, 3).collect()}
    assert pairs == {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3}
    found = {r.node: r.root for r in graph.connected_components(spark.createDataFrame(list(pairs), "a long, b long")).collect()}
    expected = roots(values, lambda a, b: (a ^ b).bit_count() <= 3)
    assert all(found.get(v, v) == values[r] for v, r in zip(values, expected))


def test_thresholds_add_up_and_avoid_expensive_parts():
    costs = [{-1: 0, 0: 100, 1: 900}, {-1: 0, 0: 1, 1: 5}, {-1: 0, 0: 1, 1: 50}]
    assert simhash.choose_thresholds(costs, 0) == (6, [-1, 1, 0])


def test_groups_of_odd_documents(odd_documents):
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(odd_documents).collect()}
    assert {(1, 1), (2, 1), (3, 3), (4, 3), (6, 3), (5, 5), (7, 7), (None, None)} == found


def test_one_document_of_each_group_stays(odd_documents):
    kept = simhash.keep_one_per_group(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 5, 7]
    repeated = odd_documents.where("doc_id = 2")
    assert simhash.keep_one_per_group(repeated).count() == 1
    assert simhash.keep_one_per_group(odd_documents.limit(0)).count() == 0


def test_different_texts_that_share_an_id_stay(spark):
    one, two, three = "one plain text of a few words", "something else entirely, about other things", "a third of its own kind"
    docs = spark.createDataFrame([(1, one), (2, one), (2, two), (3, two), (2, three), (2, three)], "doc_id int, text string")
    assert sorted(map(tuple, simhash.keep_one_per_group(docs).collect())) == sorted([(1, one), (2, two), (2, three)])


def test_components_of_a_long_chain_and_of_no_links(spark):
    chain = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = graph.connected_components(chain)
    assert found.count() == 201 and found.where("root != 0").isEmpty()
    assert graph.connected_components(chain.where("a IS NULL")).isEmpty()
