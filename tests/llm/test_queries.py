"""The results of the named corpus queries, compared with plain Python over odd documents."""

import re
from binascii import crc32
from collections import Counter
from hashlib import sha256

import pytest
import xxhash

from farebox.llm import queries

SPACE = r"[^\x20\x09-\x0D]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "odd")


@pytest.fixture(scope="module")
def documents(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def rows(found, *columns):
    return {r[0]: tuple(r)[1:] for r in found.select("doc_id", *columns).collect()}


def test_near_duplicate_groups(spark, folder, documents):
    def fingerprint(text):
        words = re.findall(SPACE, lower(text))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {doc: fingerprint(text) for doc, text in documents.items()}
    least = {p: min(d for d, q in prints.items() if q == p) for p in set(prints.values())}
    changed = True
    links = [(a, b) for a in least for b in least if a < b and (a ^ b).bit_count() <= 3]
    while changed:
        changed = False
        for a, b in links:
            if least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    assert rows(queries.near_duplicate_groups(spark, folder), "fingerprint", "component_id") == {
        doc: (f"{p:016x}", least[p]) for doc, p in prints.items()}


def test_document_secrets(spark, folder, documents):
    rules = [("assign", r"(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
                        r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 8), ("access", "(AKIA[A-Z0-9]+)", 16), ("hex", "([0-9a-f]+)", 32)]

    def expected(text):
        found = [[(m.start(), i, m.end()) for m in re.finditer(rule, text) if len(m[1]) >= least] for i, (_, rule, least) in enumerate(rules)]
        joined = ",".join(f"{rules[i][0]}:{a}:{b}" for a, i, b in sorted(sum(found, [])))
        return *map(len, found), sha256(joined.encode()).hexdigest()

    found = rows(queries.document_secrets(spark, folder), "n_assign", "n_access", "n_hex", "base_sha256")
    assert found == {doc: expected(text) for doc, text in documents.items()} and any(n for n, *_ in found.values())


def test_document_toxicity(spark, folder, documents):
    found = rows(queries.document_toxicity(spark, folder), "held_out", "score", "predicted")
    assert found.keys() == documents.keys()
    for doc, (held_out, score, predicted) in found.items():
        assert held_out == (crc32(str(doc).encode()) % 5 == 0) and 0 <= score <= 1 and predicted == (score >= 0.5)


def test_document_shards(spark, folder, documents):
    found = rows(queries.document_shards(spark, folder), "size", "text_crc32", "law", "shard", "slot", "grown_shard")
    assert {d: r[:3] for d, r in found.items()} == {d: (len(t.encode()) + 1, crc32(t.encode()), "bytes") for d, t in documents.items()}
    slots, sizes = {}, Counter()
    for size, _, _, shard, slot, grown in found.values():
        slots.setdefault(shard, []).append(slot)
        sizes[shard] += size
        assert grown is None
    assert sorted(slots) == list(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) < 1.05 * min(sizes.values())


def test_document_licenses(spark, folder, documents):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

    def expected(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places] or [None]
        return len(words), len(places), min(starts), max(starts), ",".join(sorted({label for _, label in places}))

    found = rows(queries.document_licenses(spark, folder), "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert found == {doc: expected(text) for doc, text in documents.items()} and any(n for _, n, *_ in found.values())


def test_document_quality(spark, folder, documents):
    def expected(text):
        words, seen, repeated = re.findall(SPACE, text), set(), 0
        for line in text.split("\n"):
            repeated += bool(re.search(SPACE, line)) and line in seen
            seen.add(line)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered), failed

    found = rows(queries.document_quality(spark, folder), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    assert {doc: r[:6] for doc, r in found.items()} == {doc: expected(text) for doc, text in documents.items()}
    assert not any(kept and failed for *_, failed, kept in found.values()) and any(kept for *_, kept in found.values())


def test_conversation_digests(spark, folder):
    turns = spark.read.parquet(f"{folder}/conversations.parquet")
    told = {}
    for r in sorted(turns.where("turn IS NOT NULL AND role IS NOT NULL").dropDuplicates(["conv_id", "turn"]).collect(), key=lambda r: r.turn):
        told.setdefault(r.conv_id, []).append((r.turn, r.role, r.text or ""))
    made = spark.createDataFrame([(c, *t) for c, ts in told.items() for t in ts], "conv_id bigint, turn int, role string, text string")
    digest = lambda text: sha256(text.encode()).hexdigest()
    expected = {}
    for conv, ts in told.items():
        learned = "".join(text for _, role, text in ts if role == "assistant")
        expected[conv] = (len(ts), digest("".join(f"{role}\n{text}\n" for _, role, text in ts)), len(learned), digest(learned))
    assert {r[0]: tuple(r)[1:5] for r in queries.conversation_digests(made).collect()} == expected
