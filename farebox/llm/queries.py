"""The corpus operations applied to a folder of tables (``documents``, ``labels`` and others).

Each function takes a SparkSession and the folder and returns the operation's whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import (
    chat, decontaminate, lexical_search, licenses, pieces, quality_rules, repeats, secret_scan, sharding, simhash, spelling, token_counts, toxicity,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint in hexadecimal and its group of near copies."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per basic kind, a digest of those, and all spans."""
    found = secret_scan.scan(table(spark, folder, "documents").select("doc_id", "text"))
    spans, kinds = F.col("secret_spans"), [r.kind for r in secret_scan.BASE_RULES]
    found_kinds = F.col("secret_spans.kind")
    counts = [(F.size(found_kinds) - F.size(F.array_remove(found_kinds, k))).cast("bigint").alias(f"n_{k}") for k in kinds]
    base = secret_scan.digest(F.filter(spans, lambda s: s["kind"].isin(kinds)))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), secret_scan.digest(spans).alias("spans"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, learned from the labels of four fifths of the ids."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit(docs, table(spark, folder, "labels"), where=~held_out)
    return model.score(docs).select("doc_id", held_out.alias("held_out"), "score",
                                    (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text statistics and whether the learned quality rules keep it."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    judged = quality_rules.judge(docs, quality_rules.fit(docs, table(spark, folder, "labels")))
    return judged.select("doc_id", *[F.col("text_stats")[c].alias(c) for c in quality_rules.COUNTS],
                         "base_failed", "kept", "rejected_by")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document, with a score: 1 for a notice, a half for a phrase alone."""
    found = licenses.scan(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "licenses.*")
    starts, phrases, notices = F.col("places.word"), F.col("places.label"), F.col("matches.label")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(phrases).alias("base_labels"), joined(F.concat(phrases, notices)).alias("labels"),
        F.when(F.size("matches") > 0, 1.0).when(F.size("places") > 0, 0.5).otherwise(0.0).alias("score"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain conversations (``conv_id``, ``turn``, ``role``, ``text``) and digest what is read back."""
    formatted = chat.format_trees(chat.as_tree(turns))
    text = F.col("conversation")
    back = formatted.select("tree_id", text, chat.read_turns(text).alias("turns"), chat.learned_text(text, F.col("loss_spans")).alias("learned"))
    all_turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        F.col("tree_id").alias("conv_id"), F.size("turns").cast("bigint").alias("n_turns"), F.sha2(all_turns, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length(text).cast("bigint").alias("formatted_chars"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage and where it stands."""
    return decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def tokenizer_model(spark: SparkSession, path: str | None = None) -> pieces.PieceModel:
    """The SentencePiece model at ``path``, or the one in the folder that ``TOKENIZER_DIR`` names."""
    return pieces.read_model(spark, path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids, checked by decoding them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = pieces.encode_documents(docs, tokenizer_model(spark))
    return found.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "round_trip", "verified")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens every document has."""
    docs = table(spark, folder, "documents")
    return docs.select("doc_id", token_counts.count_tokens("text", tokenizer_model(spark)).alias("n_tokens"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes."""
    docs = table(spark, folder, "documents")
    placed = sharding.assign_shards(docs, ["source", "lang", "n_chars"], shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def spelling_forms(docs: DataFrame) -> DataFrame:
    """The prevailing spelling of every word of seven or more letters that occurs twice or more."""
    return spelling.group_variants(spelling.count_words(docs))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps once passages of 50 words from earlier documents are cut out."""
    found = repeats.drop_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their words."""
    return lexical_search.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
