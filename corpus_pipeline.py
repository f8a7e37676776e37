"""From raw documents to token ids, in stages that each work on all that the last one kept.

``STAGES`` lists the stages.  A stage takes the session, the documents and the folder with the
tables that it learns from (``labels``, ``benchmark``).  All but the last return the columns of
the documents.  ``run`` stores the result of each stage as Parquet before the next one reads
it, so that a lost executor costs at most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import decontaminate, pieces, quality_rules, secret_scan, simhash
from farebox.llm.queries import table, tokenizer_model
from farebox.llm.storage import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the basic check or a learned quality rule rejects."""
    return quality_rules.keep_good(docs, table(spark, folder, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontaminate.drop_leaks(docs, table(spark, folder, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts and count the characters again; every document stays."""
    clean = secret_scan.redact(docs)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add token ids, checked by decoding them.

    The workers still hold memory from earlier stages, so fewer words are remembered.
    """
    return pieces.encode_documents(docs, tokenizer_model(spark), cached_words=200_000)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "stage")
    return docs
