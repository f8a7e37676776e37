import os

import pytest

LONG = "word another third " * 20_000


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null ids and texts, empty and very long texts, repeated rows, and columns that operators use themselves."""
    rows = [
        (1, "one plain text of a few words", "a"), (2, "one plain text of a few words", None), (2, "one plain text of a few words", None),
        (3, None, "b"), (4, "", "b"), (5, LONG, "c"), (None, "a text without an id", "c"), (6, "\n\t  ", ""), (7, "é😀 ▁ <s>\x00", "d"),
    ]
    names = ["row", "stats", "found", "blob", "text_hash", "root", "secret_spans", "size", "id", "key"]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    from pyspark.sql import functions as F
    return docs.select("*", *[F.lit("kept").alias(n) for n in names])


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="session")
def texts(spark, sf_small):
    """Ordinary documents as (id, text)."""
    return [tuple(r) for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()]
