import corpus_pipeline
from pyspark.sql import functions as F

from farebox.llm import secret_scan, simhash


def test_every_stage_takes_effect(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    done = corpus_pipeline.run(spark, sf_small)
    kept = done.select(*docs.columns).cache()
    assert 0 < kept.count() < docs.count() and done.where("token_ids IS NULL OR NOT round_trip").isEmpty()
    groups = simhash.near_duplicates(docs.join(kept.select("doc_id"), "doc_id"))
    assert groups.select("component_id").distinct().count() == kept.count()
    assert secret_scan.scan(kept).where(F.size("secret_spans") > 0).isEmpty()
    assert kept.where(F.length("text") != F.col("n_chars")).isEmpty()


def test_odd_and_empty_documents_pass_every_stage(spark, sf_small, odd_documents):
    for docs in (odd_documents, odd_documents.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            after = stage(spark, docs, sf_small)
            assert set(docs.columns) <= set(after.columns) and after.count() <= docs.count(), name
            if name != "quality rules":
                assert after.count() > 0 or docs.isEmpty(), name
