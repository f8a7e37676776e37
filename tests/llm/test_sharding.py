import pytest
from pyspark.sql import functions as F

from farebox.llm import sharding


def sizes(placed):
    rows = placed.collect()
    out = {}
    for r in rows:
        out.setdefault(r.shard, []).append(r)
    for members in out.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
    return {shard: sum(r.size for r in members) for shard, members in out.items()}


def test_shards_have_equal_bytes_and_keep_copies_together(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    placed = sharding.assign_shards(docs, ["source", "lang", "n_chars"], shards=8)
    found = sizes(placed)
    assert len(found) == 8 and max(found.values()) < 1.01 * min(found.values())
    texts = docs.join(placed, "doc_id").groupBy("text").agg(F.countDistinct("shard").alias("n"))
    assert texts.where("n > 1").isEmpty() and placed.count() == docs.count()


def test_copies_larger_than_a_shard_are_spread(spark):
    text = F.when(F.col("id") % 3 == 0, "one text that a third of all rows hold").otherwise(F.concat(F.lit("text "), F.col("id").cast("string")))
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), text.alias("text"))
    found = sizes(sharding.assign_shards(docs, ["doc_id"], shards=8))
    assert len(found) == 8 and max(found.values()) < 1.03 * min(found.values())


def test_odd_documents_and_target_bytes(odd_documents, spark):
    placed = sharding.assign_shards(odd_documents, ["source"], shards=3)
    assert placed.count() == odd_documents.count() and sum(sizes(placed).values()) > 0
    assert sharding.assign_shards(odd_documents.limit(0), ["source"], shards=3).count() == 0
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.lpad(F.col("id").cast("string"), 99, "x").alias("text"))
    assert set(sizes(sharding.assign_shards(docs, ["doc_id"], target_bytes=25_000))) == {0, 1, 2, 3}


def test_written_shards_hold_their_documents(spark, tmp_path):
    docs = spark.range(100).select(F.col("id").alias("doc_id"), F.concat(F.lit("t"), F.col("id").cast("string")).alias("text"))
    placed = sharding.assign_shards(docs, ["doc_id"], shards=4)
    sharding.write_shards(docs, placed, str(tmp_path / "shards"), rows_per_file=10)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.select("doc_id", "shard", "slot").exceptAll(placed.select("doc_id", "shard", "slot")).isEmpty() and back.count() == 100


def test_an_outlier_does_not_make_a_dimension_wide(spark):
    # ``narrow`` is 0 but for one row; ``wide`` is spread evenly.
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.lpad(F.col("id").cast("string"), 5, "0")).alias("text"),
                                    F.when(F.col("id") == 7, 1e9).otherwise(0.0).alias("narrow"), F.pmod(F.col("id") * 7, F.lit(4000)).alias("wide"))
    placed = sharding.assign_shards(docs, ["narrow", "wide"], shards=4).join(docs, "doc_id")
    ends = placed.groupBy("shard").agg(F.min("wide").alias("low"), F.max("wide").alias("high")).orderBy("low").collect()
    assert len(ends) == 4 and all(a.high < b.low for a, b in zip(ends, ends[1:]))


@pytest.mark.parametrize("shards", [1, 5, 2000])
def test_any_number_of_shards(spark, shards):
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.lpad(F.col("id").cast("string"), 20, "x").alias("text"), (F.col("id") % 100).alias("group"))
    found = sizes(sharding.assign_shards(docs, ["doc_id", "group"], shards=shards))
    assert len(found) == shards and max(found.values()) <= 1.4 * min(found.values())
