"""The documents that match each query text best by their words, with whole-number scores.

Many documents hold the same words of the queries equally often: copies, pages from one template,
and texts that share a few common words only.  So scoring goes by class:

1. Every document is reduced to its bag: how often it holds each word of the queries.
2. Documents with the same bag and the same length allowance form a class: Spark brings them
   together by hash and compares the bags themselves.  Of a class only the first few ids can be
   among the best, so only these are kept.
3. Every class is scored once against every query, and its members are put back in order of id.

Query texts are taken in blocks of bounded size, each with a pass of its own over the documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.storage import stored
from farebox.llm.words import each, split_words

#: Query texts are searched for in blocks of about this many bytes, which every task holds.
BLOCK_BYTES = 1 << 20
#: Numbers in the table of words by classes that is scored at once.
CELLS = 1 << 21

#: How far a document's length lowers the worth of its words, in hundredths, and how fast a repeated word gains less.
LENGTH_SHARE, SATURATION = 25, 12


def item_blocks(items: DataFrame) -> Iterator[list]:
    """The rows (``item``, ``text``) of the queries in blocks of bounded size."""
    items = stored(items.where("text IS NOT NULL"), "items")
    blocks = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES) + 1
    for block in range(blocks):
        if rows := items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).orderBy("item", "text").collect():
            yield rows


def count_bags(docs: DataFrame, words: dict[bytes, int]) -> DataFrame:
    """Per document (``doc``, ``text``): ``n`` words in all, and its ``bag`` as pairs of word number and count."""

    def count(batches):
        for batch in batches:
            sizes, bags = [], []
            for text in each(batch.column(1)):
                found = split_words((text or "").encode())
                numbers = np.fromiter(map(words.get, found, repeat(len(words))), np.int32, len(found))
                held, times = np.unique(numbers, return_counts=True)
                known = held < len(words)
                sizes.append(len(found))
                bags.append(np.stack([held, times], axis=1)[known].astype(np.int32).tobytes())
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())], ["doc", "n", "bag"])

    return docs.select("doc", "text").mapInArrow(count, f"doc {docs.schema['doc'].dataType.simpleString()}, n bigint, bag binary")


def documents_with(bags: DataFrame, n_words: int) -> np.ndarray:
    """How many documents hold each of the ``n_words`` words."""

    def add_up(batches):
        total = np.zeros(n_words, np.int64)
        for batch in batches:
            pairs = np.frombuffer(b"".join(each(batch.column(0))), np.int32).reshape(-1, 2)
            total += np.bincount(pairs[:, 0], minlength=n_words)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held.astype(np.int32)), pa.array(total[held])], ["word", "docs"])

    counts = np.zeros(n_words, np.int64)
    for word, docs in bags.select("bag").mapInArrow(add_up, "word int, docs bigint").groupBy("word").agg(F.sum("docs")).collect():
        counts[word] = docs
    return counts


def rank_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                   item_text_col: str = "text", best: int = 20) -> DataFrame:
    """For every item the ``best`` documents by score, as ``item_col``, ``rank`` (from 1), ``id_col`` and ``score``.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z as a-z.  A rare word
    weighs more than a common one, its second occurrence counts less than its first, and long
    documents must hold words more often.  Equal scores go by ascending id, null ids last.
    Documents without a word of the item are left out, so an item may have fewer rows or none.
    Null texts have no words.  Every row is a document or an item of its own, also where rows or
    ids repeat; other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    names = {"item": item_col, "rank": "rank", "doc": id_col, "score": "score"}
    item_type = items.schema[item_col].dataType.simpleString()
    ranked = [_rank_block(docs, rows, best, item_type)
              for rows in item_blocks(items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")))]
    if not ranked:
        ranked = [docs.sparkSession.createDataFrame([], f"item {item_type}, rank int, doc {docs.schema['doc'].dataType.simpleString()}, score bigint")]
    return reduce(DataFrame.unionByName, ranked).select(*[F.col(c).alias(name) for c, name in names.items()])


def _rank_block(docs: DataFrame, rows: list, best: int, item_type: str) -> DataFrame:
    counted = [Counter(split_words(r.text.encode())) for r in rows]
    words = {w: i for i, w in enumerate(sorted(set().union(*counted)))}
    bags = stored(count_bags(docs, words), "bags")
    n_docs, n_words = bags.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in documents_with(bags, len(words))], np.int64)
    wanted = [(np.array([words[w] for w in c], np.int64), np.array(list(c.values()), np.int64)) for c in counted]

    allowance = F.expr(f"{100 - LENGTH_SHARE} + ({LENGTH_SHARE} * n * {n_docs}L) div {max(1, n_words or 0)}L")
    same = ["bag", "allowance"]
    place = F.row_number().over(Window.partitionBy(*same).orderBy(F.col("doc").asc_nulls_last()))
    classes = (bags.where(F.length("bag") > 0).select("doc", "bag", allowance.alias("allowance"))
               .withColumn("place", place).where(F.col("place") <= best)
               .groupBy(*same).agg(F.array_sort(F.collect_list(F.struct("place", "doc"))).alias("members")))

    def best_classes(batches):
        for batch in batches:
            # Of equal scores the class with the smallest id comes first, and brings one of the best documents.
            members = batch.column(2)
            first = pc.struct_field(pc.list_element(members, 0), "doc")
            turn = np.empty(len(batch), np.int64)
            turn[pc.sort_indices(first)] = np.arange(len(batch))
            allowed, step = batch.column(1).to_numpy(), max(1, CELLS // max(1, len(words)))
            places, scores = ([np.zeros(0, np.int64)] * len(wanted) for _ in range(2))
            for at in range(0, len(batch), step):
                worth = word_scores(batch.column(0).slice(at, step), allowed[at:at + step], weights)
                for item, (numbers, times) in enumerate(wanted):
                    score = times @ worth[numbers]
                    found = np.flatnonzero(score)
                    place, score = np.append(places[item], at + found), np.append(scores[item], score[found])
                    chosen = np.lexsort((turn[place], -score))[:best]
                    places[item], scores[item] = place[chosen], score[chosen]
            numbers = np.repeat(np.arange(len(wanted), dtype=np.int32), [len(p) for p in places])
            yield pa.record_batch([pa.array(numbers), pa.array(np.concatenate(scores)), members.take(pa.array(np.concatenate(places)))],
                                  ["number", "score", "members"])

    member = classes.schema["members"].dataType.simpleString()
    scored = classes.select("bag", "allowance", "members").mapInArrow(best_classes, f"number int, score bigint, members {member}")
    order = Window.partitionBy("number").orderBy(F.desc("score"), F.col("doc").asc_nulls_last())
    ranked = (scored.select("number", "score", F.explode("members.doc").alias("doc"))
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best))
    items = docs.sparkSession.createDataFrame([(i, r.item) for i, r in enumerate(rows)], f"number int, item {item_type}")
    return ranked.join(F.broadcast(items), "number").select("item", "rank", "doc", "score")


def word_scores(bags: pa.Array, allowance: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """What each word adds to a query's score in each class: a table of words by classes."""
    pairs = np.frombuffer(b"".join(each(bags)), np.int32).reshape(-1, 2).astype(np.int64)
    sizes = np.fromiter((len(b) // 8 for b in each(bags)), np.int64, len(bags))
    owner, (word, times) = np.repeat(np.arange(len(bags)), sizes), pairs.T
    table = np.zeros((len(weights), len(bags)), np.int64)
    table[word, owner] = weights[word] * (1_000_000_000 * times // (1000 * times + SATURATION * allowance[owner]))
    return table
