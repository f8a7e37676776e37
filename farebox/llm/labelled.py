"""A bounded sample of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import stored


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, most: int,
                    id_col: str = "doc_id", text_col: str = "text", where: Column | None = None) -> DataFrame:
    """At most ``most`` labelled documents as stored columns ``id``, ``text`` and ``label`` (0 or 1).

    The rows with the smallest hashes of their ids are taken, so that the same tables give the
    same sample.  Null labels and ids are left out, and ``where`` limits the labels further.  The
    chosen ids are few enough to broadcast; the documents are read once and not shuffled.
    """
    chosen = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    if where is not None:
        chosen = chosen.where(where)
    chosen = (chosen.groupBy(F.col(id_col).alias("id")).agg(F.max((F.col(label_col) > 0).cast("double")).alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(most))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return stored(texts.join(F.broadcast(chosen), "id"), "labelled")
