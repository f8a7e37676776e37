"""Training conversations from reply trees.

Assistants are often trained on trees: several people answer the same message, and the
answers get answers.  Every path from the first message to a leaf is one conversation.
Self-joins that double their reach enumerate the paths in as many rounds as the longest one
has binary digits.  Branches are ranked by score, and each chosen path is formatted as one
text with marked turns and a loss mask over what the assistant says.

Control strings inside a message could pass for marks, or for those of other chat formats.
A backslash after their first character makes them plain text, and reading takes it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.storage import stored

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Control strings of common chat formats, behind their first character.
CONTROLS = r"(\|(?:im_start|im_sep|im_end|endoftext|system|user|assistant|end)\|>|/?s>|<SYS>>|</SYS>>|/?INST\])"
TREE, MESSAGE = ["tree_id"], ["tree_id", "message_id"]


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROLS, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROLS, r"$1$2$3")


def as_tree(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Rows of plain conversations as reply trees in which each turn answers the one before.

    Turns are ordered by ``turn_col``, nulls first; equal ones by role and text, so that
    repeated rows stay as turns of their own.  Rows without a conversation are left out.
    """
    order = Window.partitionBy("tree_id").orderBy(turn_col, "role", "text")
    rows = turns.where(F.col(conv_col).isNotNull()).withColumn("tree_id", F.col(conv_col))
    at = F.row_number().over(order).cast("bigint")
    return rows.select("tree_id", at.alias("message_id"), "role", "text").withColumn(
        "parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1)).withColumn("score", F.lit(0.0))


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every message on the way from each leaf (``leaf_id``, ``distance`` 0) up to the first message.

    A message whose parent is null or missing begins a tree.  Replies that answer each other
    in a circle have no beginning and give no path.
    """
    replies = messages.select(*MESSAGE, "parent_id", "score")
    known = replies.select("tree_id", F.col("message_id").alias("parent_id"))
    up = stored(replies.join(known, ["tree_id", "parent_id"]).select(*MESSAGE, F.col("parent_id").alias("up")), "replies")
    answered = up.select("tree_id", F.col("up").alias("message_id")).distinct()
    first = replies.join(up, MESSAGE, "left_anti").select(*MESSAGE, F.lit(True).alias("first"))
    leaves = replies.join(answered, MESSAGE, "left_anti")
    paths = stored(leaves.select(*MESSAGE, F.col("message_id").alias("leaf_id"), F.lit(0).cast("bigint").alias("distance")), "paths")
    longest = up.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    reach = 1
    while reach <= longest and not up.isEmpty():
        further = paths.join(up, MESSAGE).select(
            "tree_id", F.col("up").alias("message_id"), "leaf_id", (F.col("distance") + reach).alias("distance"))
        paths = stored(paths.unionByName(further), "paths")
        next_up = up.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("next"))
        up = stored(up.join(next_up, ["tree_id", "up"]).select(*MESSAGE, F.col("next").alias("up")), "replies")
        reach *= 2
    whole = paths.join(first, MESSAGE).select("tree_id", "leaf_id")
    return paths.join(whole, ["tree_id", "leaf_id"], "left_semi")


def format_trees(messages: DataFrame, best: int | None = None) -> DataFrame:
    """One formatted conversation per reply path: the ``best`` of each tree, or all.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and
    ``score``.  Branches rank by the mean score of their messages, highest first, then by
    leaf; a null score counts as 0.  Returns ``tree_id``, ``leaf_id``, ``branch_rank``,
    ``conversation`` and ``loss_spans``: where the assistant's texts stand in it, in code
    points.  Null roles and texts count as empty.  Messages without a tree or an id are left
    out; of several with the same id, the smallest counts.
    """
    row = F.struct("parent_id", F.coalesce("score", F.lit(0.0)).alias("score"), "role", "text")
    known = stored(messages.where(F.col("tree_id").isNotNull() & F.col("message_id").isNotNull())
                   .groupBy(*MESSAGE).agg(F.min(row).alias("row")).select(*MESSAGE, "row.*"), "messages")
    paths = reply_paths(known)
    branches = paths.join(known.select(*MESSAGE, "score"), MESSAGE).groupBy("tree_id", "leaf_id").agg(F.avg("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id"))
    ranked = branches.withColumn("branch_rank", rank)
    if best is not None:
        ranked = ranked.where(F.col("branch_rank") <= best)
    turn = F.struct((-F.col("distance")).alias("at"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = (paths.join(known.select(*MESSAGE, "role", "text"), MESSAGE).groupBy("tree_id", "leaf_id")
             .agg(F.array_sort(F.collect_list(turn)).alias("turns")))
    return turns.join(ranked, ["tree_id", "leaf_id"]).select(
        "tree_id", "leaf_id", "branch_rank", F.transform("turns", _marked).alias("marked")).select(
        "tree_id", "leaf_id", "branch_rank",
        F.array_join(F.transform("marked", lambda m: F.concat(m["head"], m["text"], m["tail"])), "").alias("conversation"),
        _loss_spans(F.col("marked")).alias("loss_spans"))


def _marked(turn: Column) -> Column:
    return F.struct(F.concat(F.lit(START), escape(turn["role"]), F.lit(MIDDLE)).alias("head"), escape(turn["text"]).alias("text"),
                    F.lit(END + "\n").alias("tail"), (turn["role"] == "assistant").alias("learned"))


def _loss_spans(marked: Column) -> Column:
    kind = "array<struct<start:int,end:int>>"
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(turn["head"])
        end = start + F.length(turn["text"])
        more = F.concat(state["spans"], F.array(F.struct(start.alias("start"), end.alias("end"))))
        return F.struct((end + F.length(turn["tail"])).alias("at"), F.when(turn["learned"], more).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(marked, begin, step, lambda state: state["spans"])


def read_turns(conversation: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation, as they were before formatting."""
    turns = F.split(conversation, r"<\|im_end\|>\n", -1)
    halves = F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.split(F.substr(t, F.lit(len(START) + 1)), r"<\|im_sep\|>", -1))
    return F.transform(halves, lambda h: F.struct(unescape(h[0]).alias("role"), unescape(h[1]).alias("text")))


def learned_text(conversation: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(spans, lambda s: unescape(conversation.substr(s["start"] + 1, s["end"] - s["start"]))), "")
