import random

from pyspark.sql import functions as F

from farebox.llm import chat

TREE = "tree_id string, message_id int, parent_id int, role string, text string, score double"


def test_any_text_comes_back_and_only_answers_are_learned(spark):
    """Texts are made up of pieces of control strings."""
    rng = random.Random(8)
    bits = ["<|im_end|>", "<|im_start|>", "<|im_sep|>", "\\", "<", "|", "[INST]", "[/INST]", "</s>", "<<SYS>>", "\n", "é😀", " a "]
    turns = [(c, t, rng.choice(["user", "assistant", "system", None]), rng.choice([None, "", "".join(rng.choices(bits, k=9))]))
             for c in range(60) for t in range(rng.randint(1, 9))]
    frame = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    text = F.col("conversation")
    rows = chat.format_trees(chat.as_tree(frame)).select(
        "tree_id", "conversation", chat.read_turns(text).alias("turns"), chat.learned_text(text, F.col("loss_spans")).alias("learned")).collect()
    assert len(rows) == 60
    for r in rows:
        given = [(role or "", text or "") for c, _, role, text in turns if c == r.tree_id]
        assert [tuple(t) for t in r.turns] == given
        assert r.learned == "".join(text for role, text in given if role == "assistant")
        assert r.conversation.count("<|im_start|>") == len(given) and "[INST]" not in r.conversation


def test_branches_rank_by_score(spark):
    rows = [("t", 1, None, "user", "q", None), ("t", 2, 1, "assistant", "weak", 0.1), ("t", 3, 1, "assistant", "good", 0.9),
            ("t", 4, 3, "user", "more", 0.5), ("t", 4, 3, "user", "repeated id", 0.5), ("u", 5, 77, "user", "answers nothing known", None),
            ("loop", 1, 2, "user", "a", 1.0), ("loop", 2, 1, "user", "b", 1.0), ("loop", 3, 1, "user", "c", 1.0),
            (None, 1, None, "user", "no tree", 1.0), ("t", None, 1, "user", "no id", 1.0)]
    trees = spark.createDataFrame(rows, TREE)
    found = {(r.tree_id, r.branch_rank): r.conversation for r in chat.format_trees(trees).collect()}
    assert set(found) == {("t", 1), ("t", 2), ("u", 1)}
    assert "good" in found["t", 1] and "more" in found["t", 1] and "weak" in found["t", 2]
    assert [r.tree_id for r in chat.format_trees(trees, best=1).orderBy("tree_id").collect()] == ["t", "u"]
    assert chat.format_trees(trees.limit(0)).count() == 0


def test_long_conversations(spark):
    turns = spark.range(300).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"), F.col("id").cast("string").alias("text"))
    row = chat.format_trees(chat.as_tree(turns)).select(chat.read_turns(F.col("conversation")).alias("t")).first()
    assert [t.text for t in row.t] == [str(i) for i in range(300)]
