"""Quality rules learned from labelled documents, as an ordered list of readable conditions.

Sequential covering learns one rule at a time: it adds the threshold that best separates the
remaining bad documents from the good ones until the rule is clean, prunes conditions that
don't help on documents set aside, and removes what the rule covers.  A rule is kept only if
it is precise on the documents set aside, so ordinary documents stay.  The list becomes one
Spark conditional expression: the first rule that holds rejects a document, and a document
that no rule covers is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.labelled import labelled_sample
from farebox.llm.words import each

MAX_LABELLED = 20_000
MIN_WORDS = 50

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATIOS = ("mean_word_chars", "symbol_share", "dup_line_share", "repeat_share", "capital_share", "digit_share",
          "mark_share", "bare_word_share", "distinct_share", "words_per_line")
STATISTICS = "struct<" + ",".join([f"{c}:bigint" for c in COUNTS] + [f"{c}:double" for c in RATIOS]) + ">"

SYMBOLS = list(b"#*$%&|<>")
SPACES = list(b" \t\n\r\x0b\x0c")
MARKS = list(b"!?.,;:")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a 3-word window found twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(windows) == len(set(windows)):
        return 0
    seen, repeated = set(), set()
    for window in windows:
        (repeated if window in seen else seen).add(window)
    covered, end = 0, 0
    for i, window in enumerate(windows):
        if window in repeated:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def text_statistics(text: bytes | None) -> tuple:
    """``COUNTS`` and ``RATIOS`` of a UTF-8 text; null and empty texts have zeros throughout.

    Words end at ASCII white space.  Characters are code points.
    """
    text = text or b""
    words = text.split()
    if not words:
        symbols = sum(map(text.count, map(bytes, ([s] for s in SYMBOLS))))
        return (0, 0, symbols, 0, 0) + (0.0,) * len(RATIOS)
    byte = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    chars = int(len(text) - byte[0x80:0xC0].sum() - byte[SPACES].sum())
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    n, symbols, dup_lines, repeats = len(words), int(byte[SYMBOLS].sum()), len(lines) - len(set(lines)), repeated_words(words)
    capitals, small = int(byte[65:91].sum()), int(byte[97:123].sum())
    return (n, chars, symbols, dup_lines, repeats,
            chars / n, symbols / n, dup_lines / len(lines), repeats / n, capitals / max(1, capitals + small),
            int(byte[48:58].sum()) / chars, int(byte[MARKS].sum()) / n, words.count(b"|") / n, len(set(words)) / n, n / len(lines))


def statistics(text: Column | str) -> Column:
    """``text_statistics`` of a text column, as a struct."""
    names = COUNTS + RATIOS
    types = [pa.int64()] * len(COUNTS) + [pa.float64()] * len(RATIOS)

    @F.arrow_udf(STATISTICS)
    def describe(texts: pa.Array) -> pa.Array:
        columns = list(zip(*map(text_statistics, each(texts.cast(pa.binary()))))) or [()] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return describe(text)


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"

    def column(self, stats: Column) -> Column:
        value = stats[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return (values[self.feature] > self.threshold) == self.above


@dataclass(frozen=True)
class Rule:
    """Rejects the documents for which all conditions hold."""

    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))

    def column(self, stats: Column) -> Column:
        out = F.lit(True)
        for c in self.conditions:
            out = out & c.column(stats)
        return out

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return np.all([c.holds(values) for c in self.conditions], axis=0)


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, most: int) -> Rule | None:
    """Add the threshold with the highest information gain until no good document is covered."""
    covered, chosen = np.ones(len(bad), bool), []
    while len(chosen) < most and (covered & ~bad).any():
        before = bad[covered].mean()
        best, best_gain = None, 1e-9
        for name, column in values.items():
            for threshold in np.unique(np.quantile(column[covered], np.linspace(0, 1, 65)[:-1])):
                over = covered & (column > threshold)
                for above, now in ((True, over), (False, covered & ~over)):
                    if hits := int((now & bad).sum()):
                        gain = hits * (np.log2(hits / now.sum()) - np.log2(before))
                        if gain > best_gain:
                            best, best_gain = Condition(name, above, float(threshold)), gain
        if best is None:
            break
        column = values[best.feature]
        below, above = column[covered & (column <= best.threshold)], column[covered & (column > best.threshold)]
        if len(below) and len(above):  # halfway between the rows that it tells apart
            best = Condition(best.feature, best.above, float(below.max() + above.min()) / 2)
        chosen.append(best)
        covered &= best.holds(values)
    return Rule(tuple(chosen)) if chosen else None


def _prune(rule: Rule, values: dict[str, np.ndarray], bad: np.ndarray) -> tuple[Rule, int, int]:
    """The rule's best beginning on other documents, with the bad and good documents it covers."""
    best = None
    for k in range(len(rule.conditions), 0, -1):
        short = Rule(rule.conditions[:k])
        now = short.holds(values)
        hits, misses = int((now & bad).sum()), int((now & ~bad).sum())
        worth = (hits - misses) / max(1, hits + misses), hits
        if best is None or worth > best[0]:
            best = worth, short, hits, misses
    return best[1:]


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95, least: int = 3,
                most_rules: int = 12, most_conditions: int = 4) -> list[Rule]:
    """Rules that cover bad documents, the first learned first.

    Two thirds of the rows grow a rule and the rest prune it.  A rule must cover ``least`` bad
    documents of the rest, with at least ``precision`` of all it covers there being bad;
    learning ends at the first rule that doesn't.  Without bad or good rows there are no rules.
    """
    aside = np.arange(len(bad)) % 3 == 2
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    while len(rules) < most_rules:
        grow, prune = left & ~aside, left & aside
        if not bad[grow].any() or bad[grow].all():
            break
        rule = _grow({k: v[grow] for k, v in values.items()}, bad[grow], most_conditions)
        if rule is None:
            break
        rule, hits, misses = _prune(rule, {k: v[prune] for k, v in values.items()}, bad[prune])
        if hits < least or hits < precision * (hits + misses):
            break
        rules.append(rule)
        left &= ~rule.holds(values)
    return rules


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
        text_col: str = "text", most: int = MAX_LABELLED) -> list[Rule]:
    """Learn rules from at most ``most`` labelled documents; label 0 marks a bad one.

    Documents that ``fails_basics`` rejects anyway teach nothing and are left out.
    """
    sample = labelled_sample(docs, labels, label_col, most, id_col, text_col)
    # Filtered here, as Spark would compute the statistics once more for a filter, in Python workers of their own.
    rows = sample.select("id", "label", statistics("text").alias("stats")).select("id", "label", "stats.*").toPandas()
    shuffled = rows[~fails_basics(rows)].sort_values("id", kind="stable").sample(frac=1, random_state=7)
    return learn_rules({c: shuffled[c].to_numpy() for c in RATIOS}, shuffled["label"].to_numpy() == 0)


def fails_basics(stats: Column) -> Column:
    """Fewer than 50 words, or over half of the words in repeated 3-word windows."""
    return (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > 50 * stats["n_words"])


def rejecting_rule(stats: Column, rules: list[Rule]) -> Column:
    """The first rule that holds, in words; null where none does."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        out = F.when(rule.column(stats), F.lit(str(rule))).otherwise(out)
    return out


def judge(docs: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """``docs`` with ``text_stats``, ``base_failed``, ``rejected_by`` and ``kept``, replacing columns so named.

    Null and empty texts have no words and fail the basic check.
    """
    stats = F.col("text_stats")
    return (docs.withColumn("text_stats", statistics(text_col)).withColumn("base_failed", fails_basics(stats))
            .withColumn("rejected_by", rejecting_rule(stats, rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull()))


def keep_good(docs: DataFrame, labels: DataFrame, text_col: str = "text", **fitting) -> DataFrame:
    """The documents that pass the basic check and every learned rule, with their own columns."""
    rules = fit(docs, labels, text_col=text_col, **fitting)
    stats = F.col("stats")
    judged = docs.select(F.struct("*").alias("row"), statistics(text_col).alias("stats"))
    return judged.where(~fails_basics(stats) & rejecting_rule(stats, rules).isNull()).select("row.*")
