"""Toxicity scores from gradient-boosted trees over dense features, calibrated by isotonic regression.

The labelled sample is dealt into three shares by a hash of the id.  The first yields a lexicon:
words and word beginnings that are far more frequent in toxic texts.  The second trains the
trees on features of each text: lexicon densities, how close its terms stand to a second-person
pronoun, capitals, punctuation and disguised words.  The third calibrates their output.  Texts
teach the lexicon or the trees, never both, so the trees don't rely on terms learned by heart.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from math import log, log1p

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.labelled import labelled_sample
from farebox.llm.storage import stored
from farebox.llm.words import each

MAX_LABELLED = 20_000
MAX_TERMS = 600
STEMS = (4, 5, 6, 7)
#: Evidence (log of how many times more frequent in toxic texts) from which a term counts as strong.
STRONG = 3.0
WEAK = 1.0

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos "
    "tú ti tu tus usted ustedes vosotros".split())
# Characters commonly written in place of letters.
DISGUISES = str.maketrans("013457@$!|", "oieastasil", "*.-_")
EDGES = " .,;:!?\"'()[]{}<>%&#*$|=+-_/\\~`^"
CACHED_WORDS = 500_000

FEATURES = (
    "strong_terms", "strong_density", "strong_distinct", "weak_terms", "weak_density", "weak_distinct",
    "most_evidence", "pronoun_density", "near_pronoun", "shouted_words", "capitals", "exclamations",
    "questions", "punctuation", "disguised_words", "disguised_terms", "stretched_words", "length",
)


def learn_lexicon(sample: DataFrame, most_terms: int = MAX_TERMS) -> dict[str, float]:
    """Terms of toxic texts and their evidence; a term ending in ``*`` stands for a word's beginning.

    The ``most_terms`` terms with the most evidence over all their texts are taken.
    """
    totals = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = totals.get(1.0, 0), totals.get(0.0, 0)
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    stems = [_stems("words", n) for n in STEMS]
    terms = F.array_distinct(F.concat("words", *stems))
    seen = (sample.select("label", words.alias("words")).select("label", F.explode(terms).alias("term"))
            .groupBy("term").agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("all")))
    evidence = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("all") - F.col("toxic") + 0.5) / (clean + 1))
    chosen = (seen.where(F.col("toxic") >= 3).withColumn("evidence", evidence).where(F.col("evidence") >= WEAK)
              .orderBy(F.desc(F.col("evidence") * F.col("toxic")), "term").limit(most_terms))
    return {r.term: r.evidence for r in chosen.collect()}


def _stems(words: str, n: int) -> Column:
    longer = F.filter(words, lambda w: F.length(w) > n)
    return F.transform(longer, lambda w: F.concat(F.substring(w, 1, n), F.lit("*")))


class Describer:
    """Turns a text into its features, remembering what it found out about each word."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon
        self.known: dict[str, tuple] = {}

    def evidence(self, word: str) -> float:
        return max(self.lexicon.get(word, 0.0), *(self.lexicon.get(word[:n] + "*", 0.0) for n in STEMS if len(word) > n), 0.0)

    def word(self, token: str) -> tuple:
        """Evidence, and whether the token is a pronoun, shouted, disguised, a disguised term, stretched."""
        if (found := self.known.get(token)) is None:
            bare = token.strip(EDGES)
            word = bare.lower()
            evidence, hidden = self.evidence(word), 0.0
            disguised = not bare.isalpha() and any(c.isalpha() for c in bare) and not bare.replace("'", "").isalpha()
            if disguised:
                hidden = self.evidence(word.translate(DISGUISES))
            stretched = len(word) > 3 and re.search(r"([^\W\d])\1\1", word) is not None
            found = (max(evidence, hidden), word in SECOND_PERSON, len(bare) > 1 and bare.isupper(), disguised,
                     hidden > evidence, stretched)
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            self.known[token] = found
        return found

    def features(self, text: str) -> list[float]:
        """The values of ``FEATURES``; all zero for a text without words."""
        tokens = text.split()
        if not tokens:
            return [0.0] * len(FEATURES)
        n, chars = len(tokens), len(text)
        strong = strong_kinds = weak = weak_kinds = pronouns = shouted = disguised = hidden = stretched = 0
        most, terms = 0.0, set()
        for token, times in Counter(tokens).items():
            evidence, person, loud, odd, masked, long = self.word(token)
            if evidence:
                most = max(most, evidence)
                if evidence >= STRONG:
                    strong += times
                    strong_kinds += 1
                    terms.add(token)
                else:
                    weak += times
                    weak_kinds += 1
            pronouns += times * person
            shouted += times * loud
            disguised += times * odd
            hidden += times * masked
            stretched += times * long
        return [
            log1p(strong), strong / n, log1p(strong_kinds), log1p(weak), weak / n, log1p(weak_kinds), most,
            pronouns / n, self.nearness(tokens, terms) if terms and pronouns else 0.0, shouted / n,
            sum(map(str.isupper, text)) / chars if shouted else 0.0, text.count("!") / n, text.count("?") / n,
            sum(map(text.count, ".,;:%&#*$|")) / n, disguised / n, log1p(hidden), stretched / n, log(n),
        ]

    def nearness(self, tokens: list[str], terms: set[str]) -> float:
        """1 when a strong term stands next to a second-person pronoun, less the further apart they are."""
        person = term = None
        closest = len(tokens)
        for i, token in enumerate(tokens):
            if token in terms:
                term = i
            elif self.word(token)[1]:
                person = i
            else:
                continue
            if person is not None and term is not None:
                closest = min(closest, abs(person - term))
        return 1 / max(closest, 1)


def text_features(text: Column | str, lexicon: dict[str, float]) -> Column:
    """The features of a text column as an array; null texts count as empty."""
    describer = Describer(lexicon)

    @F.arrow_udf("array<double>")
    def describe(texts: pa.Array) -> pa.Array:
        return pa.array([describer.features(t or "") for t in each(texts)], pa.list_(pa.float64()))

    return describe(text)


@dataclass
class ToxicityModel:
    """A fitted scorer.  Without examples of both kinds, every score is the share of toxic labels."""

    share: float
    lexicon: dict[str, float]
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame, text_col: str = "text", score_col: str = "score") -> DataFrame:
        """``docs`` with ``score_col`` from 0 to 1, replacing a column of that name.

        Calibrated steps tie many texts; a thousandth of the trees' own probability keeps
        their order within a step.
        """
        if self.trees is None:
            return docs.withColumn(score_col, F.lit(self.share))
        kept = [F.col(c) for c in docs.columns if c != score_col]
        found = docs.select(F.struct(*kept).alias("_row") if kept else F.lit(None).alias("_row"),
                            array_to_vector(text_features(text_col, self.lexicon)).alias("_features"))
        found = _with_margin(self.trees, found)
        found = self.calibration.transform(found)
        score = 0.999 * F.col("_calibrated") + 0.001 * F.col("_margin")
        return found.select("_row.*", F.greatest(F.lit(0.0), F.least(F.lit(1.0), score)).alias(score_col))


def _with_margin(trees: GBTClassificationModel, df: DataFrame) -> DataFrame:
    return trees.transform(df).withColumn("_margin", vector_to_array("_probability")[1]).drop("_raw", "_probability", "_prediction")


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text",
        where: Column | None = None, most: int = MAX_LABELLED, rounds: int = 20, depth: int = 4,
        most_terms: int = MAX_TERMS) -> ToxicityModel:
    """Fit a lexicon of at most ``most_terms`` terms, trees and calibration on at most ``most`` labelled documents.

    ``where`` limits the labels to learn from.  Of the sample, four tenths teach the lexicon,
    four tenths the trees, and two tenths the calibration.
    """
    sample = labelled_sample(docs, labels, label_col, most, id_col, text_col, where)
    share = F.pmod(F.xxhash64("id", F.lit("share")), F.lit(10))
    lexicon = learn_lexicon(sample.where(share < 4), most_terms)
    rows = stored(sample.where(share >= 4).select("label", (share >= 8).alias("late"), text_features("text", lexicon).alias("values")),
                  "features").select("label", "late", array_to_vector("values").alias("_features"))
    counts = {(r.late, r.label): r["count"] for r in rows.groupBy("late", "label").count().collect()}
    if len(counts) < 4:
        total = sample.agg(F.avg("label")).first()[0]
        return ToxicityModel(float(total or 0.0), lexicon)
    grower = GBTClassifier(featuresCol="_features", labelCol="label", predictionCol="_prediction", maxIter=rounds,
                           maxDepth=depth, stepSize=0.2, minInstancesPerNode=5, seed=7)
    trees = grower.setProbabilityCol("_probability").setRawPredictionCol("_raw").fit(rows.where(~F.col("late")))
    # The regression puts equal margins into one task, so they go there as one weighted row.
    late = _with_margin(trees, rows.where("late")).groupBy("_margin").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    calibration = IsotonicRegression(featuresCol="_margin", labelCol="label", weightCol="weight", predictionCol="_calibrated").fit(late)
    return ToxicityModel(0.0, lexicon, trees, calibration)
