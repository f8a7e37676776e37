"""Secrets in versioned texts, scanned once per distinct content and rule version.

Repositories, snapshots and crawls hold the same content under many paths and dates.  Every
version is addressed by the SHA-256 of its text (its blob).  A ledger records which rule at
which version has seen which blob.  A scan reads only the pairs that the ledger lacks, appends
its findings, and joins the findings of all current rules back to every path with that content.
Raising the version of one rule rescans the blobs with that rule alone.

All work is done by Spark's own expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import stored


@dataclass(frozen=True)
class Rule:
    """A pattern, and the least number of characters that one of its groups must have."""

    kind: str
    pattern: str
    least: int
    group: int = 0
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: Assigned credentials, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}", 32),
)
PRIVATE_KEY = r"[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
#: Line breaks in a key, written out or not, and the header lines that may come before its body.
BREAK = r"(?:\s|\\[nr])++"
KEY_HEADER = r"(?:Proc-Type|DEK-Info|Version|Comment|MessageID|Hash|Charset):[^\r\n\\\"]*+"
#: A private key reaches from its first line to its last, whatever stands between: base64, header
#: lines, written-out line breaks or quotes.  Where the last line is missing before the next key
#: begins, the key is its header lines and long runs of base64, and a shorter run that ends them.
KEY_BLOCK = (rf"-----BEGIN {PRIVATE_KEY}(?:"
             rf"(?:[^-]++|-(?!----(?:BEGIN|END) {PRIVATE_KEY}))*+-----END {PRIVATE_KEY}"
             rf"|(?:{BREAK}(?:{KEY_HEADER}|[A-Za-z0-9+/]{{32,}}+=*+))*+"
             rf"(?:(?<=[A-Za-z0-9+/]{{32}}){BREAK}(?=[A-Za-z]*+[0-9+/=])[A-Za-z0-9+/]++=*+(?![^\s\\\"']))?+)")
#: Private key blocks, signed web tokens, code-host and chat tokens, and passwords in addresses.
MORE_RULES = (
    Rule("pem", KEY_BLOCK, 27, version=3),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++", 40),
    Rule("host", r"(?:gh[pousr]_|github_pat_|glpat-)[A-Za-z0-9_-]++", 24),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]++", 20),
    Rule("login", r"[a-z][a-z0-9+.-]{1,20}://[^\s/:@]*+:[^\s/@]++@", 8, version=2),
)
RULES = BASE_RULES + MORE_RULES

SPANS = "array<struct<start:bigint,kind_order:int,kind:string,end:bigint>>"
LEDGER = f"blob string, rules array<string>, spans {SPANS}"


def rule_spans(text: Column, rule: Rule, order: int) -> Column:
    """Where a rule matches, leftmost first and without overlap, in code points (end excluded).

    The text between matches and the matches themselves give every position by adding
    lengths, in one pass.  Matches shorter than the rule asks for are dropped afterwards, so
    they still use up their characters.
    """
    gaps = F.split(text, rule.pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    part = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else whole
    pieces = F.arrays_zip(gaps.alias("gap"), whole.alias("match"), part.alias("part"))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(order).alias("kind_order"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        keep = F.length(piece["part"]) >= rule.least
        return F.struct(end.cast("bigint").alias("at"),
                        F.when(keep, F.concat(state["spans"], F.array(span).cast(SPANS))).otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(pieces, start, step, lambda state: state["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast(SPANS))


def read_ledger(spark, path: str) -> DataFrame:
    """The ledger at ``path``; empty where none was written yet."""
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def scan_unseen(blobs: DataFrame, ledger: DataFrame, rules=RULES) -> DataFrame:
    """Ledger rows for the blobs (``blob``, ``text``) and rule versions that ``ledger`` lacks."""
    known = ledger.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("known"))
    wanted = F.array(*[F.lit(r.key) for r in rules])
    missing = F.array_except(wanted, F.coalesce("known", F.array().cast("array<string>")))
    todo = blobs.join(known, "blob", "left").select("blob", "text", missing.alias("todo")).where(F.size("todo") > 0)
    spans = F.concat(*[
        F.when(F.array_contains("todo", r.key), rule_spans(F.col("text"), r, i)).otherwise(F.array().cast(SPANS))
        for i, r in enumerate(rules)])
    return todo.select("blob", F.col("todo").alias("rules"), spans.alias("spans"))


def scan(docs: DataFrame, text_col: str = "text", rules=RULES, ledger_path: str | None = None) -> DataFrame:
    """``docs`` with ``secret_spans``: start, kind and end of every secret in the row's text.

    Each row is one version of one path; equal texts are scanned once, however many rows
    hold them.  With ``ledger_path`` the ledger there is read and extended, so that a later
    run scans only new contents and new rule versions; without one, everything is new.  Spans
    are sorted by start, then by the order of the rules.  Null texts count as empty.  A column
    ``secret_spans`` of the input is replaced.
    """
    spark, text = docs.sparkSession, F.coalesce(F.col(text_col), F.lit(""))
    kept = [F.col(c) for c in docs.columns if c != "secret_spans"]
    versions = docs.select(F.struct(*kept).alias("row"), F.sha2(text.cast("binary"), 256).alias("blob"), text.alias("text"))
    blobs = versions.select("blob", "text").dropDuplicates(["blob"])
    if ledger_path:
        scan_unseen(blobs, read_ledger(spark, ledger_path), rules).write.mode("append").parquet(ledger_path)
        ledger = read_ledger(spark, ledger_path)
    else:
        ledger = stored(scan_unseen(blobs, spark.createDataFrame([], LEDGER), rules), "ledger")
    return versions.select("row", "blob").join(_findings(ledger, rules), "blob", "left").select(
        "row.*", F.coalesce("spans", F.array().cast(SPANS)).alias("secret_spans"))


def _findings(ledger: DataFrame, rules) -> DataFrame:
    """All current findings of every blob that has any, from one or several ledger rows."""
    kinds = [r.kind for r in rules]
    current = F.arrays_overlap("rules", F.array(*[F.lit(r.key) for r in rules]))
    old = F.transform(F.filter("rules", lambda r: ~r.isin([r.key for r in rules])), lambda r: F.split(r, "@")[0])
    spans = F.filter("spans", lambda s: s["kind"].isin(kinds) & ~F.array_contains(old, s["kind"]))
    return (ledger.where(current & (F.size("spans") > 0)).select("blob", spans.alias("spans"))
            .groupBy("blob").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans")))


def redact(docs: DataFrame, text_col: str = "text", rules=RULES, mark: str = "[REDACTED]") -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mark``; no row is dropped.

    Overlapping secrets are replaced as one.  Texts that no rule matches, nulls included, stay
    where they are; only the others are looked up by content.
    """
    suspect = F.coalesce(reduce(Column.__or__, [F.col(text_col).rlike(r.pattern) for r in rules], F.lit(False)), F.lit(False))
    return docs.where(~suspect).unionAll(_redact_found(docs.where(suspect), text_col, rules, mark))


def _redact_found(docs: DataFrame, text_col: str, rules, mark: str) -> DataFrame:
    """``redact`` for texts of which most hold a secret."""
    text, spans = F.col("text"), F.col("secret_spans")
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        kept = text.substr(state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], F.concat(state["out"], kept, F.lit(mark))).otherwise(state["out"]).alias("out"))

    clean = F.aggregate(spans, start, step, lambda s: F.concat(s["out"], text.substr(s["at"] + 1, F.length(text).cast("bigint"))))
    packed = scan(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")), rules=rules)
    changed = F.when(F.size(spans) > 0, clean).otherwise(text)
    return packed.select(*[changed.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])


def digest(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
