"""Duplicate handling and duplicate profiling.

Exact deduplication and every per-key profile are hash aggregations, which
Spark runs in two phases: copies of a row (or rows of one key) collapse inside
each map task before the shuffle, so a key or a group of copies holding a third
of all rows still sends at most one partial row per task across the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.periods import Period, in_periods, period_index
from farebox.trips import (
    BUSINESS_KEY,
    CANONICAL_COLUMNS,
    CONTENT_COLUMNS,
    PERIOD_COLUMNS,
    REVERSAL_AMOUNTS,
)

PERIOD = PERIOD_COLUMNS


def dedup_exact(df: DataFrame) -> DataFrame:
    """Drop rows equal in every column (NULL equal to NULL) within a period.

    The period and lineage columns are part of the row, so the same trip
    delivered in two monthly files survives twice, and financial reversals,
    which differ in their negated charges, are kept.
    """
    return df.distinct()


def dedup_in_parts(df: DataFrame, parts: dict[Period, int]) -> DataFrame:
    """Drop exact repeats as ``dedup_exact`` does, and leave each period in so many tasks of its own.

    One shuffle brings copies together and lays the rows out for a write by period.  The task
    of a row depends on its contents alone.  Copies aren't collapsed before the shuffle, but lie
    side by side in its compressed blocks and collapse as they arrive.
    """
    starts, total = {}, 0
    for p, n in sorted(parts.items()):
        starts[p], total = total, total + n
    known = lambda values: F.create_map(*[F.lit(x) for p, v in values.items() for x in (p.index, v)])[period_index()]
    task = known(starts) + F.pmod(F.xxhash64(*df.columns), known(parts))
    dealt = df.where(in_periods(parts)).withColumn("_task", task.cast("int"))
    # Copies share their task, so grouping by it as well changes nothing but spares a second shuffle.
    return dealt.repartitionById(total, F.col("_task")).distinct().drop("_task")


def exact_duplicate_counts(df: DataFrame, columns=CANONICAL_COLUMNS) -> DataFrame:
    """Per period: total rows, distinct rows over ``columns`` and the surplus copies."""
    per_row = df.groupBy(*PERIOD, *columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy(*PERIOD)
        .agg(F.sum("n").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .select(*PERIOD, "total_rows", "distinct_rows",
                (F.col("total_rows") - F.col("distinct_rows")).alias("duplicate_rows"))
    )


def key_counts(df: DataFrame, key=BUSINESS_KEY) -> DataFrame:
    """Rows per period and key; NULL key values group together."""
    return df.groupBy(*PERIOD, *key).agg(F.count(F.lit(1)).alias("rows"))


def key_duplicate_counts(df: DataFrame, key=BUSINESS_KEY) -> DataFrame:
    """Per period: rows, distinct keys and the rows beyond the first of each key."""
    return (
        key_counts(df, key)
        .groupBy(*PERIOD)
        .agg(F.sum("rows").alias("total_rows"), F.count(F.lit(1)).alias("distinct_keys"))
        .select(*PERIOD, "total_rows", "distinct_keys",
                (F.col("total_rows") - F.col("distinct_keys")).alias("surplus_rows"))
    )


def duplicate_keys(df: DataFrame, key=BUSINESS_KEY) -> DataFrame:
    """Each (period, key) carried by two or more rows, with its row count.

    Keys containing NULL group with other NULLs and do appear here.
    """
    return key_counts(df, key).where(F.col("rows") >= 2)


def duplicate_key_rows(df: DataFrame, key=BUSINESS_KEY, salts: int = 16) -> DataFrame:
    """The full rows behind every repeated (period, key).

    Keys with a NULL never match in the semi join, so they are absent here even
    though ``duplicate_keys`` lists them.  The rows of a key are dealt over ``salts``
    parts by a hash of the whole row, and the list of repeated keys is given to each
    part, so a hot key is spread over several tasks.
    """
    part = F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_part")
    names = PERIOD + list(key)
    repeated = duplicate_keys(df, key).select(*[F.col(c).alias(f"_key_{c}") for c in names], part)
    cond = [F.col(c) == F.col(f"_key_{c}") for c in names]
    cond.append(F.pmod(F.xxhash64(*df.columns), F.lit(salts)) == F.col("_part"))
    return df.join(repeated, cond, "left_semi")


def dedup_by_key(df: DataFrame, key=BUSINESS_KEY) -> DataFrame:
    """One row per period and key; NULL key values group together.

    The survivor is the smallest row (struct order over the remaining columns,
    NULLs first), so every run over the same input keeps the same row.  ``min``
    is a two-phase aggregate, so a hot key costs one partial row per task.
    """
    rest = [c for c in df.columns if c not in PERIOD and c not in key]
    picked = df.groupBy(*PERIOD, *key).agg(F.min(F.struct(*rest)).alias("_row"))
    return picked.select(*[F.col(c) if c not in rest else F.col(f"_row.{c}").alias(c)
                           for c in df.columns])


def reversal_pairs(df: DataFrame, key=BUSINESS_KEY, amounts=REVERSAL_AMOUNTS) -> DataFrame:
    """Groups of exactly two same-key rows whose reversal charges cancel.

    For each charge the two values sum to zero or are both NULL, and at least
    one of the values is non-zero.  ``abs_total_amount`` is the absolute total
    shared by both rows.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for a in amounts:
        aggs += [F.count(a).alias(f"_n_{a}"), F.sum(a).alias(f"_s_{a}"),
                 F.count_if(F.col(a) != 0).alias(f"_nz_{a}")]
    aggs.append(F.max(F.abs("total_amount")).alias("abs_total_amount"))
    grouped = df.groupBy(*PERIOD, *key).agg(*aggs)
    cancels = [
        ((F.col(f"_n_{a}") == 2) & (F.col(f"_s_{a}") == 0)) | (F.col(f"_n_{a}") == 0)
        for a in amounts
    ]
    nonzero = sum((F.col(f"_nz_{a}") for a in amounts[1:]), F.col(f"_nz_{amounts[0]}")) > 0
    cond = F.col("_rows") == 2
    for c in cancels:
        cond = cond & c
    return grouped.where(cond & nonzero).select(
        *PERIOD, *key, F.col("abs_total_amount").cast("decimal(10,2)").alias("abs_total_amount")
    )


def first_n_by_key(df: DataFrame, n: int = 10, key=BUSINESS_KEY) -> DataFrame:
    """The first ``n`` rows in period, key, total, then canonical-column order (NULLs first).

    Planned as a top-n per task followed by one merge, not a global sort.
    """
    rest = [c for c in CANONICAL_COLUMNS if c not in key and c != "total_amount"]
    order = PERIOD + list(key) + ["total_amount"] + rest
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def cross_file_repeats(df: DataFrame, content=CONTENT_COLUMNS, key=BUSINESS_KEY) -> DataFrame:
    """Trips whose content arrived in two or more periods' files, one row per period.

    Periods per content are gathered with a two-phase ``collect_set``; a set
    holds at most one entry per month of data, however often the trip repeats.
    """
    grouped = (
        df.groupBy(*content)
        .agg(F.collect_set(F.struct(*PERIOD)).alias("_periods"))
        .where(F.size("_periods") >= 2)
    )
    return grouped.select(
        F.explode("_periods").alias("_p"), *key, "total_amount",
        F.size("_periods").cast("long").alias("periods"),
    ).select("_p.year", "_p.month", *key, "total_amount", "periods")


def approx_distinct_rows(df: DataFrame, columns=CANONICAL_COLUMNS, rsd: float = 0.01) -> DataFrame:
    """Per period: exact rows and a HyperLogLog++ estimate of distinct rows, in one pass."""
    return df.groupBy(*PERIOD).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.approx_count_distinct(F.struct(*columns), rsd).cast("double").alias(
            "estimated_distinct_rows"
        ),
    )


def approx_distinct_keys(df: DataFrame, key=BUSINESS_KEY, rsd: float = 0.01) -> DataFrame:
    """Per period: exact rows and a HyperLogLog++ estimate of distinct business keys."""
    return df.groupBy(*PERIOD).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.approx_count_distinct(F.struct(*key), rsd).cast("double").alias("estimated_keys"),
    )
