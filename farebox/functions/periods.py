"""Periods: the (year, month) of the monthly file a row arrived in.

A period is never derived from a row's timestamps; it travels with the row as
two int columns.  Range predicates are written as plain comparisons on those
columns so that Spark prunes partitions and pushes them into Parquet scans.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.trips import SOURCE_FILE_FORMAT


class Period(NamedTuple):
    year: int
    month: int

    @property
    def index(self) -> int:
        return self.year * 12 + self.month - 1

    @classmethod
    def from_index(cls, index: int) -> "Period":
        return cls(index // 12, index % 12 + 1)

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"


def parse_period(value) -> Period:
    """Accept a Period, a (year, month) pair or text such as '2024-03'."""
    if isinstance(value, Period):
        return value
    if isinstance(value, str):
        year, month = value.split("-")
        value = (int(year), int(month))
    year, month = value
    if not 1 <= int(month) <= 12:
        raise ValueError(f"month out of range in period {value!r}")
    return Period(int(year), int(month))


def month_list(start, end) -> list[Period]:
    """Every month from start to end inclusive; empty when start is after end.

    The list is bounded by the requested range, never by the data.
    """
    lo, hi = parse_period(start).index, parse_period(end).index
    return [Period.from_index(i) for i in range(lo, hi + 1)]


def period_index(year: str = "year", month: str = "month") -> Column:
    return F.col(year) * 12 + F.col(month) - 1


def in_range(start, end, year: str = "year", month: str = "month") -> Column:
    """Predicate selecting periods start <= (year, month) <= end.

    Written as comparisons on the bare columns, which Spark pushes to the scan.
    """
    s, e = parse_period(start), parse_period(end)
    y, m = F.col(year), F.col(month)
    after_start = (y > s.year) | ((y == s.year) & (m >= s.month))
    before_end = (y < e.year) | ((y == e.year) & (m <= e.month))
    return after_start & before_end


def in_periods(periods, year: str = "year", month: str = "month") -> Column:
    """Predicate selecting an explicit, bounded list of periods."""
    periods = [parse_period(p) for p in periods]
    if not periods:
        return F.lit(False)
    by_year: dict[int, list[int]] = {}
    for p in periods:
        by_year.setdefault(p.year, []).append(p.month)
    cond = None
    for y, months in sorted(by_year.items()):
        term = (F.col(year) == y) & F.col(month).isin(sorted(set(months)))
        cond = term if cond is None else cond | term
    return cond


def requested_periods(spark: SparkSession, start, end) -> DataFrame:
    """A (year int, month int) row per month of the range, generated by Spark."""
    lo, hi = parse_period(start).index, parse_period(end).index
    return (
        spark.range(lo, max(lo, hi + 1), numPartitions=1)
        .select(
            (F.col("id") / 12).cast("int").alias("year"),
            (F.col("id") % 12 + 1).cast("int").alias("month"),
        )
    )


def source_file_name(year: str = "year", month: str = "month") -> Column:
    """Object name of a period's monthly file below the layer prefix, month zero-padded.

    Put together from text, as a formatter would take longer over a row than reading it does.
    """
    y, m = (F.coalesce(F.lpad(F.col(c).cast("string"), n, "0"), F.lit("null")) for c, n in ((year, 4), (month, 2)))
    first, *rest = SOURCE_FILE_FORMAT.replace("%02d", "%04d").split("%04d")
    return F.concat(F.lit(first), *[part for value, text in zip((y, m, y, m), rest) for part in (value, F.lit(text))])
