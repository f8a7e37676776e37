"""Compare a Spark DataFrame with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["trips_2023", "trips_2024", "trips_2025", "zone_lookup", "done_markers"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        # Summation order differs between engines; compare to 9 significant digits.
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def assert_matches(df, folder: str, sql: str, ordered: bool = False) -> None:
    names, expected = duckdb_rows(folder, sql)
    assert [n.lower() for n in df.columns] == [n.lower() for n in names], (df.columns, names)
    got = rows_of(df)
    exp = [tuple(norm(x) for x in r) for r in expected]
    if ordered:
        assert got == exp
    else:
        missing = Counter(exp) - Counter(got)
        extra = Counter(got) - Counter(exp)
        assert not missing and not extra, (
            f"{len(got)} vs {len(exp)} rows; missing {list(missing.items())[:3]}; "
            f"extra {list(extra.items())[:3]}"
        )
