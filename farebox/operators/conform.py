"""Schema conformance: bring every raw schema version to one set of names, types and order.

Each operator is a single projection, so a chain of them collapses into one
``Project`` in the optimized plan and adds no pass over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.operators.lineage import stamp_ingestion_time, stamp_source_file
from farebox.trips import (
    CANONICAL_COLUMNS,
    CODE_COLUMNS,
    CONTENT_COLUMNS,
    LOOKUP_COLUMNS,
    LOOKUP_RENAMES,
    MONEY_COLUMNS,
    MONEY_PRECISION,
    MONEY_SCALE,
    OPTIONAL_COLUMNS,
    PERIOD_COLUMNS,
    TRIP_RENAMES,
)

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _col(name: str) -> Column:
    return F.col(f"`{name}`")


def _require_ansi(df: DataFrame) -> None:
    # Overflowing casts must fail the job rather than turn into NULL.
    if str(df.sparkSession.conf.get("spark.sql.ansi.enabled", "true")).lower() != "true":
        raise RuntimeError("casts need spark.sql.ansi.enabled=true so that overflow fails")


def rename_columns(df: DataFrame, mapping: dict[str, str] = TRIP_RENAMES) -> DataFrame:
    """Rename columns by exact-case match; absent names are skipped, order and values kept.

    Renaming is positional, so a column whose name differs from a map entry only
    in letter case is left alone even though Spark resolves names case-insensitively.
    """
    names = [mapping.get(c, c) for c in df.columns]
    if names == df.columns:
        return df
    return df.toDF(*names)


def fill_missing_columns(df: DataFrame, optional: dict[str, str] = OPTIONAL_COLUMNS) -> DataFrame:
    """Append each declared optional column that is absent, as a typed NULL (never zero)."""
    missing = {c: t for c, t in optional.items() if c not in df.columns}
    if not missing:
        return df
    return df.select("*", *[F.lit(None).cast(t).alias(c) for c, t in missing.items()])


def _to_int(name: str, source_type: str) -> Column:
    c = _col(name)
    if source_type in ("float", "double"):
        bad = F.isnan(c) | (c <= INT_MIN - 1) | (c >= INT_MAX + 1)
    elif source_type in ("bigint", "decimal") or source_type.startswith("decimal"):
        bad = (c < INT_MIN) | (c > INT_MAX)
    else:
        return c.cast("int").alias(name)
    msg = F.concat(F.lit(f"{name} does not fit a 32-bit integer: "), c.cast("string"))
    return F.when(bad, F.raise_error(msg)).otherwise(c.cast("int")).alias(name)


def cast_integer_codes(df: DataFrame, columns=CODE_COLUMNS) -> DataFrame:
    """Cast code and count columns to int, truncating fractions toward zero.

    NULL stays NULL; NaN or a value outside the int range fails the whole job.
    """
    types = dict(df.dtypes)
    wanted = set(columns)
    missing = wanted - set(types)
    if missing:
        raise ValueError(f"missing code columns: {sorted(missing)}")
    return df.select(*[_to_int(c, types[c]) if c in wanted else _col(c) for c in df.columns])


def cast_money(
    df: DataFrame, columns=MONEY_COLUMNS, precision: int = MONEY_PRECISION, scale: int = MONEY_SCALE
) -> DataFrame:
    """Cast money columns to ``decimal(precision, scale)``.

    Spark rounds half away from zero from the double's shortest decimal form
    (1.005 gives 1.01); NaN gives NULL; a value with too many integer digits
    fails the job under ANSI mode, which this operator requires.
    """
    _require_ansi(df)
    wanted = set(columns)
    missing = wanted - set(df.columns)
    if missing:
        raise ValueError(f"missing money columns: {sorted(missing)}")
    target = f"decimal({precision},{scale})"
    return df.select(
        *[_col(c).cast(target).alias(c) if c in wanted else _col(c) for c in df.columns]
    )


def select_canonical(df: DataFrame, columns=CANONICAL_COLUMNS, keep=PERIOD_COLUMNS) -> DataFrame:
    """Keep exactly ``columns`` then ``keep`` in that order; drop others, fail on a missing one."""
    wanted = list(columns) + [k for k in keep if k not in columns]
    missing = [c for c in wanted if c not in df.columns]
    if missing:
        raise ValueError(f"missing canonical columns: {missing}")
    return df.select(*[_col(c) for c in wanted])


def lacking_columns(names) -> list[str]:
    """The canonical columns that a raw file with these column names can't give."""
    given = {TRIP_RENAMES.get(n, n) for n in names} | set(OPTIONAL_COLUMNS)
    return [c for c in CONTENT_COLUMNS if c not in given]


def conform_schema(df: DataFrame, load_time=None) -> DataFrame:
    """Rename, fill, cast and order one schema version into the canonical trip schema.

    Lineage columns already present (bronze rows) are kept; otherwise
    ``load_time`` is stamped.  Conforming conformed rows changes nothing.
    """
    df = fill_missing_columns(rename_columns(df))
    if "ingestion_timestamp" not in df.columns:
        if load_time is None:
            raise ValueError("rows carry no ingestion_timestamp and no load time was given")
        df = stamp_ingestion_time(df, load_time)
    if "source_file" not in df.columns:
        df = stamp_source_file(df)
    df = cast_money(cast_integer_codes(df))
    return select_canonical(df)


def conform_versions(versions: dict[str, DataFrame], load_time=None) -> DataFrame:
    """Conform each schema version apart, then union them by name."""
    frames = [conform_schema(df, load_time) for df in versions.values()]
    if not frames:
        raise ValueError("no trip tables to conform")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def conform_lookup(lookup: DataFrame, mapping=LOOKUP_RENAMES) -> DataFrame:
    """Zone lookup with snake_case names and an int key; text values unchanged."""
    df = rename_columns(lookup, mapping)
    missing = [c for c in LOOKUP_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"zone lookup lacks columns: {missing}")
    return df.select(
        _to_int("location_id", dict(df.dtypes)["location_id"]),
        *[_col(c) for c in LOOKUP_COLUMNS[1:]],
    )
