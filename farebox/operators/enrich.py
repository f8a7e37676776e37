"""Zone enrichment: join the zone dimension to trips once per role (pickup, dropoff).

The zone dimension is small and fixed, so it is broadcast and every trip
partition joins it locally without a shuffle; a hot pickup zone costs nothing
extra.  The broadcast is guarded by a row-count check: a lookup above the limit
is joined by a shuffled join instead, where adaptive execution splits skewed
zone partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.trips import LOOKUP_COLUMNS, ROLES, ZONE_ATTRIBUTES

# Largest zone lookup, in rows, that is broadcast to every task.
MAX_BROADCAST_ROWS = 1_000_000


def lookup_for_role(lookup: DataFrame, prefix: str = "pu") -> DataFrame:
    """The conformed lookup with every column prefixed, e.g. ``pu_borough``."""
    return lookup.select(*[F.col(c).alias(f"{prefix}_{c}") for c in LOOKUP_COLUMNS])


def one_row_per_zone(lookup: DataFrame) -> DataFrame:
    """The conformed lookup with each id once, for figures that count every trip once.

    Of several listings the last in name order stays: a written name before an absent
    one, and a name in lower case before its copy in capitals.
    """
    names = F.max(F.struct(*LOOKUP_COLUMNS[1:])).alias("_names")
    return lookup.groupBy("location_id").agg(names).select("location_id", "_names.*")


def fits_broadcast(lookup: DataFrame, max_broadcast_rows: int | None) -> bool:
    """Whether the lookup is known to have at most so many rows; without a limit nothing is counted."""
    return max_broadcast_rows is not None and lookup.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows


def _dimension(lookup: DataFrame, max_broadcast_rows: int | None) -> DataFrame:
    return F.broadcast(lookup) if fits_broadcast(lookup, max_broadcast_rows) else lookup


def join_zone(
    df: DataFrame,
    lookup: DataFrame,
    role: str,
    max_broadcast_rows: int | None = MAX_BROADCAST_ROWS,
    checked: bool = False,
) -> DataFrame:
    """Left-join the zone attributes for one role, appended before ``year, month``.

    A NULL or unknown id keeps its row with NULL attributes; an id listed k times
    in the lookup yields k rows (plain join semantics).
    """
    key = ROLES[role]
    side = lookup_for_role(lookup, role)
    if not checked:
        side = _dimension(side, max_broadcast_rows)
    joined = df.join(side, df[key] == side[f"{role}_location_id"], "left")
    attrs = [f"{role}_{a}" for a in ZONE_ATTRIBUTES]
    base = [c for c in df.columns if c not in ("year", "month")]
    tail = [c for c in ("year", "month") if c in df.columns]
    return joined.select(*[df[c] for c in base], *[side[a] for a in attrs], *[df[c] for c in tail])


def join_pickup_zone(df: DataFrame, lookup: DataFrame, **kw) -> DataFrame:
    return join_zone(df, lookup, "pu", **kw)


def join_dropoff_zone(df: DataFrame, lookup: DataFrame, **kw) -> DataFrame:
    return join_zone(df, lookup, "do", **kw)


def enrich_zones(
    df: DataFrame, lookup: DataFrame, max_broadcast_rows: int | None = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Pickup then dropoff zone joins; the size check on the lookup runs once."""
    side = _dimension(lookup, max_broadcast_rows)
    out = join_zone(df, side, "pu", checked=True)
    return join_zone(out, side, "do", checked=True)
