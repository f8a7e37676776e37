"""Sources and sinks: raw trip tables, the zone lookup, and the layered lake."""

from farebox.sources.raw import (
    read_done_markers,
    read_raw_trips,
    read_zone_lookup,
    read_zone_lookup_csv,
    scan_period,
)
from farebox.sources.lake import Lake, scratch_root

__all__ = [
    "Lake",
    "read_done_markers",
    "read_raw_trips",
    "read_zone_lookup",
    "read_zone_lookup_csv",
    "scan_period",
    "scratch_root",
]
