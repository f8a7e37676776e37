"""Column expressions shared by the operators: periods, lineage names and time literals."""

from farebox.functions.periods import (
    Period,
    in_periods,
    in_range,
    month_list,
    parse_period,
    period_index,
    requested_periods,
    source_file_name,
)
from farebox.functions.time import instant_literal, wall_clock_literal

__all__ = [
    "Period",
    "in_periods",
    "in_range",
    "instant_literal",
    "month_list",
    "parse_period",
    "period_index",
    "requested_periods",
    "source_file_name",
    "wall_clock_literal",
]
