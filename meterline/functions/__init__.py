"""Expression helpers, code dictionaries and checked dimension joins."""

from meterline.functions.exprs import (
    boundary_diff, bucketize, cents, count_where, decode, div_half_up, elapsed_seconds, micro_units, passes,
    pct, ratio, resolve_column,
)
from meterline.functions.joins import dimension_join

__all__ = [
    "boundary_diff", "bucketize", "cents", "count_where", "decode", "div_half_up", "elapsed_seconds",
    "micro_units", "passes", "pct", "ratio", "resolve_column", "dimension_join",
]
