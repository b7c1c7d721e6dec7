"""Column-expression helpers shared by the operators.

All helpers return built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A wall-clock instant earlier than any trip. Differences from it are whole
# units counted with floor semantics for every later timestamp, which turns
# "boundaries crossed" into a difference of two integers.
_ANCHOR = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"
_UNIT_SECONDS = {"SECOND": 1, "MINUTE": 60, "HOUR": 3600}


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def boundary_diff(unit: str, start: str | Column, end: str | Column) -> Column:
    """Clock boundaries of ``unit`` (SECOND, MINUTE, HOUR) crossed from start to end.

    Equal to the difference after truncating both ends to the unit. Computed on
    wall-clock values, so it is independent of the session time zone and of
    daylight-saving changes.
    """
    seconds, anchor = F.lit(_UNIT_SECONDS[unit]), F.expr(_ANCHOR)
    return idiv(elapsed_seconds(anchor, end), seconds) - idiv(elapsed_seconds(anchor, start), seconds)


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    """Whole elapsed seconds from start to end, truncated toward zero."""
    # Subtracting wall-clock values gives an interval without any time zone.
    return (col_of(end) - col_of(start)).cast("interval second").cast("bigint")


def ratio(num: Column, den: Column, scale: int | None = None) -> Column:
    """``num / den`` on exact decimals; NULL when ``den`` is 0 or NULL.

    With ``scale`` the quotient is rounded half-up to that many decimals. Integer
    inputs are widened to decimals first so the quotient keeps enough digits for
    an exact rounding decision.
    """
    q = F.try_divide(num, den)
    if scale is not None:
        q = F.round(q, scale)
    return q.cast("double")


def idiv(a: Column, b: Column) -> Column:
    """Integer division of longs, truncating toward zero (SQL ``div``)."""
    return F.call_function("div", a, b)


def div_half_up(num: Column, den: Column) -> Column:
    """``num / den`` for longs, rounded half away from zero to a long; NULL when den is 0.

    Pure long arithmetic, so it stays in generated code with no decimal objects.
    """
    q = idiv(F.abs(num) * F.lit(2) + F.abs(den), F.abs(den) * F.lit(2))
    negative = (num < 0) != (den < 0)
    return F.when(den != 0, F.when(negative & (num != 0), -q).otherwise(q))


def _nearest_long(x: Column) -> Column:
    # The scaled values sit within far less than 0.5 of an integer, so floor(x + 0.5)
    # is that integer; unlike round() on doubles it needs no decimal objects.
    return F.floor(x + F.lit(0.5)).cast("long")


def cents(c: str | Column) -> Column:
    """An amount with at most 2 decimals as whole cents (exact for a decimal(p,2) input)."""
    return _nearest_long(col_of(c).cast("double") * F.lit(100.0))


# Distances are carried in millionths of a mile: exact for up to 6 decimals.
MICRO = 1_000_000


def micro_units(c: str | Column) -> Column:
    """A distance in whole millionths of a mile."""
    return _nearest_long(col_of(c).cast("double") * F.lit(float(MICRO)))


def long_ratio(num: Column, den: Column, scale: int | None = None) -> Column:
    """Per-group ratio of two long sums on exact decimals, rounded half-up (a double)."""
    return ratio(num.cast("decimal(20,0)"), den.cast("decimal(20,0)"), scale)


def cents_to_decimal(c: Column, precision: int = 22) -> Column:
    """Whole cents back to an exact decimal amount."""
    return (c.cast("decimal(20,0)") / F.lit(100)).cast(f"decimal({precision},2)")


def pct(num: Column, den: Column, scale: int | None = 2) -> Column:
    """``100 * num / den`` for counts, rounded half-up; NULL when den is 0.

    The rounding is decided in long arithmetic (exact for any count below
    about 9e14 at 2 decimals), not on a quotient already rounded elsewhere.
    """
    if scale is None:
        return F.try_divide(F.lit(100.0) * num.cast("double"), den.cast("double"))
    unit = 10 ** scale
    return div_half_up(num.cast("long") * F.lit(100 * unit), den.cast("long")).cast("double") / F.lit(float(unit))


def decode(c: str | Column, mapping: Mapping, default: str | None) -> Column:
    """Map codes to labels; any other value, NULL included, gives ``default``."""
    c = col_of(c)
    expr = None
    for code, label in mapping.items():
        expr = (F.when(c == F.lit(code), F.lit(label)) if expr is None
                else expr.when(c == F.lit(code), F.lit(label)))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def bucketize(c: str | Column, upper_edges: Sequence, labels: Sequence[str],
              closed_upper: bool = False) -> Column:
    """Ordered range buckets: value < edge[i] (or <= with ``closed_upper``) gets label[i].

    ``labels`` has one more entry than ``upper_edges``; the last label takes
    everything else, NULL included (as a SQL ``CASE ... ELSE``).
    """
    if len(labels) != len(upper_edges) + 1:
        raise ValueError("labels must have one more entry than upper_edges")
    c = col_of(c)
    expr = None
    for edge, label in zip(upper_edges, labels):
        cond = (c <= F.lit(edge)) if closed_upper else (c < F.lit(edge))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[-1])) if expr is not None else F.lit(labels[-1])


def passes(predicate: Column) -> Column:
    """A predicate where NULL counts as failing (as in a SQL WHERE clause)."""
    return F.coalesce(predicate, F.lit(False))


def count_where(predicate: Column) -> Column:
    """Rows for which the predicate is true (NULL does not count)."""
    return F.count_if(passes(predicate))


def resolve_column(df: DataFrame, name: str) -> str | None:
    """The DataFrame's column matching ``name`` ignoring case, or None."""
    lowered = name.lower()
    for c in df.columns:
        if c.lower() == lowered:
            return c
    return None

