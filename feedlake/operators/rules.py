"""Row validity rules. Each returns a predicate Column; a null predicate drops the row
when used in ``where``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def required(*cols: Column) -> Column:
    """All values present (empty strings pass)."""
    out = cols[0].isNotNull()
    for c in cols[1:]:
        out = out & c.isNotNull()
    return out


def lower_bound(c: Column, lo: float, inclusive: bool = True) -> Column:
    """``c >= lo`` (or ``c > lo``)."""
    return c >= lo if inclusive else c > lo


def open_range(c: Column, lo: float, hi: float) -> Column:
    """``lo < c < hi``; both bounds exclusive."""
    return (c > lo) & (c < hi)


def excludes(c: Column, marker: str) -> Column:
    """Text does not contain ``marker`` (case-sensitive)."""
    return ~c.contains(marker)


def longer_than(c: Column, n: int) -> Column:
    """More than ``n`` characters, untrimmed."""
    return F.length(c) > n


def is_false(c: Column) -> Column:
    """The flag is false; a null flag fails."""
    return c == F.lit(False)


def first_failing(checks: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first check whose predicate is not true, or null when all pass.

    ``checks`` are ``(reason, predicate)`` pairs in the order they are applied;
    a null predicate counts as failing, as it does in a filter.
    """
    expr = None
    for reason, pred in checks:
        fails = F.coalesce(~pred, F.lit(True))
        expr = F.when(fails, reason) if expr is None else expr.when(fails, reason)
    return expr
