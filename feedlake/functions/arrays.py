"""List flattening and normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def join_list(c: Column, sep: str = ", ") -> Column:
    """Join string elements with ``sep``: null elements are skipped, ``[]`` gives
    ``''`` and a null list gives null."""
    return F.array_join(c, sep)


def first_element(c: Column) -> Column:
    """The first element in stored order; an empty or null list gives null."""
    return F.try_element_at(c, F.lit(1))


def strip_space(c: Column) -> Column:
    """Remove white space (spaces, tabs, line breaks, Unicode spaces) at both ends."""
    return F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def normalised_elements(c: Column) -> Column:
    """Distinct elements trimmed of white space and lower-cased; null and empty
    results are dropped. A null list gives null."""
    cleaned = F.transform(c, lambda x: F.lower(strip_space(x)))
    return F.array_distinct(F.filter(cleaned, lambda x: x.isNotNull() & (F.length(x) > 0)))
