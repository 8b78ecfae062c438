"""Versioned (slowly changing) history of keyed attributes.

A version is a maximal run of consecutive rows of one key whose tracked values
are equal (null equal to null). Runs are found with windows over small buckets of
the ordering column rather than one window over each key's whole history: inside
a bucket a row compares with the row before it, and the first row of a bucket
compares with the last row of the previous bucket, taken from a per-bucket summary
that is tiny next to the rows. A key holding a third of all rows is therefore
spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _same(a: Column, b: Column, values: Sequence[str]) -> Column:
    out = F.lit(True)
    for v in values:
        out = out & a[v].eqNullSafe(b[v])
    return out


def version_starts(rows: DataFrame, keys: Sequence[str], time_col: str, values: Sequence[str],
                   bucket: Column) -> DataFrame:
    """Rows that open a version: ``keys``, ``values`` and ``valid_from``.

    ``rows`` are ordered per key by ``time_col``, ties by ``values`` ascending.
    ``bucket`` must be a coarsening of ``time_col`` (for example its day or hour).
    """
    keys = list(keys)
    base = (
        rows.select(*keys, F.col(time_col).alias("_t"), *values, bucket.alias("_b"))
        .distinct()  # exact repeats never open a version; combined map-side
    )
    packed = F.struct(*[F.col(v) for v in values])
    order = [F.col("_t"), *[F.col(v).asc_nulls_first() for v in values]]
    within = Window.partitionBy(*keys, "_b").orderBy(*order)
    base = base.withColumn("_cur", packed).withColumn("_prev", F.lag("_cur").over(within))

    last_in_bucket = base.groupBy(*keys, "_b").agg(
        F.max(F.struct(F.col("_t"), *[F.col(v) for v in values])).alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_b")
    carried = last_in_bucket.select(
        *keys, "_b", F.lag(F.struct(*[F.col("_last")[v].alias(v) for v in values])).over(across).alias("_carry"))

    joined = base.join(carried, [*keys, "_b"], "left")
    prev = F.when(F.col("_prev").isNull(), F.col("_carry")).otherwise(F.col("_prev"))
    opens = prev.isNull() | ~_same(prev, F.col("_cur"), values)
    return joined.where(opens).select(*keys, *values, F.col("_t").alias("valid_from"))


def close_versions(starts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``valid_to`` (the next version's ``valid_from``) and ``is_current``.

    Versions that start at one time follow each other in the order of their values.
    """
    values = [F.col(c).asc_nulls_first() for c in starts.columns if c not in (*keys, "valid_from")]
    w = Window.partitionBy(*keys).orderBy("valid_from", *values)
    return (
        starts.withColumn("valid_to", F.lead("valid_from").over(w))
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def version_history(rows: DataFrame, keys: Sequence[str], time_col: str, values: Sequence[str],
                    bucket: Column) -> DataFrame:
    """The full version history of ``rows``: one row per version."""
    return close_versions(version_starts(rows, keys, time_col, values, bucket), keys)
