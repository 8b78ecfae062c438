"""Latest-row selection: the upsert semantics of a current-state table.

``latest_by_key`` keeps, per key, the row with the greatest ordering tuple. It is
an aggregation (``max`` of a struct), so Spark combines rows map-side before the
shuffle: a key holding a third of all rows costs one small partial result per
input partition instead of a hot partition, and the result does not depend on the
order or batching in which rows arrive. That is what makes a day-by-day upsert
equal to one pass over the whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_field(i: int) -> str:
    return f"_o{i}"


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  values: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is greatest.

    ``order`` entries compare left to right; null sorts lowest, and negate an
    entry to prefer its smaller values. Remaining ties are broken by the row
    values themselves, so the result is deterministic. Returns ``keys`` plus
    ``values`` (default: every other column).
    """
    if values is None:
        values = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(_order_field(i)) for i, o in enumerate(order)],
                      *[F.col(v) for v in values])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best")[v].alias(v) for v in values])
