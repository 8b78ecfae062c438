"""Top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, per: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each ``per`` group by ``order``, numbered from 1.

    Spark plans a per-partition group limit before the shuffle, so each group
    ships at most ``k`` rows per input partition.
    """
    w = Window.partitionBy(*per).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def dense_positions(df: DataFrame, per: Sequence[str], order: Sequence[Column],
                    rank_col: str = "rank") -> DataFrame:
    """Number every row of each group by ``order`` (1, 2, 3, ... with no ties)."""
    w = Window.partitionBy(*per).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w))
