"""Spreading rows evenly over tasks."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that one task sorts before it writes them.
ROWS_PER_TASK = 500_000


def balanced_for_write(df: DataFrame, *cols: str) -> DataFrame:
    """Rebalance rows by ``cols`` before a partitioned write, so each partition folder
    gets a few right-sized files instead of one small file per task.

    Only with adaptive execution on, which coalesces small partitions and splits
    skewed ones, so one day holding a third of the rows is still written by many
    tasks. Without it the rows are written as they are.
    """
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true":
        return df.hint("rebalance", *cols)
    return df


def dealt_for_write(df: DataFrame, *cols: str) -> DataFrame:
    """Deal rows by ``cols`` to tasks of about ``ROWS_PER_TASK`` rows before a partitioned write.

    A task holds its rows in memory to sort them. Where values repeat a lot, as in hourly
    forecasts, few bytes of a file or shuffle hold millions of rows, so their size says little.
    The rows are counted first, so ``df`` should read a stored table.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / ROWS_PER_TASK))
    return df.repartitionByRange(tasks, *cols, F.xxhash64(*df.columns))
