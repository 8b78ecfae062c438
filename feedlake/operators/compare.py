"""Comparison of two tables as multisets of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_rows(expected: DataFrame, actual: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per ``by``: rows on both sides, rows that ``actual`` lacks and rows it has too many.

    Rows are equal when all columns of ``expected`` are, null equal to null, and each counts as
    often as it occurs. Rows are compared by two 64-bit hashes, so wide rows are not shuffled,
    and equal ones are counted before the shuffle.
    """
    cells = [cell for c in expected.columns for cell in (F.col(c).isNull(), F.col(c))]

    def counted(rows: DataFrame, side: str, other: str) -> DataFrame:
        return (rows.groupBy(*by, F.xxhash64(*cells).alias("_one"), F.xxhash64(F.lit(1), *cells).alias("_two"))
                .agg(F.count(F.lit(1)).alias(side)).withColumn(other, F.lit(0).cast("bigint")))

    both = counted(expected, "_want", "_have").unionByName(counted(actual.select(*expected.columns), "_have", "_want"))
    rows = both.groupBy(*by, "_one", "_two").agg(F.sum("_want").alias("_want"), F.sum("_have").alias("_have"))
    return rows.groupBy(*by).agg(
        F.sum("_want").alias("expected_rows"), F.sum("_have").alias("actual_rows"),
        F.sum(F.greatest(F.col("_want") - F.col("_have"), F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(F.col("_have") - F.col("_want"), F.lit(0))).alias("surplus_rows"))
