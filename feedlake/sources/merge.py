"""Merging batches into stored tables.

A stored table is partitioned by a text column that follows from its keys, such as the day of
a forecast hour. A merge reads and rewrites only the partitions that the batch touches; all
others keep their files. Rows are merged by rules that don't depend on order, so batches may
come in any order and more than once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.operators.history import version_history
from feedlake.operators.latest import latest_by_key
from feedlake.operators.sizing import balanced_for_write

#: Name of the partition column.
PART = "part"


def stored_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The stored table at ``path``, or None when it has not been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def key_bucket(keys: Sequence[str], buckets: int) -> Column:
    """A partition for tables whose keys have no natural one: one of ``buckets`` by hash."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("string")


def rewrite_parts(batch: DataFrame, path: str, part: Column, merged: Callable[[DataFrame], DataFrame]) -> None:
    """Replace the partitions that ``batch`` touches by what ``merged`` makes of their stored rows and the batch.

    The new partitions are written beside the table first. If the run stops while they take
    the place of the old ones, the next merge puts them in place before it starts.
    """
    spark = batch.sparkSession
    batch = batch.withColumn(PART, part)
    waiting = f"{path.rstrip('/')}/_merging"

    def place(rows: DataFrame | None) -> None:
        if rows is not None:
            (balanced_for_write(rows.select(*batch.columns), PART).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(path))

    stored = stored_table(spark, path, batch.schema)
    if stored is None:
        place(merged(batch))
        return
    place(stored_table(spark, waiting, batch.schema))
    # Days or a fixed number of buckets, so this list stays short.
    touched = [r[0] for r in batch.select(PART).distinct().collect()]
    if touched:
        stored = stored_table(spark, path, batch.schema).where(F.coalesce(F.col(PART).isin(touched), F.lit(None in touched)))
        merged(stored.unionByName(batch)).select(*batch.columns).write.mode("overwrite").parquet(waiting)
        place(stored_table(spark, waiting, batch.schema))
        spark.createDataFrame([], batch.schema).write.mode("overwrite").parquet(waiting)


def merge_latest(batch: DataFrame, path: str, keys: Sequence[str], order: Sequence[str], part: Column) -> DataFrame:
    """Upsert ``batch`` into the table at ``path``: per ``keys`` the row with the greatest ``order`` stays.

    A late row never replaces a newer one. ``part`` must follow from the keys. Returns the table.
    """
    def latest(rows: DataFrame) -> DataFrame:
        return latest_by_key(rows, [*keys, PART], [F.col(o) for o in order])

    rewrite_parts(batch, path, part, latest)
    return stored_table(batch.sparkSession, path, batch.schema).select(*batch.columns)


def merge_history(batch: DataFrame, path: str, keys: Sequence[str], time_col: str, values: Sequence[str], bucket: Column, part: Column,
                  choose: Callable[[DataFrame], DataFrame] = lambda seen: seen) -> DataFrame:
    """Merge rows into the version history at ``path`` and return all versions.

    Beside the versions the history keeps what was seen when, as distinct rows by ``part``,
    since a late row can split a version only where its neighbours in time are known.
    ``choose`` picks the rows that count, and ``bucket`` coarsens ``time_col``.
    """
    spark, seen, versions = batch.sparkSession, f"{path.rstrip('/')}/seen", f"{path.rstrip('/')}/versions"
    rewrite_parts(batch, seen, part, DataFrame.distinct)
    history = version_history(choose(stored_table(spark, seen, batch.schema)), keys, time_col, values, bucket)
    history = history.select(*keys, *values, "valid_from", "valid_to", "is_current")
    history.write.mode("overwrite").parquet(versions)
    return spark.read.schema(history.schema).parquet(versions)
