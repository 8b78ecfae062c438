"""Shared plumbing of the jobs: logging and snapshot writing with a report."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.sources.snapshots import read_days, write_days

log = logging.getLogger("feedlake")


def write_snapshot(spark: SparkSession, cleaned: DataFrame, target: str, schema: T.StructType,
                   dataset: str, source: DataFrame,
                   report_by: Sequence[str] = (), dealt: bool = False) -> DataFrame:
    """Write ``cleaned`` as day partitions of ``target``, log the kept-row report
    and return the snapshot read back.

    Every day of ``source`` is replaced, also one of which no row is kept, and the
    report counts these days only. ``dealt`` says that rows of a day lie together already."""
    days = sorted(r[0] for r in source.select("ingestion_date").distinct().collect() if r[0])
    report = write_days(cleaned.select(*schema.fieldNames()), target, days, name=dataset, dealt=dealt)
    log.info("%s: %d rows kept over %d days", dataset, report["rows"], len(report["days"]))
    out = read_days(spark, target, schema)
    if report_by:
        # Kept rows per group and in total (the rollup's all-null row), stored beside
        # the snapshot rather than collected, since the groups grow with the data.
        (out.where(F.col("ingestion_date").isin(days)).rollup(*report_by).agg(F.count(F.lit(1)).alias("rows"))
         .write.mode("overwrite").parquet(f"{target.rstrip('/')}/_report"))
    return out


def stamp(df: DataFrame, at) -> DataFrame:
    """Add the run's ingestion timestamp."""
    return df.withColumn("ingested_at", F.lit(at).cast("timestamp"))
