"""Day snapshots: cleaned tables stored as one Parquet partition per ingestion day.

Writing replaces exactly the days it is given and leaves every other day alone,
so reruns are idempotent and backfills never touch finished days. Reading a day
prunes to that day's partition folder.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.operators.sizing import balanced_for_write

DAY_COL = "ingestion_date"


def _day_path(table_path: str, day: str) -> str:
    return f"{table_path.rstrip('/')}/{DAY_COL}={day}"


def write_days(df: DataFrame, table_path: str, days: Iterable[str] | None = None,
               name: str = "snapshot", dealt: bool = False) -> dict:
    """Replace the day partitions of ``table_path`` with the rows of ``df``.

    Every day present in ``df`` is replaced. Days listed in ``days`` that have no
    rows are emptied, so an empty rerun clears its day; other days are untouched.
    Rows are first dealt to tasks by day, unless they are ``dealt`` that way already.
    The rows are counted while they are written (one pass, no second action) and
    the counts are returned as ``{"rows": n, "days": [...]}``.
    """
    obs = Observation(name)
    observed = (df if dealt else balanced_for_write(df, DAY_COL)).observe(
        obs, F.count(F.lit(1)).alias("rows"), F.collect_set(DAY_COL).alias("days"))
    (observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(DAY_COL).parquet(table_path))
    metrics = obs.get
    written = set(metrics.get("days") or [])
    spark = df.sparkSession
    body = T.StructType([f for f in df.schema.fields if f.name != DAY_COL])
    for day in sorted(set(days or ()) - written):
        spark.createDataFrame([], body).write.mode("overwrite").parquet(_day_path(table_path, day))
    return {"rows": metrics.get("rows", 0), "days": sorted(written)}


def read_days(spark: SparkSession, table_path: str, schema: T.StructType,
              day: str | None = None) -> DataFrame:
    """Read a snapshot table (or only ``day``) with its declared schema.

    The declared schema keeps ``ingestion_date`` as text; the equality filter on
    the partition column prunes every other day's folder before any file is
    opened.
    """
    df = (spark.read.schema(schema).option("basePath", table_path).parquet(table_path)
          .select(*schema.fieldNames()))
    if day is not None:
        df = df.where(F.col(DAY_COL) == F.lit(day))
    return df


def read_history(spark: SparkSession, table_path: str) -> DataFrame:
    """Read all days of a snapshot table whose later days gained columns.

    Parquet footers are merged, so older days read the added columns as null.
    The day column stays ``yyyy-MM-dd`` text.
    """
    df = (spark.read.option("mergeSchema", "true")
          .option("basePath", table_path).parquet(table_path))
    return df.withColumn(DAY_COL, F.date_format(F.col(DAY_COL).cast("date"), "yyyy-MM-dd"))
