"""Column profiles of the cleaned datasets.

Every column of a day is profiled in one pass. Distinct values are kept as sketches beside the
figures, so profiles of single days merge into those of any span without reading rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.operators.reshape import union_all
from feedlake.plans.serving import cleaned_datasets
from feedlake.session import work_dir

#: Base-2 logarithm of a sketch's registers: a standard error of 0.8 %, and exact for few values.
SKETCH_SIZE = 14
_SKIPPED = ("ingestion_date", "ingested_at")


def _about(field: T.StructField) -> Column:
    """What is known of one column after one pass, with the same fields for every type."""
    value = F.col(field.name)
    number = value.cast("double") if isinstance(field.dataType, T.NumericType) else F.lit(None).cast("double")
    number = F.when(~F.isnan(number), number)
    length = F.length(value) if isinstance(field.dataType, T.StringType) else F.lit(None).cast("int")
    return F.struct(
        F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("rows"), F.count_if(value.isNull()).alias("nulls"),
        F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_SIZE).alias("values"),
        F.min(number).alias("min_value"), F.max(number).alias("max_value"), F.max(length).alias("max_length"))


def profile_columns(rows: DataFrame, by: str = "ingestion_date") -> DataFrame:
    """One row per ``by`` and column of ``rows``: counts, range, longest text and a sketch of the ``values``."""
    columns = [_about(f).alias(f.name) for f in rows.schema.fields if f.name not in (by, *_SKIPPED)]
    wide = rows.groupBy(by).agg(*columns)
    return wide.select(by, F.inline(F.array(*[F.col(c) for c in wide.columns if c != by])))


def merge_profiles(profiles: DataFrame, *by: str) -> DataFrame:
    """Profiles of larger groups from those of smaller ones, such as of a month from its days."""
    return profiles.groupBy(*by, "column_name").agg(
        F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"), F.hll_union_agg("values").alias("values"),
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"), F.max("max_length").alias("max_length"))


def estimated(profiles: DataFrame) -> DataFrame:
    """Profiles with the estimated number of different values in place of the sketches."""
    figures = {"values": F.hll_sketch_estimate("values").alias("distinct_estimate")}
    return profiles.select(*[figures.get(c, F.col(c)) for c in profiles.columns])


def profile_cleaned_columns(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Profile every column of the four cleaned datasets per day.

    The profiles are stored at ``target`` with their sketches, ready to be merged.
    """
    target = target or work_dir(spark, "column_profiles")
    parts = [profile_columns(rows).select(F.lit(name).alias("dataset"), "*") for name, rows in cleaned_datasets(spark, source_dir).items()]
    profiles = union_all(parts)
    profiles.write.mode("overwrite").parquet(target)
    return estimated(spark.read.schema(profiles.schema).parquet(target))
