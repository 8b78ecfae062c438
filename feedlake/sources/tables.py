"""Reading the raw feed tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.schemas import RAW_TABLES


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` (one of ``schemas.RAW_TABLES``) under ``source_dir``.

    The declared schema fixes column types and lets Parquet prune nested fields.
    """
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(source_dir, name))


def read_parquet(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read any Parquet table ``name`` under ``source_dir`` with its stored schema."""
    return spark.read.parquet(table_path(source_dir, name))
