"""Reading the corpus tables and naming the work folders of the corpus jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedlake.session import work_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps start from the files, so a lost executor costs a reread and not the
    whole lineage.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_for_now(df: DataFrame, name: str) -> tuple[DataFrame, Callable[[], None]]:
    """``df`` written and read back as by ``stored``, and a function that deletes what was written.

    The shuffle files behind the table go as soon as it is written, so the disk use of a
    computation in rounds does not grow with their number.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    cleanup = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, cleanup)

    def delete() -> None:
        own = spark._jvm.org.apache.hadoop.fs.Path(path)
        own.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(own, True)

    return spark.read.schema(df.schema).parquet(path), delete


def extended(df: DataFrame, columns: str) -> StructType:
    """The schema of ``df`` with the columns of a DDL text after it."""
    return StructType([*df.schema.fields, *StructType.fromDDL(columns).fields])
