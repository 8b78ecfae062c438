"""The raw zone: landed payloads stored by source, day and entity.

Payloads are kept byte for byte in Parquet (one row per object, text unchanged), one
partition per source and ingestion day with rows sorted by entity, so scans of one entity
skip most of a day. Feeds land one at a time: a batch replaces the days of just the sources
it contains, as a whole. Source and entity may hold any characters.

Objects that lie in storage as files are listed by path and length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.operators.sizing import balanced_for_write

LANDED_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("ingestion_date", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("entity", T.StringType()),
])


def land_raw(objects: DataFrame, root: str) -> dict:
    """Write ``objects`` (with ``source``, ``entity``, ``ingestion_date``,
    ``object_key``, ``payload`` ...) into the raw zone at ``root``, replacing the days
    they cover for each of their sources. Returns ``{"objects": n, "days": [...]}``."""
    obs = Observation("land_raw")
    cols = [f.name for f in LANDED_SCHEMA.fields]
    batch = balanced_for_write(objects.select(*cols), "source", "ingestion_date").observe(
        obs, F.count(F.lit(1)).alias("objects"), F.collect_set("ingestion_date").alias("days"))
    (batch.sortWithinPartitions("source", "ingestion_date", "entity").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("source", "ingestion_date").parquet(root))
    return {"objects": obs.get.get("objects", 0), "days": sorted(obs.get.get("days") or [])}


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Read the raw zone back with partition values kept as text."""
    return spark.read.schema(LANDED_SCHEMA).option("basePath", root).parquet(root)


def object_key(file_path: Column) -> Column:
    """Key of an object from the address of its file, ``<root>/<source>/<entity>/<day>/<name>``, from the root folder's name on."""
    return F.regexp_extract(F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B"))), r"(?:[^/]+/){4}[^/]+$", 0)


def stored_objects(spark: SparkSession, root: str) -> DataFrame:
    """(``object_key``, ``size_bytes``) of all files under ``root``, at any depth; contents are not read.

    Spark lists files on its driver, as it does for any table; list a very large zone folder
    by folder. Its readers pass over empty files, so these are added from the list.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    sizes = files.select(object_key(F.col("_metadata.file_path")).alias("object_key"), F.col("length"))
    listed = spark.createDataFrame([(f,) for f in files.inputFiles()], "path string").select(object_key(F.col("path")).alias("object_key"))
    return listed.join(sizes, "object_key", "left").select("object_key", F.coalesce("length", F.lit(0)).alias("size_bytes"))
