"""Connected components of an undirected graph held as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from feedlake.session import work_dir


def _tied_to_smallest(links: DataFrame) -> DataFrame:
    """Link the ``dst`` of every row to the smallest ``dst`` of its ``src``, or to ``src`` if smaller."""
    smallest = links.groupBy("src").agg(F.min("dst").alias("low"))
    return links.join(smallest, "src").select("src", "dst", F.least("src", "low").alias("low"))


def _written(links: DataFrame) -> tuple[DataFrame, tuple]:
    """``links`` written to shared storage and read back, and a digest of its rows taken while writing."""
    path, seen = work_dir(links.sparkSession, "component-links"), Observation("component-links")
    links.observe(seen, F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")).alias("hash")).write.parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path), (seen.get.get("n", 0), seen.get.get("hash"))


def component_roots(edges: DataFrame) -> DataFrame:
    """(``node``, ``root``) of every node on an edge; the root is the smallest node of its component.

    ``edges`` has ``src`` and ``dst`` of any orderable type. Each round ties the larger
    neighbours of every node, and then the node itself, to its smallest neighbour. Paths
    halve from round to round, so a chain of any length takes a number of rounds that
    grows with the logarithm of its length. Rounds end when the links no longer change.
    Every round is written to shared storage, so a lost executor costs one round at most.
    """
    links, before = _written(edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).where("src > dst").distinct())
    while True:
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        outer = _tied_to_smallest(both).where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()
        tied = _tied_to_smallest(outer)
        links, now = _written(tied.select(F.col("dst").alias("src"), F.col("low").alias("dst"))
                              .unionByName(tied.select("src", F.col("low").alias("dst"))).where("src > dst").distinct())
        if now == before:
            roots = links.select(F.col("src").alias("node"), F.col("dst").alias("root"))
            return roots.unionByName(links.select(F.col("dst").alias("node"), F.col("dst").alias("root")).distinct())
        before = now


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest label in its component.

    ``nodes`` has ``node`` and ``label`` (any orderable value, usually the node's own id
    or a smaller id it stands for); ``edges`` has ``src`` and ``dst``.
    """
    placed = nodes.join(component_roots(edges), "node", "left").withColumn("root", F.coalesce("root", "node"))
    labels = placed.groupBy("root").agg(F.min("label").alias("label"))
    return placed.select("node", "root").join(labels, "root").select("node", "label")
