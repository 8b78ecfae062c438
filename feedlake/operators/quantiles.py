"""Exact percentiles without holding a group in one task.

Spark's ``percentile`` keeps every value of a group in one aggregation buffer, so a
group holding a third of all rows lands in one task. Here the rows are
range-partitioned by (group, value), which spreads a large group over many
partitions in sorted order. Per-partition counts give every row its global rank
within its group, and only the rows at the ranks a percentile needs are kept.
The result equals linear interpolation between the closest ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` where null matches null (a null group is a group)."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = F.lit(True)
    for c in keys:
        cond = cond & left[c].eqNullSafe(r[f"_r_{c}"])
    return left.join(r, cond).drop(*[f"_r_{c}" for c in keys])


def exact_percentiles(df: DataFrame, groups: Sequence[str], value: str, qs: Sequence[float],
                      names: Sequence[str]) -> DataFrame:
    """Per group: ``n`` (non-null values) and one column per percentile in ``qs``
    (named by ``names``), interpolated linearly between closest ranks."""
    groups = list(groups)
    rows = df.select(*groups, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    spread = rows.repartitionByRange(*groups, "_v").withColumn("_pid", F.spark_partition_id())
    local = spread.withColumn("_i", F.row_number().over(Window.partitionBy("_pid", *groups).orderBy("_v")))
    counts = local.groupBy("_pid", *groups).agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *groups, F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"),
                            F.sum("_c").over(Window.partitionBy(*groups)).alias("n"))
    ranked = _join_null_safe(local, offsets, ["_pid", *groups]).select(
        *groups, "n", "_v", (F.col("_off") + F.col("_i") - 1).alias("_r"))
    wanted = []
    for q, name in zip(qs, names):
        pos = F.lit(q) * (F.col("n") - 1)
        wanted.append(F.struct(F.lit(name).alias("q"), pos.alias("pos"), F.floor(pos).alias("lo"),
                               F.ceil(pos).alias("hi")))
    targets = offsets.select(*groups, "n").distinct().select(*groups, "n", F.explode(F.array(*wanted)).alias("t"))
    hits = _join_null_safe(ranked, targets, [*groups, "n"]).where(
        (F.col("_r") == F.col("t.lo")) | (F.col("_r") == F.col("t.hi")))
    per_q = hits.groupBy(*groups, "n", F.col("t.q").alias("q"), F.col("t.pos").alias("pos"),
                         F.col("t.lo").alias("lo")).agg(
        F.max(F.when(F.col("_r") == F.col("t.lo"), F.col("_v"))).alias("v_lo"),
        F.max(F.when(F.col("_r") == F.col("t.hi"), F.col("_v"))).alias("v_hi"))
    interp = F.col("v_lo") + (F.col("pos") - F.col("lo")) * (F.col("v_hi") - F.col("v_lo"))
    return (per_q.groupBy(*groups, "n").pivot("q", list(names)).agg(F.first(interp)))
