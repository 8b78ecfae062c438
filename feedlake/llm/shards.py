"""Minimax sharding: cut an ordered sequence of atomic groups into contiguous shards
so that the largest shard is as small as possible.

The smallest feasible capacity is found by binary search with a greedy check. The
sequence never leaves the cluster: Spark sums group sizes over key ranges, and only
the few ranges in which a cut may fall are looked at more closely.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.tables import stored, table

#: Key ranges summed at first, and within each range looked at more closely.
BINS = 4096
FINER_BINS = 256
#: Ranges that one query divides.
RANGES_AT_ONCE = 50
#: Parts of each shard in which rows are numbered independently.
NUMBERED_PARTS = 4096

Range = tuple[int, int, int]


def greedy_cuts(prefix: list[int], shards: int, capacity: int) -> list[int]:
    """End index of each shard when every shard takes as many groups as fit."""
    cuts, at = [], 0
    for _ in range(shards):
        at = bisect_right(prefix, prefix[at] + capacity) - 1
        cuts.append(at)
    return cuts


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity with which ``shards`` contiguous shards hold all groups."""
    prefix = [0, *accumulate(sizes)]
    low, high = max([0, *sizes, -(-prefix[-1] // shards)]), prefix[-1]
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(prefix, shards, middle)[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    return low


def _unsettled(ranges: list[Range], shards: int) -> list[int]:
    """Ranges of several groups in which the best partition may have a cut."""
    sizes = [r[2] for r in ranges]
    prefix = [0, *accumulate(sizes)]
    several = [r[0] < r[1] for r in ranges]
    least = max([-(-prefix[-1] // shards), *(s for s, more in zip(sizes, several) if not more)])
    if large := [i for i, s in enumerate(sizes) if several[i] and s > least]:
        return large
    first = greedy_cuts(prefix, shards, least)
    most = smallest_capacity(sizes, shards)
    last = [bisect_right(prefix, (j + 1) * most) for j in range(shards)]
    near = {i for a, b in zip(first, last) for i in range(a, min(b + 1, len(ranges)))}
    return sorted(i for i in near if several[i])


def _summed(groups: DataFrame, ranges: list[Range], bins: int) -> list[Range]:
    """Sizes of equal parts of the key ranges, each as (first key, last key, size)."""
    return [part for i in range(0, len(ranges), RANGES_AT_ONCE)
            for part in _divided(groups, ranges[i:i + RANGES_AT_ONCE], bins)]


def _divided(groups: DataFrame, ranges: list[Range], bins: int) -> Iterator[Range]:
    key, which, part = F.col("key"), F.lit(None).cast("int"), F.lit(None).cast("bigint")
    for i, (low, high, _) in enumerate(ranges):
        inside, span = key.between(low, high), high - low + 1
        if span < 2 ** 63:
            own = (key - F.lit(low)) / F.lit(-(-span // bins))
        else:  # the difference could exceed a long
            own = (F.shiftright(key, 1) - F.lit(low >> 1)) / F.lit(span // bins // 2 + 1)
        own = F.floor(own)
        which, part = F.when(inside, i).otherwise(which), F.when(inside, own).otherwise(part)
    rows = (groups.select("key", "size", which.alias("which"), part.alias("part")).where("which IS NOT NULL")
            .groupBy("which", "part").agg(F.min("key"), F.max("key"), F.sum("size")).collect())
    return (tuple(r)[2:] for r in rows)


def contiguous_cuts(groups: DataFrame, shards: int) -> list[int]:
    """First key of every shard but the first, for ``groups`` with ``key`` and ``size``.

    Rows of one key form one atomic group. An empty table has no cuts. Fewer cuts than
    shards come back when groups run out before shards do.
    """
    bounds = groups.agg(F.min("key"), F.max("key")).first()
    if bounds[0] is None:
        return []
    ranges = sorted(_summed(groups, [(bounds[0], bounds[1], 0)], BINS))
    while open_ranges := _unsettled(ranges, shards):
        finer = _summed(groups, [ranges[i] for i in open_ranges], FINER_BINS)
        settled = [r for i, r in enumerate(ranges) if i not in set(open_ranges)]
        ranges = sorted([*settled, *finer])
    sizes = [r[2] for r in ranges]
    cuts = greedy_cuts([0, *accumulate(sizes)], shards, smallest_capacity(sizes, shards))
    return [ranges[c][0] for c in dict.fromkeys(cuts) if 0 < c < len(ranges)]


def even_cuts(groups: DataFrame, most: int) -> list[int]:
    """First key of every piece but the first, when pieces take whole keys up to a size of ``most``.

    Only a single key that is larger makes a larger piece. The list grows with the number
    of pieces, 8 bytes for each.
    """
    low, high, total = groups.agg(F.min("key"), F.max("key"), F.sum("size")).first()
    if low is None:
        return []
    ranges = _summed(groups, [(low, high, 0)], max(BINS, 4 * total // most))
    while large := [r for r in ranges if r[2] > most and r[0] < r[1]]:
        ranges = [r for r in ranges if r[2] <= most or r[0] == r[1]] + _summed(groups, large, FINER_BINS)
    cuts, held = [], 0
    for first, _, size in sorted(ranges):
        if held and held + size > most:
            cuts.append(first)
            held = 0
        held += size
    return cuts


def piece_of(key: Column, cuts: list[int]) -> Column:
    """Number of the contiguous piece a key falls in; null counts as the smallest key."""
    bounds = np.array(cuts, np.int64)

    @F.pandas_udf("int")
    def piece(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(np.int64), "right").astype(np.int32))

    return piece(F.coalesce(key.cast("bigint"), F.lit(-2 ** 63)))


def shard_rows(rows: DataFrame, shards: int, order: list[str]) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows with ``key`` and ``size``.

    Rows of one key share a shard, shards hold contiguous key ranges with the smallest
    possible largest sum of sizes, and slots number each shard from 0 without gaps.
    Rows are numbered in parts by a hash of ``order``, so a key that holds a large
    share of all rows is still numbered by many tasks.
    """
    part = F.pmod(F.xxhash64(*order), F.lit(NUMBERED_PARTS)).alias("_part")
    placed = stored(rows.select("*", piece_of(F.col("key"), contiguous_cuts(rows, shards)).alias("shard"), part), "shards")
    before = (placed.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_rows"))
              .withColumn("_before", F.sum("_rows").over(
                  Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))))
    within = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(*order))
    return (placed.join(before, ["shard", "_part"])
            .withColumn("slot", within.cast("bigint") - 1 + F.coalesce("_before", F.lit(0)))
            .drop("_part", "_rows", "_before"))


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Put all documents into 8 shards of nearly equal bytes; equal texts stay together."""
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    docs = stored(table(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(data).cast("bigint") + 1).alias("size"),
        F.crc32(data).alias("text_crc32"), F.xxhash64(data).alias("key")), "shard-groups")
    return shard_rows(docs, 8, ["doc_id", "key"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
