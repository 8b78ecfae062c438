"""Near-copy components by MinHash bands and odd sketches.

Every text has a set of word shingles. MinHash samples of the set make bands, and texts that
share a band are candidates. The samples are also folded into an odd sketch: each flips one
bit, so a bit tells whether an odd number of samples fell on it. In the XOR of two sketches
equal samples cancel out, and its population count says how many samples differ, for the
price of a few machine words. Only candidates whose sketches are close enough form clusters,
and within clusters links are confirmed on the full sets.

No pair becomes a row: comparisons return a forest of links, and two texts that are already
connected are not compared again. Large buckets and clusters are split into blocks that
different tasks compare.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.runs import map_runs
from feedlake.llm.tables import stored, table
from feedlake.llm.text import NON_SPACE, mixed, shingles, slices, utf8, words
from feedlake.operators.components import component_roots

WORDS = 5
SIMILARITY = 0.85
#: Samples in a band and number of bands: a pair of just the wanted similarity shares a band
#: with a chance of 0.99999.
BAND_ROWS, BANDS = 5, 20
SAMPLES = BAND_ROWS * BANDS
#: Words of 64 bits in a sketch.
SKETCH_WORDS = 8
#: Chance that the sketches of a pair of just the wanted similarity count as too far apart.
MISSED = 1e-6
#: Most texts, and bytes of text, in a block of a bucket or cluster.
BLOCK_TEXTS, BLOCK_BYTES = 4096, 8 << 20


def most_odd_bits(similarity: float, samples: int = SAMPLES, missed: float = MISSED) -> int:
    """Odd bits that the XOR of two sketches of such a pair has at most, but for the chance ``missed``.

    Each sample differs with a chance of 1 - ``similarity`` and then changes two bits at most.
    """
    chance, below = similarity ** samples, 0
    total = chance
    while total < 1 - missed and below < samples:
        below += 1
        chance *= (samples - below + 1) / below * (1 - similarity) / similarity
        total += chance
    return 2 * below


def shingle_sets(column: pa.Array | pa.ChunkedArray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``n`` consecutive words of each text, and each text's first one plus the end."""
    grams, first = shingles(*words(*utf8(column), NON_SPACE), n)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.argsort(grams)
    # Radix sort of short integers keeps the order of the hashes within a text.
    order = order[np.argsort(owner[order].astype(np.uint16 if len(first) <= 1 << 16 else np.int64), kind="stable")]
    grams, owner = grams[order], owner[order]
    fresh = np.ones(len(grams), bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[fresh], np.searchsorted(owner[fresh], np.arange(len(first)))


def sketched(docs: DataFrame, n: int) -> DataFrame:
    """(``doc_id``, ``text_hash``, ``n_shingles``, ``text_key``, ``bands``, ``sketch``) of rows with the first two and ``text``.

    Texts with the same set have the same ``text_key``; a text without words has none.
    """
    factors = np.random.default_rng(13).integers(1, 2 ** 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(ids: pa.Array, column: pa.Array, hashes: pa.Array) -> pa.RecordBatch:
        grams, first = shingle_sets(column, n)
        size = np.diff(first)
        some = np.flatnonzero(size)
        bands = np.zeros((len(some), BANDS), np.uint64)
        sketch = np.zeros((len(some), SKETCH_WORDS), np.uint64)
        rows = np.arange(len(some))
        for i, factor in enumerate(factors if len(some) else ()):
            sample = mixed(np.minimum.reduceat(grams * factor, first[some]) + np.uint64(i))
            bands[:, i // BAND_ROWS] = mixed(bands[:, i // BAND_ROWS] + sample)
            sketch[rows, sample >> np.uint64(61)] ^= np.uint64(1) << (sample & np.uint64(63))
        total = np.concatenate([[np.uint64(0)], np.cumsum(mixed(grams), dtype=np.uint64)])
        none = size == 0
        packed = np.full(len(size), None, object)
        packed[some] = [s.tobytes() for s in sketch]
        edges = np.concatenate([[0], np.cumsum(np.where(none, 0, BANDS))])
        return pa.RecordBatch.from_arrays(
            [ids, hashes, pa.array(size), pa.array(mixed(total[first[1:]] - total[first[:-1]]).view(np.int64), mask=none),
             pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(bands.ravel().view(np.int64))),
             pa.array(packed, pa.binary())], names=["doc_id", "text_hash", "n_shingles", "text_key", "bands", "sketch"])

    def run(batches):
        for batch in batches:
            for a, b in slices(utf8(batch.column(1))[1]):
                yield sign(*(c.slice(a, b - a) for c in batch.columns))

    return docs.mapInArrow(run, "doc_id bigint, text_hash bigint, n_shingles bigint, text_key bigint, bands array<bigint>, sketch binary")


def in_blocks(members: DataFrame, group: str, size: Column) -> DataFrame:
    """Deal the texts of each ``group`` into comparisons, whose ``run`` is a key.

    A group of one block is one comparison. In a larger one each two blocks meet once, and
    ``own`` tells them apart; each block also meets itself.
    """
    blocks = members.groupBy(group).agg(F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS), F.ceil(F.sum(size) / BLOCK_BYTES))
                                        .cast("int").alias("blocks"), F.count(F.lit(1)).alias("texts")).where("texts > 1")
    own = members.join(blocks.drop("texts"), group).withColumn("own", F.pmod(F.xxhash64("text_key"), F.col("blocks")).cast("int"))
    met = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = (F.least("own", "other"), F.greatest("own", "other"))
    return met.withColumns({"run": F.xxhash64(group, *pair), "inside": F.col("own") == F.col("other")}).drop("blocks", "other", group)


def _sketches(rows: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(-1, SKETCH_WORDS)


def forest(n: int, near, own: np.ndarray | None) -> np.ndarray:
    """A text of the same component for each of ``n`` texts.

    ``near(i, others)`` returns which of the ``others`` text i is linked with. Only texts that are
    not connected yet are asked for, and with ``own`` only those of another block.
    """
    label = np.arange(n)
    for i in range(n - 1):
        apart = label[i + 1:] != label[i]
        if own is not None:
            apart &= own[i + 1:] != own[i]
        others = np.flatnonzero(apart) + i + 1
        if len(others) and len(linked := near(i, others)):
            label[np.isin(label, label[linked])] = label[i]
    return label


def candidates(buckets: DataFrame, most_bits: int) -> DataFrame:
    """(``src``, ``dst``): links that connect the texts of a bucket whose sketches are close."""
    def work(rows: pa.Table, first: np.ndarray) -> pa.Table:
        keys, sketch = rows["text_key"].to_numpy(), _sketches(rows)
        own, inside = rows["own"].to_numpy(), rows["inside"].to_numpy()
        lead = np.repeat(first[:-1], np.diff(first))
        far = np.bitwise_count(sketch ^ sketch[lead]).sum(1) > most_bits
        tied = lead.copy()
        # Mostly all texts are close to the first of their bucket, and nothing is left to compare.
        for run in np.unique(np.searchsorted(first, np.flatnonzero(far | ~inside), "right") - 1):
            a, b = first[run], first[run + 1]
            part = sketch[a:b]
            tied[a:b] = a + forest(b - a, lambda i, o: o[np.bitwise_count(part[o] ^ part[i]).sum(1) <= most_bits],
                                   None if inside[a] else own[a:b])
        return pa.table({"src": keys, "dst": keys[tied]}).filter(pa.array(keys != keys[tied]))

    return map_runs(buckets, "run", work, "src bigint, dst bigint")


def confirmed(members: DataFrame, n: int, similarity: float, most_bits: int) -> DataFrame:
    """(``src``, ``dst``): links that connect the texts of a cluster whose full sets are similar enough."""
    def work(rows: pa.Table, first: np.ndarray) -> pa.Table:
        keys, sketch = rows["text_key"].to_numpy(), _sketches(rows)
        own, inside = rows["own"].to_numpy(), rows["inside"].to_numpy()
        tied = np.arange(len(keys))
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            grams, edge = shingle_sets(rows["text"].slice(a, b - a), n)
            codes = np.unique(grams, return_inverse=True)[1]
            held, size, part = np.zeros(len(codes), bool), np.diff(edge), sketch[a:b]

            def near(i: int, others: np.ndarray) -> np.ndarray:
                others = others[np.bitwise_count(part[others] ^ part[i]).sum(1) <= most_bits]
                if not len(others):
                    return others
                held[codes[edge[i]:edge[i + 1]]] = True
                start = np.cumsum(size[others]) - size[others]
                at = np.repeat(edge[others] - start, size[others]) + np.arange(size[others].sum())
                common = np.add.reduceat(held[codes[at]].astype(np.int64), start)
                held[codes[edge[i]:edge[i + 1]]] = False
                return others[common >= similarity * (size[i] + size[others] - common) - 1e-6]

            tied[a:b] = a + forest(b - a, near, None if inside[a] else own[a:b])
        return pa.table({"src": keys, "dst": keys[tied]}).filter(pa.array(keys != keys[tied]))

    return map_runs(members, "run", work, "src bigint, dst bigint")


def near_copy_components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = WORDS,
                         similarity: float = SIMILARITY) -> DataFrame:
    """(``doc_id``, ``n_shingles``, ``component_id``, ``kept``) of every row.

    Two documents are linked when the Jaccard similarity of their sets of ``n`` consecutive
    words reaches ``similarity``. A component is what links connect, named by its smallest
    ``doc_id``, and that document is the one to keep. Words are what stands between ASCII
    white space, with A-Z in lower case; a text of fewer than ``n`` words is one shingle. A
    text without words, or a row without an id, is linked with nothing and kept. Of rows with
    the same id and different texts each is compared on its own.
    """
    docs = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    signed = stored(sketched(docs, n), "sketches")
    texts = stored(signed.where("doc_id IS NOT NULL AND text_key IS NOT NULL").groupBy("text_key").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("example"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "texts")
    banded = texts.select("text_key", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("band")
    buckets = banded.join(shared, "band").join(texts.select("text_key", "sketch"), "text_key")
    most_bits = most_odd_bits(similarity)
    clusters = component_roots(stored(candidates(in_blocks(buckets, "band", F.lit(0)), most_bits), "close-sketches"))
    members = (texts.select("text_key", "sketch", "example.*").join(clusters.withColumnsRenamed({"node": "text_key", "root": "cluster"}), "text_key")
               .join(docs, ["doc_id", "text_hash"]).select("cluster", "text_key", "sketch", "text"))
    links = stored(confirmed(in_blocks(members, "cluster", F.octet_length("text")), n, similarity, most_bits), "confirmed-links")
    placed = (texts.select("text_key", "example.doc_id").join(component_roots(links).withColumnRenamed("node", "text_key"), "text_key", "left")
              .withColumn("root", F.coalesce("root", "text_key")))
    named = placed.join(placed.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root").select("text_key", "component_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (signed.join(named, "text_key", "left").withColumn("component_id", component)
            .select("doc_id", "n_shingles", "component_id", F.col("component_id").eqNullSafe(F.col("doc_id")).alias("kept")))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Component of near copies of every document, and whether it is the one to keep."""
    return near_copy_components(table(spark, source_dir, "documents"))
