"""Similarity join of documents on their word n-grams.

MinHash bands find candidates: their number and width follow from the wanted recall at
the threshold. Documents with the same n-grams are one text throughout. Candidates that
share bands, directly or over others, form a cluster, and within clusters all pairs are
verified on their full n-gram sets as products of small matrices. A large cluster is
split into blocks and verified block by block in many tasks, so no pair ever becomes a
row and no link between different texts is lost.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.tables import stored, table
from feedlake.llm.text import mixed, shingles, slices, utf8, words
from feedlake.operators.components import component_roots

WORDS = 5
SIMILARITY = 0.8
#: Chance that a pair of just the wanted similarity shares a band.
RECALL = 0.9999
MOST_HASHES = 128
#: Texts of a cluster that are compared by one task at a time.
BLOCK = 512
_COLUMNS = 4096


def band_layout(similarity: float = SIMILARITY, recall: float = RECALL, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """(bands, rows): the most selective layout that reaches the recall with so many hashes."""
    fits = [(1, 1)]
    for rows in range(1, 33):
        chance = similarity ** rows
        bands = 1 if chance >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - chance))
        if bands * rows <= most_hashes:
            fits.append((bands, rows))
    return fits[-1]


def _sets(column, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-gram hashes of each text, first n-gram of each text, and a key of each set."""
    grams, first = shingles(*words(*utf8(column)), n)
    total = np.concatenate([[np.uint64(0)], np.cumsum(mixed(grams), dtype=np.uint64)])
    return grams, first, mixed(total[first[1:]] - total[first[:-1]]).view(np.int64)


def signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """(``doc_id``, ``text_key``, ``bands``) of rows with ``doc_id`` and ``text``.

    Texts with the same n-grams have the same key. A text without words has no key.
    """
    factors = np.random.default_rng(11).integers(1, 2 ** 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(column) -> tuple[pa.Array, pa.Array]:
        grams, first, keys = _sets(column, n)
        some = np.flatnonzero(np.diff(first))
        out = np.zeros((len(some), bands), np.uint64)
        for i, factor in enumerate(factors if len(some) else ()):
            low = np.minimum.reduceat(grams * factor, first[some])
            out[:, i // rows] = mixed(out[:, i // rows] + low + np.uint64(i // rows + 1))
        size = np.zeros(len(keys), np.int64)
        size[some] = bands
        return (pa.array(keys, mask=np.diff(first) == 0),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(size)]), pa.int32()), pa.array(out.ravel().view(np.int64))))

    def run(batches):
        for batch in batches:
            for a, b in slices(utf8(batch.column(1))[1]):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), *sign(batch.column(1).slice(a, b - a))],
                                                 names=["doc_id", "text_key", "bands"])

    return docs.mapInArrow(run, "doc_id bigint, text_key bigint, bands array<bigint>")


def overlaps(grams: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams that each two texts have in common, and those of each text."""
    n = len(first) - 1
    owner = np.repeat(np.arange(n), np.diff(first))
    order = np.lexsort((owner, grams))
    grams, owner = grams[order], owner[order]
    fresh = np.concatenate([[True], (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])])[:len(grams)]
    grams, owner = grams[fresh], owner[fresh]
    size = np.bincount(owner, minlength=n)
    column = np.cumsum(np.concatenate([[0], grams[1:] != grams[:-1]]))[:len(grams)]
    often = np.bincount(column)[column] > 1
    owner, column = owner[often], np.unique(column[often], return_inverse=True)[1]
    common = np.zeros((n, n), np.float32)
    for a in range(0, int(column.max(initial=-1)) + 1, _COLUMNS):
        i, j = np.searchsorted(column, [a, a + _COLUMNS])
        has = np.zeros((n, _COLUMNS), np.float32)
        has[owner[i:j], column[i:j] - a] = 1
        common += has @ has.T
    np.fill_diagonal(common, size)
    return common, size


def _smallest_linked(linked: np.ndarray) -> np.ndarray:
    """Index of the smallest text that each text reaches over links."""
    label = np.arange(len(linked))
    while True:
        near = np.minimum(label, np.where(linked, label, len(linked)).min(1, initial=len(linked)))
        near = near[near]
        if (near == label).all():
            return label
        label = near


def verified(members: DataFrame, n: int, similarity: float) -> DataFrame:
    """(``text_key``, ``links``, ``tied``) for each text and block comparison of ``members``.

    ``links`` counts documents of other texts that are similar enough, and ``tied`` is a text
    of the same class.
    """
    sizes = members.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = members.join(sizes, "cluster").withColumn("own", F.pmod(F.xxhash64("text_key"), F.col("blocks")).cast("int"))
    dealt = (own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("cluster", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"),
                     "own", "text_key", "copies", "text"))

    def compare(rows: pa.Table) -> pa.Table:
        grams, first, keys = _sets(rows["text"], n)
        # Of several rows with one id, only the text that was signed counts.
        chosen = np.flatnonzero(keys == rows["text_key"].to_numpy())
        chosen = chosen[np.unique(keys[chosen], return_index=True)[1]]
        count = np.diff(first)[chosen]
        at = np.repeat(first[:-1][chosen] - (np.cumsum(count) - count), count) + np.arange(count.sum())
        common, size = overlaps(grams[at], np.concatenate([[0], np.cumsum(count)]))
        linked = common >= similarity * (size[:, None] + size - common) - 1e-6
        np.fill_diagonal(linked, False)
        side = rows["own"].to_numpy()[chosen]
        if rows["one"][0].as_py() != rows["two"][0].as_py():
            linked &= side[:, None] != side
        keys = keys[chosen]
        return pa.table({"text_key": keys, "links": linked @ rows["copies"].to_numpy()[chosen], "tied": keys[_smallest_linked(linked)]})

    return dealt.groupBy("cluster", "one", "two").applyInArrow(compare, "text_key bigint, links bigint, tied bigint")


def near_copy_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = WORDS,
                      similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """(``doc_id``, ``class_id``, ``n_links``) of every row.

    Two documents are linked when the Jaccard similarity of their sets of ``n`` consecutive
    words reaches ``similarity``; classes are what links connect, named by their smallest
    ``doc_id``. Words are runs of letters, digits and characters beyond ASCII, with A-Z in
    lower case. A text of fewer than ``n`` words is one n-gram. A text without words, or a
    row without an id, has no links and is a class of its own. Repeated rows count as
    documents.
    """
    docs = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    signed = stored(signatures(docs, n, *band_layout(similarity, recall)), "signatures")
    texts = signed.where("doc_id IS NOT NULL AND text_key IS NOT NULL").groupBy("text_key").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands"))
    texts = stored(texts, "texts")
    banded = texts.select("text_key", F.explode("bands").alias("band"))
    leads = banded.groupBy("band").agg(F.min("text_key").alias("lead"), F.max("text_key").alias("last")).where("lead < last")
    candidates = (banded.join(leads.select("band", "lead"), "band").where("text_key > lead")
                  .select(F.col("text_key").alias("src"), F.col("lead").alias("dst")))
    clusters = component_roots(candidates).withColumnsRenamed({"node": "text_key", "root": "cluster"})
    members = texts.drop("bands").join(clusters, "text_key").join(docs.withColumnRenamed("doc_id", "first_id"), "first_id")
    found = stored(verified(members, n, similarity), "links")
    classes = component_roots(found.select(F.col("text_key").alias("src"), F.col("tied").alias("dst")))
    links = found.groupBy("text_key").agg(F.sum("links").alias("links"))
    placed = (texts.drop("bands").join(links, "text_key", "left").join(classes.withColumnRenamed("node", "text_key"), "text_key", "left")
              .withColumn("root", F.coalesce("root", "text_key")))
    named = placed.groupBy("root").agg(F.min("first_id").alias("class_id"))
    about = placed.join(named, "root").select("text_key", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    own = F.col("doc_id").isNotNull()
    return (signed.select("doc_id", "text_key").join(about, "text_key", "left")
            .select("doc_id", F.when(own, F.coalesce("class_id", "doc_id")).alias("class_id"),
                    F.when(own, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("bigint").alias("n_links")))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class of near copies and number of links of every document."""
    return near_copy_classes(table(spark, source_dir, "documents"))
