"""Ranked lexical search by pipelined term partitioning.

The terms of the queries are dealt to owners, the rarest and so weightiest to the first. Items
travel as a bundle from owner to owner. For each block of documents a bundle carries sparse
accumulators, the scores so far of documents that can still be among the best. Each owner adds
the integer contributions of its own terms; after the last one the best documents are chosen.

A document is left out on the way only when all terms still to come cannot lift it above the
documents already ahead of it, so results are exact. Blocks bound what a task holds, whatever
term is frequent.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.tables import stored, table
from feedlake.llm.text import column_words, slices, utf8

BEST = 10
OWNERS = 4
#: Documents and bytes of text in a block, and items and bytes of their text in a bundle.
BLOCK_DOCS, BLOCK_BYTES = 4096, 8 << 20
BUNDLE_ITEMS, BUNDLE_BYTES = 256, 1 << 20
#: No contribution of a term reaches its weight times this.
FULL = 10 ** 6
POSTING = np.dtype([("term", np.int32), ("doc", np.int32), ("value", np.int64)])
SCORE = np.dtype([("item", np.int32), ("doc", np.int32), ("score", np.int64)])
COUNTED = "block bigint, ids array<bigint>, lengths binary, postings binary, terms array<int>, found array<int>"


@dataclass
class Bundle:
    """Some items: the sorted hashes of their terms, and for each term the items that have it and how often."""

    items: list[tuple]
    terms: np.ndarray
    item: np.ndarray
    times: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple]) -> Bundle:
        hashes, first = column_words(pa.array([text for _, text in rows], pa.string()))
        terms, term = np.unique(hashes, return_inverse=True)
        pairs, times = np.unique(term * len(rows) + np.repeat(np.arange(len(rows)), np.diff(first)), return_counts=True)
        return cls([key for key, _ in rows], terms, pairs % len(rows), times, np.searchsorted(pairs // len(rows), np.arange(len(terms) + 1)))


def bundles(items: DataFrame) -> Iterator[Bundle]:
    """The rows (key, text) of ``items`` in bundles of bounded size; the driver holds one at a time."""
    held, size = [], 0
    for key, text in items.toLocalIterator():
        if held and (len(held) == BUNDLE_ITEMS or size + len(text or "") > BUNDLE_BYTES):
            yield Bundle.of(held)
            held, size = [], 0
        held.append((key, text))
        size += len(text or "")
    if held:
        yield Bundle.of(held)


def counted(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Documents in blocks: ids, numbers of terms, and how often each has each of ``terms``.

    ``terms`` and ``found`` say in how many documents of the block each term occurs.
    """
    def count(block: int, ids: pa.Array, column: pa.Array) -> pa.RecordBatch:
        hashes, first = column_words(column)
        term = np.searchsorted(terms, hashes)
        known = np.flatnonzero(terms[np.minimum(term, len(terms) - 1)] == hashes) if len(terms) else np.zeros(0, np.int64)
        doc = np.searchsorted(first, known, "right") - 1
        pairs, times = np.unique(term[known] * len(ids) + doc, return_counts=True)
        postings = np.zeros(len(pairs), POSTING)
        postings["term"], postings["doc"], postings["value"] = pairs // len(ids), pairs % len(ids), times
        own, found = np.unique(postings["term"], return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array([block]), pa.array([ids.to_pylist()], pa.list_(pa.int64())), pa.array([np.diff(first).tobytes()]), pa.array([postings.tobytes()]),
             pa.array([own], pa.list_(pa.int32())), pa.array([found], pa.list_(pa.int32()))],
            names=["block", "ids", "lengths", "postings", "terms", "found"])

    def run(batches):
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for a, b in slices(utf8(batch.column(1))[1], BLOCK_BYTES, BLOCK_DOCS):
                yield count(block, batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a))
                block += 1

    return docs.mapInArrow(run, COUNTED)


@dataclass
class Weights:
    """What the whole collection says: weight and owner of each term, documents with terms, and all their terms."""

    weight: np.ndarray
    owner: np.ndarray
    documents: int
    length: int


def weights(blocks: DataFrame, size: int) -> Weights:
    """Weights of ``size`` terms, dealt to owners so that each has about as many postings."""
    def lengths(batches):
        for batch in batches:
            sizes = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([int((sizes > 0).sum())]), pa.array([int(sizes.sum())])], names=["documents", "length"])

    documents, length = blocks.select("lengths").mapInArrow(lengths, "documents bigint, length bigint").agg(
        F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("length"), F.lit(0))).first()
    found = np.zeros(size, np.int64)
    pairs = blocks.select(F.explode(F.arrays_zip("terms", "found")).alias("t")).groupBy("t.terms").agg(F.sum("t.found").alias("n")).toArrow()
    found[pairs["terms"].to_numpy()] = pairs["n"].to_numpy()
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in found.tolist()], np.int64)
    order = np.argsort(found, kind="stable")
    before = np.cumsum(found[order]) - found[order]
    owner = np.zeros(size, np.int64)
    owner[order] = before * OWNERS // max(int(found.sum()), 1)
    return Weights(weight, owner, documents, length)


def contributions(blocks: DataFrame, known: Weights) -> DataFrame:
    """(``block``, ``owner``, ``postings``): what each term adds to the score of each document."""
    def run(batches):
        for batch in batches:
            out = []
            for block, sizes, packed in zip(*(batch[c].to_pylist() for c in ("block", "lengths", "postings"))):
                length, postings = np.frombuffer(sizes, np.int64), np.frombuffer(packed, POSTING).copy()
                # The product of length and documents may pass 64 bits in a very large collection.
                relative = np.array([75 * n * known.documents // max(known.length, 1) for n in length.tolist()], np.int64)
                times = postings["value"]
                postings["value"] = known.weight[postings["term"]] * (1000 * FULL * times // (1000 * times + 8 * (25 + relative[postings["doc"]])))
                owner = known.owner[postings["term"]]
                out += [(block, i, postings[owner == i].tobytes()) for i in range(OWNERS)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)] if out else [pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.binary())],
                                             names=["block", "owner", "postings"])

    return blocks.select("block", "lengths", "postings").mapInArrow(run, "block bigint, owner bigint, postings binary")


def visit(bundle: Bundle, rest: np.ndarray, best: int):
    """The work of one owner: add its terms to the accumulators of a block, and keep those that still count.

    ``rest`` is what the terms of later owners can add to a document at most, for each item.
    """
    def add(carried: pa.Table, owned: pa.Table) -> pa.Table:
        scores = np.frombuffer(carried["scores"][0].as_py(), SCORE)
        postings = np.frombuffer(owned["postings"][0].as_py(), POSTING)
        n = int(max(scores["doc"].max(initial=-1), postings["doc"].max(initial=-1))) + 1
        total = np.zeros((len(bundle.items), n), np.int64)
        total[scores["item"], scores["doc"]] = scores["score"]
        first = np.flatnonzero(np.diff(postings["term"], prepend=-1))
        for a, b in zip(first.tolist(), [*first[1:].tolist(), len(postings)]):
            i, j = bundle.edges[postings["term"][a]:][:2]
            doc, value = postings["doc"][a:b], postings["value"][a:b]
            for item, times in zip(bundle.item[i:j].tolist(), bundle.times[i:j].tolist()):
                total[item, doc] += value * times
        ahead = np.partition(total, n - best, axis=1)[:, n - best] if n > best else np.zeros(len(total), np.int64)
        item, doc = np.nonzero((total > 0) & (total + rest[:, None] >= ahead[:, None]))
        out = np.zeros(len(item), SCORE)
        out["item"], out["doc"], out["score"] = item, doc, total[item, doc]
        return pa.table({"block": carried["block"].slice(0, 1), "scores": pa.array([out.tobytes()], pa.binary())})

    return add


def ranked_bundle(docs: DataFrame, bundle: Bundle, best: int) -> DataFrame:
    """(``item``, ``doc_id``, ``score``) of the best documents of each block, and so of all."""
    blocks = stored(counted(docs, bundle.terms), "term-counts")
    known = weights(blocks, len(bundle.terms))
    owned = stored(contributions(blocks, known), "contributions")
    carried = blocks.select("block", F.lit(b"").alias("scores"))
    term = np.repeat(np.arange(len(bundle.terms)), np.diff(bundle.edges))
    for owner in range(OWNERS):
        later = np.where(known.owner[term] > owner, known.weight[term] * bundle.times * FULL, 0)
        rest = np.zeros(len(bundle.items), np.int64)
        np.add.at(rest, bundle.item, later)
        carried = carried.groupBy("block").cogroup(owned.where(F.col("owner") == owner).groupBy("block")).applyInArrow(
            visit(bundle, rest, best), "block bigint, scores binary")

    def chosen(rows: pa.Table, about: pa.Table) -> pa.Table:
        scores = np.frombuffer(rows["scores"][0].as_py(), SCORE)
        ids = about["ids"].combine_chunks().flatten()
        doc = ids.take(pa.array(scores["doc"]))
        low = np.where(doc.is_null().to_numpy(zero_copy_only=False), np.iinfo(np.int64).min, doc.fill_null(0).to_numpy())
        order = np.lexsort((low, -scores["score"], scores["item"]))
        item = scores["item"][order]
        order = order[np.arange(len(order)) - np.searchsorted(item, item) < best]
        return pa.table({"item": scores["item"][order], "doc_id": doc.take(pa.array(order)), "score": scores["score"][order]})

    return carried.groupBy("block").cogroup(blocks.select("block", "ids").groupBy("block")).applyInArrow(
        chosen, "item int, doc_id bigint, score bigint")


def search(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
           item_text: str = "text", best: int = BEST) -> DataFrame:
    """(``item_id``, ``rank``, ``doc_id``, ``score``): the ``best`` documents for the text of each item.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower case. A
    document scores, for each occurrence of a term in the item, the weight of the term times how
    often the document has it, damped by repetition and by the document's length. Equal scores are
    ranked by ``doc_id``, a missing one first. Documents without any term of the item are not
    ranked, so an item without terms has no rows. Items that are equal in id and text are one
    item; rows with one id and different texts are ranked apart. Repeated documents count each.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    asked = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).distinct()
    kind = asked.schema["item_id"].dataType.simpleString()
    out = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id bigint, score bigint")
    for bundle in bundles(asked):
        top = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
        names = spark.createDataFrame(list(enumerate(bundle.items)), f"item int, item_id {kind}")
        ranked = (ranked_bundle(docs, bundle, best).withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= best)
                  .join(names, "item").select("item_id", "rank", "doc_id", "score"))
        out = out.unionByName(ranked)
    return out


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
