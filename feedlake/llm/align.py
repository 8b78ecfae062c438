"""Alignment of two tokenizers on the same texts.

Both encode a text, and where tokens of both end at the same byte, the text can be cut. The
ends of one tokenizer make a dictionary from end to token index, addressed by the end itself.
Looking up the ends of the other gives the common ones in order; they slice both id lists into
groups, and all tokens of a group are linked. How many documents link two ids is counted over
the whole corpus, which shows the usual counterpart of each id.
"""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.bpe import byte_letters
from feedlake.llm.exchange import from_planes, planes
from feedlake.llm.tables import stored, table
from feedlake.llm.text import slices, utf8

#: How byte-level vocabularies split text into words before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES, BLOCK_DOCS = 2 << 20, 1 << 15
#: Ids of the second tokenizer are below this; an id pair is one number.
SECOND = 1 << 20
#: Groups with more links are counted by their distinct ids, so that one long group stays small.
MANY = 64
ALIGNED = ("block bigint, ids array<bigint>, counts binary, digests array<string>, kinds binary, pair binary, times binary, "
           "pairs array<bigint>, docs array<bigint>")


@dataclass
class Tokenizers:
    """Both tokenizers, and how many bytes each of their tokens has; made once in each Python worker."""

    first: tiktoken.Encoding
    second: sentencepiece.SentencePieceProcessor
    first_ids: np.ndarray
    first_sizes: np.ndarray
    second_bytes: list[bytes]
    second_sizes: np.ndarray
    printed: list[str]


@lru_cache(maxsize=2)
def tokenizers(byte_level: str, pieces: bytes) -> Tokenizers:
    """Tokenizers from a byte-level vocabulary as JSON and a model of pieces."""
    model, letters = json.loads(byte_level)["model"], byte_letters()
    raw = {token: bytes(letters[c] for c in token) for token in model["vocab"] if all(c in letters for c in token)}
    merged = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    order = [*(t for t, b in raw.items() if len(b) == 1), *("".join(m) for m in merged)]
    first = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks={raw[t]: i for i, t in enumerate(order)}, special_tokens={})
    second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
    names = [second.id_to_piece(i) for i in range(second.get_piece_size())]
    own = [bytes([int(n[3:5], 16)]) if second.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    ids = np.array([model["vocab"][t] for t in order])
    # Text of each id within a group and at its end, for both tokenizers.
    printed = [f"{i}{end}" for count, ends in ((ids.max() + 1, ",|"), (len(own), ",;")) for end in ends for i in range(count)]
    return Tokenizers(first, second, ids, np.array([len(raw[t]) for t in order]), own, np.array([len(b) for b in own]), printed)


def encoded(tools: Tokenizers, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Ranks of the first tokenizer and ids of the second for each text, or nothing where they do not give the text back."""
    none = np.zeros(0, np.int64)
    first, second = [none] * len(texts), [none] * len(texts)
    some = [i for i, t in enumerate(texts) if t]
    for i, ids in zip(some, tools.second.encode([texts[i] for i in some], num_threads=1)):
        text = " " + texts[i]
        if b"".join(map(tools.second_bytes.__getitem__, ids)) == text.encode():
            first[i], second[i] = tools.first.encode_to_numpy(text, disallowed_special=()).astype(np.int64), np.array(ids)
    return first, second


def groups(first_sizes: np.ndarray, second_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the groups begin in both lists of tokens, plus the ends; the tokens cover the same bytes."""
    ends, other = np.cumsum(first_sizes), np.cumsum(second_sizes)
    index = np.full((ends[-1] if len(ends) else 0) + 1, -1, np.int64)
    index[other] = np.arange(len(other))
    found = index[ends]
    last = np.flatnonzero(found >= 0)
    return np.concatenate([[0], last + 1]), np.concatenate([[0], found[last] + 1])


def links(first: np.ndarray, second: np.ndarray, a: np.ndarray, b: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different (document, id pair) as one number, and how many links it has.

    ``a`` and ``b`` say where groups begin in the ids ``first`` and ``second``, and ``doc`` whose they are.
    """
    size_a, size_b = np.diff(a), np.diff(b)
    many = size_a * size_b > MANY
    each = np.where(many, 0, size_a * size_b)
    group = np.repeat(np.arange(len(each)), each)
    place = np.arange(len(group)) - np.repeat(np.cumsum(each) - each, each)
    width = size_b[group]
    codes, times = np.unique(coded(doc[group], first[a[group] + place // width], second[b[group] + place % width]), return_counts=True)
    if many.any():
        parts = [(codes, times)]
        for g in np.flatnonzero(many).tolist():
            (x, nx), (y, ny) = (np.unique(ids[at[g]:at[g + 1]], return_counts=True) for ids, at in ((first, a), (second, b)))
            parts.append((coded(doc[g], np.repeat(x, len(y)), np.tile(y, len(x))), np.outer(nx, ny).ravel()))
        codes, back = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        all_times, times = np.concatenate([p[1] for p in parts]), np.zeros(len(codes), np.int64)
        np.add.at(times, back, all_times)
    return codes, times


def coded(doc, first, second) -> np.ndarray:
    return (doc << 44) + first * SECOND + second


def digested(tools: Tokenizers, first: np.ndarray, second: np.ndarray, a: np.ndarray, b: np.ndarray, ends: np.ndarray) -> list[str]:
    """Groups of each document as text, such as ``1,2|3;4|5,6``; ``ends`` counts the groups up to each document's end."""
    n_first, n_second = int(tools.first_ids.max()) + 1, len(tools.second_bytes)
    size_a, size_b = np.diff(a), np.diff(b)
    code = np.empty(len(first) + len(second), np.int64)
    last = np.zeros(len(first), np.int64)
    last[a[1:] - 1] = n_first
    code[np.arange(len(first)) + np.repeat(b[:-1], size_a)] = first + last
    last = np.zeros(len(second), np.int64)
    last[b[1:] - 1] = n_second
    code[np.arange(len(second)) + np.repeat(a[1:], size_b)] = second + last + 2 * n_first
    words = list(map(tools.printed.__getitem__, code.tolist()))
    at = (a + b)[np.concatenate([[0], ends])].tolist()
    return ["".join(words[i:j])[:-1] for i, j in zip(at, at[1:])]


def aligned_blocks(docs: DataFrame, byte_level: str, pieces: bytes, digest) -> DataFrame:
    """Blocks of documents with their groups and links; ``digest`` makes a column value of the groups' text."""
    def align(block: int, ids: pa.Array, texts: list[str | None]) -> pa.RecordBatch:
        tools = tokenizers(byte_level, pieces)
        ranks, others = encoded(tools, texts)
        n_a, n_b = (np.array([len(x) for x in lists], np.int64) for lists in (ranks, others))
        rank, second = np.concatenate(ranks), np.concatenate(others)
        a, b = groups(tools.first_sizes[rank], tools.second_sizes[second])
        first = tools.first_ids[rank]
        # Each document ends a group, so groups never span two.
        ends = np.searchsorted(a[1:], np.cumsum(n_a), "right")
        n_groups = np.diff(ends, prepend=0)
        codes, times = links(first, second, a, b, np.repeat(np.arange(len(ids)), n_groups))
        kinds = np.bincount(codes >> 44, minlength=len(ids))
        pairs, pair, docs = np.unique(codes & ((1 << 44) - 1), return_inverse=True, return_counts=True)
        digests = [digest(t) if n else "" for n, t in zip(n_a.tolist(), digested(tools, first, second, a, b, ends))]
        return pa.RecordBatch.from_arrays(
            [pa.array([block]), pa.array([ids.to_pylist()], pa.list_(pa.int64())), pa.array([planes(np.concatenate([n_a, n_b, n_groups]))]),
             pa.array([digests], pa.list_(pa.string())), pa.array([planes(kinds)]), pa.array([planes(np.diff(pair, prepend=0).astype(np.int32))]),
             pa.array([planes(times)]), pa.array([pairs], pa.list_(pa.int64())), pa.array([docs], pa.list_(pa.int64()))],
            names=["block", "ids", "counts", "digests", "kinds", "pair", "times", "pairs", "docs"])

    def run(batches):
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for i, j in slices(utf8(batch.column(1))[1], BLOCK_BYTES, BLOCK_DOCS):
                yield align(block, batch.column(0).slice(i, j - i), batch.column(1).slice(i, j - i).to_pylist())
                block += 1

    return docs.mapInArrow(run, ALIGNED)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: bytes, doc_id: str = "doc_id", text: str = "text", digest=sha256) -> DataFrame:
    """Align both tokenizers on every text.

    Returns ``doc_id``, tokens of both (``n_a``, ``n_b``), ``n_groups``, ``n_links``, ``n_best``
    (links whose id pair more documents have than any other pair of its first id, or as many),
    ``count_sum`` (documents that have the link's id pair, summed over links) and ``groups``,
    which is what ``digest`` makes of the groups' text. Texts are encoded with a blank before
    them. A null or empty text, and one that tokens do not give back, has no tokens: all its
    numbers are 0 and ``groups`` is empty. Repeated rows count as documents.
    """
    docs = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    blocks = stored(aligned_blocks(docs, byte_level, pieces, digest), "aligned-texts")
    counts = stored(blocks.select(F.explode(F.arrays_zip("pairs", "docs")).alias("p")).groupBy(F.col("p.pairs").alias("pair"))
                    .agg(F.sum("p.docs").alias("n")), "pair-counts")
    # No more rows than the first tokenizer has ids.
    most = counts.groupBy(F.floor(F.col("pair") / SECOND).alias("first")).agg(F.max("n").alias("most"))
    rated = (counts.withColumn("first", F.floor(F.col("pair") / SECOND)).join(F.broadcast(most), "first")
             .select("pair", "n", (F.col("n") == F.col("most")).alias("best")))
    answers = blocks.select(F.col("block").alias("of"), F.posexplode("pairs").alias("at", "pair")).join(rated, "pair").select("of", "at", "n", "best")

    def total(rows: pa.Table, found: pa.Table) -> pa.Table:
        row = {c: rows[c][0].as_py() for c in ("counts", "kinds", "pair", "times")}
        n_a, n_b, n_groups = from_planes(row["counts"], np.int64).reshape(3, -1)
        kinds, times = from_planes(row["kinds"], np.int64), from_planes(row["times"], np.int64)
        pair = np.cumsum(from_planes(row["pair"], np.int32), dtype=np.int64)
        count, best = np.zeros(found.num_rows, np.int64), np.zeros(found.num_rows, np.int64)
        at = found["at"].to_numpy()
        count[at], best[at] = found["n"].to_numpy(), found["best"].to_numpy(zero_copy_only=False)
        edges = np.concatenate([[0], np.cumsum(kinds)])
        summed = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[edges])
        return pa.table({"doc_id": rows["ids"].combine_chunks().flatten(), "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": summed(times),
                         "n_best": summed(times * best[pair]), "count_sum": summed(times * count[pair]),
                         "groups": rows["digests"].combine_chunks().flatten()})

    return blocks.drop("pairs", "docs").groupBy("block").cogroup(answers.groupBy("of")).applyInArrow(
        total, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string")


def read_vocabularies(folder: str | None = None) -> tuple[str, bytes]:
    """The byte-level vocabulary and the model of pieces in ``folder``, by default TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def aligned_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups and links between the tokens of two public tokenizers for every document."""
    return align_tokenizers(table(spark, source_dir, "documents"), *read_vocabularies()).withColumnRenamed("groups", "groups_sha256")
