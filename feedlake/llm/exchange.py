"""Exchange of packed keys between blocks of documents and ranges of keys.

Some questions about a corpus concern tiny keys, such as every word or every window
of bytes, and one row for each would cost many times the corpus. Here a block of
documents sends its distinct keys, sorted and packed, in one row per key range. The
range answers with one small value per key, in the order sent. A key that occurs in
very many documents counts once per block, so no key makes a large group.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.shards import even_cuts, piece_of

#: Text bytes of a block; a block is held in memory by one task.
BLOCK_BYTES = 4 << 20
SENT = "part int, block int, keys binary, more binary"
ANSWER = "block int, part int, answer binary, summary binary"


def text_blocks(docs: DataFrame, doc_id: str, text: str, *more: str, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """(``block``, ``doc_id``, ``text``, and the columns in ``more``) of all rows, and the number of blocks.

    Blocks hold contiguous ranges of ids of at most ``block_bytes``, or one longer text. Null ids
    count as smaller than all others.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"), *more)
    sizes = rows.select(F.coalesce("doc_id", F.lit(-2 ** 63)).alias("key"),
                        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"))
    cuts = even_cuts(sizes, block_bytes)
    return rows.select(piece_of(F.col("doc_id"), cuts).alias("block"), "*"), len(cuts) + 1


def planes(values: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, so that the shuffle's compression drops zeros.

    Records of several 64-bit numbers are compressed here: they are many times larger, and the
    shuffle holds whole rows in memory. Most hold small numbers only, which take two bytes each.
    """
    if not values.dtype.names:
        return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()
    numbers = np.ascontiguousarray(values).view(np.uint64).reshape(len(values), values.dtype.itemsize // 8)
    large = (numbers >> np.uint64(16)).any(1)
    return squeezed(len(values).to_bytes(8, "little") + np.packbits(large).tobytes() + numbers[large].tobytes()
                    + numbers[~large].astype(np.uint16).T.tobytes())


def from_planes(data: bytes, dtype) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    if not np.dtype(dtype).names:
        return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(dtype).ravel()
    data = unsqueezed(data)
    n = int.from_bytes(data[:8], "little")
    at = 8 + (n + 7) // 8
    large = np.unpackbits(np.frombuffer(data[8:at], np.uint8), count=n).astype(bool)
    split = at + int(large.sum()) * width
    numbers = np.empty((n, width // 8), np.uint64)
    numbers[large] = np.frombuffer(data[at:split], np.uint64).reshape(-1, width // 8)
    numbers[~large] = np.frombuffer(data[split:], np.uint16).reshape(width // 8, -1).T
    return numbers.view(dtype).ravel()


def squeezed(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unsqueezed(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def _answer(values: np.ndarray) -> bytes:
    return len(values).to_bytes(4, "little") + np.packbits(values).tobytes() if values.dtype == bool else planes(values)


def _from_answer(data: bytes, dtype) -> np.ndarray:
    if np.dtype(dtype) != bool:
        return from_planes(data, dtype)
    return np.unpackbits(np.frombuffer(data, np.uint8, offset=4), count=int.from_bytes(data[:4], "little")).astype(bool)


def send(block: int, keys: np.ndarray, more: np.ndarray, parts: int) -> pa.RecordBatch:
    """Rows for the key ranges from sorted distinct 64-bit ``keys`` with one value each."""
    bounds = np.searchsorted(keys, _bounds(parts))
    edges = [0, *bounds.tolist(), len(keys)]
    full = [(i, a, b) for i, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
    return pa.RecordBatch.from_arrays(
        [pa.array([i for i, _, _ in full], pa.int32()), pa.array([block] * len(full), pa.int32()),
         pa.array([planes(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in full], pa.binary()),
         pa.array([planes(more[a:b]) for _, a, b in full], pa.binary())], names=["part", "block", "keys", "more"])


def _bounds(parts: int) -> np.ndarray:
    return np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)


def answered(sent: DataFrame, dtype, answer: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
             summary: Callable[[np.ndarray, np.ndarray, np.ndarray], bytes] | None = None) -> DataFrame:
    """Answers to all sent keys.

    ``answer`` gets the sorted keys of one range, the values sent with them, and where
    each run of equal keys begins; keys of lower blocks come first in a run. It returns
    one value for each entry. ``summary`` may say something about the whole range; it gets
    the same arrays, and one row of the range carries it.
    """
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("block")
        keys = [np.cumsum(from_planes(k.as_py(), np.uint64), dtype=np.uint64) for k in rows["keys"]]
        more = np.concatenate([from_planes(m.as_py(), dtype) for m in rows["more"]])
        ends = np.cumsum([len(k) for k in keys])
        keys = np.concatenate(keys)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        values = answer(keys, more[order], starts)
        about = [summary(keys, more[order], starts) if summary else None] + [None] * (len(ends) - 1)
        out = np.empty_like(values)
        out[order] = values
        return pa.table([rows["block"], rows["part"], pa.array([_answer(v) for v in np.split(out, ends[:-1])], pa.binary()),
                         pa.array(about, pa.binary())], names=["block", "part", "answer", "summary"])

    return sent.groupBy("part").applyInArrow(run, ANSWER)


def read_answers(rows: pa.Table, dtype) -> np.ndarray:
    """Answers to the keys a block sent, in the order of its keys."""
    rows = rows.sort_by("part")
    return np.concatenate([np.zeros(0, dtype), *(_from_answer(a.as_py(), dtype) for a in rows["answer"])])


def run_lengths(starts: np.ndarray, n: int) -> np.ndarray:
    """Lengths of runs that begin at ``starts`` and fill ``n`` entries."""
    return np.diff(starts, append=n)
