"""Exact removal of long passages that an earlier document already has.

Suffixes are ordered only through the first ``length`` bytes, by passes over digits of
falling significance. The leading digit of a suffix is the smallest hash among the
20-byte runs at its start: equal starts have equal digits, and neighbouring suffixes
mostly share theirs, so few digits are sorted. Groups with a single document end there.
The second digit is a whole stretch of neighbours with one leading digit, which settles
long copies at once. What is left is ordered by its complete start, and groups of equal
starts are then exactly the repeated windows. Digits are sorted over ranges of their
values by the packed exchange; the text itself is shuffled once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake.llm.exchange import BLOCK_BYTES, SENT, answered, read_answers, run_lengths, send, text_blocks
from feedlake.llm.tables import table
from feedlake.llm.text import prefix_hash, span_hash, utf8

#: Bytes that must be repeated for a passage to be removed.
LENGTH = 50
#: Bytes of the runs whose smallest hash is the leading digit.
RUN = 20
_STEP = 1 << 20


def _minima(values: np.ndarray, reach: int) -> np.ndarray:
    """Minimum of each ``reach`` neighbouring values."""
    have = 1
    while have < reach:
        step = min(have, reach - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, count, digit) of stretches of neighbouring suffixes with one leading digit.

    Only suffixes with ``length`` bytes left in their document count.
    """
    stops = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    found = []
    for a in range(0, len(data) - length + 1, _STEP):
        part = data[a:a + _STEP + length - 1]
        prefix = prefix_hash(part)
        digits = _minima(span_hash(prefix, slice(0, len(part) - RUN + 1), slice(RUN, None)), length - RUN + 1)
        cut = np.concatenate([[True], digits[1:] != digits[:-1]])
        for at in (offsets, stops):
            cut[at[(at >= a) & (at < a + len(digits))] - a] = True
        first = np.flatnonzero(cut)
        count = run_lengths(first, len(digits))
        row = np.searchsorted(offsets, first + a, "right") - 1
        whole = first + a < stops[row]
        found.append((first[whole] + a, count[whole], digits[first[whole]]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _ordered(rows: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """Rows in the order of their ids, with text bytes, offsets and the rank of each id."""
    rows = rows.take(pc.sort_indices(rows, [("doc_id", "ascending")], null_placement="at_start"))
    ids = rows["doc_id"].fill_null(-2 ** 63).to_numpy()
    return rows, *utf8(rows["text"]), np.cumsum(np.concatenate([[0], ids[1:] != ids[:-1]])[:len(ids)])


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the order that sorts the keys, and where each run of equals begins."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])[:len(keys)])
    return ranked[starts], order, starts


def _span_keys(data: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hashes of the spans of bytes from ``first`` (ascending) to ``stop``."""
    keys = np.empty(len(first), np.uint64)
    for a in range(0, len(data), _STEP):
        i, j = np.searchsorted(first, [a, a + _STEP])
        if i < j:
            keys[i:j] = span_hash(prefix_hash(data[a:stop[i:j].max()]), first[i:j] - a, stop[i:j] - a)
    return keys


def _later(keys: np.ndarray, owner: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Which keys an earlier document has: in an earlier block, or with a lower owner in this one."""
    _, order, starts = _groups(keys)
    count = run_lengths(starts, len(keys))
    out = np.zeros(len(keys), bool)
    out[order] = np.repeat(earlier, count) | (owner[order] > np.repeat(owner[order][starts], count))
    return out


class _Block:
    """Suffixes of one block of documents, narrowed down by the answers so far."""

    def __init__(self, rows: pa.Table, length: int, digit_mask: int):
        self.rows, self.data, self.offsets, self.rank = _ordered(rows)
        self.length = length
        self.first, self.count, digits = _stretches(self.data, self.offsets, length)
        self.digits = digits & np.uint64(digit_mask)

    def owner(self, at: np.ndarray) -> np.ndarray:
        return self.rank[np.searchsorted(self.offsets, at, "right") - 1]

    def keep_shared(self, shared: np.ndarray) -> None:
        """Go on with the stretches whose leading digit several documents have."""
        distinct, _, _ = _groups(self.digits)
        open_ = shared[np.searchsorted(distinct, self.digits)] if len(distinct) else np.zeros(0, bool)
        self.first, self.count = self.first[open_], self.count[open_]
        self.stretch_keys = _span_keys(self.data, self.first, self.first + self.count + self.length - 1)

    def part_copied(self, earlier: np.ndarray) -> None:
        """Part the stretches that an earlier document has as a whole from single suffixes of the rest."""
        copied = _later(self.stretch_keys, self.owner(self.first), earlier)
        self.copied = _positions(self.first[copied], self.count[copied])
        self.single = _positions(self.first[~copied], self.count[~copied])
        self.single_keys = _span_keys(self.data, self.single, self.single + self.length)

    def covered(self, earlier: np.ndarray) -> np.ndarray:
        """Which bytes lie in a repeated suffix start."""
        change = np.zeros(len(self.data) + 1, np.int32)
        for at in (self.copied, self.single[_later(self.single_keys, self.owner(self.single), earlier)]):
            change[at] += 1
            change[at + self.length] -= 1
        return np.cumsum(change)[:-1] > 0


def _positions(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    return np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH,
                   whole_characters: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """(``doc_id``, ``n_bytes``, ``removed``, ``kept``) of every row, and its columns in ``carry``.

    Removed is each byte covered by a string of ``length`` bytes that also starts in a
    document with a smaller id, judged on the input. ``removed`` lists the maximal removed
    ranges (start, end) and ``kept`` is the rest, as binary. With ``whole_characters`` a
    range shrinks to the whole characters in it, so ``kept`` is valid UTF-8. A null text
    is empty, a null id is smaller than all others, and rows with equal ids do not
    remove each other's text.
    """
    if length <= RUN:
        raise ValueError(f"length must be more than {RUN}")
    blocks, parts = text_blocks(docs, doc_id, text, *carry)

    # The leading digit only narrows the search, so a few bits more than tell all suffixes apart are enough.
    bits = min(64, (parts * BLOCK_BYTES).bit_length() + 8)
    mask = (1 << 64) - (1 << (64 - bits))

    def leading(rows: pa.Table) -> pa.Table:
        block = _Block(rows, length, mask)
        keys, order, starts = _groups(block.digits)
        owner = block.owner(block.first)[order]
        ends = starts + run_lengths(starts, len(owner)) - 1
        return pa.Table.from_batches([send(rows["block"][0].as_py(), keys, (owner[starts] != owner[ends]).astype(np.uint8), parts)])

    def shared(keys, more, starts):
        count = run_lengths(starts, len(keys))
        return np.repeat((count > 1) | (np.maximum.reduceat(more, starts) > 0), count)

    def earlier(keys, _, starts):
        out = np.ones(len(keys), bool)
        out[starts] = False
        return out

    def narrowed(rows: pa.Table, answers: pa.Table, digits: int) -> _Block:
        block = _Block(rows, length, mask)
        for digit, step in list(enumerate((block.keep_shared, block.part_copied), 1))[:digits]:
            step(read_answers(answers.filter(pc.equal(answers["digit"], digit)), bool))
        return block

    def second(rows: pa.Table, answers: pa.Table) -> pa.Table:
        return sent_keys(rows, narrowed(rows, answers, 1).stretch_keys)

    def third(rows: pa.Table, answers: pa.Table) -> pa.Table:
        return sent_keys(rows, narrowed(rows, answers, 2).single_keys)

    def sent_keys(rows: pa.Table, keys: np.ndarray) -> pa.Table:
        keys = _groups(keys)[0]
        return pa.Table.from_batches([send(rows["block"][0].as_py(), keys, np.zeros(len(keys), np.uint8), parts)])

    def cut(rows: pa.Table, answers: pa.Table) -> pa.Table:
        block = narrowed(rows, answers, 2)
        gone = block.covered(read_answers(answers.filter(pc.equal(answers["digit"], 3)), bool))
        return _results(block.rows, block.data, block.offsets, gone, whole_characters, carry)

    by_block = blocks.groupBy("block")
    answers = answered(by_block.applyInArrow(leading, SENT), np.uint8, shared).withColumn("digit", F.lit(1))
    for digit, ask in ((2, second), (3, third)):
        asked = by_block.cogroup(answers.groupBy("block")).applyInArrow(ask, SENT)
        answers = answers.unionByName(answered(asked, np.uint8, earlier).withColumn("digit", F.lit(digit)))
    kind = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(
        cut, StructType([*StructType.fromDDL(kind).fields, *(docs.schema[c] for c in carry)]))


def _results(rows: pa.Table, data: np.ndarray, offsets: np.ndarray, gone: np.ndarray,
             whole_characters: bool, carry: tuple[str, ...]) -> pa.Table:
    spans, kept = [], []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        own = gone[a:b]
        if not own.any():
            spans.append([])
            kept.append(data[a:b].tobytes())
            continue
        edges = np.flatnonzero(np.diff(own.view(np.int8), prepend=0, append=0)).reshape(-1, 2)
        if whole_characters:
            begins = np.append(np.flatnonzero((data[a:b] & 0xC0) != 0x80), b - a)
            edges = np.column_stack([begins[np.searchsorted(begins, edges[:, 0])],
                                     begins[np.searchsorted(begins, edges[:, 1], "right") - 1]])
            edges = edges[edges[:, 0] < edges[:, 1]]
        bounds = [0, *edges.ravel().tolist(), b - a]
        spans.append([{"start": s, "end": e} for s, e in edges.tolist()])
        kept.append(b"".join(data[a + s:a + e].tobytes() for s, e in zip(bounds[::2], bounds[1::2])))
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.table([rows["doc_id"], pa.array(np.diff(offsets), pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary()),
                     *(rows[c] for c in carry)], names=["doc_id", "n_bytes", "removed", "kept", *carry])


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every document loses to earlier documents, and a digest of what it keeps."""
    cut = remove_repeats(table(spark, source_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
