"""Benchmark decontamination: find test questions and answers inside corpus texts.

The word windows of all benchmark items form one Aho-Corasick automaton. Each text is
normalised and scanned once, and every match is mapped back to the words, and so to
the character offsets, of the original text.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.tables import extended, table
from feedlake.llm.text import ALPHANUMERIC

#: Words in a window; an item of fewer words, but not none, is one window.
WINDOW = 13
#: A text is contaminated when at least one in this many of its words is hit.
WORDS_PER_HIT = 20
#: The automaton is sent to every task, so the benchmark must stay below this many bytes.
MOST_BENCHMARK_BYTES = 64 << 20

_LOWER = bytes(np.where(ALPHANUMERIC == 0, 32, ALPHANUMERIC).astype(np.uint8))


def normalised(text: str | None) -> bytes:
    """Lower-case words of a text, each between two blanks."""
    return b" " + b" ".join((text or "").encode().translate(_LOWER).split()) + b" "


def benchmark_windows(items: DataFrame, item_id: str = "item_id", text: str = "text",
                      window: int = WINDOW, most_bytes: int = MOST_BENCHMARK_BYTES) -> dict[str, list[str]]:
    """Every window of the benchmark with the ids of the items that hold it.

    Raises ValueError when the benchmark is too large to be sent to every task. Items
    without an id, a text or a word have no windows.
    """
    items = items.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > most_bytes:
        raise ValueError(f"the benchmark has {size} bytes; at most {most_bytes} can be sent to every task")
    windows: dict[str, set[str]] = {}
    for row in items.collect():
        words = normalised(row["text"]).decode("latin-1").split(" ")[1:-1]
        for i in range(max(1, len(words) - window + 1) if any(words) else 0):
            windows.setdefault(f" {' '.join(words[i:i + window])} ", set()).add(row["item"])
    return {w: sorted(ids) for w, ids in windows.items()}


def _automaton(windows: dict[str, list[str]]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for w, ids in windows.items():
        automaton.add_word(w, (w.count(" ") - 1, ids))
    if windows:
        automaton.make_automaton()
    return automaton


def _word_offsets(text: str) -> list[tuple[int, int]]:
    """Character offsets of every word of a text, in the order ``normalised`` has them."""
    data = np.frombuffer(text.encode(), np.uint8)
    inside = np.concatenate([[False], ALPHANUMERIC[data] != 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[edges]
    return list(zip(chars[::2].tolist(), chars[1::2].tolist()))


def match_benchmark(docs: DataFrame, windows: dict[str, list[str]], text: str = "text") -> DataFrame:
    """Add what the texts share with the benchmark.

    ``n_words`` and ``n_hit`` count words and those inside an occurring window, ``items``
    lists the ids of the items with occurring windows, and ``hit_spans`` the character
    ranges (start, end) of the hit stretches in the original text. A null or empty text
    has no words and no hits. Rows stay where they are; existing columns of these names
    are replaced.
    """
    added = ["n_words", "n_hit", "items", "hit_spans"]
    kept = docs.drop(*added)
    schema = extended(kept, "n_words bigint, n_hit bigint, items array<string>, "
                            "hit_spans array<struct<start: bigint, end: bigint>>")
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def scan(original: str | None, automaton) -> tuple:
        flat = normalised(original)
        n_words = flat.count(b" ") - 1 if len(flat) > 2 else 0
        found = list(automaton.iter(flat.decode("latin-1"))) if n_words and len(automaton) else []
        if not found:
            return n_words, 0, [], []
        blanks = np.flatnonzero(np.frombuffer(flat, np.uint8) == 32)
        hit = np.zeros(n_words + 2, bool)
        for last, (length, _) in found:
            end = int(np.searchsorted(blanks, last))
            hit[end - length + 1:end + 1] = True
        edges = np.flatnonzero(hit[1:] != hit[:-1]).tolist()
        offsets = _word_offsets(original)
        spans = [{"start": offsets[a][0], "end": offsets[b - 1][1]} for a, b in zip(edges[::2], edges[1::2])]
        return n_words, int(hit.sum()), sorted({i for _, (_, ids) in found for i in ids}), spans

    def run(batches):
        automaton = _automaton(windows)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            rows = [scan(t.as_py(), automaton) for t in column]
            columns = list(zip(*rows)) or [[], [], [], []]
            new = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(span)))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, *added])

    return kept.mapInArrow(run, schema)


def contaminated() -> F.Column:
    """Whether a matched row shares enough words with the benchmark to be left out."""
    return (F.col("n_hit") > 0) & (WORDS_PER_HIT * F.col("n_hit") >= F.col("n_words"))


def contamination_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words, hit words and matched benchmark items of every document."""
    windows = benchmark_windows(table(spark, source_dir, "benchmark"))
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    return match_benchmark(docs, windows).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        contaminated().alias("contaminated"), "hit_spans")
