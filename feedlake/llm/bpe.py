"""Byte-pair encoding and decoding of whole texts by speculation and verification.

Longest-match tokens are proposed for every new word in one automaton pass. A
proposal is the right encoding exactly when each two neighbouring tokens would also
be the encoding of the two alone, so all neighbours are looked up at once and only
the words with a failing pair, or with a gap, go through exact merging.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from functools import lru_cache
from heapq import heapify, heappop, heappush

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.tables import extended, table
from feedlake.llm.text import slices, utf8

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
SPACE = regex.compile(r"\p{White_Space}+")
SEPARATORS = re.compile("[\x1c-\x1f]")
#: Stands for the end of a word in automaton keys, where other characters are single bytes.
END = "Ā"
#: Words, and pairs of tokens, a Python worker remembers before it starts afresh; the results do not depend on it.
REMEMBERED = 250_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordEncoder:
    """Encodes words with one vocabulary; made once in each Python worker."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        letters, self.suffix = byte_letters(), spec["model"]["end_of_word_suffix"]

        def key(token: str) -> str:
            end = token.endswith(self.suffix) and token != self.suffix
            return "".join(chr(letters[c]) for c in token.removesuffix(self.suffix)) + END * end

        self.names = {i: t for t, i in spec["model"]["vocab"].items()}
        self.ids = {key(t): i for t, i in spec["model"]["vocab"].items()}
        self.keys = {i: k for k, i in self.ids.items()}
        self.ranks = {tuple(map(key, pair)): rank for rank, pair in enumerate(spec["model"]["merges"])}
        self.automaton = ahocorasick.Automaton()
        for k, i in self.ids.items():
            self.automaton.add_word(k, i)
        self.automaton.make_automaton()
        self.length = np.zeros(max(self.names) + 1, np.int64)
        for i, k in self.keys.items():
            self.length[i] = len(k)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names |= {i: t for t, i in special.items()}
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.fixed = {t: (np.uint32(i).tobytes(), t) for t, i in special.items()}
        self.fits: dict[int, bool] = {}
        self.known = dict(self.fixed)

    def forget(self) -> None:
        """Let go of what was remembered; an idle worker then holds just the vocabulary."""
        self.fits, self.known = {}, dict(self.fixed)

    def merge(self, word: str) -> list[int]:
        """Exact encoding of one word: always join the leftmost pair of the lowest rank."""
        parts, rank_of = [*word.removesuffix(END)], self.ranks.get
        if word.endswith(END):
            parts[-1] += END
        # Waiting pairs by rank and place; ``before`` and ``after`` link the parts that are left,
        # so a word of any length takes little more than linear time.
        n = len(parts)
        before, after = [*range(-1, n - 1)], [*range(1, n + 1)]
        waiting = [(rank, i) for i, pair in enumerate(zip(parts, parts[1:])) if (rank := rank_of(pair)) is not None]
        heapify(waiting)
        while waiting:
            rank, i = heappop(waiting)
            j = after[i]
            if j == n or rank_of((parts[i], parts[j])) != rank:
                continue  # one of the two has been joined since
            parts[i], parts[j] = parts[i] + parts[j], ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (rank := rank_of((parts[i], parts[k]))) is not None:
                    heappush(waiting, (rank, i))
            h = before[i]
            if h >= 0 and (rank := rank_of((parts[h], parts[i]))) is not None:
                heappush(waiting, (rank, h))
        return [self.ids[p] for p in parts if p]

    def pairs_fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each two tokens side by side are what merging makes of their text."""
        codes, back = np.unique(left << 32 | right, return_inverse=True)
        for code in codes.tolist():
            if code not in self.fits:
                a, b = code >> 32, code & 0xFFFFFFFF
                self.fits[code] = self.merge(self.keys[a] + self.keys[b]) == [a, b]
        return np.fromiter((self.fits[c] for c in codes.tolist()), bool, len(codes))[back]

    def encode_words(self, new: list[str]) -> list[tuple[bytes, str]]:
        """Packed ids and joined token strings of each word."""
        text = "\n".join(new).encode().decode("latin-1").replace("\n", END) + END
        found = np.array(list(self.automaton.iter_long(text)), np.int64).reshape(-1, 2)
        stops, ids = found[:, 0] + 1, found[:, 1]
        ends = np.flatnonzero(np.frombuffer(text.encode("utf-16-le"), np.uint16) == ord(END)) + 1
        word = np.searchsorted(ends, stops)
        starts = stops - self.length[ids]
        wrong = np.bincount(word, self.length[ids], len(new)) != np.diff(ends, prepend=0)
        beside = np.flatnonzero((word[1:] == word[:-1]) & (starts[1:] == stops[:-1]))
        wrong[word[beside[~self.pairs_fit(ids[beside], ids[beside + 1])]]] = True
        first = np.searchsorted(word, np.arange(len(new) + 1)).tolist()
        packed, ids, names, ends = ids.astype("<u4").tobytes(), ids.tolist(), self.names, ends.tolist()
        out = []
        for i, failed in enumerate(wrong.tolist()):
            a, b = first[i], first[i + 1]
            if failed:
                own = self.merge(text[ends[i - 1] if i else 0:ends[i]])
                out.append((struct.pack(f"<{len(own)}I", *own), " ".join([names[t] for t in own])))
            else:
                out.append((packed[4 * a:4 * b], " ".join([names[t] for t in ids[a:b]])))
        return out

    def learn(self, runs: list[str]) -> None:
        """Encode runs of text without white space; words never reach beyond a run."""
        split = [WORDS.findall(run) for run in runs]
        words = list(set().union(*split).difference(self.known))
        self.known.update(zip(words, self.encode_words(words)) if words else ())
        for run, parts in zip(runs, split):
            if len(parts) != 1:
                found = [self.known[w] for w in parts]
                self.known[run] = b"".join([f[0] for f in found]), " ".join([f[1] for f in found])

    def split(self, text: str) -> list[str]:
        """Runs without white space of the normalised text; special tokens stay whole."""
        if self.special and "<|" in text:
            return [run for i, part in enumerate(self.special.split(text))
                    for run in ([part] if i % 2 else self._runs(part))]
        return self._runs(text)

    @staticmethod
    def _runs(text: str) -> list[str]:
        # Capital sigma has one lower-case form here, also at the end of a word.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        # str.split() also splits at four control characters that are not white space.
        return [run for run in SPACE.split(text) if run] if SEPARATORS.search(text) else text.split()

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[str]]:
        """Packed token ids and decoded text of each text."""
        split = [self.split(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = dict(self.fixed)
        if len(self.fits) > REMEMBERED:
            self.fits = {}
        new = set().union(*split).difference(self.known)
        if new:
            self.learn(list(new))
        ids, names = [], []
        for runs in split:
            found = [self.known[run] for run in runs]
            ids.append(b"".join([f[0] for f in found]))
            names.append(" ".join([f[1] for f in found]))
        return ids, names


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> WordEncoder:
    """The one encoder of a Python worker for a vocabulary."""
    return WordEncoder(tokenizer_json)


def encode_texts(docs: DataFrame, tokenizer_json: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (little-endian unsigned 32-bit integers, packed) and
    ``decoded`` (token strings joined by blanks) to every row.

    A null or empty text has no tokens. Rows stay where they are: nothing is shuffled.
    Existing columns of the two names are replaced.
    """
    kept = docs.drop("token_ids", "decoded")
    schema = extended(kept, "token_ids binary, decoded string")

    def run(batches):
        words = encoder(tokenizer_json)
        try:
            for batch in batches:
                column = batch.column(batch.schema.get_field_index(text))
                for first, last in slices(utf8(column)[1]):
                    part = batch.slice(first, last - first)
                    texts = [t or "" for t in column.slice(first, last - first).to_pylist()]
                    ids, decoded = words.encode(texts)
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                        names=[*part.schema.names, "token_ids", "decoded"])
        finally:
            words.forget()

    return kept.mapInArrow(run, schema)


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file as text; by default the word vocabulary in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of its decoded text."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, read_tokenizer()).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
