"""Language identification with string kernels.

Two texts are alike by the byte n-grams (lengths 1 to 4) that occur in both. Landmark
texts span a small feature space (Nystrom), in which one ridge regression per language
tells it from the rest. As presence kernels are linear in the n-grams, landmarks and
regressions fold into one matrix, and a batch of texts is scored by one product.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.tables import extended, table
from feedlake.llm.text import slices, utf8

#: N-grams are told apart by this many hash bits.
BITS = 14
LENGTHS = (1, 2, 3, 4)
#: Bound on the labelled texts the classifier is fitted on, for each language.
SAMPLE_PER_LANGUAGE = 600
LANDMARKS = 256
RIDGE = 1e-2
#: Texts whose n-grams are laid out at a time; each takes 64 KB, however short it is.
ROWS = 256
#: Slope of the score between the best language and the next.
SLOPE = 4.0
UNKNOWN = "und"

_LETTER = re.compile(r"[^\W\d_]")
_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[:65] = 32
_FOLD[65:91] += np.uint64(32)
_FOLD[[91, 92, 93, 94, 95, 96, 123, 124, 125, 126, 127]] = 32


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text with a 1 for every n-gram in it. Letters count in lower case,
    other ASCII characters as blanks."""
    out = np.zeros((len(offsets) - 1, 1 << BITS), np.float32)
    codes = _FOLD[data]
    for n in LENGTHS:
        grams = codes[:len(codes) - n + 1].copy() if len(codes) >= n else codes[:0]
        for j in range(1, n):
            grams = grams << np.uint64(8) | codes[j:len(codes) - n + 1 + j]
        bins = ((grams + np.uint64(n << 40)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)
        for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            out[row, bins[a:max(a, b - n + 1)]] = 1
    return out


def _unit(bits: np.ndarray) -> np.ndarray:
    """Presence rows of length one from packed ones."""
    marks = np.unpackbits(bits, axis=1).astype(np.float32)
    return np.divide(marks, np.sqrt(np.maximum(marks.sum(1, keepdims=True), 1)), out=marks)


def fit(bits: np.ndarray, labels: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE
        ) -> tuple[list[str], np.ndarray, np.ndarray]:
    """(languages, weights, biases) from packed presence rows and their languages.

    ``unit(presence) @ weights + biases`` is what kernel ridge regression on the Nystrom
    features gives for each language against the rest.
    """
    languages = sorted(set(labels))
    chosen = _unit(bits[np.linspace(0, len(bits) - 1, min(landmarks, len(bits))).astype(int)])
    values, vectors = np.linalg.eigh((chosen @ chosen.T).astype(np.float64))
    good = values > 1e-6 * values.max()
    project = chosen.T @ (vectors[:, good] / np.sqrt(values[good]))
    # Unpacked rows are 32 times larger, so only a few are at a time; their features are small.
    features = np.concatenate([_unit(bits[i:i + ROWS]) @ project for i in range(0, len(bits), ROWS)])
    target = np.where(np.array(labels)[:, None] == np.array(languages), 1.0, -1.0)
    share = np.array([labels.count(x) for x in labels], float)
    weight = (1 / share / len(languages))[:, None]
    middle = (features * weight).sum(0) / weight.sum()
    bias = (target * weight).sum(0) / weight.sum()
    centred = features - middle
    inner = (centred * weight).T @ centred + ridge / len(labels) * np.eye(centred.shape[1])
    solved = np.linalg.solve(inner, (centred * weight).T @ (target - bias))
    return languages, (project @ solved).astype(np.float32), bias - middle @ solved


def labelled_sample(docs: DataFrame, doc_id: str, text: str, lang: str,
                    per_language: int = SAMPLE_PER_LANGUAGE) -> tuple[np.ndarray, list[str]]:
    """Packed presence rows of a fixed, bounded choice of labelled texts of each language."""
    order = Window.partitionBy("lang").orderBy("draw", "text")
    rows = (docs.select(F.xxhash64(F.col(doc_id)).alias("draw"), F.col(text).alias("text"),
                        F.col(lang).alias("lang")).dropna()
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
            .select("lang", "draw", "text"))

    def pack(batches):
        for batch in batches:
            for first, last in slices(utf8(batch.column(2))[1], rows=ROWS):
                part = batch.slice(first, last - first)
                bits = np.packbits(presence(*utf8(part.column(2))).astype(bool), axis=1)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array([b.tobytes() for b in bits])],
                                                 names=["lang", "draw", "bits"])

    found = sorted(rows.mapInArrow(pack, "lang string, draw bigint, bits binary").collect(),
                   key=lambda r: (r["draw"], r["lang"], bytes(r["bits"])))
    return np.frombuffer(b"".join(r["bits"] for r in found), np.uint8).reshape(len(found), -1 if found else 1), [r["lang"] for r in found]


def predict_language(docs: DataFrame, model, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1, from the lead over the next language).

    A text that is null or has no letter gets ``und`` and score 0, as does every text
    when the model was fitted on no labelled row. Rows stay where they are; existing
    columns of these names are replaced.
    """
    kept = docs.drop("lang_pred", "score")
    languages, weights, biases = model

    def run(batches):
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            for first, last in slices(utf8(column)[1], 1 << 18, ROWS):
                part = batch.slice(first, last - first)
                texts = column.slice(first, last - first)
                lettered = np.array([bool(t and _LETTER.search(t)) for t in texts.to_pylist()], bool)
                marks = presence(*utf8(texts))
                values = marks @ weights / np.sqrt(np.maximum(marks.sum(1, keepdims=True), 1)) + biases
                best = values.argmax(1)
                odds = np.exp(SLOPE * (values - values.max(1, keepdims=True)))
                score = np.where(lettered, 1 / odds.sum(1), 0.0)
                names = [languages[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), lettered.tolist())]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(score, pa.float64())],
                                                 names=[*part.schema.names, "lang_pred", "score"])

    if not languages:
        return kept.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    return kept.mapInArrow(run, extended(kept, "lang_pred string, score double"))


def fold(doc_id: str, folds: int) -> Column:
    """Fixed fold of a row: the CRC-32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(0)) % folds


def fit_on_documents(docs: DataFrame):
    """A model fitted on the labelled documents outside the held-out fold."""
    bits, labels = labelled_sample(docs.where(fold("doc_id", 4) != 2), "doc_id", "text", "lang")
    return fit(bits, labels) if labels else ([], None, None)


def language_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from fitting."""
    docs = table(spark, source_dir, "documents")
    return predict_language(docs.select("doc_id", "text"), fit_on_documents(docs)).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
