"""From raw documents to token ids: the corpus pipeline.

Each stage takes the documents that the stage before it kept. Stages are written as
Parquet and read again, so a lost executor never costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm import bpe, decontaminate, langid, near_copies, repeats
from feedlake.llm.tables import stored, table

#: Texts whose language is less sure than this are left out, as are texts without letters.
LEAST_LANGUAGE_SCORE = 0.4


#: Holds a document's whole row while an operator works on it, so that no column clashes with the operator's own.
ROW = "_row"


def packed(docs: DataFrame, *columns: str, without: tuple[str, ...] = ()) -> DataFrame:
    """Just the ``columns`` that an operator needs, and the row in one more, ``without`` what it makes anew."""
    return docs.select(*columns, F.struct(*[c for c in docs.columns if c not in without]).alias(ROW))


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop texts that are in none of the corpus languages."""
    known = langid.predict_language(packed(docs, "text"), langid.fit_on_documents(docs))
    return known.where((F.col("lang_pred") != langid.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select(f"{ROW}.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies.

    Rows are numbered in the order of their ids, so repeated and missing ids tell rows apart too.
    The numbered rows are stored, with each text just once.
    """
    order = ["doc_id", F.xxhash64("text")]
    rows = stored(packed(docs.repartitionByRange(*order).sortWithinPartitions(*order))
                  .withColumn("number", F.monotonically_increasing_id()), "numbered-documents")
    copies = near_copies.near_copy_classes(rows.select("number", F.col(ROW)["text"].alias("text")), "number").where("class_id < doc_id").select(F.col("doc_id").alias("number"))
    return rows.join(copies, "number", "left_anti").select(f"{ROW}.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a null text becomes empty."""
    text = F.col("kept").cast("string")
    changed = {"text": text, "n_chars": F.length(text).cast("bigint")}
    cut = repeats.remove_repeats(packed(docs, "doc_id", "text", without=tuple(changed)), whole_characters=True, carry=(ROW,))
    return cut.select(*[changed.get(c, F.col(ROW)[c]).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold too much of the benchmark."""
    windows = decontaminate.benchmark_windows(table(spark, source_dir, "benchmark"))
    return decontaminate.match_benchmark(packed(docs, "text"), windows).where(~decontaminate.contaminated()).select(f"{ROW}.*")


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Add the token ids of every text and what they decode to."""
    return bpe.encode_texts(docs, bpe.read_tokenizer())


STAGES = [
    ("language", identify_language),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the encoded corpus."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
