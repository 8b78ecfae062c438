"""Set-similarity joins on word sets: MinHash banding (approximate) and prefix
filtering (exact).

Both work on distinct word sets, so a title repeated thousands of times is one
set; only the final expansion to article pairs restores the copies. Candidates
come from equality joins on band hashes or on rare prefix tokens, never from a
cross join, and every reported pair carries its exact Jaccard similarity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def word_set(text: Column) -> Column:
    """Distinct lower-cased words of a text split on white space."""
    words = F.split(F.lower(text), r"[\s\p{Z}]+")
    return F.array_distinct(F.filter(words, lambda w: F.length(w) > 0))


def _jaccard(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def distinct_sets(docs: DataFrame, id_col: str, words_col: str, min_words: int) -> tuple[DataFrame, DataFrame]:
    """(sets, members): one row per distinct word set (``sid``, a 128-bit digest, and
    ``words``) and the ``id`` of every document holding it."""
    keyed = (docs.where(F.size(words_col) >= min_words)
             .select(F.col(id_col).alias("id"), F.array_sort(words_col).alias("words")))
    digest = F.unhex(F.sha2(F.concat_ws("\u0001", "words"), 256))
    keyed = keyed.withColumn("sid", F.substring(digest, 1, 16))
    return keyed.select("sid", "words").distinct(), keyed.select("id", "sid")


def _word_bits(words: Column) -> Column:
    """The words of a set as a 64-bit map: each word sets one bit."""
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(w), F.lit(64)).cast("int"))))


def _sharing_a_key(keyed: DataFrame, threshold: float) -> DataFrame:
    """Pairs of set ids (``a`` < ``b``) with a common ``key`` that may reach ``threshold``.

    ``keyed`` has ``sid``, ``keys``, the set's size ``n`` and its ``bits``. Two sets of that
    Jaccard differ in at most ``(1 - threshold) / (1 + threshold)`` of their words, and their
    bit maps in no more bits than that. Other pairs end inside the join and are never shuffled.
    """
    # Kept, so that the keys are made once for both sides of the join.
    keyed = keyed.cache().select("sid", "n", "bits", F.explode("keys").alias("key"))
    a, b = keyed.alias("a"), keyed.alias("b")
    differing = F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits")))
    allowed = (F.col("a.n") + F.col("b.n")) * ((1 - threshold) / (1 + threshold)) + 1e-9
    return (a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.sid") < F.col("b.sid")) & (differing <= allowed)
                   & (F.abs(F.col("a.n") - F.col("b.n")) <= allowed))
            .select(F.col("a.sid").alias("a"), F.col("b.sid").alias("b")).distinct())


def minhash_candidates(sets: DataFrame, threshold: float, bands: int = 20, rows: int = 6) -> DataFrame:
    """Pairs of set ids (``a`` < ``b``) that agree on every MinHash of at least one band
    and may reach ``threshold``.

    A pair with similarity ``s`` becomes a candidate with probability
    ``1 - (1 - s**rows) ** bands``: 0.998 at s = 0.8 for 20 bands of 6. Longer bands keep
    chance agreements of unlike sets rare, whose number grows with the square of the sets.
    """
    n = bands * rows
    seeds = F.array(*[F.lit(i) for i in range(n)])
    start = F.array_repeat(F.lit(2 ** 63 - 1).cast("long"), n)
    # One pass over the words keeps the element-wise minimum of n seeded hashes.
    sig = F.aggregate("words", start, lambda acc, w: F.zip_with(
        acc, F.transform(seeds, lambda s: F.xxhash64(w, s)), lambda a, b: F.least(a, b)))
    # The signature is bound once; named as a column, it would be computed for every band.
    keys = F.transform(F.array(sig), lambda s: F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.xxhash64(b, F.slice(s, b * rows + 1, rows))))[0]
    return _sharing_a_key(sets.select("sid", F.size("words").alias("n"), _word_bits(F.col("words")).alias("bits"), keys.alias("keys")), threshold)


def _combinations(words: Column, k: int) -> Column:
    """A hash of every choice of ``k`` words of an array, in the order of the array."""
    chosen = F.transform(words, lambda w, i: F.struct((i + 1).alias("last"), F.xxhash64(w).alias("key")))
    for _ in range(k - 1):
        chosen = F.flatten(F.transform(chosen, lambda c: F.transform(
            F.slice(words, c["last"] + 1, F.size(words)),
            lambda w, i: F.struct((c["last"] + i + 1).alias("last"), F.xxhash64(c["key"], w).alias("key")))))
    return F.transform(chosen, lambda c: c["key"])


def prefix_candidates(sets: DataFrame, threshold: float, shared: int = 3, frequent: int = 10_000) -> DataFrame:
    """Pairs of set ids (``a`` < ``b``) sharing ``shared`` tokens of their prefixes.

    Tokens are ordered rarest first. Two sets with Jaccard >= ``threshold`` share ``k`` of the
    first ``|x| - ceil(threshold * |x|) + k`` tokens of each, for any ``k`` up to the number they
    must have in common, so no qualifying pair is missed. Sets too small for ``shared`` tokens, and those that
    may match them, are compared by fewer. The order only has to be the same for all sets, so the
    ``frequent`` most frequent tokens are ranked by number and all others come before them.
    Meant for short texts: a set has about ``(|x| / 5) ** 3 / 6`` keys at a threshold of 0.8.
    """
    tokens = sets.select("sid", F.explode("words").alias("w"))
    freq = tokens.groupBy("w").agg(F.count(F.lit(1)).alias("f")).orderBy(F.desc("f"), "w").limit(frequent)
    ordered = (tokens.join(F.broadcast(freq), "w", "left").groupBy("sid")
               .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("f", F.lit(0)).alias("f"), "w"))).alias("t"))
               .select("sid", F.col("t.w").alias("words"), F.size("t").alias("n")))

    def common(size: Column) -> Column:
        return F.ceil(size * threshold - 1e-9).cast("int")

    keys = [F.when(F.lit(k).between(F.least(F.lit(shared), common(common(F.col("n")))), F.least(F.lit(shared), common(F.col("n")))),
                   _combinations(F.slice("words", 1, F.col("n") - common(F.col("n")) + k), k)).otherwise(F.array().cast("array<bigint>"))
            for k in range(1, shared + 1)]
    return _sharing_a_key(ordered.select("sid", "n", _word_bits(F.col("words")).alias("bits"),
                                         F.concat(*keys).alias("keys")), threshold)


def verified_set_pairs(sets: DataFrame, candidates: DataFrame, threshold: float) -> DataFrame:
    """Candidate set pairs with their exact Jaccard, kept when >= ``threshold``."""
    sa = sets.select(F.col("sid").alias("a"), F.col("words").alias("wa"))
    sb = sets.select(F.col("sid").alias("b"), F.col("words").alias("wb"))
    j = candidates.join(sa, "a").join(sb, "b").select("a", "b", _jaccard(F.col("wa"), F.col("wb")).alias("jaccard"))
    return j.where(F.col("jaccard") >= threshold - 1e-12)


def document_pairs(members: DataFrame, set_pairs: DataFrame) -> DataFrame:
    """Expand set pairs to document pairs (``id_a`` < ``id_b``), adding pairs of
    documents with identical sets (Jaccard 1)."""
    ma = members.select(F.col("id").alias("ia"), F.col("sid").alias("a"))
    mb = members.select(F.col("id").alias("ib"), F.col("sid").alias("b"))
    across = set_pairs.join(ma, "a").join(mb, "b").select("ia", "ib", "jaccard")
    same = (ma.join(mb, F.col("a") == F.col("b")).where(F.col("ia") < F.col("ib"))
            .select("ia", "ib", F.lit(1.0).alias("jaccard")))
    both = across.unionByName(same)
    return both.select(F.least("ia", "ib").alias("id_a"), F.greatest("ia", "ib").alias("id_b"), "jaccard")


def expected_recall(similarity: float, bands: int = 20, rows: int = 6) -> float:
    """Chance that a pair of the given similarity becomes a MinHash candidate."""
    return 1 - (1 - similarity ** rows) ** bands


__all__ = ["distinct_sets", "document_pairs", "expected_recall", "minhash_candidates",
           "prefix_candidates", "verified_set_pairs", "word_set"]
