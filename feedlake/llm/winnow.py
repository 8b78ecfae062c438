"""Document fingerprints by winnowing, with Spark's own functions only.

Every run of ``gram`` words is hashed, and of each ``window`` neighbouring hashes the
smallest is kept, the rightmost of equals. Two texts that share ``gram + window - 1``
words in a row are therefore sure to share a fingerprint hash. Each kept value holds
its hash in the high bits and its word position in the low ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 4
WINDOW = 8
#: Low bits of a fingerprint value that hold the position, counted down from the top.
POSITION_BITS = 28
_TOP = (1 << POSITION_BITS) - 1


def _let(value: Column, body) -> Column:
    """``body`` of a value that is evaluated once, also if ``body`` uses it many times."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """Array of kept values of a text, in reading order.

    Words are what stands between single blanks or line ends. A text of fewer than
    ``gram`` words is one run, so null and empty texts share the fingerprint of the
    empty text.
    """
    def grams(words: Column) -> Column:
        whole = F.greatest(F.size(words) - gram + 1, F.lit(1))
        return F.slice(F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + j) for j in range(1, gram)])
                                   .bitwiseAND(F.lit(-1 - _TOP)).bitwiseOR(F.lit(_TOP) - i)), F.lit(1), whole)

    def smallest(values: Column, reach: int) -> Column:
        """Minimum of each ``reach`` neighbouring values, from minima over half as many."""
        if reach == 1:
            return values
        half = (reach + 1) // 2
        return _let(smallest(values, half), lambda m: F.transform(m, lambda x, i: F.least(x, F.get(m, i + reach - half))))

    def kept(values: Column) -> Column:
        whole = F.greatest(F.size(values) - window + 1, F.lit(1))
        return F.array_distinct(F.slice(smallest(values, window), F.lit(1), whole))

    return _let(_let(F.split(F.coalesce(text, F.lit("")), "[ \n]"), grams), kept)


def hashes(values: Column) -> Column:
    """Distinct hashes of a fingerprint, without positions."""
    return F.array_distinct(F.transform(values, lambda v: F.shiftright(v, POSITION_BITS)))


def printed(values: Column) -> Column:
    """A fingerprint as text: hash and word position of each kept run."""
    return F.array_join(F.transform(values, lambda v: F.concat(
        F.lower(F.hex(F.shiftrightunsigned(v, POSITION_BITS))), F.lit("@"),
        (F.lit(_TOP) - v.bitwiseAND(F.lit(_TOP))).cast("string"))), " ")


def likeness(left: Column, right: Column) -> Column:
    """Share of hashes that two sets from ``hashes`` have in common, 0 to 1."""
    common = F.size(F.array_intersect(left, right))
    return common / (F.size(left) + F.size(right) - common)


def compare_versions(pairs: DataFrame) -> DataFrame:
    """Fingerprints of ``text`` and ``edited`` and how alike they are, with ``next_hashes``
    as the hashes of another document."""
    marked = pairs.withColumns({"own": fingerprint(F.col("text")), "changed": fingerprint(F.col("edited"))})
    sets = marked.withColumns({"own_hashes": hashes(F.col("own")), "changed_hashes": hashes(F.col("changed"))})
    return sets.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("bigint").alias("n_chars"),
                       F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       printed(F.col("own")).alias("fingerprint"), printed(F.col("changed")).alias("edited_fingerprint"),
                       likeness(F.col("own_hashes"), F.col("changed_hashes")).alias("near_edited"),
                       likeness(F.col("own_hashes"), F.col("next_hashes")).alias("near_next"))
