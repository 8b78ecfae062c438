"""Projection and unnesting of nested records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, columns: Mapping[str, str | Column]) -> DataFrame:
    """Keep and rename fields: ``{output: "path.to.field" or Column}``.

    Nested paths lift struct fields to top-level columns; a null parent struct
    gives null.
    """
    return df.select([(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in columns.items()])


def explode_records(df: DataFrame, path: str, keep: Sequence[str] = (), as_name: str = "record",
                    position: str | None = None) -> DataFrame:
    """One row per struct of the array at ``path``, repeating ``keep`` columns.

    A null or empty array emits no row. With ``position``, the 1-based position
    of the element is kept in that column.
    """
    if position is None:
        return df.select(*keep, F.explode(path).alias(as_name))
    return (
        df.select(*keep, F.posexplode(path).alias("_pos", as_name))
        .withColumn(position, (F.col("_pos") + 1).cast("int"))
        .drop("_pos")
    )


def unnest_parallel(df: DataFrame, arrays: Mapping[str, str], keep: Sequence[str | Column] = (),
                    position: str | None = None) -> DataFrame:
    """Zip parallel arrays by position and emit one row per position.

    ``arrays`` maps output names to array paths. As many rows as the longest
    array; shorter arrays give null past their end; a null array (or parent)
    emits no row. ``keep`` columns are repeated on every row.
    """
    names = list(arrays)
    zipped = F.arrays_zip(*[F.col(p).alias(n) for n, p in arrays.items()])
    exploded = df.select(*keep, F.posexplode(zipped).alias("_pos", "_z"))
    out = exploded.select(
        "*", *[F.col("_z")[n].alias(n) for n in names],
    )
    if position is not None:
        out = out.withColumn(position, (F.col("_pos") + 1).cast("int"))
    return out.drop("_pos", "_z")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate frames with the same columns, matched by name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
