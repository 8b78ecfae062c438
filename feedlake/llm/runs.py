"""Work on groups of rows without a call for each group.

Most groups of a corpus are tiny, such as two copies of one text, and calling Python for
each costs more than the work. Here rows are dealt and sorted by their group, and each call
gets as many whole groups as came in a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def map_runs(df: DataFrame, key: str, work: Callable[[pa.Table, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """Apply ``work`` to whole groups of rows that are equal in the bigint column ``key``.

    ``work`` gets the rows of some groups, one group after the other, and the row at which
    each begins plus the end. A group is held in memory by one task, so callers split large ones.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def whole() -> list[pa.RecordBatch]:
            rows = pa.Table.from_batches(held).combine_chunks()
            keys = rows[key].to_numpy()
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
            return work(rows, first).to_batches()

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch[key].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if held and (cut or held[-1][key][0] != batch[key][0]):
                held.append(batch.slice(0, cut))
                yield from whole()
                held = []
            elif cut:
                held.append(batch.slice(0, cut))
                yield from whole()
                held = []
            held.append(batch.slice(cut))
        if held:
            yield from whole()

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)
