"""Anchors: positions that equal stretches of different texts are sure to share.

In every window of neighbouring values the smallest one is an anchor, so two equal
stretches at least as long as a window hold an anchor at the same distance from their
start.  Only stretches whose anchors occur twice can repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_PLACE = np.uint64((1 << 24) - 1)


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """For each window of `size` values, the position of the smallest; the first one if several are.

    Compares the top 40 bits.  `values` may have up to 16 million entries.
    """
    least = (values & ~_PLACE) | np.arange(len(values), dtype=np.uint64)
    width = 1
    while width * 2 <= size:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < size:
        least = np.minimum(least[: len(least) - (size - width)], least[size - width :])
    return (least & _PLACE).astype(np.int64)


def repeated_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by their first column, keep those whose value occurs twice or more.

    A value may span any number of batches; only one row is held back.
    """
    held = None
    before = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            batch = pa.concat_batches([held, batch])
        key = np.asarray(batch.column(0))
        same = key[1:] == key[:-1]
        keep = np.concatenate([[before is not None and key[0] == before], same]) | np.concatenate([same, [False]])
        last = len(key) - 1
        before = key[last - 1] if last else before
        yield batch.slice(0, last).filter(pa.array(keep[:last]))
        held = batch.slice(last)
    if held is not None and before is not None and np.asarray(held.column(0))[0] == before:
        yield held


def by_key(rows: DataFrame, *order: str) -> DataFrame:
    """Bring equal values of the first column together, in the given order."""
    return rows.repartition(rows.columns[0]).sortWithinPartitions(rows.columns[0], *order)
