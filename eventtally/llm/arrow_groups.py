"""Whole groups of successive rows from the Arrow batches that a task is given."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Tables of the successive rows that are equal in ``column``, over the borders of batches."""
    held = []
    for batch in batches:
        keys = batch.column(column).to_numpy()
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        for a, b in zip(starts, np.append(starts[1:], len(keys))):
            if held and held[-1].column(column)[0].as_py() != keys[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)
