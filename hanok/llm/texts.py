"""Helpers that hand whole texts to array code in portions of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def portions(batches: Iterable[pa.RecordBatch], size: int, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``size`` bytes in ``column``; a longer text is a run of its own.

    Only the rows in use have to be turned into Python objects, which take several times their size.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column).cast(pa.large_binary())), 0)
        ends, start = np.cumsum(lengths.to_numpy(zero_copy_only=False)), 0
        while start < len(ends):
            before = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
