"""Slicing of Arrow batches, so a Python worker's memory doesn't depend on batch sizes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa

PIECE_BYTES = 4 << 20

_kept: list = [None, None]


def kept(key: Any, make: Callable[[], Any]) -> Any:
    """An object that a Python worker keeps from task to task, such as a table of word hashes.

    A worker keeps one at a time: asking for another lets the last one go, so what one stage
    of a job built doesn't stay in memory during the next.
    """
    if _kept[0] != key:
        _kept[:] = None, None
        _kept[:] = key, make()
    return _kept[1]


def pieces(batches: Iterable[pa.RecordBatch], column: int, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose ``column`` holds about ``most`` bytes at most.

    A single row above that size forms a piece of its own; no row is split.
    """
    for batch in batches:
        rows = max(1, min(batch.num_rows, int(batch.num_rows * most / max(1, batch.column(column).nbytes))))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def runs(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Yield each run of rows that agree in the first ``keys`` columns.

    The rows must come sorted by those columns. A run may span batches; one run at
    a time is held, so callers bound the size of a run, not of a partition.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changes = np.zeros(max(0, batch.num_rows - 1), bool)
        for i in range(keys):
            column = batch.column(i).dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
            changes |= column[1:] != column[:-1]
        starts = [0, *(np.flatnonzero(changes) + 1).tolist(), batch.num_rows]
        for start, end in zip(starts, starts[1:], strict=False):
            part = batch.slice(start, end - start)
            if held and any(held[-1].column(i)[-1] != part.column(i)[0] for i in range(keys)):
                yield pa.Table.from_batches(held)
                held = []
            held.append(part)
    if held:
        yield pa.Table.from_batches(held)
