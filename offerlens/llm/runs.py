"""Sorted rows in tasks: whole runs of equal keys, some thousand rows at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def run_starts(rows: pa.Table, keys: list[str]) -> np.ndarray:
    """Positions where a new run of equal values in ``keys`` begins."""
    values = np.stack([rows[key].to_numpy() for key in keys])
    return np.flatnonzero(np.concatenate([[True], (values[:, 1:] != values[:, :-1]).any(0)]))


def whole_runs(batches: Iterator[pa.RecordBatch], keys: list[str], rows_at_once: int) -> Iterator[pa.Table]:
    """The rows in tables that never cut a run; only the last run of a table is held back for the next."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows_at_once:
            rows = pa.Table.from_batches(held)
            done = int(run_starts(rows, keys)[-1])
            if done:
                yield rows.slice(0, done).combine_chunks()
            held = rows.slice(done).to_batches()
    if sum(map(len, held)):
        yield pa.Table.from_batches(held).combine_chunks()


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position reachable from each of ``n`` positions, given links a-b between them."""
    root = np.arange(n)
    while True:
        least = root.copy()
        np.minimum.at(least, a, root[b])
        np.minimum.at(least, b, root[a])
        least = least[least]
        if (least == root).all():
            return root
        root = least
