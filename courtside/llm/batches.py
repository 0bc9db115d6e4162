"""Small helpers for functions that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def return_memory() -> None:
    """Give freed memory back to the system.  Python workers live on after a task,
    and both Arrow and the C library keep what was freed for themselves."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc alone has it
        trim(0)


def row_slices(batches: Iterable[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what is made of them stays small."""
    for batch in batches:
        yield from (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))
        del batch
        return_memory()


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str], rows: int = 100_000) -> Iterator[pa.Table]:
    """Regroup a task's batches, sorted by the integer columns ``keys``, so that
    no group is cut in two.  Tables have at most ``rows`` rows or hold one group."""
    held: list[pa.RecordBatch] = []
    size, enough = 0, rows
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.num_rows
        if size < enough:
            continue
        table = pa.Table.from_batches(held)
        starts = _group_starts(table, keys)
        yield from _runs_of_groups(table, starts, rows)
        held = table.slice(starts[-1]).to_batches()
        size = len(table) - int(starts[-1])
        enough = max(rows, 2 * size)
    if held:
        table = pa.Table.from_batches(held)
        yield from _runs_of_groups(table, np.append(_group_starts(table, keys), len(table)), rows)
        held, table = [], None
    return_memory()


def _group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.arange(len(table)) == 0
    for key in keys:
        values = table[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _runs_of_groups(table: pa.Table, edges: np.ndarray, rows: int) -> Iterator[pa.Table]:
    """The groups between ``edges``, as many together as fit into ``rows`` rows."""
    at = 0
    while at < len(edges) - 1:
        to = max(at + 1, int(np.searchsorted(edges, edges[at] + rows, side="right")) - 1)
        yield table.slice(edges[at], edges[to] - edges[at])
        at = to


def text_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """UTF-8 bytes of every text; null counts as empty."""
    return [b"" if t is None else t for t in column.cast(pa.binary()).to_pylist()]


def binary_column(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.binary())
