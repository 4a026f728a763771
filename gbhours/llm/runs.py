"""Rows of one key, read from record batches that are sorted by it."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, pa.Table]]:
    """(key, rows) for each run of equal values in the first ``keys`` columns; runs may span batches."""
    held: list[pa.RecordBatch] = []
    key = None
    for batch in batches:
        start = 0
        found = list(zip(*(batch.column(k).to_pylist() for k in range(keys)), strict=True))
        for row, now in enumerate(found):
            if now != key:
                if row > start:
                    held.append(batch.slice(start, row - start))
                if held:
                    yield key, pa.Table.from_batches(held)
                held, key, start = [], now, row
        if len(found) > start:
            held.append(batch.slice(start))
    if held:
        yield key, pa.Table.from_batches(held)
