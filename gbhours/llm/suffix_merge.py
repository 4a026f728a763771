"""Sorted runs of equally long strings: front coding, and merging that never compares known prefixes."""

from __future__ import annotations

import numpy as np


def front_code(rows: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Of sorted byte rows: how much each shares with the one before, and the rest of each in a row."""
    common = np.zeros(len(rows), np.uint8)
    if len(rows) > 1:
        differ = rows[1:] != rows[:-1]
        common[1:] = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    return common, rows[np.arange(rows.shape[1]) >= common[:, None]].tobytes()


def unfold(common: np.ndarray, rest: bytes, width: int) -> list[bytes]:
    """The rows of ``front_code``."""
    rows, at, last = [], 0, b""
    for shared in common.tolist():
        stop = at + width - shared
        last = last[:shared] + rest[at:stop]
        rows.append(last)
        at = stop
    return rows


def merge(runs: list[tuple[list[bytes], list[int]]], width: int) -> tuple[list[int], list[int]]:
    """Merges sorted runs: (number of each row, counted through the runs; what it shares with the row before).

    A loser tree holds the first row of each run with what that row shares
    with the last one given out.  Of two rows, the one that shares more comes
    first; only if they share the same do their bytes decide, from there on.
    A run's next row brings its own number along from the front coding.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    first = np.cumsum([0, *(len(rows) for rows, _ in runs)]).tolist()
    at = [0] * size
    row: list[bytes | None] = [runs[k][0][0] if k < len(runs) and runs[k][0] else None for k in range(size)]
    known = [0] * size  # shared with the last row given out

    def loses(one: int, other: int) -> bool:
        """Whether run ``one`` comes after ``other``; notes what the later one shares with the earlier."""
        a, b = row[one], row[other]
        if a is None or b is None:
            return a is None
        shared = known[one]
        if shared != known[other]:
            return shared < known[other]
        x, y = int.from_bytes(a[shared:]), int.from_bytes(b[shared:])
        later = x > y
        known[one if later else other] = width - ((x ^ y).bit_length() + 7 >> 3)
        return later

    losers = [0] * size
    winners = [*[0] * size, *range(size)]
    for node in range(size - 1, 0, -1):
        one, other = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (other, one) if loses(one, other) else (one, other)
    best = winners[1]
    order, shares = [], []
    while row[best] is not None:
        order.append(first[best] + at[best])
        shares.append(known[best])
        at[best] += 1
        rows, common = runs[best]
        if at[best] < len(rows):
            row[best], known[best] = rows[at[best]], common[at[best]]
        else:
            row[best] = None
        node = best + size >> 1
        while node:
            if loses(best, losers[node]):
                best, losers[node] = losers[node], best
            node >>= 1
    return order, shares
