"""Compression of token ids: context mixing drives a range coder.

A stream of ids is cut into blocks that are coded independently, each with its
own statistics and check sum, so that any block can be read alone.  A block is
coded as several runs in step, and many blocks side by side, one id of each
run at a time, as numpy vectors.

Three predictions share the interval of the next id.  Order 2 and order 1 each
name one id: what last followed the two ids before, or the one before.  Order 0
gives every id of the block a share by its count.  How much each of them gets
depends on how often the two guesses had been right of late.

A block begins with what the shares come from: the parts of the guesses, its
distinct ids, and their counts.  The code of each run follows in digits of 16
bits.  Intervals are whole numbers below 2 ** 49, which floats hold exactly and
divide several times faster than integers.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 4096
MAX_BITS = 18  # vocabularies are smaller; tables by id stay small
BY_COUNT, BY_ONE, BY_TWO = range(3)
#: The predictions share 256 parts.  With 16 of them for the counts, one new digit restores any interval.
PARTS, LEAST = 256, np.array([16, 1, 1])
CONTEXTS = 16
#: Runs of a block, which share what they learn, and blocks coded together: their tables should fit the cache.
RUNS, TOGETHER = 32, 128
DIGIT, NARROW, WIDE = 2.0**16, 2.0**32, 2.0**48
HEAD_BYTES = 4 + 2 * CONTEXTS


class _Guesses:
    """The guesses of order 1 and 2 for ``blocks`` blocks side by side; ids go by their numbers in the block."""

    def __init__(self, blocks: int):
        self.base = np.repeat(np.arange(blocks) * BLOCK_IDS, RUNS)
        self.after_one = np.zeros(blocks * BLOCK_IDS, np.int16)  # a guess times 4, plus how often it was right of late
        self.after_two = np.zeros(blocks * BLOCK_IDS, np.int16)
        self.last = self.before = np.zeros(blocks * RUNS, np.int64)

    def make(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The order-2 and order-1 guesses, and the context that decides their parts."""
        self.one = self.base + self.last
        self.two = self.base + (self.last * 1181 + self.before & BLOCK_IDS - 1)
        self.first, self.second = self.after_two.take(self.two), self.after_one.take(self.one)
        two, one = self.first >> 2, self.second >> 2
        trust = (self.second & 3) * (two != one)  # a guess made twice counts once
        return two, one, (self.first & 3) * 4 + trust

    def learn(self, numbers: np.ndarray) -> None:
        fresh = numbers * 4 + 1
        for table, slot, old in ((self.after_two, self.two, self.first), (self.after_one, self.one, self.second)):
            table[slot] = fresh + np.minimum(old & 3, 2) * (old >> 2 == numbers)
        self.before, self.last = self.last * 2917, numbers.astype(np.int64)


class _Shares:
    """Where the interval of each id lies, in ``total`` equal units; ``parts`` are those of orders 1 and 2."""

    def __init__(self, counts: list[np.ndarray], parts: np.ndarray):
        blocks = len(counts)
        whole = np.array([found.sum() for found in counts], np.float32)
        self.total = np.repeat(whole * PARTS, RUNS).astype(np.float64)
        self.row, self.context_row = (np.repeat(np.arange(blocks) * width, RUNS) for width in (BLOCK_IDS + 1, CONTEXTS * 3))
        upto = np.zeros((blocks, BLOCK_IDS + 1), np.int16)
        for k, found in enumerate(counts):
            np.cumsum(found, out=upto[k, 1 : len(found) + 1])
        self.upto = upto.reshape(-1)
        sizes = np.zeros((blocks, CONTEXTS, 3), np.float32)
        sizes[:, :, BY_ONE:] = parts
        sizes[:, :, BY_COUNT] = PARTS - sizes.sum(axis=2)
        stops = np.cumsum(sizes, axis=2) * whole[:, None, None]
        starts = stops - sizes * whole[:, None, None]
        self.begin = starts.reshape(-1)
        stops[:, :, BY_COUNT] = sizes[:, :, BY_ONE:] = 0  # counts divide their part, guesses fill theirs
        self.stop, self.scale = stops.reshape(-1), sizes.reshape(-1)

    def of(self, place: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, size) of ids by their numbers, predicted as ``place`` says."""
        scale, at = self.scale.take(place), self.row + numbers
        start = self.begin.take(place) + self.upto.take(at) * scale
        return start, self.stop.take(place) + self.upto.take(at + 1) * scale - start


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers as bytes, most of them small."""
    packer = zlib.compressobj(1, zlib.DEFLATED, -15, 9, zlib.Z_RLE)
    return packer.compress(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()) + packer.flush()


def _unpacked(data: bytes) -> np.ndarray:
    """The numbers of ``_packed``; none if the bytes are damaged."""
    try:
        planes = np.frombuffer(zlib.decompressobj(-15).decompress(data, 4 * (BLOCK_IDS + RUNS)), np.uint8)
    except zlib.error:
        return np.zeros(0, np.uint32)
    return np.ascontiguousarray(planes[: len(planes) // 4 * 4].reshape(4, -1).T).view("<u4").reshape(-1)


def _rounded(counts: np.ndarray) -> np.ndarray:
    """The two leading bits of each count: exact ones take more room than they save."""
    free = np.maximum(np.frexp(counts)[1] - 2, 0)
    return counts >> free << free


def _head(distinct: np.ndarray, counts: np.ndarray, parts: np.ndarray, sizes: np.ndarray) -> bytes:
    gaps = distinct.copy()
    gaps[1:] -= distinct[:-1]
    gaps, counts = _packed(gaps), _packed(np.concatenate([sizes, counts]))
    return np.array([len(gaps), len(counts)], "<u2").tobytes() + parts.tobytes() + gaps + counts


def _encode_blocks(rows: np.ndarray, seen: np.ndarray, number_of: np.ndarray) -> list[bytes]:
    """The coded blocks of the ids in ``rows``; the tables by id have room for all of them."""
    blocks, length = rows.shape
    by_block, distinct, counts = np.empty((blocks, length), np.int16), [], []
    for k, row in enumerate(rows):
        seen[row] = True
        found = np.flatnonzero(seen)
        seen[found] = False
        number_of[found] = np.arange(len(found))
        by_block[k] = number_of[row]
        distinct.append(found)
        counts.append(_rounded(np.bincount(by_block[k])))
    numbers = np.ascontiguousarray(by_block.reshape(blocks * RUNS, -1).T)

    guesses, ways = _Guesses(blocks), np.empty(numbers.shape, np.int8)  # context and prediction of each id
    for step, now in enumerate(numbers):
        two, one, context = guesses.make()
        ways[step] = context * 3 + np.maximum((now == two) * np.int8(BY_TWO), now == one)
        guesses.learn(now)
    context_row = np.repeat(np.arange(blocks) * (CONTEXTS * 3), RUNS)
    used = np.bincount((ways + context_row).reshape(-1), minlength=blocks * CONTEXTS * 3).reshape(blocks, CONTEXTS, 3)
    parts = LEAST + used * (PARTS - LEAST.sum()) // np.maximum(used.sum(axis=2, keepdims=True), 1)
    parts = parts[:, :, BY_ONE:].astype(np.uint8)

    shares = _Shares(counts, parts)
    low, span = np.zeros(blocks * RUNS), np.full(blocks * RUNS, WIDE)
    out = np.zeros((blocks * RUNS, len(numbers) + 2), np.uint32)
    digits, at = out.reshape(-1), np.arange(blocks * RUNS) * out.shape[1]
    for now, way in zip(numbers, ways, strict=True):
        start, size = shares.of(context_row + way, now)
        unit = np.floor(span / shares.total)
        low += unit * start
        span = unit * size
        narrow = np.flatnonzero(span < NARROW)
        done, place = low[narrow], at[narrow]
        digit = np.floor(done / NARROW)
        digits[place] = digit  # may exceed a digit by a carry
        at[narrow] = place + 1
        low[narrow] = (done - digit * NARROW) * DIGIT
        span[narrow] *= DIGIT
    digits[at] = np.ceil(low / NARROW)  # inside the last interval, whatever follows
    while (carry := out >> 16).any():
        out &= 0xFFFF
        out[:, :-1] += carry[:, 1:]
    sizes = at % out.shape[1] + 1
    coded = out[np.arange(out.shape[1]) < sizes[:, None]].astype("<u2")
    sizes = sizes.reshape(blocks, RUNS)
    stops = np.cumsum(sizes.sum(axis=1))
    parted = np.split(coded, stops[:-1])
    return [_head(distinct[k], counts[k], parts[k], sizes[k]) + parted[k].tobytes() for k in range(blocks)]


def encode(ids: np.ndarray) -> tuple[list[bytes], list[int], int]:
    """(coded blocks, check sum of each block's ids, bits of the largest id)."""
    ids = np.ascontiguousarray(ids, np.uint32)
    if not len(ids):
        return [], [], 0
    bits = int(ids.max()).bit_length()
    if bits > MAX_BITS:
        raise ValueError(f"token ids must be below {1 << MAX_BITS}")
    length = _block_length(len(ids))
    rows = np.pad(ids, (0, -len(ids) % length)).reshape(-1, length)
    sums = [zlib.crc32(ids[at : at + length].astype("<u4")) for at in range(0, len(ids), length)]
    seen, number_of = np.zeros(1 << bits, bool), np.zeros(1 << bits, np.int16)
    blocks = []
    for at in range(0, len(rows), TOGETHER):
        blocks += _encode_blocks(rows[at : at + TOGETHER], seen, number_of)
    return blocks, sums, bits


def _block_length(n: int) -> int:
    """Ids in each block of ``n``; a single short block is filled up until its runs are equally long."""
    return min(BLOCK_IDS, -(-n // RUNS) * RUNS)


def _statistics(block: bytes, length: int, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
    """(distinct ids, counts, parts, digits in each run, digits) of a block, None if they cannot be right."""
    if len(block) < HEAD_BYTES:
        return None
    middle, stop = (HEAD_BYTES + np.cumsum(np.frombuffer(block, "<u2", 2), dtype=np.int64)).tolist()
    parts = np.frombuffer(block, np.uint8, 2 * CONTEXTS, 4).reshape(CONTEXTS, 2)
    distinct, counts = np.cumsum(_unpacked(block[HEAD_BYTES:middle]), dtype=np.uint32), _unpacked(block[middle:stop])
    sizes, counts = counts[:RUNS].astype(np.int64), counts[RUNS:]
    digits = np.frombuffer(block[stop : len(block) - (len(block) - stop) % 2], "<u2")
    fits = 0 < len(distinct) == len(counts) and counts.all() and counts.sum() <= length and sizes.sum() == len(digits)
    fits = fits and distinct.max() < 1 << bits and parts.all() and parts.sum(axis=1).max() <= PARTS - LEAST[BY_COUNT]
    return (distinct, counts, parts, sizes, digits) if fits else None


def _decode_blocks(read: list[tuple], length: int) -> np.ndarray:
    """The ids of blocks, a row for each, from their ``_statistics``."""
    distinct, counts, parts, sizes, coded = zip(*read, strict=True)
    blocks, sizes = len(read), np.concatenate(sizes)
    digits = np.zeros((blocks * RUNS, int(sizes.max()) + 4), np.uint16)
    digits[np.arange(digits.shape[1]) < sizes[:, None]] = np.concatenate(coded)
    owner = np.zeros((blocks, BLOCK_IDS), np.int16)  # the number that each place of the order-0 shares belongs to
    for k, found in enumerate(counts):
        places = np.repeat(np.arange(len(found), dtype=np.int16), found)
        owner[k, : len(places)] = places
    shares, guesses = _Shares(counts, np.stack(parts)), _Guesses(blocks)
    offset, span = digits[:, 0] * NARROW + digits[:, 1] * DIGIT + digits[:, 2], np.full(blocks * RUNS, WIDE)
    at = np.arange(blocks * RUNS) * digits.shape[1] + 3
    last = at + digits.shape[1] - 4
    digits, owner = digits.reshape(-1), owner.reshape(-1)
    numbers = np.empty((length // RUNS, blocks * RUNS), np.int16)
    for step in range(len(numbers)):
        two, one, context = guesses.make()
        place = shares.context_row + context * 3
        unit = np.floor(span / shares.total)
        target = np.floor(offset / unit)
        by_two = target >= shares.begin.take(place + BY_TWO)
        guessed = target >= shares.begin.take(place + BY_ONE)
        counted = np.minimum(target / shares.scale.take(place), BLOCK_IDS - 1).astype(np.int64)
        now = np.where(guessed, np.where(by_two, two, one), owner.take(guesses.base + counted))
        start, size = shares.of(place + guessed + by_two, now)
        offset -= unit * start
        span = unit * size
        narrow = np.flatnonzero(span < NARROW)
        place = at[narrow]
        offset[narrow] = offset[narrow] * DIGIT + digits[place]
        at[narrow] = np.minimum(place + 1, last[narrow])
        span[narrow] *= DIGIT
        np.minimum(offset, span, out=offset)  # only damaged blocks point beyond
        numbers[step] = now
        guesses.learn(now)
    rows = np.ascontiguousarray(numbers.T).reshape(blocks, length)
    return np.stack([found.take(row) for found, row in zip(distinct, rows, strict=True)])


def decode(blocks: list[bytes], sums: list[int], bits: int, n: int) -> np.ndarray:
    """The ``n`` ids of ``encode``; raises ``ValueError`` if a block fails its check sum."""
    if not blocks:
        return np.zeros(0, np.uint32)
    length = _block_length(n)
    ids = np.empty((len(blocks), length), np.uint32)
    for at in range(0, len(blocks), TOGETHER):
        read = [_statistics(block, length, bits) for block in blocks[at : at + TOGETHER]]
        if None in read:
            raise ValueError(f"token block {at + read.index(None)} is damaged: its statistics do not fit its ids")
        ids[at : at + TOGETHER] = _decode_blocks(read, length)
    flat = ids.reshape(-1)[:n]
    for k, expected in enumerate(sums):
        if zlib.crc32(flat[k * length : (k + 1) * length].astype("<u4")) != expected:
            raise ValueError(f"token block {k} is damaged: its ids do not match their check sum")
    return flat
