"""Packing of token ids into training sequences of near-equal length.

Documents that fill whole sequences are cut into them.  What remains is cut
into short pieces, which the differencing method spreads over as few windows
as can hold them: partial partitions are merged largest imbalance first, full
windows of one with empty windows of the other.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gbhours.llm.tables import read_table
from gbhours.llm.tokenize import chunks, tokenizer_definition, word_tokenizer
from gbhours.session import share_package

TOKENIZER, END_ID = "word_bpe_49k.json", 1
SEQUENCE_TOKENS = 2048
#: Longest piece of a document that shares a sequence, and pieces packed together.
PIECE_TOKENS, POOL_PIECES = 512, 1024


def balance(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each piece, by multiway differencing.

    A partial partition is a descending row of window sums.  Merging two adds
    the fullest window of one to the emptiest of the other.  Merges are kept
    and undone at the end to find where each piece went.
    """
    rows, merges = {}, {}
    for k, size in enumerate(sizes.tolist()):
        rows[k] = np.zeros(windows, np.int64)
        rows[k][0] = size
    spread = [(-int(row[0] - row[-1]), k) for k, row in rows.items()]
    heapq.heapify(spread)
    while len(spread) > 1:
        (_, a), (_, b) = heapq.heappop(spread), heapq.heappop(spread)
        total = rows.pop(a) + rows.pop(b)[::-1]
        order = np.argsort(-total, kind="stable")
        new = len(sizes) + len(merges)
        rows[new], merges[new] = total[order], (a, b, order)
        heapq.heappush(spread, (-int(total[order[0]] - total[order[-1]]), new))
    place = {spread[0][1]: np.arange(windows)} if spread else {}
    for node in sorted(merges, reverse=True):
        a, b, order = merges[node]
        slots = np.empty(windows, np.int64)
        slots[order] = place.pop(node)
        place[a], place[b] = slots, slots[::-1]
    return np.array([place[k][0] for k in range(len(sizes))], np.int64)


def fill_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Like ``balance``, with as many windows as it takes to exceed ``capacity`` nowhere."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = balance(sizes, windows)
        if (over := np.bincount(window, sizes).max(initial=0) - capacity) <= 0:
            return window
        windows += max(1, int(over * windows / capacity / 4))


def pack(
    documents: DataFrame, definition: str, end_id: int = END_ID, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """One row for each piece: doc_id, start, length, ids, doc_tokens, sequence_id and offset.

    ``ids`` are little-endian unsigned 32-bit integers; ``start`` and
    ``doc_tokens`` count the document's ids, its end id included.  The pieces
    of a sequence lie side by side from offset 0.  Null and empty texts are
    the end id alone; repeated rows are packed like any others.  Every task
    packs the documents that it reads, so ids are never shuffled.
    """
    share_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    fields = pa.schema([(name, pa.binary() if name == "ids" else pa.int64()) for name in (c.split()[0] for c in schema.split(", "))])

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(shared.value, end_id)
        sequence = TaskContext.get().partitionId() << 32
        pool: list[tuple] = []

        def packed() -> list[tuple]:
            nonlocal sequence
            sizes = np.array([len(piece[2]) for piece in pool], np.int64)
            window = fill_windows(sizes, capacity)
            order = np.argsort(window, kind="stable")
            ends = np.cumsum(sizes[order])
            firsts = np.flatnonzero(np.diff(window[order], prepend=-1))
            counts = np.diff(np.append(firsts, len(order)))
            offsets = ends - sizes[order] - np.repeat(ends[firsts] - sizes[order][firsts], counts)
            numbers = sequence + np.repeat(np.arange(len(firsts)), counts)
            rows = [(*pool[k], s, o) for k, s, o in zip(order.tolist(), numbers.tolist(), offsets.tolist(), strict=True)]
            sequence += len(firsts)
            pool.clear()
            return rows

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            doc, start, ids, total, number, offset = zip(*rows, strict=True)
            lengths = [len(part) for part in ids]
            columns = (doc, start, lengths, [part.tobytes() for part in ids], total, number, offset)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields, strict=True)], schema=fields)

        for batch in batches:
            for docs, texts in chunks(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids, stops = tokenizer.encode(texts)
                ids, rows = ids.astype("<u4"), []
                for doc, a, b in zip(docs, stops[:-1].tolist(), stops[1:].tolist(), strict=True):
                    whole = (b - a) // capacity * capacity
                    for at in range(0, whole, capacity):
                        rows.append((doc, at, ids[a + at : a + at + capacity], b - a, sequence, 0))
                        sequence += 1
                    for at in range(whole, b - a, PIECE_TOKENS):
                        pool.append((doc, at, ids[a + at : min(b, a + at + PIECE_TOKENS)], b - a))
                    if len(pool) >= POOL_PIECES:
                        rows += packed()
                if rows:
                    yield batch_of(rows)
        if pool:
            yield batch_of(packed())

    return documents.select("doc_id", "text").mapInArrow(sequences, schema)


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with check sums of its ids."""
    return packing_digest(pack(read_table(spark, folder, "documents"), tokenizer_definition(TOKENIZER)))


def packing_digest(pieces: DataFrame) -> DataFrame:
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
