"""Best-fit packing of whole documents into training sequences, refined over a tree of tasks.

Every task packs the documents that it reads, each into the open sequence with
the least room that still holds it, and settles sequences that are nearly
full.  The underfull ones of several tasks then meet in one task as items for
another round of best fit, and so on up a tree.  Only their sizes travel;
token ids stay where they were written.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gbhours.llm.runs import runs
from gbhours.llm.tables import read_table
from gbhours.llm.tokenize import chunks, tokenizer_definition, word_tokenizer
from gbhours.session import Scratch, share_package

TOKENIZER, END_ID = "word_bpe_49k.json", 0
SEQUENCE_TOKENS = 2048
#: Tokens that a task places at once, largest document first.
POOL_TOKENS = 6_000_000
#: A sequence with at most this share of its room left is settled.
SPARE = 1 / 128
#: Tasks whose underfull sequences meet in one, and how many of these, the emptiest, a task passes on.
FAN_IN, PASSED_ON = 16, 20_000

PIECES = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long, settled boolean"
PIECE_FIELDS = pa.schema([
    ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("settled", pa.bool_()),
])
#: A sequence made of others: its size, their ids and where each begins in it.
MERGED = "node int, size int, parts array<long>, begins array<int>, passed boolean"
MERGED_FIELDS = pa.schema([
    ("node", pa.int32()), ("size", pa.int32()), ("parts", pa.list_(pa.int64())), ("begins", pa.list_(pa.int32())), ("passed", pa.bool_()),
])


class OpenSequences:
    """Sequences by the room they have left; finds the one that fits an item best in constant time."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.by_room: list[list] = [[] for _ in range(capacity + 1)]
        self.rooms = 0  # bit r is set if a sequence has room r

    def put(self, room: int, contents: list) -> None:
        self.by_room[room].append(contents)
        self.rooms |= 1 << room

    def take(self, room: int) -> list:
        contents = self.by_room[room].pop()
        if not self.by_room[room]:
            self.rooms &= ~(1 << room)
        return contents

    def add(self, size: int, item) -> None:
        """Puts an item into the fullest sequence that holds it, or into a new one."""
        fitting = self.rooms >> size
        room = size + (fitting & -fitting).bit_length() - 1 if fitting else self.capacity
        contents = self.take(room) if fitting else []
        contents.append((self.capacity - room, item))
        self.put(room - size, contents)

    def tokens(self) -> int:
        return sum((self.capacity - room) * len(found) for room, found in enumerate(self.by_room))

    def drain(self, most_room: int) -> Iterator[tuple[int, list]]:
        """Takes out (room, contents) of all sequences with at most that room, fullest first."""
        for room in range(most_room + 1):
            while self.by_room[room]:
                yield room, self.take(room)


def place_documents(documents: DataFrame, definition: str, end_id: int, capacity: int) -> DataFrame:
    """Each document's pieces in sequences that its own task made; ``settled`` where these are nearly full."""
    share_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(shared.value, end_id)
        number = TaskContext.get().partitionId() << 32
        sequences, pool, held = OpenSequences(capacity), [], 0

        def rows_of(contents: list, settled: bool) -> list[tuple]:
            nonlocal number
            number += 1
            return [(*piece[:3], len(piece[3]), piece[3].tobytes(), number, offset, settled) for offset, piece in contents]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), PIECE_FIELDS, strict=True)], schema=PIECE_FIELDS)

        def finished(most_room: int, settled: bool) -> Iterator[pa.RecordBatch]:
            pool.sort(key=lambda piece: -len(piece[3]))
            for piece in pool:
                sequences.add(len(piece[3]), piece)
            pool.clear()
            rows = []
            for _, contents in sequences.drain(most_room):
                rows += rows_of(contents, settled)
                if len(rows) >= 2000:
                    yield batch_of(rows)
                    rows = []
            if rows:
                yield batch_of(rows)

        for batch in batches:
            for docs, texts in chunks(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids, stops = tokenizer.encode(texts)
                ids, full = ids.astype("<u4"), []
                for doc, a, b in zip(docs, stops[:-1].tolist(), stops[1:].tolist(), strict=True):
                    for piece, at in enumerate(range(a, b, capacity)):
                        item = (doc, piece, at - a, ids[at : min(b, at + capacity)])
                        if len(item[3]) == capacity:
                            full += rows_of([(0, item)], True)
                        else:
                            pool.append((*item[:3], item[3].copy()))
                            held += len(item[3])
                if full:
                    yield batch_of(full)
                if held >= POOL_TOKENS:
                    yield from finished(int(capacity * SPARE), True)
                    if sequences.tokens() > POOL_TOKENS // 2:
                        yield from finished(capacity, False)
                    held = sequences.tokens()
        yield from finished(int(capacity * SPARE), True)
        yield from finished(capacity, False)

    return documents.select("doc_id", "text").mapInArrow(placed, PIECES)


def merge_round(sequences: DataFrame, capacity: int) -> DataFrame:
    """One level of the tree: best fit of the sequences of each node; the emptiest results are passed on."""

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (node,), rows in runs(batches, 1):
            found = OpenSequences(capacity)
            items = zip(rows["size"].to_pylist(), rows["parts"].to_pylist(), rows["begins"].to_pylist(), strict=True)
            for size, parts, begins in sorted(items, key=lambda item: (-item[0], item[1])):
                found.add(size, (parts, begins))
            results = []
            for room, contents in found.drain(capacity):
                parts = [part for _, (inner, _) in contents for part in inner]
                begins = [at + begin for at, (_, inner) in contents for begin in inner]
                results.append({"node": node // FAN_IN, "size": capacity - room, "parts": parts, "begins": begins, "passed": room > capacity * SPARE})
            for result in results[: max(0, len(results) - PASSED_ON)]:
                result["passed"] = False
            yield pa.RecordBatch.from_pylist(results, schema=MERGED_FIELDS)

    columns = ("node", "size", "parts", "begins")
    return sequences.select(*columns).repartition("node").sortWithinPartitions("node").mapInArrow(merged, MERGED)


def pack_whole(
    documents: DataFrame, definition: str, end_id: int = END_ID, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """One row for each piece: doc_id, piece, start, length, ids, sequence_id and offset.

    ``ids`` are little-endian unsigned 32-bit integers, closed by ``end_id``.
    Only documents longer than a sequence are cut, into full sequences and a
    rest.  The pieces of a sequence lie side by side from offset 0.  Null and
    empty texts are the end id alone; repeated rows are packed like any
    others; an empty table gives no rows.
    """
    scratch = Scratch(documents.sparkSession, "best-fit")
    pieces = scratch.store(place_documents(documents, definition, end_id, capacity))
    underfull = pieces.where("NOT settled")
    level = scratch.store(underfull.groupBy("sequence_id").agg(F.sum("length").cast("int").alias("size")).select(
        F.expr(f"int(shiftright(sequence_id, 32) DIV {FAN_IN})").alias("node"), "size",
        F.array("sequence_id").alias("parts"), F.array(F.lit(0)).alias("begins"), F.lit(True).alias("passed"),
    ))
    final = []
    while (top := level.where("passed").agg(F.max("node")).first()[0]) is not None:
        level = scratch.store(merge_round(level.where("passed"), capacity))
        final.append(level if top == 0 else level.where("NOT passed"))
        if top == 0:
            break
    columns = ["doc_id", "piece", "start", "length", "ids"]
    packed = pieces.where("settled").select(*columns, "sequence_id", "offset")
    if not final:
        return packed
    parts = reduce(DataFrame.unionAll, final).select(F.col("parts")[0].alias("whole"), F.explode(F.arrays_zip("parts", "begins")).alias("part"))
    moved = parts.select("whole", F.col("part.parts").alias("sequence_id"), F.col("part.begins").alias("begin"))
    return packed.unionAll(underfull.join(moved, "sequence_id").select(*columns, "whole", F.col("offset") + F.col("begin")))


def best_fit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with check sums of its ids."""
    pieces = pack_whole(read_table(spark, folder, "documents"), tokenizer_definition(TOKENIZER))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
