"""Removal of byte strings that occurred before, through merged sorted suffixes.

A text that repeats ``window`` bytes repeats the suffixes that start in them.
Of each window one place is chosen by its content, so equal windows choose
equal places.  Where a chosen place's first bytes occur once only, its
windows are new.  Of the other places with equal surroundings, each task keeps
only the oldest; their suffixes are sorted, sent front coded to the task for
their first bytes, and merged there.  What
neighbours in the merged order share, and what stands before the places,
tells which windows are equal; all but the first of these are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gbhours.llm.repeated_passages import (
    chosen_runs, open_windows, packed_batch, packed_places, part_count, repeated_places, run_rows, unpacked,
)
from gbhours.llm.runs import runs
from gbhours.llm.suffix_merge import front_code, merge, unfold
from gbhours.llm.tables import read_table
from gbhours.llm.word_hashes import FACTOR, mix, text_bytes
from gbhours.session import share_package

WINDOW = 100
#: First bytes of a chosen suffix, which decide where it is merged.
SEED = 32
BYTES = mix(np.arange(1, 257, dtype=np.uint64))

_RUNS = pa.schema([("part", pa.int64()), *((n, pa.binary()) for n in ("common", "rest", "lead", "docs", "keys", "places", "least", "most"))])
_SPANS = pa.schema([("part", pa.int64()), *((n, pa.binary()) for n in ("keys", "starts", "sizes"))])
_TEXTS = pa.schema([("key", pa.int64()), ("starts", pa.binary()), ("sizes", pa.binary())])


def byte_units(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return BYTES[data], borders


def _first_of(same: np.ndarray, age: np.ndarray) -> np.ndarray:
    """For each row, whether an older one has the same value; ``age`` must not descend."""
    _, first, column = np.unique(same, return_index=True, return_inverse=True)
    return age[first][column] < age


def _oldest(around: np.ndarray, docs: np.ndarray, places: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(rows to compare with other tasks, rows whose windows occurred before) among rows with what is around them.

    Of equal rows only the oldest go on; a row that was loaded twice goes on once.
    """
    _, group = np.unique(np.ascontiguousarray(around).view(f"V{around.shape[1]}")[:, 0], return_inverse=True)
    order = np.lexsort((keys, places, docs, group))
    begins = np.concatenate([[True], np.diff(group[order]) != 0])
    first = order[np.flatnonzero(begins)[np.cumsum(begins) - 1]]
    later = (docs[order] != docs[first]) | (places[order] != places[first])
    twice = ~begins & ~later & np.concatenate([[False], np.diff(keys[order]) == 0])
    return order[~later & ~twice], order[later]


def _suffix_rows(texts: DataFrame, window: int, parts: int) -> DataFrame:
    """Front-coded sorted suffixes at the chosen places of windows that may repeat, one run for each part.

    ``lead`` is what stands before each place, and ``least`` to ``most`` are
    the distances to the starts of its open windows.  Places whose windows are
    known to have occurred before come without suffixes, dealt by their texts:
    so copies of a text do not burden the tasks for its first bytes.
    """
    lead = window - SEED

    def sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, keys = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64), batch.column(1).to_numpy()
            for first, last, data, borders in text_bytes(batch.column(2)):
                values, _ = byte_units(data, borders)
                starts = open_windows(values, borders, window, SEED, packed_places(batch.column(3), first, last, borders))
                if not len(starts):
                    continue
                chosen, seeds = chosen_runs(values, starts, window, SEED)
                at, begin, count = np.unique(chosen, return_index=True, return_counts=True)
                padded = np.concatenate([np.zeros(lead, np.uint8), data, np.zeros(window, np.uint8)])
                around = np.lib.stride_tricks.sliding_window_view(padded, lead + window)[at]
                text = np.searchsorted(borders, at, "right") - 1
                doc, key, place = docs[first + text], keys[first + text], (at - borders[text]).astype(np.int32)
                part = (seeds[at] % np.uint64(parts)).astype(np.int64)
                least = (at - starts[begin + count - 1]).astype(np.uint8)
                most = (at - starts[begin]).astype(np.uint8)
                sent, settled = _oldest(np.column_stack([around, least, most]), doc, place, key)
                order = sent[np.argsort(np.ascontiguousarray(around[sent, lead:]).view(f"S{window}")[:, 0], kind="stable")]
                order = order[np.argsort(part[order], kind="stable")]
                found, cut = np.unique(part[order], return_index=True)
                rows = []
                for number, x in zip(found.tolist(), np.split(order, cut[1:]), strict=True):
                    common, rest = front_code(around[x, lead:])
                    arrays = (around[x, :lead], doc[x], key[x], place[x], least[x], most[x])
                    rows.append((number, common.tobytes(), rest, *(y.tobytes() for y in arrays)))
                part = (key[settled].astype(np.uint64) % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                found, cut = np.unique(part[order], return_index=True)
                for number, x in zip(found.tolist(), np.split(settled[order], cut[1:]), strict=False):
                    rows.append((number, None, None, None, None, *(y[x].tobytes() for y in (key, place, least, most))))
                yield packed_batch(rows, _RUNS)

    schema = "part long, common binary, rest binary, lead binary, docs binary, keys binary, places binary, least binary, most binary"
    return texts.select("doc_id", "key", "text", "places").mapInArrow(sorted_runs, schema)


def _repeats(rows: pa.Table, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, first byte, size) of every stretch of a text whose windows occurred before."""
    lead = window - SEED
    sorted_runs = []
    for common, rest in zip(rows["common"].to_pylist(), rows["rest"].to_pylist(), strict=True):
        shared = np.frombuffer(common, np.uint8)
        sorted_runs.append((unfold(shared, rest, window), shared.tolist()))
    order, shares = merge(sorted_runs, window)
    order, shares = np.array(order, np.int64), np.array(shares, np.int64)
    docs, keys, places = (unpacked(rows, n, t)[order] for n, t in (("docs", np.int64), ("keys", np.int64), ("places", np.int32)))
    least, most = (unpacked(rows, n, np.uint8)[order] for n in ("least", "most"))
    before = unpacked(rows, "lead", np.uint8).reshape(-1, lead)[order]
    by_age = np.lexsort((places, docs))
    step = (np.diff(docs[by_age]) != 0) | (np.diff(places[by_age]) != 0)
    age = np.zeros(len(order), np.int64)
    age[by_age] = np.concatenate([[0], np.cumsum(step)])
    again = np.zeros((len(order), lead + 2), np.int8)
    left = np.zeros(len(order), np.uint64)
    for distance in range(lead + 1):
        if distance:
            left = left * np.uint64(FACTOR) + BYTES[before[:, lead - distance]]
        # Suffixes with as many equal bytes as the window has from here on are neighbours.
        group = np.cumsum(shares < window - distance).astype(np.uint64)
        rows_at = by_age[(least[by_age] <= distance) & (distance <= most[by_age])]
        same = mix(mix(left[rows_at]) + group[rows_at])
        again[rows_at, distance + 1] = _first_of(same, age[rows_at])
    edges = np.diff(np.concatenate([again, np.zeros((len(again), 1), np.int8)], axis=1), axis=1)
    row, near = np.nonzero(edges > 0)
    _, far = np.nonzero(edges < 0)
    return keys[row], (places[row] - far + 1).astype(np.int32), (far - near - 1 + window).astype(np.int32)


def _settled(rows: pa.Table, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, first byte, size) of the stretches around places that came without suffixes."""
    keys, places = unpacked(rows, "keys", np.int64), unpacked(rows, "places", np.int32)
    least, most = (unpacked(rows, n, np.uint8).astype(np.int32) for n in ("least", "most"))
    return keys, places - most, most - least + np.int32(window)


def repeated_spans(texts: DataFrame, window: int, parts: int) -> DataFrame:
    """(key, starts, sizes): the packed stretches of each text that occurred before."""
    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in runs(batches, 1):
            known = pc.is_null(rows["common"])
            spans = [_settled(rows.filter(known), window)]
            if (compared := rows.filter(pc.invert(known))).num_rows:
                spans.append(_repeats(compared, window))
            keys, starts, sizes = map(np.concatenate, zip(*spans, strict=True))
            part = keys.astype(np.uint64) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            found, cut = np.unique(part[order], return_index=True)
            split = np.split(order, cut[1:])
            yield packed_batch([(n, keys[x].tobytes(), starts[x].tobytes(), sizes[x].tobytes()) for n, x in zip(found.tolist(), split, strict=False)], _SPANS)

    def by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in runs(batches, 1):
            keys, starts, sizes = unpacked(rows, "keys", np.int64), unpacked(rows, "starts", np.int32), unpacked(rows, "sizes", np.int32)
            order = np.argsort(keys, kind="stable")
            found, cut = np.unique(keys[order], return_index=True)
            split = np.split(order, cut[1:])
            yield packed_batch([(k, starts[x].tobytes(), sizes[x].tobytes()) for k, x in zip(found.tolist(), split, strict=False)], _TEXTS)

    suffixes = _suffix_rows(texts, window, parts).repartition(parts, "part").sortWithinPartitions("part")
    spans = suffixes.mapInArrow(merged, "part long, keys binary, starts binary, sizes binary")
    return spans.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(by_text, "key long, starts binary, sizes binary")


def without_earlier_strings(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): each document's UTF-8 bytes without those that occurred before.

    A byte goes if a string of ``window`` bytes around it also starts in a
    document with a smaller doc_id, or earlier in its own.  Null, empty and
    short texts lose nothing.  Rows that share a doc_id are no earlier than
    each other.  A null doc_id counts as the smallest.
    """
    share_package(documents.sparkSession)
    # Both joins need the same columns, so Spark shuffles the texts once.
    texts = documents.select(F.xxhash64("doc_id", "text").alias("key"), "text", "doc_id")
    rank = F.coalesce("doc_id", F.lit(-(1 << 63)).cast("long")).alias("doc_id")
    parts = part_count(documents)
    seeds = run_rows(texts.select("key", "text"), window, None, SEED, parts, byte_units)
    near = texts.join(repeated_places(seeds, parts).hint("shuffle_hash"), "key")
    spans = repeated_spans(near.select(rank, "key", "text", "places"), window, parts)

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, borders in text_bytes(batch.column(1)):
                starts = packed_places(batch.column(2), first, last, borders)
                sizes = packed_places(batch.column(3), first, last, np.zeros(len(borders), np.int64))
                mark = np.zeros(len(data) + 1, np.int64)
                np.add.at(mark, starts, 1)
                np.add.at(mark, starts + sizes, -1)
                gone = np.concatenate([[False], np.cumsum(mark[:-1]) > 0])
                begins = gone[1:] & ~gone[:-1]
                begins[borders[:-1][np.diff(borders) > 0]] = gone[1:][borders[:-1][np.diff(borders) > 0]]
                sums = [np.diff(np.concatenate([[0], np.cumsum(x)])[borders]) for x in (gone[1:], begins)]
                kept = [data[a:b][~gone[1:][a:b]].tobytes() for a, b in zip(borders[:-1], borders[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], pa.array(np.diff(borders)), *map(pa.array, sums), pa.array(kept, pa.binary())],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    marked = texts.join(spans.hint("shuffle_hash"), "key", "left").select("doc_id", "text", "starts", "sizes")
    return marked.mapInArrow(cleaned, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_string_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of every document occurred before, and a check sum of what is left."""
    texts = without_earlier_strings(read_table(spark, folder, "documents"))
    return texts.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
