"""Removal of passages that occur in more than one place, by level-wise doubling.

A window of words can only repeat if every shorter window in it does.  The
first level looks at runs of a quarter of the length, the next at runs twice
as long, and so on up to the full window; each looks only at windows whose
run on the level before turned out to repeat.  On a level, a window is judged
by one run inside it, the one with the smallest hash: equal windows choose
equal runs, and neighbouring windows mostly share theirs, so few are compared.

Runs travel between tasks in packed columns, not as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gbhours.llm.runs import runs
from gbhours.llm.tables import read_table
from gbhours.llm.word_hashes import range_hashes, text_bytes, windows_of, words_of
from gbhours.session import share_package

WINDOW = 35
#: Text that the runs of one shuffle partition stand for.
PART_BYTES = 32_000_000


def levels(window: int) -> list[int]:
    """Run lengths: about a quarter of the window, doubled up to its full length."""
    sizes = [-(-window // 4)]
    while sizes[-1] < window:
        sizes.append(min(window, 2 * sizes[-1]))
    return sizes


def chosen_runs(hashes: np.ndarray, starts: np.ndarray, window: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window start: where its chosen run of ``size`` words begins; and the hashes of all runs."""
    first = np.arange(max(0, len(hashes) - size + 1))
    run = range_hashes(hashes, first, first + size)
    best, reach, width = first, 1, window - size + 1
    while reach < width:
        # The best of twice as many runs is the better one of two neighbours' bests; the earlier wins a tie.
        step = min(reach, width - reach)
        one, two = best[: len(best) - step], best[step:]
        best, reach = np.where(run[two] < run[one], two, one), reach + step
    return best[starts], run


def open_windows(hashes: np.ndarray, borders: np.ndarray, window: int, size: int, repeated: np.ndarray | None) -> np.ndarray:
    """Starts of the windows whose run of ``size`` words is among the repeated ones; without these, of all windows."""
    starts = windows_of(borders, window)
    if repeated is None:
        return starts
    known = np.zeros(len(hashes) + 1, bool)
    known[repeated] = True
    return starts[known[chosen_runs(hashes, starts, window, size)[0]]]


def packed_places(column: pa.Array, first: int, last: int, borders: np.ndarray) -> np.ndarray:
    """The packed places of some texts, moved to where these begin."""
    packed = [np.frombuffer(x or b"", np.int32).astype(np.int64) + b for x, b in zip(column[first:last].to_pylist(), borders, strict=False)]
    return np.concatenate(packed) if packed else np.zeros(0, np.int64)


def word_units(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, and the borders of the texts among them."""
    hashes, _, _, texts_at = words_of(data, borders)
    return hashes, texts_at


def run_rows(texts: DataFrame, window: int, before: int | None, size: int, parts: int, units: Callable = word_units) -> DataFrame:
    """Packed runs of every open window: (part, known, hashes, keys, places).

    ``units`` cuts texts into what windows and runs consist of.

    Runs that occur twice in a batch are known to repeat.  They go on to any
    part, and only one unnamed copy goes where their hash is counted: so a
    passage in a third of all texts burdens no part.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for first, last, data, borders in text_bytes(batch.column(1)):
                hashes, texts_at = units(data, borders)
                repeated = None if before is None else packed_places(batch.column(2), first, last, texts_at)
                starts = open_windows(hashes, texts_at, window, before or 0, repeated)
                at, run = chosen_runs(hashes, starts, window, size)
                at = np.unique(at)
                values, column, count = np.unique(run[at], return_inverse=True, return_counts=True)
                text = np.searchsorted(texts_at, at, "right") - 1
                key, place, known = keys[first + text], (at - texts_at[text]).astype(np.int32), count[column] > 1
                twice = values[count > 1]
                rows = []
                for flag, h, k, p, part in (
                    (False, np.concatenate([run[at[~known]], twice]), np.concatenate([key[~known], np.zeros(len(twice), np.int64)]),
                     np.concatenate([place[~known], np.full(len(twice), -1, np.int32)]), None),
                    (True, np.zeros(0, np.uint64), key[known], place[known], key[known]),
                ):
                    part = (h if part is None else part.astype(np.uint64)) % np.uint64(parts)
                    order = np.argsort(part, kind="stable")
                    found, cut = np.unique(part[order], return_index=True)
                    for number, rows_of in zip(found.tolist(), np.split(order, cut[1:]), strict=False):
                        rows.append((number, flag, b"" if flag else h[rows_of].tobytes(), k[rows_of].tobytes(), p[rows_of].tobytes()))
                yield packed_batch(rows, _RUNS)

    return texts.mapInArrow(packed, "part long, known boolean, hashes binary, keys binary, places binary")


_RUNS = pa.schema([("part", pa.int64()), ("known", pa.bool_()), ("hashes", pa.binary()), ("keys", pa.binary()), ("places", pa.binary())])
_KEYED = pa.schema([("part", pa.int64()), ("keys", pa.binary()), ("places", pa.binary())])
_PLACES = pa.schema([("key", pa.int64()), ("places", pa.binary())])


def packed_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def unpacked(rows: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows[name].to_pylist()), kind)


def repeated_places(packed_runs: DataFrame, parts: int) -> DataFrame:
    """(key, places): where each text holds runs that occur more than once."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in runs(batches, 1):
            known = rows.filter(rows["known"])
            rows = rows.filter(pc.invert(rows["known"]))
            hashes, keys, places = unpacked(rows, "hashes", np.uint64), unpacked(rows, "keys", np.int64), unpacked(rows, "places", np.int32)
            _, column, count = np.unique(np.concatenate([hashes, hashes[places < 0]]), return_inverse=True, return_counts=True)
            again = (count[column[: len(hashes)]] > 1) & (places >= 0)
            keys = np.concatenate([keys[again], unpacked(known, "keys", np.int64)])
            places = np.concatenate([places[again], unpacked(known, "places", np.int32)])
            part = keys.astype(np.uint64) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            found, cut = np.unique(part[order], return_index=True)
            split = np.split(order, cut[1:])
            yield packed_batch([(n, keys[x].tobytes(), places[x].tobytes()) for n, x in zip(found.tolist(), split, strict=False)], _KEYED)

    def by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in runs(batches, 1):
            keys, places = unpacked(rows, "keys", np.int64), unpacked(rows, "places", np.int32)
            order = np.lexsort((places, keys))
            found, cut = np.unique(keys[order], return_index=True)
            yield packed_batch([(k, p.tobytes()) for k, p in zip(found.tolist(), np.split(places[order], cut[1:]), strict=False)], _PLACES)

    keyed = packed_runs.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(counted, "part long, keys binary, places binary")
    return keyed.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(by_text, "key long, places binary")


def part_count(documents: DataFrame) -> int:
    """Shuffle partitions for packed runs: enough for the text, and no fewer than the session asks for."""
    total = documents.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    return max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // PART_BYTES))


def without_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, text): each document without its repeated windows.

    Every word in a window of ``window`` words that starts anywhere else too,
    in any document, is removed; the other words are joined by one blank.
    Null, empty and short texts lose nothing.  Repeated rows repeat each
    other's windows, so both lose them.
    """
    share_package(documents.sparkSession)
    # Equal rows share a key and so each other's places, which are the same.
    texts = documents.select(F.xxhash64("doc_id", "text").alias("key"), "text", "doc_id")
    parts = part_count(documents)
    places, before = None, None
    for size in levels(window):
        source = texts.select("key", "text")
        if places is not None:
            # All joins need the same columns, doc_id too, so Spark shuffles the texts once.
            source = texts.join(places.hint("shuffle_hash"), "key").select("key", "text", "places", "doc_id")
        places = repeated_places(run_rows(source, window, before, size, parts), parts)
        before = size

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, borders in text_bytes(batch.column(1)):
                _, starts, stops, texts_at = words_of(data, borders)
                gone = np.zeros(len(starts) + 1, np.int64)
                at = packed_places(batch.column(2), first, last, texts_at)
                np.add.at(gone, at, 1)
                np.add.at(gone, at + window, -1)
                keep = np.cumsum(gone[:-1]) == 0
                # Each kept word takes the first byte after it along, as the blank before the next word.
                text = np.repeat(np.arange(len(borders) - 1), np.diff(texts_at))
                ends = np.minimum(stops + 1, borders[1:][text])
                mark = np.zeros(len(data) + 1, np.int8)
                mark[starts[keep]] = 1
                mark[-1] = 0
                np.add.at(mark, ends[keep], -1)
                taken = np.cumsum(mark[:-1], dtype=np.int8) > 0
                data = data.copy()
                data[stops[stops < ends]] = 0x20
                kept = [data[a:b][taken[a:b]].tobytes().rstrip(b" ") for a, b in zip(borders[:-1], borders[1:], strict=True)]
                words, left = np.diff(texts_at), np.diff(np.concatenate([[0], np.cumsum(keep)])[texts_at])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], pa.array(words), pa.array(words - left), pa.array(kept, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n_words", "n_removed", "text"],
                )

    marked = texts.join(places.hint("shuffle_hash"), "key", "left").select("doc_id", "text", "places")
    return marked.mapInArrow(cleaned, "doc_id long, n_words long, n_removed long, text string")


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a check sum of what is left."""
    texts = without_repeats(read_table(spark, folder, "documents"))
    return texts.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
