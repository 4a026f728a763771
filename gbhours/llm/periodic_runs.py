"""Periodic runs in texts: stretches of words that repeat themselves with a fixed lag.

A run of period ``q`` is a stretch in which words ``q`` apart are equal, so
its words match those ``q`` further on along a diagonal.  How far they match
at least is known for each range of lags.  Windows of about half that
guaranteed overlap are indexed, and those that begin on a grid are paired with
equal ones of the same text within the range.  Pairs that continue each other
on a diagonal are covered already; only the ends of such chains are extended.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gbhours.llm.word_hashes import FACTOR, U, _powers, mix, text_bytes, words_of
from gbhours.session import share_package

#: A run has at least this many words, and two periods.
MIN_WORDS = 12
#: The shortest window in use; only places whose window of this size repeats in their text matter.
LEAST_WINDOW = 4


class _Windows:
    """Hashes of any stretch of ``values``, in constant time each."""

    def __init__(self, values: np.ndarray):
        self.n = len(values)
        up, self.down = _powers(1 << int(self.n).bit_length())
        self.sums = np.concatenate([np.zeros(1, U), np.cumsum(values * up[: self.n], dtype=U)])

    def at(self, starts: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        return (self.sums[starts + size] - self.sums[starts]) * self.down[starts]

    def matching(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray, forward: bool) -> np.ndarray:
        """How many values from ``a`` and ``b`` on (or before them) are equal, up to ``limit``."""
        done = np.zeros(len(a), np.int64)
        step = 1 << int(limit.max(initial=0)).bit_length()
        while step := step >> 1:
            rows = np.flatnonzero(done + step <= limit)
            at = done[rows] if forward else -done[rows] - step
            done[rows[self.at(a[rows] + at, step) == self.at(b[rows] + at, step)]] += step
        return done


def _pairs(windows: _Windows, texts: np.ndarray, alive: np.ndarray, size: int, every: int, lag: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, distance) of equal windows of one text, ``lag`` to ``2 * lag - 1`` apart, the first on the grid."""
    alive = alive[alive + size <= windows.n]
    keys = mix(windows.at(alive, size) + texts[alive].astype(U) * U(FACTOR))
    order = np.argsort(keys, kind="stable")
    rank = np.cumsum(np.diff(keys[order], prepend=keys[order[:1]]) != 0)
    code = rank * (windows.n + 1) + alive[order]
    grid = np.flatnonzero(alive[order] % every == 0)
    low = np.searchsorted(code, code[grid] + lag)
    last = np.minimum(alive[order[grid]] + 2 * lag - 1, windows.n)  # never beyond the window's own rank
    high = np.searchsorted(code, code[grid] - alive[order[grid]] + last, "right")
    counts = np.maximum(high - low, 0)  # the range may begin beyond the last value
    upto = np.cumsum(counts)
    first = np.repeat(alive[order[grid]], counts)
    second = alive[order[np.repeat(high - upto, counts) + np.arange(upto[-1] if len(upto) else 0)]]
    return first, second - first


def find_runs(values: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, stop, period) of every run in the word hashes of texts that lie between ``borders``.

    A single value of its own follows each text, so that nothing matches
    across texts.
    """
    lengths = np.diff(borders)
    texts = np.repeat(np.arange(len(lengths)), lengths + 1)
    ends = np.cumsum(lengths + 1) - 1
    every = np.zeros(len(texts), U)
    inside = np.ones(len(texts), bool)
    inside[ends] = False
    every[inside], every[ends] = values, mix(np.arange(len(ends), dtype=U) + U(FACTOR))
    windows = _Windows(every)
    places = np.arange(max(0, len(every) - LEAST_WINDOW + 1))
    keys = mix(windows.at(places, LEAST_WINDOW) + texts[places].astype(U) * U(FACTOR))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    at = np.minimum(np.searchsorted(twice, keys), max(0, len(twice) - 1))
    alive = places[twice[at] == keys] if len(twice) else places[:0]
    found, lag, longest = [], 1, int(lengths.max(initial=0))
    while 2 * lag <= longest and len(alive):
        overlap = max(lag, MIN_WORDS - max(2 * lag - 1, MIN_WORDS // 2), MIN_WORDS // 2)
        grid = (overlap + 1) // 2
        size = overlap + 1 - grid
        first, distance = _pairs(windows, texts, alive, size, grid, lag)
        order = np.lexsort((first, distance))
        first, distance = first[order], distance[order]
        fresh = np.ones(len(first) + 1, bool)  # a pair right after another on its diagonal only moves its end on
        fresh[1:-1] = (distance[1:] != distance[:-1]) | (first[1:] != first[:-1] + grid)
        begin, stop, distance = first[fresh[:-1]], first[fresh[1:]] + size, distance[fresh[:-1]]
        back = windows.matching(begin, begin + distance, np.minimum(begin, grid - 1), False)
        on = windows.matching(stop, stop + distance, np.minimum(windows.n - stop - distance, grid - 1), True)
        begin, stop = begin - back, stop + on + distance
        whole = stop - begin >= np.maximum(MIN_WORDS, 2 * distance)
        found.append((begin[whole], stop[whole], distance[whole]))
        lag *= 2
    if not found:
        return (np.zeros(0, np.int64),) * 3
    begin, stop, period = (np.concatenate(part) for part in zip(*found, strict=True))
    order = np.lexsort((period, stop, begin))
    begin, stop, period = begin[order], stop[order], period[order]
    smallest = np.ones(len(begin), bool)  # multiples of a period match over the same stretch
    smallest[1:] = (begin[1:] != begin[:-1]) | (stop[1:] != stop[:-1])
    begin, stop, period = begin[smallest], stop[smallest], period[smallest]
    order = np.lexsort((period, begin))
    begin, stop, period = begin[order], stop[order], period[order]
    shift = texts[begin]  # values between the texts before
    return begin - shift, stop - shift, period


def _collapsed(data: np.ndarray, keep: np.ndarray, starts: np.ndarray, stops: np.ndarray, borders: np.ndarray) -> list[str]:
    """The kept words of each text, joined by one blank."""
    kept = np.flatnonzero(keep)
    edges = np.searchsorted(kept, borders)
    last = np.zeros(len(kept) + 1, bool)
    last[edges[1:] - 1] = True
    rise = np.zeros(len(data) + 2, np.int8)
    rise[starts[kept]] += 1
    between = (~last[:-1]).astype(np.int64)  # another word follows, so white space does too
    np.add.at(rise, stops[kept] + between, -1)
    inside = np.cumsum(rise[:-2], dtype=np.int8).astype(bool)
    text = data.copy()
    text[stops[kept[between == 1]]] = 0x20
    text = text[inside].tobytes()
    upto = np.concatenate([[0], np.cumsum(stops[kept] - starts[kept] + between)])[edges]
    return [text[a:b].decode() for a, b in zip(upto[:-1].tolist(), upto[1:].tolist(), strict=True)]


def periodic_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, text) of every row.

    ``runs`` lists (start, length, period) of all runs by start and period,
    in words from 0.  ``text`` is what stays when every run is cut to its
    first period, with one blank between words; a word goes if any run says
    so.  Null and empty texts have no words; repeated rows are judged alike.
    """
    share_package(documents.sparkSession)
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    fields = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(run)), ("text", pa.string())])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, edges in text_bytes(batch.column(1)):
                hashes, starts, stops, borders = words_of(data, edges)
                begin, end, period = find_runs(hashes, borders)
                gone = np.zeros(len(hashes) + 1, np.int64)
                np.add.at(gone, begin + period, 1)
                np.add.at(gone, end, -1)
                keep = np.cumsum(gone[:-1]) == 0
                offsets = np.searchsorted(begin, borders).astype(np.int32)
                text_start = np.repeat(borders[:-1], np.diff(offsets))
                listed = pa.StructArray.from_arrays([pa.array(begin - text_start), pa.array(end - begin), pa.array(period)], fields=list(run))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first).cast(pa.int64()), pa.array(np.diff(borders)),
                     pa.ListArray.from_arrays(pa.array(offsets), listed), pa.array(_collapsed(data, keep, starts, stops, borders), pa.string())],
                    schema=fields,
                )

    schema = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, text string"
    return documents.select("doc_id", "text").mapInArrow(searched, schema)


def run_digest(found: DataFrame) -> DataFrame:
    """Each document's number of runs, its longest run, and check sums of all runs and of the collapsed text."""
    ranked = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = found.withColumn("top", ranked)
    return top.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("top.start")).alias("start"), F.col("top.length").alias("length"), (-F.col("top.period")).alias("period"),
        F.floor(F.col("top.length") * 1000 / -F.col("top.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )
