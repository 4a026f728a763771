"""Near-duplicate embeddings through a pivot-permutation index.

Some vectors serve as pivots.  Every vector is described by the pivots
nearest to it, in order, and is entered in the inverted lists of these.
Vectors that share at least ``SHARED`` of them are compared, in the list of
the first pivot they share, and links are verified in double precision.
Equal vectors are entered once, with their number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gbhours.llm.runs import runs
from gbhours.llm.tables import read_table
from gbhours.operators.components import connected_components
from gbhours.session import Scratch, share_package

COSINE = 0.95
#: The number of pivots grows with the root of the table's size, up to a bound; each is chosen from several candidates.
MIN_PIVOTS, MAX_PIVOTS, CANDIDATES = 16, 2048, 4
NEAREST, SHARED = 8, 2
#: Vectors of a list that one task compares with each other, or with as many others.
BLOCK = 1500
#: Pairs whose vectors are copied at once.
VERIFIED = 20_000


def _unit(vector: list | None) -> np.ndarray | None:
    """The vector at length 1 in double precision, or None if it has no direction."""
    if not vector or None in vector:
        return None
    values = np.array(vector, np.float64)
    top = np.abs(values).max()
    if not np.isfinite(top) or not top:
        return None
    values /= top
    return values / np.linalg.norm(values)


def far_apart(units: np.ndarray, size: int) -> np.ndarray:
    """Up to ``size`` of the unit vectors, each the farthest from those before it, until all others are close to one."""
    chosen, nearest = [], np.full(len(units), -np.inf)
    while len(chosen) < min(size, len(units)):
        farthest = int(nearest.argmin())
        if nearest[farthest] >= COSINE:
            break
        chosen.append(farthest)
        nearest = np.maximum(nearest, units @ units[farthest])
    return units[chosen]


def choose_pivots(embeddings: DataFrame) -> np.ndarray:
    """At most ``MAX_PIVOTS`` unit vectors that are far apart, from a sample that ids alone decide.

    Near copies get few pivots, however many there are: between pivots inside
    a dense group, noise would decide which are nearest to its members.
    """
    n = embeddings.count()
    size = int(min(MAX_PIVOTS, max(MIN_PIVOTS, 2 * n**0.5)))
    order = embeddings.where(F.size("embedding") > 0).orderBy(F.xxhash64("vec_id"), "vec_id")
    drawn = order.limit(CANDIDATES * size).select("embedding").collect()
    units = {unit.tobytes(): unit for row in drawn if (unit := _unit(row[0])) is not None}
    candidates = np.zeros((len(units), max(map(len, units.values()), default=1)))
    for row, unit in zip(candidates, units.values(), strict=True):
        row[: len(unit)] = unit
    return far_apart(candidates, size)


def describe(embeddings: DataFrame, pivots: np.ndarray) -> DataFrame:
    """(vec_id, digest, unit, nearest) of each vector; null digest, unit and pivots without a direction."""
    share_package(embeddings.sparkSession)
    shared = embeddings.sparkSession.sparkContext.broadcast(pivots)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = shared.value
        for batch in batches:
            units = [_unit(x) for x in batch.column(1).to_pylist()]
            padded = np.zeros((len(units), points.shape[1]))
            for row, unit in zip(padded, units, strict=True):
                if unit is not None:
                    row[: len(unit)] = unit[: len(row)]
            order = np.argsort(-(padded @ points.T), axis=1, kind="stable")[:, :NEAREST]
            blank = [unit is None for unit in units]
            data = [None if unit is None else unit.tobytes() for unit in units]
            digests = [None if x is None else hashlib.blake2b(x, digest_size=16).digest() for x in data]
            nearest = [None if out else row for out, row in zip(blank, order, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(digests, pa.binary()), pa.array(data, pa.binary()), pa.array(nearest, pa.list_(pa.int64()))],
                names=["vec_id", "digest", "unit", "nearest"],
            )

    return embeddings.select("vec_id", "embedding").mapInArrow(
        described, "vec_id long, digest binary, unit binary, nearest array<long>"
    )


def _list_links(pivot: int, one: int, two: int, rows: pa.Table, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that link and belong to this list and these two blocks."""
    block = rows["block"].to_numpy()
    units = rows["unit"].to_pylist()
    nearest = np.array(rows["nearest"].to_pylist())
    size = np.array([len(unit) for unit in units])
    a_side, b_side = np.flatnonzero(block == one), np.flatnonzero(block == two)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for width in np.unique(size):  # vectors of different length never link
        a, b = a_side[size[a_side] == width], b_side[size[b_side] == width]
        if not len(a) or not len(b):
            continue
        left, right = (np.frombuffer(b"".join(units[k] for k in side)).reshape(len(side), -1) for side in (a, b))
        near = left.astype(np.float32) @ right.astype(np.float32).T >= cosine - 1e-4
        x, y = np.nonzero(near)
        exact = np.empty(len(x), bool)
        for start in range(0, len(x), VERIFIED):
            part = slice(start, start + VERIFIED)
            exact[part] = np.einsum("ij,ij->i", left[x[part]], right[y[part]]) >= cosine
        found.append((a[x[exact]], b[y[exact]]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    x, y = (np.concatenate(side) for side in zip(*found, strict=True))
    if one == two:
        x, y = x[x < y], y[x < y]
    keep = np.zeros(len(x), bool)
    for start in range(0, len(x), VERIFIED):
        part = slice(start, start + VERIFIED)
        both = (nearest[x[part], :, None] == nearest[y[part], None, :]).any(axis=2)
        first = np.where(both, nearest[x[part]], np.iinfo(np.int64).max).min(axis=1)
        keep[part] = (both.sum(axis=1) >= min(SHARED, nearest.shape[1])) & (first == pivot)
    return x[keep], y[keep]


def _tree(x: np.ndarray, y: np.ndarray, n: int) -> list[int]:
    """Places of pairs that suffice to connect what all pairs connect."""
    root = list(range(n))

    def top(k: int) -> int:
        while root[k] != k:
            root[k] = k = root[root[k]]
        return k

    kept = []
    for k, (a, b) in enumerate(zip(x.tolist(), y.tolist(), strict=True)):
        if (p := top(a)) != (q := top(b)):
            root[p] = q
            kept.append(k)
    return kept


def similar_vectors(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row.

    ``n_links`` counts the other vectors linked directly, copies included;
    ``component_id`` is the smallest vec_id that links reach, and that vector
    is kept.  Vectors that are null, empty, zero or hold null or non-finite
    components, and vectors of different length, link with nothing.
    """
    scratch = Scratch(embeddings.sparkSession, "embeddings")
    described = scratch.store(describe(embeddings, choose_pivots(embeddings)))
    classes = described.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("unit").alias("unit"), F.first("nearest").alias("nearest")
    )
    entered = scratch.store(classes).select("*", F.explode("nearest").alias("pivot"))
    blocks = entered.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = entered.join(F.broadcast(blocks), "pivot")  # at most MAX_PIVOTS rows
    placed = placed.withColumn("block", F.pmod(F.xxhash64("first_id"), "blocks").cast("int"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "pivot", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
        "block", "first_id", "copies", "unit", "nearest",
    )
    keys = ["pivot", "one", "two"]

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (pivot, one, two), rows in runs(batches, len(keys)):
            x, y = _list_links(pivot, one, two, rows, cosine)
            ids, copies = rows["first_id"].to_numpy(), rows["copies"].to_numpy()
            counts = np.bincount(x, copies[y], len(ids)) + np.bincount(y, copies[x], len(ids))
            some, tree = np.flatnonzero(counts), _tree(x, y, len(ids))
            a = np.concatenate([ids[some], ids[x[tree]]])
            b = pa.array([*[None] * len(some), *ids[y[tree]].tolist()], pa.int64())
            n = np.concatenate([counts[some], np.zeros(len(tree))]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), b, pa.array(n)], names=["a", "b", "n"])

    found = met.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(linked, "a long, b long, n long")
    found = scratch.store(found)
    counts = found.groupBy(F.col("a").alias("first_id")).agg(F.sum("n").alias("others"))
    merged = connected_components(found.where("b IS NOT NULL"), "a", "b").select(F.col("node").alias("first_id"), "component")
    summary = classes.select("digest", "first_id", "copies").join(counts, "first_id", "left").join(merged, "first_id", "left")
    component = F.coalesce("component", "first_id", "vec_id")
    return described.select("vec_id", "digest").join(summary, "digest", "left").select(
        "vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("others", F.lit(0)), F.lit(0)).alias("n_links"),
        component.alias("component_id"), (component == F.col("vec_id")).alias("kept"),
    )


def similar_vector_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which embeddings are near-duplicates of each other, and which of them to keep."""
    return similar_vectors(read_table(spark, folder, "embeddings"))
