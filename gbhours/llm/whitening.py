"""Whitening of embeddings through an eigendecomposition that grows with the data.

Every task keeps the spectrum of the rows that it has seen.  A batch of rows
is centred and reduced to as many rows as dimensions with the same scatter;
each of these then updates the spectrum: new eigenvalues are the roots of the
secular equation, and directions that a row does not touch stay as they are.
Spectra of several tasks are combined by the same updates, up a tree.  At the
end the covariance is projected on the directions found, over all rows, and
that small matrix corrects them to double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gbhours.llm.runs import runs
from gbhours.session import Scratch, share_package

MAX_COMPONENTS = 32
#: Task results that meet in one task.
FAN_IN = 16
#: Halvings of the interval in which an eigenvalue lies.
HALVINGS = 60
EPS = np.finfo(np.float64).eps


def add_row(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending eigenvalues and eigenvectors (columns) of a scatter matrix after ``row`` is added to it."""
    along = vectors.T @ row
    size = along @ along
    if not size:
        return values, vectors
    least = 8 * EPS * max(values[-1], size)
    values, vectors = values.copy(), vectors.copy()
    edges = np.flatnonzero(np.diff(values) > least) + 1
    for a, b in zip([0, *edges], [*edges, len(values)], strict=True):
        if b - a > 1 and (length := np.linalg.norm(along[a:b])):  # turn equal directions until one takes all of the row
            mirror = along[a:b].copy()
            mirror[0] += np.copysign(length, mirror[0])
            vectors[:, a:b] -= np.outer(vectors[:, a:b] @ mirror, 2 * mirror / (mirror @ mirror))
            along[a:b] = [-np.copysign(length, along[a]), *[0.0] * (b - a - 1)]
    live = np.flatnonzero(np.abs(along) * np.sqrt(size) > least)  # the others stay as they are
    old, part = values[live], along[live]
    gaps = np.append(np.diff(old), part @ part)
    poles = old[None, :] - old[:, None]
    middle = 1 + (part**2 / (poles - gaps[:, None] / 2)).sum(axis=1)
    nearer = np.arange(len(old)) + ((middle < 0) & (np.arange(len(old)) < len(old) - 1))  # the closer pole, as origin
    poles = old[None, :] - old[nearer][:, None]
    low = np.where(nearer > np.arange(len(old)), -gaps / 2, 0.0)
    high = np.where(nearer > np.arange(len(old)), 0.0, np.append(gaps[:-1] / 2, gaps[-1:]))
    for _ in range(HALVINGS):
        half = (low + high) / 2
        below = 1 + (part**2 / (poles - half[:, None])).sum(axis=1) < 0
        low, high = np.where(below, half, low), np.where(below, high, half)
    root = (low + high) / 2
    away = poles - root[:, None]
    # The row for which these roots are exact keeps the new directions at right angles.
    apart = np.abs(old[None, :] - old[:, None])
    np.fill_diagonal(apart, 1.0)
    exact = np.copysign(np.exp((np.log(np.abs(away)).sum(axis=0) - np.log(apart).sum(axis=0)) / 2), part)
    turned = exact / away
    turned /= np.linalg.norm(turned, axis=1)[:, None]
    vectors[:, live], values[live] = vectors[:, live] @ turned.T, old[nearer] + root
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """Number, sums and scatter of whole-number rows, the scatter as eigenvalues and eigenvectors."""

    def __init__(self, n: int, sums: np.ndarray, values: np.ndarray, vectors: np.ndarray):
        self.n, self.sums, self.values, self.vectors = n, sums, values, vectors

    @classmethod
    def of(cls, rows: np.ndarray) -> "Spectrum":
        """The spectrum of a batch, from the rows of its triangular factor."""
        n, width = rows.shape
        found = cls(n, rows.sum(axis=0), np.zeros(width), np.eye(width))
        near = (rows - rows[0]).astype(np.float64)
        return found.with_rows(np.linalg.qr(near - near.mean(axis=0), mode="r"))

    def with_rows(self, rows: np.ndarray) -> "Spectrum":
        values, vectors = reduce(lambda found, row: add_row(*found, row), rows, (self.values, self.vectors))
        return Spectrum(self.n, self.sums, values, vectors)

    def plus(self, other: "Spectrum") -> "Spectrum":
        """Both together: the other's directions are added as rows, and the distance of the means as one more."""
        base = self.sums // self.n
        gap = (other.sums - base * other.n) / other.n - (self.sums - base * self.n) / self.n
        n = self.n + other.n
        rows = [*(other.vectors * np.sqrt(np.maximum(other.values, 0))).T[::-1], gap * np.sqrt(self.n * (other.n / n))]
        merged = self.with_rows(np.array(rows))
        return Spectrum(n, self.sums + other.sums, merged.values, merged.vectors)

    def pack(self) -> bytes:
        return b"".join(np.ascontiguousarray(x).tobytes() for x in (np.int64(self.n), self.sums, self.values, self.vectors))

    @classmethod
    def unpack(cls, data: bytes) -> "Spectrum":
        width = int((np.sqrt(4 * (len(data) // 8 - 1) + 4) - 2) / 2 + 0.5)
        whole, rest = np.frombuffer(data, np.int64, 1 + width), np.frombuffer(data, np.float64, offset=8 * (1 + width))
        return cls(int(whole[0]), whole[1:], rest[:width], rest[width:].reshape(width, width))


def _matrix(column: pa.Array) -> np.ndarray:
    """Whole-number vectors of equal length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fold(vectors: DataFrame, of_batch: Callable[[np.ndarray], bytes], merge: Callable[[bytes, bytes], bytes]) -> bytes | None:
    """One small value for all vectors: computed for each batch, merged in each task and then up a tree of tasks."""
    share_package(vectors.sparkSession)
    fields = pa.schema([("node", pa.int32()), ("value", pa.binary())])

    def folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [of_batch(_matrix(batch.column(0))) for batch in batches if batch.num_rows]
        if found:
            yield pa.RecordBatch.from_pylist([{"node": TaskContext.get().partitionId(), "value": reduce(merge, found)}], schema=fields)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (node,), rows in runs(batches, 1):
            yield pa.RecordBatch.from_pylist([{"node": node, "value": reduce(merge, rows["value"].to_pylist())}], schema=fields)

    level = Scratch(vectors.sparkSession, "fold").store(vectors.select("embedding").mapInArrow(folded, "node int, value binary"))
    last = level.agg(F.max("node")).first()[0]
    while last:
        last //= FAN_IN
        level = level.select(F.expr(f"int(node DIV {FAN_IN})").alias("node"), "value").repartition("node")
        level = level.sortWithinPartitions("node").mapInArrow(merged, "node int, value binary")
    row = level.first()
    return None if row is None else bytes(row.value)


def _add_doubles(one: bytes, two: bytes) -> bytes:
    return (np.frombuffer(one) + np.frombuffer(two)).tobytes()


def whiten(vectors: DataFrame, components: int = MAX_COMPONENTS) -> DataFrame:
    """(vec_id, n, deviation, whitened, explained, identity_error) of every vector that counts.

    ``vectors`` has vec_id and embedding, whole numbers (fixed point), so that
    counts and ``deviation``, the squared distance from the mean times n
    squared, are exact.  ``whitened`` holds the centred vector along each
    component, over the root of its eigenvalue; ``explained`` is each
    component's share of the variance, and ``identity_error`` how far the
    covariance of ``whitened`` is from the identity at most.  Components come
    by falling eigenvalue; those without variance are left out.

    Null and empty vectors, those with null entries and those of a length
    other than the most frequent one (the greater of equals) do not count.
    Repeated rows count each.  Without a vector that counts there are no rows.
    """
    counts = vectors.where(F.size("embedding") > 0).where(F.expr("NOT exists(embedding, x -> x IS NULL)"))
    widths = counts.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    schema = "vec_id long, n long, deviation decimal(38,0), whitened array<double>"
    if widths is None:
        return vectors.sparkSession.createDataFrame([], f"{schema}, explained array<double>, identity_error double")
    rows = counts.where(F.size("embedding") == widths.width).select("vec_id", F.col("embedding").cast("array<long>").alias("embedding"))
    spectrum = Spectrum.unpack(fold(rows, lambda x: Spectrum.of(x).pack(), lambda a, b: Spectrum.unpack(a).plus(Spectrum.unpack(b)).pack()))
    n, base = spectrum.n, spectrum.sums // spectrum.n
    rest = spectrum.sums - base * n
    basis = np.linalg.qr(spectrum.vectors[:, ::-1])[0]

    def covariance(along: np.ndarray) -> Callable[[np.ndarray], bytes]:
        def of_batch(x: np.ndarray) -> bytes:
            found = ((x - base) - rest / n) @ along
            return (found.T @ found / n).tobytes()

        return of_batch

    projected = np.frombuffer(fold(rows, covariance(basis), _add_doubles)).reshape(basis.shape)
    values, turn = np.linalg.eigh((projected + projected.T) / 2)
    used = np.flatnonzero(values[::-1] > len(values) * EPS * max(values[-1], 0))[:components]
    values, total = values[::-1][used], float(np.trace(projected))
    along = basis @ turn[:, ::-1][:, used] / np.sqrt(values)
    measured = np.frombuffer(fold(rows, covariance(along), _add_doubles)).reshape(len(used), len(used))
    error = float(np.abs(measured - np.eye(len(used))).max(initial=0))
    squares = sum(r * r for r in rest.tolist())
    fields = pa.schema([("vec_id", pa.int64()), ("n", pa.int64()), ("deviation", pa.decimal128(38, 0)), ("whitened", pa.list_(pa.float64()))])

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = _matrix(batch.column(1)) - base
            far = zip((near * near).sum(axis=1).tolist(), (near * rest).sum(axis=1).tolist(), strict=True)
            deviation = [Decimal(n * n * a - 2 * n * b + squares) for a, b in far]
            found = (near - rest / n) @ along
            offsets = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array([n] * len(found)), pa.array(deviation, pa.decimal128(38, 0)), lists], schema=fields)

    shares = F.array(*[F.lit(float(v / total)) for v in values]).cast("array<double>")
    return rows.mapInArrow(whitened, schema).select("*", shares.alias("explained"), F.lit(error).alias("identity_error"))
