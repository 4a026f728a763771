"""Near-duplicate documents by bottom-k sketches of one hash function.

A document is the set of its five-word shingles.  Its sketch keeps the
smallest hashes of the set.  Documents with equal sets form a class, and only
one of each class goes on.  Inverted lists of the kept hashes bring classes
together: of a sketch, only as many hashes are looked up, rarest first, as
two similar sketches cannot avoid sharing.  Documents that meet, directly or
through others, form a group.  Within groups, sketch overlaps rule out most
pairs, and full sets confirm the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gbhours.llm.tables import read_table
from gbhours.llm.word_hashes import range_hashes, text_bytes, words_of
from gbhours.operators.components import connected_components
from gbhours.session import Scratch, share_package

SHINGLE_WORDS = 5
#: Similarity that links documents, as a fraction of whole numbers.
SIMILAR = (3, 4)
SKETCH = 64
#: Hashes that sketches of similar documents share at least.  The number among
#: the 64 smallest of both sets together is 48 on average; fewer than 32
#: happen once in a million pairs right at the limit.
SHARED = 32
#: Documents of a group that one task compares with each other, or with as many others.
BLOCK = 400


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for first, last, data, borders in text_bytes(column):
        hashes, _, _, texts = words_of(data, borders, fold_case=True)
        words = np.diff(texts)
        count = np.where(words == 0, 0, np.maximum(words - SHINGLE_WORDS + 1, 1))
        upto = np.concatenate([[0], np.cumsum(count)])
        starts = np.repeat(texts[:-1] - upto[:-1], count) + np.arange(upto[-1])
        stops = np.minimum(starts + SHINGLE_WORDS, np.repeat(texts[1:], count))
        shingles = range_hashes(hashes, starts, stops)
        for k in range(last - first):
            yield np.unique(shingles[upto[k] : upto[k + 1]])


def sketches(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, digest, sketch) of every document; equal sets have equal digests."""
    share_package(documents.sparkSession)

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, smallest = [], [], []
            for shingles in shingle_sets(batch.column(1)):
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                smallest.append(shingles[:SKETCH].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(smallest, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "digest", "sketch"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        sketched, "doc_id long, n_shingles long, digest binary, sketch array<long>"
    )


def candidate_links(classes: DataFrame) -> DataFrame:
    """(doc_id, hub): classes that share a looked-up hash, each linked to the smallest doc_id with it."""
    held = classes.select("doc_id", "n_shingles", F.explode("sketch").alias("hash"))
    lists = held.groupBy("hash").agg(F.count("*").alias("n"), F.min("doc_id").alias("hub")).where("n > 1")
    met = held.join(lists, "hash").groupBy("doc_id", "n_shingles").agg(
        F.array_sort(F.collect_list(F.struct("n", "hash", "hub"))).alias("met")
    )
    kept = F.least("n_shingles", F.lit(SKETCH))
    more, less = SIMILAR
    shared = F.when(F.col("n_shingles") <= SKETCH * more // less, F.ceil(F.col("n_shingles") * more / less)).otherwise(SHARED)
    # Hashes that nobody else has come first in the order; they need no list.
    looked_up = kept - shared + 1 - (kept - F.size("met"))
    chosen = F.slice("met", 1, F.greatest(looked_up, F.lit(0)).cast("int"))
    return met.select("doc_id", F.explode(chosen).alias("m")).select("doc_id", "m.hub").distinct()


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(count[column] > 1)
    _, column = np.unique(column[shared], return_inverse=True)
    owner, common = owner[shared], np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        a, b = np.searchsorted(column, [start, start + 2048])
        part = np.zeros((len(sets), 2048), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        common += part @ part.T
    return common


def similar_links(ids: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all documents which a chain of similar pairs among them connects."""
    more, less = SIMILAR
    sizes = np.array([len(x) for x in sets])
    small = np.minimum.outer(sizes, sizes)
    overlap = _common([x[:SKETCH] for x in sets])
    least = np.where(small <= SKETCH * more // less, small * more / less, SHARED)
    maybe = overlap >= least
    np.fill_diagonal(maybe, False)
    rows = np.flatnonzero(maybe.any(axis=1))
    if not len(rows):
        return []
    common = _common([sets[k] for k in rows]).astype(np.int64)
    union = np.add.outer(sizes[rows], sizes[rows]) - common
    linked = (less * common >= more * union) & maybe[np.ix_(rows, rows)]
    links, unseen = [], set(range(len(rows)))
    while unseen:  # a tree for each connected part
        front = [unseen.pop()]
        while front:
            node = front.pop()
            near = unseen.intersection(np.flatnonzero(linked[node]).tolist())
            unseen -= near
            front += near
            links += [(int(ids[rows[node]]), int(ids[rows[other]])) for other in near]
    return links


def confirmed_links(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """(a, b): links among the documents of each group that full sets confirm.

    Large groups are cut into blocks, and each two blocks meet in one task.
    """
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    placed = groups.join(sizes, "component").select(
        F.col("node").alias("doc_id"), "component", blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block")
    )

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x.tobytes() for x in shingle_sets(batch.column(4))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(found, pa.binary())], names=[*batch.schema.names[:4], "shingles"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compared(rows: list) -> list[tuple[int, int]]:
            return similar_links(np.array([r[0] for r in rows]), [np.frombuffer(r[1], np.uint64) for r in rows]) if len(rows) > 1 else []

        held, key, found = [], None, []
        for batch in batches:
            for *now, doc, shingles in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now != key:
                    found += compared(held)
                    held, key = [], now
                held.append((doc, shingles))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])
            found = []
        found = compared(held)
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    texts = documents.select("doc_id", "text").join(placed.hint("shuffle_hash"), "doc_id").select("doc_id", "component", "blocks", "block", "text")
    full = texts.mapInArrow(sets, "doc_id long, component long, blocks int, block int, shingles binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    met = full.select("component", "block", other, "doc_id", "shingles").select(
        "component", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "doc_id", "shingles"
    )
    keys = ["component", "one", "two"]
    return met.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(links, "a long, b long").distinct()


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row.

    ``component_id`` is the smallest doc_id that links reach; that document is
    kept.  Texts without words, null included, link with nothing.  Repeated
    rows get equal results; rows that share a doc_id but not the text count
    as linked through it.
    """
    scratch = Scratch(documents.sparkSession, "near-duplicates")
    all_sketches = scratch.store(sketches(documents))
    same = ["digest", "n_shingles"]
    classes = all_sketches.where("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch")
    )
    classes = scratch.store(classes)
    groups = connected_components(candidate_links(classes), "doc_id", "hub")
    links = scratch.store(confirmed_links(documents, groups))
    merged = connected_components(links, "a", "b").select(F.col("node").alias("first_id"), "component")
    firsts = classes.select(*same, F.col("doc_id").alias("first_id"))
    component = F.coalesce("component", "first_id", "doc_id")
    return all_sketches.select("doc_id", *same).join(firsts, same, "left").join(merged, "first_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, with all columns; rows without a doc_id stay.

    Of rows that share a doc_id, the one with the greatest text stays, so a
    null or empty text never replaces another.
    """
    groups = near_duplicate_groups(documents).where("doc_id IS NOT NULL")
    marks = groups.groupBy("doc_id").agg(F.bool_and("kept").alias("stays"), F.count("*").alias("n")).where("NOT stays OR n > 1")
    marks = Scratch(documents.sparkSession, "near-duplicate-marks").store(marks.select("doc_id", "stays"))
    once = documents.join(marks, "doc_id", "left_anti").select(documents.columns)
    repeated = documents.join(marks.where("stays"), "doc_id", "left_semi")
    others = [name for name in documents.columns if name not in ("doc_id", "text")]
    # The greatest row is found in each task first, however often a doc_id is repeated.
    chosen = repeated.groupBy("doc_id").agg(F.max(F.struct("text", *others)).alias("chosen")).select("doc_id", "chosen.*")
    return once.unionByName(chosen.select(documents.columns))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near-duplicates of each other, and which of them to keep."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
