"""Token files: every document's ids in order, range coded in checked blocks.

A token file is a Parquet file with a row for each segment, a run of whole
documents.  A row holds the segment's place among all ids of the file, its
documents with their id counts, and the coded blocks with their check sums.
Files are numbered, and hold the documents in ascending order of doc_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gbhours.llm import range_coder
from gbhours.llm.tables import read_table
from gbhours.llm.tokenize import chunks, tokenizer_definition, word_tokenizer
from gbhours.session import Scratch, share_package

TOKENIZER, END_ID = "byte_bpe_50k.json", 0
#: Ids coded together; only a longer document makes a longer segment.
SEGMENT_IDS = 6_000_000
#: Fragments that a task remembers, some 40 MB: rare words return after long stretches of text.
REMEMBERED = 1_000_000
SEGMENT_SCHEMA = (
    "file int, start long, n_ids long, doc_ids array<long>, counts array<long>, "
    "bits int, blocks array<binary>, sums array<long>"
)


def write_token_files(documents: DataFrame, path: str, definition: str, end_id: int = END_ID) -> None:
    """Tokenises every text, closes it with ``end_id`` and writes the ids to ``path``.

    Null and empty texts hold the end id alone.  Rows that share a doc_id
    stay side by side, each with its own entry.  An empty table gives no
    segments.
    """
    share_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    fields = pa.schema([
        ("file", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
        ("counts", pa.list_(pa.int64())), ("bits", pa.int32()), ("blocks", pa.list_(pa.binary())), ("sums", pa.list_(pa.int64())),
    ])

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(shared.value, end_id, REMEMBERED)
        file, start, held = TaskContext.get().partitionId(), 0, []

        def coded() -> pa.RecordBatch:
            ids = np.concatenate([part for _, part, _ in held])
            docs = [doc for part, _, _ in held for doc in part]
            counts = np.concatenate([part for _, _, part in held]).tolist()
            blocks, sums, bits = range_coder.encode(ids)
            row = {"file": file, "start": start, "n_ids": len(ids), "doc_ids": docs, "counts": counts, "bits": bits, "blocks": blocks, "sums": sums}
            return pa.RecordBatch.from_pylist([row], schema=fields)

        for batch in batches:
            for docs, texts in chunks(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids, stops = tokenizer.encode(texts)
                held.append((docs, ids, np.diff(stops)))
                if sum(len(part) for _, part, _ in held) >= SEGMENT_IDS:
                    yield coded()
                    start += sum(len(part) for _, part, _ in held)
                    held.clear()
        if held:
            yield coded()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(segments, SEGMENT_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids): ids as little-endian unsigned 32-bit integers, start counted over all files."""
    share_package(spark)
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    files = segments.groupBy("file").agg(F.sum("n_ids").alias("n"))  # one row for each file
    before = F.sum("n").over(Window.orderBy("file")) - F.col("n")
    placed = segments.join(F.broadcast(files.select("file", before.alias("before"))), "file")
    fields = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                ids = range_coder.decode(row["blocks"], row["sums"], row["bits"], row["n_ids"]).astype("<u4")
                stops = np.cumsum(row["counts"])
                starts = stops - row["counts"]
                texts = [ids[a:b].tobytes() for a, b in zip(starts, stops, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]), pa.array(row["counts"], pa.int64()), pa.array(texts, pa.binary())],
                    schema=fields,
                )

    columns = placed.select(F.col("start") + F.col("before"), "n_ids", "doc_ids", "counts", "bits", "blocks", "sums")
    named = columns.toDF("start", "n_ids", "doc_ids", "counts", "bits", "blocks", "sums")
    return named.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def token_file_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files, reads them back and reports each document's place and check sum."""
    path = f"{Scratch(spark, 'token-files').folder}/ids"
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_definition(TOKENIZER))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
