"""Benchmark decontamination: find and remove training text that holds test passages.

Both sides are reduced to lower-case words.  The test side gives every run of
``window`` words of an item (or the whole item, if shorter).  Documents are
scanned once, in strides: with a window of ten words, any ten in a row hold a
run of five that starts at a multiple of six.  Only those runs are hashed and
looked up in a broadcast table of the test windows' runs of five; a hit counts
if all the words of the test window stand around it.  Everything is DataFrame
functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gbhours.llm.tables import read_table

WINDOW = 10
# Everything in ASCII but digits and lower-case letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Test windows sent to every executor at once (about one kilobyte each); a
# larger test set is looked up in several passes of this size.
BROADCAST_WINDOWS = 100_000


def fold_ascii(text: Column) -> Column:
    """Lower-cases A-Z only; ``lower`` does just that, and faster, where all characters are ASCII."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def plain_words(text: Column) -> Column:
    return F.array_remove(F.split(fold_ascii(F.coalesce(text, F.lit(""))), SEPARATORS, -1), "")


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """(gram, length, items): each distinct test window and the items that hold it."""
    items = benchmark.select("item_id", plain_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    sized = items.withColumn("length", F.least(F.size("words"), F.lit(window)))
    start = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("start")
    grams = sized.select("item_id", "words", "length", start).select(
        "item_id", "length", F.slice("words", F.col("start"), F.col("length")).alias("gram")
    )
    return grams.groupBy("gram", "length").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))


def _seed(length: int) -> tuple[int, int]:
    """(words in a seed, stride): every ``length`` words in a row hold a seed that starts at a multiple of the stride."""
    words = (length + 1) // 2
    return words, length - words + 1


def _seed_hash(words: Column, start: Column, length: int) -> Column:
    return F.xxhash64(F.lit(length), *[F.get(words, start + k) for k in range(_seed(length)[0])])


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: n_words, merged hit spans (in words) and the items found.

    Returns doc_id, n_words, n_hit, items (sorted strings) and contaminated.
    A null or empty text has no words; a benchmark item without words is
    never found; an item without an id marks words but is not listed.
    Repeated rows of a document count once; rows that share a doc_id but not
    the text give one row each.
    """
    grams = benchmark_windows(benchmark, window)
    sizes = {r["length"]: r["n"] for r in grams.groupBy("length").agg(F.count("*").alias("n")).collect()}
    lengths = sorted(sizes, reverse=True)  # at most ``window`` different ones
    seeds = F.array()
    for size in lengths:
        of_size = F.array(*[F.struct(F.lit(k).alias("offset"), _seed_hash(F.col("gram"), F.lit(k), size).alias("seed")) for k in range(_seed(size)[1])])
        seeds = F.when(F.col("length") == size, of_size).otherwise(seeds)
    grams = grams.select("*", F.inline(seeds)) if lengths else grams.selectExpr("*", "0 AS offset", "0L AS seed")

    def seeds_of(words: Column, size: int) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - _seed(size)[0], F.lit(_seed(size)[1]))
        return F.when(F.size(words) >= size, F.transform(starts, lambda i: _seed_hash(words, i, size))).otherwise(
            F.array().cast("array<bigint>")
        )

    # The words are bound once as a lambda variable: as a plain column the
    # optimizer would split the text anew for every run.  Each list of hashes
    # ends with a null entry, which finds the marker row below: so documents
    # without a hit stay in the result, without a join back.
    hashed = F.transform(
        F.array(plain_words(F.col("text"))),
        lambda words: F.struct(
            words.alias("words"),
            F.concat(*[seeds_of(words, size) for size in lengths], F.array(F.lit(None).cast("bigint"))).alias("hashes"),
        ),
    )
    bound = documents.select("doc_id", F.xxhash64("text").alias("version"), F.inline(hashed))
    scanned = bound.select("doc_id", "version", "words", F.posexplode("hashes").alias("at", "hash"))

    n = F.size("words")
    first, skipped = F.lit(None).cast("int"), F.lit(0)
    for size in lengths:
        words_in_seed, stride = _seed(size)
        first = F.when(F.col("length") == size, (F.col("at") - skipped) * stride - F.col("offset") + 1).otherwise(first)
        skipped = skipped + F.when(n >= size, F.floor((n - words_in_seed) / stride).cast("int") + 1).otherwise(0)
    passes = -(-sum(sizes.values()) // BROADCAST_WINDOWS) or 1
    found = None
    for k in range(passes):
        part = grams.where(F.pmod("seed", F.lit(passes)) == k)
        marker = part.sparkSession.range(1).select(
            F.lit(None).cast(grams.schema["gram"].dataType).alias("gram"), F.lit(0).alias("length"),
            F.lit(None).cast("array<string>").alias("items"), F.lit(0).alias("offset"), F.lit(None).cast("bigint").alias("seed"),
        )
        table = F.broadcast(part.unionByName(marker))
        hit = scanned.join(table, F.col("hash").eqNullSafe(F.col("seed"))).select(
            "doc_id", "version", n.alias("n_words"), "items", "length", first.alias("first"),
            F.when(first > 0, F.slice("words", first, F.col("length")) == F.col("gram")).alias("same"),
        ).where("length = 0 OR same")
        found = hit if found is None else found.unionAll(hit)

    span = F.when(F.col("length") > 0, F.struct("first", (F.col("first") + F.col("length")).alias("stop")))
    per_doc = found.groupBy("doc_id", "version").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.collect_set(span)).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("stop"), F.lit(0).alias("hit")),
        lambda seen, s: F.struct(
            F.greatest(seen["stop"], s["stop"]).alias("stop"),
            (seen["hit"] + F.greatest(s["stop"] - F.greatest(seen["stop"], s["first"]), F.lit(0))).alias("hit"),
        ),
        lambda seen: seen["hit"],
    )
    return per_doc.select(
        "doc_id", "n_words", covered.alias("n_hit"), "items", (F.size("spans") > 0).alias("contaminated")
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns."""
    hit = find_contamination(documents, benchmark, window).where("contaminated").select("doc_id").distinct()
    return documents.join(hit, "doc_id", "left_anti").select(documents.columns)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and in which items."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", F.col("n_words").cast("long"), F.col("n_hit").cast("long"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )
