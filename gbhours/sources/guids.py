"""Guids of all loads so far, kept so that a new load finds its repeats without reading them all.

Every load leaves its guids and a Bloom filter of them.  A new load is first
held against the filters, some two bytes for each stored guid.  Only guids
that may be repeats are then looked up, in the parts that can hold them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gbhours.session import Scratch

#: Bits of a filter block (those of one ``bitmap_construct_agg``) and the bits that each guid sets in its block.
BLOCK_BITS, GUID_BITS = 32768, 4
#: Folders that the guids of a load are spread over.
PARTS = 64

REPEATED_DELIVERIES_SQL = """
WITH delivered AS (
    SELECT event_guid AS guid, strftime(arrived_at, '%Y-%m') AS load, count(*) AS times
    FROM event_deliveries WHERE event_guid IS NOT NULL AND arrived_at IS NOT NULL GROUP BY ALL
)
SELECT later.guid, later.load, earlier.load AS earlier_load
FROM delivered later JOIN delivered earlier ON later.guid = earlier.guid AND earlier.load < later.load
UNION ALL
SELECT guid, load, load FROM delivered WHERE times > 1
"""


def _bit(k: int, *key: str) -> Column:
    return F.pmod(F.xxhash64(*(key or ("guid",)), F.lit(k)), F.lit(BLOCK_BITS))


def bloom_filters(rows: DataFrame, *key: str) -> DataFrame:
    """For each ``block`` of the rows, the ``bits`` that their keys set."""
    bits = rows.select("block", F.explode(F.array(*[_bit(k, *key) for k in range(GUID_BITS)])).alias("bit"))
    return bits.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits"))


def may_hold(*key: str) -> Column:
    """Whether the filter in ``bits`` has all bits of a row's key."""
    def is_set(k: int) -> Column:
        byte = F.conv(F.hex(F.substring("bits", (_bit(k, *key) / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return byte.bitwiseAND(F.pow(F.lit(2), _bit(k, *key) % 8).cast("int")) > 0

    return reduce(Column.__and__, map(is_set, range(GUID_BITS)))


def told_apart(rows: DataFrame, keys: DataFrame, *key: str) -> tuple[DataFrame, DataFrame]:
    """The rows that may have one of the ``keys`` in the columns ``key``, and those that surely have none.

    A Bloom filter of the keys, some two bytes for each, tells them apart
    where they are read, so that only the first need to be moved for a join.
    ``keys`` are counted first, so they should be stored.
    """
    block = F.pmod(F.xxhash64(*key), F.lit(keys.count() // 2000 + 1))
    filters = F.broadcast(bloom_filters(keys.withColumn("block", block), *key))
    held = rows.withColumn("block", block).join(filters, "block", "left")
    possible = F.coalesce(may_hold(*key), F.lit(False))
    return held.where(possible).select(*rows.columns), held.where(~possible).select(*rows.columns)


class GuidRegister:
    """The register in folder ``path``.

    ``blocks`` must stay the same for all loads of a register.  One block for
    each 2,000 guids of a load keeps false alarms near one in 400; more guids
    only mean more exact lookups, never a missed repeat.
    """

    def __init__(self, spark: SparkSession, path: str, blocks: int = 4096):
        self.spark, self.path, self.blocks = spark, path.rstrip("/"), blocks

    def _placed(self, load: DataFrame) -> DataFrame:
        block = F.pmod(F.xxhash64("guid"), F.lit(self.blocks)).cast("int")
        guids = load.select("guid").where("guid IS NOT NULL").distinct()
        return guids.withColumn("block", block).withColumn("part", F.col("block") % PARTS)

    def add(self, load: DataFrame, name: str) -> None:
        """Stores the guids of a load under a new name; a load counts once its filter, written last, is complete."""
        stored = f"{self.path}/guids/load={name}"
        self._placed(load).repartition("part").write.partitionBy("part").parquet(stored)
        guids = self.spark.read.schema("guid string, block int, part int").parquet(stored)
        bloom_filters(guids).write.parquet(f"{self.path}/filters/load={name}")

    def possible_repeats(self, load: DataFrame) -> DataFrame:
        """(guid, part, earlier_load): all repeats of guids in earlier loads, and a few false alarms."""
        filters = self.spark.read.schema("block int, bits binary, load string").parquet(f"{self.path}/filters")
        held = self._placed(load).join(filters, "block").where(may_hold())
        return held.select("guid", "part", F.col("load").alias("earlier_load"))

    def stored_guids(self, possible: DataFrame) -> DataFrame:
        """(guid, earlier_load) of the stored parts that hold ``possible`` repeats; no other part is opened."""
        places = possible.select("part", "earlier_load").distinct().collect()  # at most ``PARTS`` for each load
        guids = self.spark.read.schema("guid string, block int, load string, part int").parquet(f"{self.path}/guids")
        by_load: dict[str, list[int]] = {}
        for place in places:
            by_load.setdefault(place.earlier_load, []).append(place.part)
        wanted = [(F.col("load") == name) & F.col("part").isin(parts) for name, parts in by_load.items()]
        return guids.where(reduce(Column.__or__, wanted, F.lit(False))).select("guid", F.col("load").alias("earlier_load"))

    def repeats(self, load: DataFrame) -> DataFrame:
        """(guid, earlier_load): each guid of ``load`` with every earlier load that holds it.  Null guids repeat nothing."""
        possible = Scratch(self.spark, "possible-repeats").store(self.possible_repeats(load))
        return self.stored_guids(possible).join(possible.select("guid", "earlier_load"), ["guid", "earlier_load"])
