"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gbhours.session import Scratch


def _hooked(links: DataFrame, upward: bool) -> DataFrame:
    """Every node's neighbours linked to the smallest node in its neighbourhood.

    ``upward`` moves the larger neighbours (a hub's star grows), otherwise
    the smaller ones and the node itself (chains fold together).  The minimum
    is pre-aggregated per task and joined back, so that a hub with a third
    of all links is split like any skewed join.
    """
    if upward:
        both = links.unionAll(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        lowest = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("root"))
        moved = both.where("dst > src").join(lowest, "src").select(F.col("dst").alias("src"), F.col("root").alias("dst"))
    else:
        lowest = links.groupBy("src").agg(F.min("dst").alias("root"))
        moved = links.join(lowest, "src").select(F.explode(F.array("src", "dst")).alias("src"), F.col("root").alias("dst"))
    return moved.where("src > dst").distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component): the smallest node reachable from each linked node.

    Nodes without a link to another node are left out.  Works on any column
    type with an order.  Each round alternates two hooking steps that fold
    neighbourhoods onto their smallest node; the number of rounds grows with
    the logarithm of the longest chain, and it stops when nothing moves,
    whatever number that takes.  Links live in tables throughout.
    """
    scratch = Scratch(links.sparkSession, "components")
    pair = [F.col(left).alias("a"), F.col(right).alias("b")]
    stars = scratch.store(
        links.select(*pair).where("a <> b").select(F.greatest("a", "b").alias("src"), F.least("a", "b").alias("dst")).distinct()
    )
    seen = None
    while True:
        # Order-free summary of the link set; equal summaries mean nothing moved.
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return stars.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionAll(
                stars.select("dst", "dst").distinct()
            )
        seen, previous = state, stars
        stars = scratch.store(_hooked(_hooked(stars, upward=True), upward=False))
        scratch.drop(previous)
