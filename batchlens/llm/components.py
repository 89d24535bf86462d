"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.session import materialize


def _pointed_at_hub(pairs: DataFrame) -> DataFrame:
    """Give each row (node, other) the smallest node next to ``node``. These
    are a table of their own, since Spark splits a node that very many links
    lead to only if neither side of the join is an aggregate."""
    hubs = materialize(pairs.groupBy("node").agg(F.min("other").alias("least")), "hubs")
    return pairs.join(hubs, "node").select(
        "node", "other", F.least("node", "least").alias("hub"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: long), where
    component is the smallest node that can be reached.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node next to it. The
    number of links never grows, and the number of turns is about the
    logarithm of a component's size. Each turn is written to the shared
    folder, so a lost executor costs one turn at most. Links with a null end
    and links of a node with itself are ignored; no links give no rows.
    """
    down = links.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    seen = None
    while True:
        down = materialize(down, "links")
        state = down.agg(F.count("*"), F.sum(F.xxhash64("node", "other") % (1 << 31))).first()
        if state == seen or not state[0]:
            return down.select("node", F.col("other").alias("component")).union(
                down.select("other", "other")).distinct()
        seen = state
        both = down.union(down.select("other", "node"))
        large = _pointed_at_hub(both).where("other > node").select(
            F.col("other").alias("node"), F.col("hub").alias("other")).distinct()
        small = _pointed_at_hub(large)
        down = small.select(F.col("other").alias("node"), F.col("hub").alias("other")).union(
            small.select("node", "hub")).where("node != other").distinct()
