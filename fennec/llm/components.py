"""Connected components of a large graph by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fennec.llm.stored import stored


def _to_smallest(edges: DataFrame, keep_end: bool) -> DataFrame:
    """Link the neighbours of every node ``u`` to the smallest of them and ``u``."""
    smallest = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = edges.join(smallest, "u")
    if keep_end:
        return linked.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return linked.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(smallest.select("u", F.col("m").alias("v")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (columns ``a`` and ``b``).

    Each round links neighbours to the smallest node next to them, first those
    above a node, then those below it, until every component is a star.
    """
    ends = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    state, before = stored(ends, "edges"), None
    while True:
        mark = state.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if mark == before:
            break
        before = mark
        above = _to_smallest(state.union(state.select("v", "u")), True).where("u <> v").distinct()
        state = stored(_to_smallest(above, False).where("u <> v").distinct(), "edges")
    return state.select(F.col("u").alias("node"), F.col("v").alias("component")).union(state.select("v", "v").distinct())
