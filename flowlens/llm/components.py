"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.common import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches, for every node with an edge.

    ``edges`` has two bigint columns, ``a`` and ``b``.  Large-star and small-star steps
    alternate: each step ties a node's neighbours to the smallest of them, until every
    component is one star around its smallest node.  Minimums are combined before they are
    shuffled and joined back, so a hub's edges can be dealt to many tasks.  Each round is
    written to the shared checkpoint folder.  Loops and null ends are ignored; returns
    ``node`` and ``component``, without a row for isolated nodes."""
    current = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = [F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("digest")]
    current, _, seen = materialize(current, "edges", observe=state)
    while seen["n"]:
        both = current.union(current.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        tied = large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        after, _, then = materialize(tied.union(low).distinct(), "edges", observe=state)
        if then == seen:
            break
        current, seen = after, then
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select("b", "b").distinct()
    )
