"""Connected components of a table of links, by alternating star contraction.

Each round links every node's larger neighbours to its smallest one, then the
smaller neighbours likewise.  Only minima are aggregated, never neighbour
lists, so a node with millions of links costs no task more than its share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.session import discard, materialize


def _stars(links: DataFrame, neighbours: DataFrame) -> DataFrame:
    """``links`` (node, other) re-pointed to the smallest of node and ``neighbours``."""
    least = neighbours.groupBy("node").agg(F.min("other").alias("_least"))
    return links.join(least, "node").select(
        F.col("other").alias("node"), F.least("node", "_least").alias("other")
    )


def connected(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b``).

    The component is the smallest node reachable.  Self links and repeated
    links are harmless; an empty table gives an empty result.
    """
    ordered = links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    edges, seen = materialize(ordered.distinct(), "links"), None
    while True:
        back = edges.select(F.col("other").alias("node"), F.col("node").alias("other"))
        # Larger neighbours of each node point to the smallest neighbour.
        large = _stars(back, edges.unionByName(back)).distinct()
        # Smaller neighbours of each node, and the node, point to the smallest.
        least = large.groupBy("node").agg(F.min("other").alias("_least"))
        small = large.join(least, "node").select(
            F.explode(F.array(
                F.struct(F.col("node").alias("node"), F.col("_least").alias("other")),
                F.struct(F.col("other").alias("node"), F.col("_least").alias("other")),
            )).alias("_e")
        ).select("_e.*").filter("node <> other").distinct()
        older, edges = edges, materialize(small, "links")
        discard(older)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    own = edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return edges.select("node", F.col("other").alias("component")).unionByName(own)
