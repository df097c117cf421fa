"""Connected components of very large graphs by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tianguis.session import stored


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges (``a``, ``b``).

    Each step links the larger neighbours of a node to the smallest node near it, then does the
    same for its smaller neighbours.  Paths shrink by a constant factor, so the steps grow with the
    logarithm of the longest path.  The loop ends when a step changes nothing, which is when every
    node points at the smallest of its component.
    """
    pairs = stored(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .filter("u > v").distinct(), "edges")
    seen = _fingerprint(pairs)
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        large = both.join(low, "u").filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").filter("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        pairs = stored(small.unionByName(low.toDF("u", "v")).distinct(), "edges")
        now = _fingerprint(pairs)
        if now == seen:
            roots = pairs.select("v").distinct()
            return pairs.toDF("node", "component").unionByName(roots.select(F.col("v").alias("node"), F.col("v").alias("component")))
        seen = now


def _fingerprint(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(nodes: DataFrame, links: DataFrame, node: str, via: str) -> DataFrame:
    """Label every node with the smallest node of its component, as ``group_id``.

    ``nodes`` has one row per node (column ``node``).  ``links`` pairs nodes with shared ``via``
    values (for example sellers with the products they list); two nodes are adjacent when they
    share one.  Every node is linked to the smallest node of each of its ``via`` values.
    """
    pairs = links.select(node, via).distinct()
    edges = pairs.join(pairs.groupBy(via).agg(F.min(node).alias("low")), via)
    found = components(edges, node, "low").toDF(node, "component")
    return nodes.select(node).join(found, node, "left") \
        .select(node, F.coalesce("component", node).alias("group_id"))
