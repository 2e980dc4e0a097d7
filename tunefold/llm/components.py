"""Connected components of an edge table: a distributed union-find.

Each pass is a large-star followed by a small-star step: every node hands its larger
neighbours, then its smaller ones, to the smallest node it knows.  Components shrink to
stars around their smallest node in a number of passes that grows with the logarithm of
their diameter.  Both steps are a combinable minimum and a join that adaptive execution
can split, so a hub with many neighbours does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefold.llm.storage import Scratch


def _toward_minimum(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Edges ``(hi, lo)`` after every node linked its neighbours to the smallest one."""
    seen = edges.select(F.col("hi").alias("node"), F.col("lo").alias("other"))
    if both_ways:
        seen = seen.unionByName(edges.select(F.col("lo").alias("node"), F.col("hi").alias("other")))
    least = seen.groupBy("node").agg(F.min("other").alias("least"))
    least = least.withColumn("least", F.least("node", "least"))
    moved = seen.join(least, "node")
    if both_ways:
        return (moved.where(F.col("other") > F.col("node"))
                .select(F.col("other").alias("hi"), F.col("least").alias("lo")).distinct())
    rest = moved.where(F.col("other") != F.col("least")).select(F.col("other").alias("hi"), F.col("least").alias("lo"))
    return rest.unionByName(least.select(F.col("node").alias("hi"), F.col("least").alias("lo"))).distinct()


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by its smallest node.

    Edges with a null end and loops carry no link and are ignored, so a node that has
    only such edges has no row.  An empty edge table gives an empty result.
    """
    linked = edges.where(F.col("a") != F.col("b"))
    current = scratch.save(linked.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(),
                           "links")
    mark = _fingerprint(current)
    while mark[0]:
        following = scratch.save(_toward_minimum(_toward_minimum(current, True), False), "stars")
        after = _fingerprint(following)
        scratch.drop(current)
        current = following
        if after == mark:
            break
        mark = after
    roots = current.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return current.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    """Row count and an order-free checksum: equal for two passes only when nothing moved."""
    row = edges.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("hi", "lo")).alias("x")).first()
    return row["n"], row["x"]
