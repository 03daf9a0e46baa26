"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.llm.staging import staged


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Map every node that has an edge to another node to its smallest reachable node.

    Alternates two contractions until nothing changes: each node hands its larger
    neighbours to its smallest neighbour, then each node hands its smaller
    neighbours to the smallest of them. The edge count never grows and the number
    of rounds is logarithmic, so long chains are no problem. Minima are combined
    before each shuffle, which keeps a node with very many edges cheap.

    Returns ``node`` and ``component``; null ends and self-loops are ignored.
    """
    edges = staged(
        edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"),
                     (F.col(a) != F.col(b)).alias("proper"))
        .filter("proper").select("hi", "lo").distinct(), "edges")
    seen = _fingerprint(edges)
    while seen[0]:
        both = edges.select(F.col("hi").alias("x"), F.col("lo").alias("y")).union(
            edges.select(F.col("lo").alias("x"), F.col("hi").alias("y")))
        least = both.groupBy("x").agg(F.min("y").alias("m")).select("x", F.least("x", "m").alias("m"))
        outward = (both.filter("y > x").join(least, "x")
                   .select(F.col("y").alias("hi"), F.col("m").alias("lo")).distinct())
        lowest = outward.groupBy("hi").agg(F.min("lo").alias("m"))
        inward = outward.join(lowest, "hi").filter("lo != m").select(
            F.col("lo").alias("hi"), F.col("m").alias("lo"))
        edges = staged(inward.union(lowest.select("hi", F.col("m").alias("lo"))).distinct(), "edges")
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    members = edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    roots = edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return members.union(roots)
