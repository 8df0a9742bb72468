"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import Staging


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest reachable id for every id that occurs in an edge: columns ``id`` and ``component``.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its smaller
    ones, to the smallest node it knows. Both are aggregations and joins over the edges, which stay as
    many or become fewer, and a few rounds suffice for long chains and for nodes with very many edges.
    Edges in both directions, repeated edges and loops do no harm; null ids are left out.
    """
    staging = Staging(edges.sparkSession, "components")
    edges = edges.dropna(subset=[a, b]).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    nodes = edges.where("a = b").select("a").distinct()
    current = staging.put(edges.where("a < b").distinct(), "round-0")
    nodes = staging.put(nodes, "loops")
    seen, number = _fingerprint(current), 0
    while seen[0]:
        # Each larger neighbour of a node is linked to the smallest of the node and its neighbours.
        both = current.select("a", "b").union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("m").alias("a"), "b").distinct()
        # Each smaller neighbour of a node, and the node itself, is linked to the smallest neighbour.
        least = large.groupBy("b").agg(F.min("a").alias("m"))
        small = large.join(least, "b").select(F.col("m").alias("x"), F.explode(F.array("a", "b")).alias("y")).where("x < y")
        number += 1
        after = staging.put(small.select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), f"round-{number}")
        staging.drop(f"round-{number - 1}")
        current, before = after, seen
        seen = _fingerprint(current)
        if seen == before:
            break
    found = current.select(F.col("b").alias("id"), F.col("a").alias("component"))
    roots = current.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct()
    return found.union(roots).union(nodes.join(found.select(F.col("id").alias("a")), "a", "left_anti").select("a", "a")).distinct()
