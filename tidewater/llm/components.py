"""Connected components of a graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import cut_lineage


def _to_minimum(edges: DataFrame) -> DataFrame:
    """``edges`` (u, v) with ``m``, the smallest of u and its neighbours."""
    least = edges.groupBy("u").agg(F.least(F.first("u"), F.min("v")).alias("m"))
    return edges.join(least, "u")


def large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node it knows."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _to_minimum(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    linked = _to_minimum(edges)
    rest = linked.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return rest.unionByName(linked.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame, rounds: int = 100) -> DataFrame:
    """``node, component`` for every node of undirected ``edges`` (u, v); ``component`` is its smallest node.

    Self-links, repeated links and links with a null end count for nothing. Both steps keep edges
    pointing from a larger to a smaller node, and only minima are gathered, so a node with very
    many links is no group of its own. Every round is cut off with a checkpoint. Raises if
    ``rounds`` don't suffice; they grow with the logarithm of the largest component.
    """
    edges = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().transform(cut_lineage)
    mark = None
    for _ in range(rounds):
        edges = small_star(large_star(edges)).transform(cut_lineage)
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == mark:
            roots = edges.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
        mark = now
    raise RuntimeError(f"components still change after {rounds} rounds")
