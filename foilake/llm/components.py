"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foilake.sources.versions import materialize


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Point the neighbours of each node at the smallest of them and the node itself.

    The large star moves the neighbours greater than the node, the small star
    those smaller and the node. The smallest neighbour comes from an aggregate
    with map-side combining, so a node with very many neighbours costs one row
    a task, and adaptive execution splits its rows in the join.
    """
    near = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))) if large else edges
    least = near.groupBy("u").agg(F.min("v").alias("_m")).select("u", F.least("u", "_m").alias("_m"))
    joined = near.join(least, "u")
    if large:
        moved = joined.where("v > u").select(F.col("v").alias("u"), F.col("_m").alias("v"))
    else:
        moved = joined.select(F.col("v").alias("u"), F.col("_m").alias("v")).union(least.select("u", F.col("_m").alias("v")))
    return moved.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def components(edges: DataFrame, name: str) -> DataFrame:
    """``(node, component)`` for every node of the ``(u, v)`` edges; the component is its smallest node.

    Alternates the large and the small star until the edges stop changing,
    which takes a number of rounds logarithmic in the size of the largest
    component. Each round is written to the shared work folder, so a lost
    executor costs a re-read. Edges from a node to itself are ignored.
    """
    edges = materialize(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), name)
    before = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
        before = now
        edges = materialize(_star(_star(edges, large=True), large=False), name)
