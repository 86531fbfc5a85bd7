"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.session import drop_scratch, write_scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b: bigint) with the smallest node it can reach.

    Each round hangs a node's larger neighbours, then its smaller ones, under
    the smallest node seen so far. Both steps are a grouped minimum and a join,
    so neither a hub nor a large component is gathered in one task; the rounds
    needed grow with the logarithm of the graph's diameter. Nodes on no edge
    other than to themselves, and null ends, are left out. Returns (node, component).
    """
    edges = edges.select("a", "b").where("a <> b").distinct()
    state = table = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        low = down.groupBy("a").agg(F.min("b").alias("m"))
        hung = down.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        last, table = table, write_scratch(hung.union(low).distinct(), "components")
        if last is not None:
            drop_scratch(last)
        edges = table
        now = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        state = now
