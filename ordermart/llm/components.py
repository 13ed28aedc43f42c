"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _size_and_sum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(``a``, ``b``) links to (``id``, ``component``): each node's smallest reachable id.

    Links turn into stars by alternately tying each node's larger and smaller
    neighbours to its smallest one, which takes few rounds even for long
    chains.  Nodes without a link to another don't appear.
    """
    def towards_smaller(links: DataFrame) -> DataFrame:
        return (links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .distinct())

    edges = towards_smaller(links).checkpoint()
    state = _size_and_sum(edges)
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = towards_smaller(both.join(least, "a").where("b > a")
                                .select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = towards_smaller(small.unionAll(least.select("a", F.col("m").alias("b")))).checkpoint()
        before, state = state, _size_and_sum(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(roots)
