"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.sources.tables import store


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) can reach: rows of (node, component).

    Alternates two steps until nothing changes: every node sends its larger
    neighbours, then its smaller ones, to the smallest node it knows. Paths shorten
    by about half each time. Every step's edges are written to the shared folder, so
    a lost executor costs no earlier step; so are the smallest neighbours, which lets
    the joins split a node with very many edges.
    """
    links = store(
        edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        # a > b throughout
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = store(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "smallest")
        larger = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = store(larger.distinct(), "links")

        low = store(large.groupBy("a").agg(F.min("b").alias("m")), "smallest")
        smaller = large.join(low, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = store(smaller.unionByName(low.select("a", F.col("m").alias("b"))).distinct(), "links")

        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            roots = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
        before = state
