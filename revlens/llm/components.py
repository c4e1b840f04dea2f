"""Connected components of a table of links, by rounds of star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.sources.staging import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with over any number of steps.

    ``links`` has ``a`` and ``b``; nodes without a link to another are left out. Each round ties
    every node's larger neighbours to its smallest one, then its smaller neighbours too. A chain of
    n links takes about log n rounds. All tables stay distributed, and the smallest neighbours are
    stored before they are joined, so that Spark can split a node with very many links.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    edges = materialize(edges, "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = materialize(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low")), "links-low")
        larger = materialize(both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct(), "links-large")
        low = materialize(larger.groupBy("u").agg(F.min("v").alias("low")), "links-low")
        smaller = larger.join(low, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = materialize(smaller.unionByName(low.select("u", F.col("low").alias("v"))).distinct(), "links")
