"""Connected components of a graph given as a table of links, by joins and grouping alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node of ``links`` (``a, b``), the component being its
    smallest node. Nodes without a link are not listed.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    smallest neighbour, then its smaller ones. Trees become stars in a number of rounds that
    grows with the logarithm of a component's size, and the number of links never grows. The
    result of each round is stored, so a lost executor doesn't repeat earlier ones.
    """
    links = cut_lineage(
        links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high != low").distinct()
    )
    state = None
    while True:
        # Larger neighbours (and the node itself) are linked to the smallest neighbour.
        both = links.select("high", "low").union(links.select(F.col("low"), F.col("high"))).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        large = cut_lineage(large.distinct())
        # Smaller neighbours and the node itself are linked to the smallest of them.
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = cut_lineage(small.where("high != low").union(least.select("high", F.col("least").alias("low"))).distinct())
        found = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if found == state:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select("low", "low").distinct()
            )
        state = found
