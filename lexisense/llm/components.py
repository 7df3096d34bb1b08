"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexisense.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it is linked to.

    Returns (node, component) without the smallest nodes themselves. Each round
    links the larger neighbours of a node to its smallest one, then the smaller
    ones, until every component is a star; the number of rounds grows with the
    logarithm of the longest chain. Rounds are checkpointed.
    """
    links = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).where("node != low")
    links = cut_lineage(links.distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.withColumnRenamed("low", "component")
        before = state
        both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.min("low").alias("least")).withColumn("least", F.least("node", "least"))
        larger = (both.where("low > node").join(least, "node")
                  .select(F.col("low").alias("node"), F.col("least").alias("low")))
        least = larger.groupBy("node").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "node").select(F.col("low").alias("node"), F.col("least").alias("low"))
        links = cut_lineage(smaller.where("node != low")
                            .unionByName(least.withColumnRenamed("least", "low")).distinct())
