"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcolake.llm.storage import saved


def components(links: DataFrame, folder: str) -> DataFrame:
    """Smallest node reachable from every linked node.

    `links` has two long columns, in any order and with repeats. Returns `node`,
    `component`; nodes without a link are absent. Alternates two steps that hang each
    node's neighbours on the smallest one, until links stop changing; links then form
    stars around each component's smallest node. Each round writes its links below
    `folder`.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()
    before, step = None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        up = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        up = up.distinct()
        low = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        edges = saved(down.where("a != b").distinct(), folder, str(step))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            roots = stars.select("component").distinct().select(F.col("component").alias("node"), "component")
            return stars.unionByName(roots)
        before, step = now, step + 1
