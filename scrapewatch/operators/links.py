"""Groups of rows that are linked with each other, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrapewatch.session import shared_dir


def components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node that the links (a, b) reach, for every node with a link.

    Nodes may be of any type that has an order. Alternates large-star and small-star steps
    until all nodes point to their smallest, which takes few rounds even for long chains.
    """
    shared_dir(links.sparkSession)  # checkpoints need it
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct().checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
        seen = state
        both = edges.union(edges.select("v", "u")).withColumn("m", F.least("u", F.min("v").over(Window.partitionBy("u"))))
        large = both.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = large.withColumn("m", F.min("v").over(Window.partitionBy("u")))
        edges = small.select("v", "m").union(small.select("u", "m")).toDF("u", "v").where("u > v").distinct().checkpoint()
