"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerprep.session import checkpoint_root
from ledgerprep.sources.tables import written


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``member`` and ``root`` (the smallest member of its component) for every linked member.

    Alternates two steps that hang each node's neighbours on their smallest one, until the
    graph consists of stars. Each node's smallest neighbour is stored before it is joined, so
    Spark can send a small table to all tasks, and split a node with very many neighbours.
    """
    checkpoint_root(links.sparkSession)
    edges = links.select(F.greatest(a, b).alias("v"), F.least(a, b).alias("m")).where("v <> m").distinct().checkpoint()
    seen = None
    while True:
        both = edges.union(edges.select(F.col("m"), F.col("v"))).toDF("u", "n")
        lowest = written(both.groupBy("u").agg(F.least(F.min("n"), F.col("u")).alias("m")), "smallest-neighbours")
        large = both.join(lowest, "u").where("n > u").select(F.col("n").alias("v"), "m")
        large = large.where("v <> m").distinct()
        below = written(large.groupBy("v").agg(F.min("m").alias("low")), "smallest-neighbours")
        small = large.join(below, "v")
        edges = (small.select("v", F.col("low").alias("m")).union(small.select(F.col("m").alias("v"), F.col("low").alias("m")))
                 .where("v <> m").distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("v", "m").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return edges.select(F.col("v").alias("member"), F.col("m").alias("root")).union(
        edges.select("m", "m").distinct())
