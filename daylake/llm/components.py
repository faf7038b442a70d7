"""Connected components of a table of links, without bringing links to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.session import stage


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Every neighbour of a node linked to the smallest of the node and its neighbours instead.

    With ``larger_only`` only neighbours above the node move; otherwise the node and all those
    below it do. The smallest is an aggregate with map-side combining and is joined back, so a
    node with very many neighbours is never gathered in one task.
    """
    if larger_only:
        pairs = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = pairs.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = pairs.groupBy("a").agg(F.min("b").alias("m"))
        moved = pairs.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b"))
        )
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in ``links`` (a, b); the root is the component's smallest node.

    Alternates the two star operations of Kiveris et al. until nothing moves: a number of rounds
    logarithmic in the length of the longest chain. Each round is written to the shared folder,
    so a lost executor repeats one round at most. Roots are listed too.
    """
    spark = links.sparkSession
    now = stage(spark, links.where("a <> b").select("a", "b").distinct(), "components")
    mark = None
    while True:
        now = stage(spark, _to_smallest(_to_smallest(now, True), False), "components")
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
