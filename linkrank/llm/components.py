"""Connected components of a link table, by repeated joins on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.shared import discard, stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every end of ``links`` (a, b): the smallest id that links reach.

    Each round ties all neighbours of a vertex, and the vertex itself, to the smallest of them:
    first those with larger ids, then those with smaller ones. The rounds end when every link
    points at its component's smallest id; their number grows with the logarithm of the size.
    """
    links = stored(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        least = least.select("a", F.least("a", "least").alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        starred = stored(larger.unionByName(
            least.where("a != least").select("a", F.col("least").alias("b"))).distinct(), "links")
        # Every link now leads down. Tie the lower ends of a vertex to the smallest one.
        least = starred.groupBy("a").agg(F.min("b").alias("least"))
        down = starred.join(least, "a")
        tied = down.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        new = stored(tied.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        settled = new.count() == links.count() and new.exceptAll(links).isEmpty()
        discard(starred, links)
        links = new
        if settled:
            break
    ends = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return ends.unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
