"""Synthetic chain graphs: ``k`` chains of ``k`` pages each.

Pages are numbered ``1..k²``. Page ``i`` links to ``i + 1`` unless ``i`` is the last page of its
chain (``i % k == 0``); the last page links to the dummy page, so its whole rank leaves the graph.
The graph is generated by ``spark.range`` on the executors; ids are 64-bit, so ``k`` may exceed
46340 (where ``k²`` would overflow 32 bits).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _check_k(k: int) -> None:
    if int(k) < 1:
        raise ValueError("k must be >= 1")


def chain_edges(spark: SparkSession, k: int, partitions: int | None = None) -> DataFrame:
    """``(src, dst)``: ``k²`` edges; ``dst`` is null (the dummy page) at each chain end."""
    _check_k(k)
    ids = spark.range(1, k * k + 1, numPartitions=partitions)
    return ids.select(
        F.col("id").alias("src"),
        F.when(F.col("id") % k != 0, F.col("id") + 1).alias("dst"),
    )


def chain_adjacency(spark: SparkSession, k: int, partitions: int | None = None) -> DataFrame:
    """``(id, out_links, rank)`` records of the chain graph, each page at rank ``1/k²``."""
    edges = chain_edges(spark, k, partitions)
    return edges.select(
        F.col("src").alias("id"),
        F.array(F.col("dst")).alias("out_links"),
        F.lit(1.0 / (k * k)).alias("rank"),
    )
