"""Ranks estimated by simulated random surfers instead of exact rounds.

A surfer on page ``u`` follows a random out-link with probability ``alpha``; otherwise, or when
the chosen link leaves the graph, or when ``u`` has no links, it jumps to a uniformly chosen page.
Cutting the surfer's path at every jump splits it into walks that each start at a uniform page, so
the long-run share of time spent on ``v`` is ``E[visits to v per walk] / E[walk length]``
(a renewal argument). The estimator therefore starts ``walkers`` walks at *every* vertex (a
stratified uniform start), follows each until it jumps, and divides each vertex's visit count by
the total number of visits. It converges to the exact ranks as ``walkers`` grows.

Distribution: all walkers on a page are one row ``(pos, n)``, so a step moves at most one row per page
and link, however many walkers there are. A page's walkers stand at equal distances on a line with a
random start. Each link takes an equal stretch of that line, and the rest of it is for jumps. Every single
walker thus picks its link at random, and each link's share of the walkers is off by less than one. The
link table is numbered inside salt buckets of bounded size, so a page with a huge link list is numbered
by many tasks, and is partitioned by source once. Steps merge with it instead of being broadcast, which
would pass them through the Spark driver. Each step's surviving walkers are written to the store, which
cuts the lineage; walks end with probability at least ``1 - alpha`` per step, so the loop ends after a
number of steps that grows only with the logarithm of the walker count.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank import ALPHA
from linkrank.operators import graph
from linkrank.session import new_folder

DEFAULT_WALKERS = 200
BUCKET_LINKS = 1_000_000
"""Link occurrences per numbering bucket."""


def link_index(edges: DataFrame, degrees: DataFrame, bucket_links: int = BUCKET_LINKS) -> DataFrame:
    """``(src, idx, dst)``: each source's non-null link occurrences numbered densely from 0."""
    real = edges.where(F.col("dst").isNotNull()).select("src", "dst")
    buckets = degrees.select(
        F.col("id").alias("src"),
        F.greatest(
            F.lit(1), F.ceil((F.col("out_degree") - F.col("null_links")) / F.lit(float(bucket_links)))
        ).cast("int").alias("buckets"),
    )
    salted = real.join(buckets, "src").withColumn(
        "salt", F.pmod(F.xxhash64("dst"), F.col("buckets"))
    )
    local = salted.withColumn(
        "local", F.row_number().over(Window.partitionBy("src", "salt").orderBy("dst")) - 1
    )
    sizes = salted.groupBy("src", "salt").agg(F.count(F.lit(1)).alias("size"))
    offsets = sizes.withColumn(
        "offset",
        F.sum("size").over(Window.partitionBy("src").orderBy("salt")) - F.col("size"),
    )
    return local.join(offsets.select("src", "salt", "offset"), ["src", "salt"]).select(
        "src", (F.col("offset") + F.col("local")).alias("idx"), "dst"
    )


def monte_carlo_ranks(edges: DataFrame, vertices: DataFrame | None = None,
                      walkers: int = DEFAULT_WALKERS, alpha: float = ALPHA, seed: int = 7,
                      store: str | None = None) -> DataFrame:
    """``(id, rank)`` estimated from ``walkers`` random walks started at every vertex."""
    if walkers < 1:
        raise ValueError("walkers must be >= 1")
    spark = edges.sparkSession
    store = store.rstrip("/") if store else new_folder(spark, "surfers")
    edges = edges.select("src", "dst")
    degrees = graph.out_degrees(edges)
    declared = vertices.select("id") if vertices is not None else None
    topo = graph.vertex_set(edges, declared).select("id").join(degrees, "id", "left").select(
        "id",
        F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
        F.coalesce("null_links", F.lit(0)).alias("null_links"),
    )
    topo.write.parquet(f"{store}/vertices")
    topo = spark.read.parquet(f"{store}/vertices")
    sizes = degrees.select(F.col("id").alias("src"), "out_degree")
    link_index(edges, degrees).join(sizes, "src").write.parquet(f"{store}/links")
    links = spark.read.parquet(f"{store}/links").repartition("src").sortWithinPartitions("src")
    links = links.persist(StorageLevel.MEMORY_AND_DISK)

    def stored_step(walkers_on: DataFrame, step: int) -> int:
        """Store the walkers ``(pos, n)`` of a step and return how many there are."""
        obs = Observation(f"surfers_{uuid.uuid4().hex[:8]}")
        walkers_on.observe(obs, F.coalesce(F.sum("n"), F.lit(0)).alias("n")).write.parquet(f"{store}/steps/step={step}")
        return obs.get["n"]

    try:
        total = alive = stored_step(topo.select(F.col("id").alias("pos"), F.lit(walkers).cast("long").alias("n")), 0)
        step = 0
        while alive:
            current = spark.read.parquet(f"{store}/steps/step={step}")
            nxt = _moved(current, links, alpha, seed + 7919 * step)
            step += 1
            alive = stored_step(nxt, step)
            total += alive
    finally:
        links.unpersist()

    visits = spark.read.parquet(f"{store}/steps").groupBy("pos").agg(F.sum("n").alias("visits"))
    return (
        topo.select(F.col("id").alias("pos"))
        .join(visits, "pos", "left")
        .select(
            F.col("pos").alias("id"),
            (F.coalesce("visits", F.lit(0)) / F.lit(float(total or 1))).alias("rank"),
        )
    )


def _moved(current: DataFrame, links: DataFrame, alpha: float, seed: int) -> DataFrame:
    """Where the walkers ``(pos, n)`` are after a step along ``links`` (src, idx, dst, out_degree)."""
    start = F.pmod(F.xxhash64("pos", F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    leaving = current.select(F.col("pos").alias("src"), "n", start.alias("start"))
    place = lambda idx: F.ceil(F.col("n") * F.lit(float(alpha)) * idx / F.col("out_degree") - F.col("start"))
    taken = (place(F.col("idx") + 1) - place(F.col("idx"))).alias("n")
    moved = links.join(leaving.hint("merge"), "src").select(F.col("dst").alias("pos"), taken)
    return moved.where("n > 0").groupBy("pos").agg(F.sum("n").alias("n"))
