"""Long-run ranks that are brought up to date after new links, by pushing on what is still missing.

A vertex's score is how often a random surfer visits it per start, if a surfer starts at every vertex and
stops when it jumps or leaves the graph. Scores divided by their sum are the long-run ranks, since lost
rank is spread evenly. Unlike ranks, scores don't change everywhere when a vertex or link is added.

Beside its score each vertex has a residual: what its in-links still owe it. One push adds the residuals
to the scores and passes them on along the links, damped. Only vertices whose residual exceeds the
tolerance take part. Every score then is right within that part of itself, however large the graph.

A store holds one folder per version; the newest complete one counts. Taking in links in several
portions gives the same ranks as all at once, because residuals are stored too.
"""

from __future__ import annotations

import uuid
from functools import reduce
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkrank import ALPHA
from linkrank.operators import graph
from linkrank.session import is_complete, list_children, new_folder

TOLERANCE = 2e-4
TABLES = ("vertices", "pairs", "scores")


def newest_version(spark: SparkSession, store: str) -> str | None:
    """Folder of the newest version whose tables are all written."""
    names = sorted((n for n in list_children(spark, store) if n.startswith("version=")), reverse=True)
    return next((f"{store}/{n}" for n in names if all(is_complete(spark, f"{store}/{n}/{t}") for t in TABLES)), None)


def _parts(pairs: DataFrame) -> DataFrame:
    """``(src, dst, part)``: which part of its source's rank each link carries; links that leave the graph go."""
    degrees = pairs.groupBy("src").agg(F.sum("links").alias("all"))
    return pairs.where(F.col("dst").isNotNull()).join(degrees, "src").select("src", "dst", (F.col("links") / F.col("all")).alias("part"))


def push(parts: DataFrame, residuals: DataFrame, alpha: float, tolerance: float) -> tuple[DataFrame, DataFrame]:
    """What the scores gain ``(id, gain)`` from pushing ``residuals`` (id, residual), and the residuals left.

    Each round is stored, so a lost executor costs one round at most.
    """
    spark, folder = parts.sparkSession, new_folder(parts.sparkSession, "push")
    links = parts.repartition("src").sortWithinPartitions("src").persist(StorageLevel.MEMORY_AND_DISK)
    large = F.abs("residual") > tolerance
    rounds = []
    try:
        for turn in count():
            seen = Observation()
            residuals.observe(seen, F.count_if(large).alias("large")).write.parquet(f"{folder}/{turn}")
            residuals = spark.read.schema(residuals.schema).parquet(f"{folder}/{turn}")
            if not seen.get["large"]:
                return reduce(DataFrame.unionByName, rounds or [residuals.where(large)]).groupBy("id").agg(
                    F.sum("residual").alias("gain")), residuals
            active = residuals.where(large)
            rounds.append(active)
            passed = active.withColumnRenamed("id", "src").join(links, "src").select(
                F.col("dst").alias("id"), (alpha * F.col("residual") * F.col("part")).alias("residual"))
            residuals = residuals.where(~large).unionByName(passed).groupBy("id").agg(F.sum("residual").alias("residual"))
    finally:
        links.unpersist()


def take_in(store: str, links: DataFrame, vertices: DataFrame, alpha: float = ALPHA, tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``links`` (src, dst) and ``vertices`` (id) to the graph in ``store``; return the ranks ``(id, rank)``.

    Null ``dst`` leaves the graph. Each row of ``links`` is a new link. An empty store becomes a new graph.
    Ranks add up to 1, and each is within twice the ``tolerance`` of its true value, relative to itself.
    """
    spark = links.sparkSession
    known = newest_version(spark, store)
    number = int(known.split("version=")[1].split("-")[0]) + 1 if known else 0
    folder = f"{store}/version={number:06d}-{uuid.uuid4().hex[:8]}"
    read = lambda table: spark.read.parquet(f"{folder}/{table}")
    added = graph.link_pairs(links)
    if known:
        old_pairs, old_vertices, old_scores = (spark.read.parquet(f"{known}/{t}") for t in ("pairs", "vertices", "scores"))
        added.unionByName(old_pairs).groupBy("src", "dst").agg(F.sum("links").alias("links")).write.parquet(f"{folder}/pairs")
        vertices = vertices.select("id").unionByName(old_vertices)
    else:
        added.write.parquet(f"{folder}/pairs")
    graph.vertex_set(read("pairs"), vertices).select("id").write.parquet(f"{folder}/vertices")
    parts = _parts(read("pairs"))
    if known:
        # A page with new links splits its rank anew: its old links lose and all its links gain.
        changed = links.select("src").distinct()
        sent = old_scores.select(F.col("id").alias("src"), "score").join(changed, "src", "left_semi")
        shift = lambda table, sign: table.join(sent, "src").select(
            F.col("dst").alias("id"), (sign * alpha * F.col("score") * F.col("part")).alias("residual"))
        new = read("vertices").join(old_vertices, "id", "left_anti").select("id", F.lit(1.0).alias("residual"))
        owed = reduce(DataFrame.unionByName, [old_scores.select("id", "residual"), new, shift(parts, 1), shift(_parts(old_pairs), -1)])
        residuals = owed.groupBy("id").agg(F.sum("residual").alias("residual"))
        scores = old_scores.select("id", F.col("score").alias("gain"))
    else:
        residuals = read("vertices").select("id", F.lit(1.0).alias("residual"))
        scores = None
    gains, residuals = push(parts, residuals, alpha, tolerance)
    scores = gains if scores is None else scores.unionByName(gains)
    scores = scores.groupBy("id").agg(F.sum("gain").alias("score")).join(residuals, "id", "left")
    scores.select("id", "score", F.coalesce("residual", F.lit(0.0)).alias("residual")).write.parquet(f"{folder}/scores")
    return long_run_ranks(spark, store)


def long_run_ranks(spark: SparkSession, store: str) -> DataFrame:
    """``(id, rank)`` of the newest version in ``store``; ranks add up to 1."""
    scores = spark.read.parquet(f"{newest_version(spark, store)}/scores")
    total = scores.agg(F.sum("score")).first()[0]
    return scores.select("id", (F.col("score") / F.lit(total or 1.0)).alias("rank"))
