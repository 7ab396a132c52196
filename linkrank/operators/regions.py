"""Regions of a directed graph: what paths reach, and the core whose vertices all reach each other.

Every step is one join of the links with the vertices found last, written to the work folder. Steps
number as many as the longest shortest path, about a dozen in a web graph.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linkrank.session import new_folder


def _saved(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _by_source(links: DataFrame) -> DataFrame:
    """``links`` in parts by source and sorted there, kept so that a join on ``src`` moves only the other side."""
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return links.select("src", "dst").repartition(parts, "src").sortWithinPartitions("src").persist(StorageLevel.MEMORY_AND_DISK)


def turned(links: DataFrame) -> DataFrame:
    """``links`` (src, dst) with every link reversed."""
    return links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def reachable(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(id)`` of ``seeds`` and of all vertices that paths from them reach."""
    spark, folder = links.sparkSession, new_folder(links.sparkSession, "reach")
    last = _saved(seeds.select("id").distinct(), f"{folder}/step=0")
    links = _by_source(links)
    try:
        for step in count(1):
            found = spark.read.parquet(folder).select("id")
            if last.isEmpty():
                return found
            ahead = links.join(last.withColumnRenamed("id", "src"), "src", "left_semi")
            ahead = ahead.select(F.col("dst").alias("id")).distinct()
            last = _saved(ahead.join(found, "id", "left_anti"), f"{folder}/step={step}")
    finally:
        links.unpersist()


def _on_cycles(links: DataFrame, folder: str) -> DataFrame:
    """``links`` without those that start where no link ends, or end where none starts, until none is left."""
    size = links.count()
    for step in count():
        starts, ends = links.select(F.col("src").alias("dst")), links.select(F.col("dst").alias("src"))
        kept = links.join(ends.distinct(), "src", "left_semi").join(starts.distinct(), "dst", "left_semi")
        links = _saved(kept.select("src", "dst"), f"{folder}/trimmed-{step}")
        before, size = size, links.count()
        if size == before:
            return links


def _leaders(links: DataFrame, folder: str) -> DataFrame:
    """``(id, leader)``: of the vertices with a path to ``id``, itself included, the one with most links."""
    ends = links.select(F.explode(F.array("src", "dst")).alias("id"))
    leaders = _saved(ends.groupBy("id").agg(F.count(F.lit(1)).alias("links")).select(
        "id", F.struct("links", "id").alias("leader"), F.lit(True).alias("changed")), f"{folder}/leaders-0")
    links = _by_source(links)
    try:
        for step in count(1):
            # A leader that has not changed was passed on before.
            passed = links.join(leaders.where("changed").withColumnRenamed("id", "src"), "src").select(
                F.col("dst").alias("id"), "leader", F.lit(None).cast(leaders.schema["leader"].dataType).alias("own"))
            merged = leaders.select("id", "leader", F.col("leader").alias("own")).unionByName(passed).groupBy("id").agg(
                F.max("leader").alias("leader"), F.max("own").alias("own"))
            seen = Observation()
            merged = merged.select("id", "leader", (F.col("leader") != F.col("own")).alias("changed"))
            leaders = _saved(merged.observe(seen, F.count_if("changed").alias("changed")), f"{folder}/leaders-{step}")
            if not seen.get["changed"]:
                return leaders.select("id", "leader")
    finally:
        links.unpersist()


def largest_core(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """``(id)`` of the largest set of vertices that all reach each other.

    Among sets of equal size the one with the smallest id counts; without cycles that is the smallest
    vertex alone. Each turn finds, for every leader, the vertices that reach it back, which is a
    whole set, and takes those out. The turns end when fewer vertices are left than the
    largest set has.
    """
    folder = new_folder(links.sparkSession, "core")
    smallest = vertices.agg(F.min("id").alias("id"))
    core, size, first = smallest.where(F.col("id").isNotNull()), 1, smallest.first()["id"]
    rest = _saved(links.where("src != dst").select("src", "dst").distinct(), f"{folder}/links")
    for turn in count():
        rest = _on_cycles(rest, f"{folder}/{turn}")
        left = rest.select("src").distinct().count()
        if left < max(size, 2):
            return core
        leaders = _leaders(rest, f"{folder}/{turn}")
        same = (rest.join(leaders.select(F.col("id").alias("src"), F.col("leader").alias("a")), "src")
                .join(leaders.select(F.col("id").alias("dst"), F.col("leader").alias("b")), "dst"))
        back = _saved(turned(same.where("a = b")), f"{folder}/{turn}/back")
        closed = reachable(back, leaders.where("id = leader.id"))
        sets = _saved(leaders.join(closed, "id"), f"{folder}/{turn}/sets")
        best = sets.groupBy("leader").agg(F.count(F.lit(1)).alias("size"), F.min("id").alias("first")).orderBy(
            F.desc("size"), "first").first()
        if (-best["size"], best["first"]) < (-size, first):
            core, size, first = sets.where(F.col("leader.id") == best["leader"]["id"]).select("id"), best["size"], best["first"]
        gone = sets.select(F.col("id").alias("src"))
        rest = rest.join(gone, "src", "left_anti").join(gone.withColumnRenamed("src", "dst"), "dst", "left_anti")
        rest = _saved(rest.select("src", "dst"), f"{folder}/{turn}/rest")


def bow_tie(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """``(id, region)`` for every vertex of a graph ``links`` (src, dst) and ``vertices`` (id).

    ``core`` is :func:`largest_core`; ``in`` has a path to it, ``out`` a path from it; ``attached``
    vertices are joined to it only if links count in both directions, and an ``island`` not at all.
    """
    core = largest_core(links, vertices)
    out, into = reachable(links, core), reachable(turned(links), core)
    joined = reachable(links.unionByName(turned(links)), out.unionByName(into))
    found = [(core, 0), (into, 1), (out, 2), (joined, 3), (vertices.select("id"), 4)]
    marks = None
    for part, place in found:
        part = part.withColumn("place", F.lit(place))
        marks = part if marks is None else marks.unionByName(part)
    names = F.array(*map(F.lit, ("core", "in", "out", "attached", "island")))
    return marks.groupBy("id").agg(F.min("place").alias("place")).select("id", F.get(names, F.col("place")).alias("region"))
