"""The web ranked from each country's point of view.

The random surfer of a country starts on a page hosted there, and returns to one whenever it jumps or
leaves the graph. Countries are ranked together: a row of a round holds a page's ranks in many countries.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkrank import ALPHA
from linkrank.operators import graph
from linkrank.plans import web
from linkrank.plans.reports import page_countries
from linkrank.session import new_folder

#: Groups whose ranks share a row. More groups take further passes over the links.
GROUPS_PER_ROW = 16


def rank_by_group(edges: DataFrame, vertices: DataFrame, members: DataFrame, rounds: int,
                  alpha: float = ALPHA) -> DataFrame:
    """``(group, id, rank)``: ranks of the graph for each group of ``members`` (group, id).

    Jumps, and rank that leaves the graph, land on the group's members in equal parts. Only ranks
    above zero have a row. Every round is stored, and its totals by group are printed. A vertex has one
    row with its ranks in all groups of a pass, so a round sends one row along each link.
    """
    spark = edges.sparkSession
    folder = new_folder(spark, "group-ranks")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    pairs = saved(graph.link_pairs(edges), "pairs")
    degrees = pairs.groupBy(F.col("src").alias("id")).agg(
        F.sum("links").alias("out_degree"),
        F.sum(F.when(F.col("dst").isNull(), F.col("links")).otherwise(0)).alias("null_links"))
    leaks = saved(graph.dangling_pages(vertices, degrees), "leaks")
    links = saved(pairs.where(F.col("dst").isNotNull()).join(degrees.withColumnRenamed("id", "src"), "src").select(
        "src", "dst", (F.col("links") / F.col("out_degree")).alias("part")), "links")
    links = links.repartition("src").sortWithinPartitions("src").persist(StorageLevel.MEMORY_AND_DISK)
    members = saved(members.where(F.col("group").isNotNull()).select("group", "id"), "members")
    sizes = [(row["group"], row["n"]) for row in members.groupBy("group").agg(
        F.count(F.lit(1)).alias("n")).orderBy("group").toLocalIterator()]
    ranks = members.select("group", "id", F.lit(0.0).alias("rank")).limit(0)
    try:
        for first in range(0, len(sizes), GROUPS_PER_ROW):
            ranks = ranks.unionByName(_rank_together(
                links, leaks, members, sizes[first:first + GROUPS_PER_ROW], rounds, alpha, f"{folder}/from-{first}"))
    finally:
        links.unpersist()
    return ranks


def _rank_together(links: DataFrame, leaks: DataFrame, members: DataFrame, sizes: list[tuple], rounds: int,
                   alpha: float, folder: str) -> DataFrame:
    """``(group, id, rank)`` for the groups in ``sizes`` (group, number of members), ranked side by side."""
    spark, kind = links.sparkSession, members.schema["group"].dataType
    names = [f"rank_{k}" for k in range(len(sizes))]
    groups = [F.lit(group).cast(kind) for group, _ in sizes]

    def landed(amounts: list[float]) -> DataFrame:
        """What each member gets when its group's amount lands on all members."""
        return members.where(F.col("group").isin(groups)).select(
            "id", *(F.when(F.col("group") == g, F.lit(x)).otherwise(F.lit(0.0)).alias(c) for g, x, c in zip(groups, amounts, names)))

    def saved(parts: DataFrame, t: int) -> tuple[DataFrame, list[float], list[float]]:
        """The stored round, and per group its rank total and the mass about to leave the graph."""
        summed = parts.groupBy("id").agg(*(F.sum(c).alias(c) for c in names)).join(leaks.hint("merge"), "id", "left")
        seen, leak = Observation(), F.coalesce("dangling_fraction", F.lit(0.0))
        summed.observe(seen, *(F.sum(c).alias(f"total_{c}") for c in names),
                       *(F.sum(F.col(c) * leak).alias(f"lost_{c}") for c in names)).drop("dangling_fraction").write.parquet(f"{folder}/round-{t}")
        stored = spark.read.schema(summed.drop("dangling_fraction").schema).parquet(f"{folder}/round-{t}")
        return stored, *([seen.get[f"{what}_{c}"] for c in names] for what in ("total", "lost"))

    ranks, _, lost = saved(landed([1 / n for _, n in sizes]), 0)
    for t in range(1, rounds + 1):
        moved = links.join(ranks.withColumnRenamed("id", "src").hint("merge"), "src").select(
            F.col("dst").alias("id"), *((alpha * F.col(c) * F.col("part")).alias(c) for c in names))
        landing = landed([(1 - alpha + alpha * mass) / n for mass, (_, n) in zip(lost, sizes)])
        before = lost
        ranks, totals, lost = saved(moved.unionByName(landing), t)
        for (group, _), total, mass in zip(sizes, totals, before):
            print(f"round {t}, {group}: total rank {total!r}, dangling mass in {mass!r}")
    each = F.explode(F.array(*(F.struct(g.alias("group"), F.col(c).alias("rank")) for g, c in zip(groups, names))))
    return ranks.select("id", each.alias("one")).select("one.group", "id", "one.rank").where("rank > 0")


def country_rank_job(spark: SparkSession, tables_dir: str, output: str | None = None,
                     rounds: int = web.ROUNDS) -> DataFrame:
    """Rank the web for every country that hosts pages: ``(country, id, rank)``.

    The table is written to ``output`` and read from there.
    """
    edges = web.web_edges(spark, tables_dir)
    vertices = graph.vertex_set(edges, web.declared_pages(spark, tables_dir))
    members = page_countries(spark, tables_dir).where(F.col("country").isNotNull())
    ranks = rank_by_group(edges, vertices, members.withColumnRenamed("country", "group"), rounds)
    output = output or new_folder(spark, "country-ranks")
    ranks.withColumnRenamed("group", "country").select("country", "id", "rank").write.parquet(output)
    return spark.read.parquet(output)
