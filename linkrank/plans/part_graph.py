"""Rank parts in the graph of order lines: a returned line's part links to the next line's part.

The order-line tables carry no link graph of their own, so this derives one. For two lines of the
same order where the second line's number is one more than the first's and the first was returned
(``l_returnflag = 'R'``), the first line's part links to the second's. Vertex ids are
``p_partkey + 1`` so that 0 stays free for the dummy page of the text formats. Repeated
``(order, line)`` pairs multiply links, and every resulting link counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank import ALPHA
from linkrank.operators.rank import rank_pages
from linkrank.sources import tables

ROUNDS = 10


def part_edges(lineitem: DataFrame) -> DataFrame:
    """``(src, dst)`` link multiset from order lines (an equi-join on order and line number).

    Both sides grow with the order lines, so neither is broadcast: the join is a sort-merge join
    on ``(order, line)``, which spills under memory pressure and lets adaptive execution split a
    skewed key.
    """
    returned = lineitem.where(F.col("l_returnflag") == "R").select(
        F.col("l_orderkey").alias("order"),
        (F.col("l_linenumber") + 1).alias("next_line"),
        (F.col("l_partkey") + 1).alias("src"),
    )
    following = lineitem.select(
        F.col("l_orderkey").alias("order"),
        F.col("l_linenumber").alias("next_line"),
        (F.col("l_partkey") + 1).alias("dst"),
    )
    return (
        returned.join(following.hint("merge"), ["order", "next_line"])
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .select("src", "dst")
    )


def part_graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The derived part link graph as ``(src, dst)``."""
    lineitem = tables.read_table(spark, tables_dir, "lineitem")
    return part_edges(lineitem)


def part_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "part").select(
        (F.col("p_partkey") + 1).alias("id")
    )


def rank_part_graph(spark: SparkSession, tables_dir: str, rounds: int = ROUNDS,
                    alpha: float = ALPHA, **options):
    """Run the ranking on the part graph; returns the :class:`~linkrank.operators.rank.RankRun`."""
    return rank_pages(
        part_graph_edges(spark, tables_dir), rounds,
        vertices=part_vertices(spark, tables_dir), alpha=alpha, **options,
    )


def part_graph_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, score)`` with ``score = round(rank * N, 6)`` after 10 rounds (1.0 = average page)."""
    run = rank_part_graph(spark, tables_dir)
    return run.ranks.select("id", F.round(F.col("rank") * F.lit(float(run.n)), 6).alias("score"))


def part_graph_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per round: vertex count, dangling mass going in, rank total coming out."""
    return rank_part_graph(spark, tables_dir).trace()
