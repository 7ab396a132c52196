"""Jobs on the synthetic chain graph (``k`` chains of ``k`` pages).

These are the workloads used to check the arithmetic at known sizes: every page starts at
``1/k²``; after ``t`` rounds the first ``t`` positions of every chain hold distinct ranks and the
rest share one value, and the ranks always sum to 1.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank import ALPHA
from linkrank.operators import steps
from linkrank.operators.rank import RankRun, rank_pages
from linkrank.plans.adjacency_jobs import FileRankResult, rank_files
from linkrank.session import new_folder
from linkrank.sources import generate, textio

CLUSTER_K = 10_000
CLUSTER_ROUNDS = 10


def rank_chain(spark: SparkSession, k: int, iterations: int, alpha: float = ALPHA,
               partitions: int | None = None, **options) -> RankRun:
    """Rank the chain graph with ``k`` chains of ``k`` pages."""
    edges = generate.chain_edges(spark, k, partitions)
    return rank_pages(edges, iterations, alpha=alpha, partitions=partitions, n=k * k, **options)


def chain_rank_job(spark: SparkSession, k: int, iterations: int,
                   output: str | None = None) -> DataFrame:
    """Generate, rank, add the dummy page ``(0, 0.0)`` and write ``(id,rank)`` lines.

    Returns the written lines read back as ``(id, rank)``: ``k² + 1`` rows.
    """
    output = output or new_folder(spark, "chain-ranks")
    run = rank_chain(spark, k, iterations)
    textio.write_rank_tuples(steps.with_dummy_page(run.ranks), output)
    return textio.read_rank_tuples(spark, output)


def chain_rank_cached_job(spark: SparkSession, k: int = CLUSTER_K,
                          iterations: int = CLUSTER_ROUNDS,
                          partitions: int | None = None) -> DataFrame:
    """The large chain workload; prints and returns a one-row run summary.

    The link table stays persisted (memory, then disk) and partitioned across rounds; each
    round's ranks are stored in the work folder, which keeps the plan small and lets a lost
    executor's work be recomputed from the last stored round.
    """
    began = time.time()
    run = rank_chain(spark, k, iterations, partitions=partitions)
    seconds = time.time() - began
    last = run.reports[-1] if run.reports else None
    total = last.total_mass if last else None
    print(f"chain k={k}: {run.n} pages, {run.rounds} rounds, total rank {total!r}, "
          f"{seconds:.1f} s")
    return spark.createDataFrame(
        [(k, run.n, run.rounds, total, last.dangling_mass if last else None, seconds)],
        "k bigint, pages bigint, rounds int, total_mass double, dangling_mass double, "
        "seconds double",
    )


def chain_rank_trace(spark: SparkSession, k: int = 3, iterations: int = 5) -> DataFrame:
    """Per round of the chain run: N, dangling mass going in, rank total after the round."""
    return rank_chain(spark, k, iterations).trace()


def chain_graph_generate_job(spark: SparkSession, k: int, output: str | None = None) -> DataFrame:
    """Write the chain graph as adjacency text, each page at ``1/k²``; returns it read back."""
    output = output or new_folder(spark, "chain-graph")
    textio.write_adjacency(generate.chain_adjacency(spark, k), output)
    return textio.read_adjacency(spark, output).records


def chain_generate_then_rank(spark: SparkSession, k: int = 3, iterations: int = 5,
                             workdir: str | None = None) -> FileRankResult:
    """Write the chain graph as text, then rank it from that text with fixed-point mass."""
    workdir = workdir or new_folder(spark, "chain-end-to-end")
    textio.write_adjacency(generate.chain_adjacency(spark, k), f"{workdir}/graph")
    lines = textio.read_adjacency_lines(spark, f"{workdir}/graph")
    return rank_files(spark, lines, f"{workdir}/ranked", iterations)


def chain_edge_table(spark: SparkSession, k: int) -> DataFrame:
    """``(src, dst)`` chain edges with the dummy page written as a null ``dst``."""
    return generate.chain_edges(spark, k).select("src", F.col("dst"))
