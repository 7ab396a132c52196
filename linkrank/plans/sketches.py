"""Approximate reports that trade exactness for bounded memory, and the random-surfer estimate.

* Distinct linking pages per target: one HyperLogLog sketch per target (DataSketches HLL, which
  stays an exact coupon list while a target has few sources and never exceeds ``2^lg_k`` bytes).
* Rank percentiles: Greenwald-Khanna summaries merged across tasks (``percentile_approx``);
  the returned values are ranks that occur, within ``1/accuracy`` of the requested rank.
* Hot link targets: a frequent-items sketch (``approx_top_k``) in one pass, merged across tasks;
  its count error is at most a few ``M / max_tracked`` for ``M`` links.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.montecarlo import DEFAULT_WALKERS, monte_carlo_ranks
from linkrank.plans import web

HLL_LG_K = 12
QUANTILES = (0.5, 0.9, 0.99, 0.999)
QUANTILE_ACCURACY = 10_000
HOT_SHARE = 0.01
#: Items that the frequent-items sketch tracks for each target it may report.
HOT_TRACKED_PER_TARGET = 50


def approx_in_link_sources(spark: SparkSession, tables_dir: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """``(id, est_sources)``: estimated distinct sources per linked-to page."""
    edges = web.web_edges(spark, tables_dir).where(F.col("dst").isNotNull())
    return edges.groupBy(F.col("dst").alias("id")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("src", lg_k)).alias("est_sources")
    )


def rank_quantiles(ranks: DataFrame, quantiles=QUANTILES,
                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``(q, value)``: approximate percentiles of ``rank`` without a full sort."""
    values = ranks.agg(
        F.percentile_approx("rank", list(quantiles), accuracy).alias("values")
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return values.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))).alias("p")).select(
        F.col("p.q").alias("q"), F.col("p.value").alias("value")
    )


def approx_rank_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentiles 50, 90, 99 and 99.9 of the final web ranks."""
    return rank_quantiles(web.rank_web(spark, tables_dir).ranks)


def hot_targets(edges: DataFrame, share: float = HOT_SHARE) -> DataFrame:
    """``(id, est_links)`` for targets drawing at least ``share`` of all non-null links.

    One aggregation computes the link count M and the frequent-items sketch together. Targets
    are kept when their estimate reaches ``0.75 * share * M``, halfway between the share that
    must be reported and the half-share that must not be. At most ``1 / (0.75 * share)`` targets
    can reach that, so the sketch is sized for twice as many.
    """
    candidates = math.ceil(2 / (0.75 * share))
    tracked = max(10_000, HOT_TRACKED_PER_TARGET * candidates)
    real = edges.where(F.col("dst").isNotNull())
    summary = real.agg(
        F.count(F.lit(1)).alias("m"),
        F.expr(f"approx_top_k(dst, {int(candidates)}, {int(tracked)})").alias("top"),
    )
    return (
        summary.select("m", F.explode("top").alias("t"))
        .where(F.col("t.count") >= F.lit(0.75 * share) * F.col("m"))
        .select(F.col("t.item").alias("id"), F.col("t.count").cast("bigint").alias("est_links"))
    )


def approx_top_linked_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot link targets of the web graph, found in one bounded-memory pass."""
    return hot_targets(web.web_edges(spark, tables_dir))


def rank_monte_carlo(spark: SparkSession, tables_dir: str,
                     walkers: int = DEFAULT_WALKERS) -> DataFrame:
    """``(id, rank)`` of the web graph estimated by random surfers."""
    return monte_carlo_ranks(
        web.web_edges(spark, tables_dir), web.declared_pages(spark, tables_dir), walkers
    )
