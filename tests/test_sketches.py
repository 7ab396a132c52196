"""Approximate reports stay within their stated error against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from linkrank.operators.montecarlo import monte_carlo_ranks
from linkrank.operators.rank import rank_pages
from linkrank.plans import sketches, web


def test_distinct_sources_estimate(spark, sf001):
    exact = web.web_in_degrees(spark, sf001).where("in_links > 0")
    est = sketches.approx_in_link_sources(spark, sf001)
    rows = exact.join(est, "id", "full").collect()
    assert all(r["in_sources"] is not None and r["est_sources"] is not None for r in rows)
    close = [abs(r["est_sources"] - r["in_sources"]) <= 0.05 * r["in_sources"] + 1 for r in rows]
    assert sum(close) >= 0.95 * len(rows)
    assert all(abs(r["est_sources"] - r["in_sources"]) <= 0.2 * r["in_sources"] + 2 for r in rows)


def test_hot_targets(spark, sf001):
    edges = web.web_edges(spark, sf001).where(F.col("dst").isNotNull())
    m = edges.count()
    counts = {r["dst"]: r["count"] for r in edges.groupBy("dst").count().collect()}
    hot = {r["id"]: r["est_links"] for r in sketches.approx_top_linked_pages(spark, sf001).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * m} <= set(hot)
    assert all(counts[k] >= 0.005 * m and abs(hot[k] - counts[k]) <= 0.001 * m for k in hot)


def test_rank_quantiles(spark, sf0001):
    ranks = web.rank_web(spark, sf0001).ranks
    values = sorted(r["rank"] for r in ranks.collect())
    n = len(values)
    for row in sketches.rank_quantiles(ranks).collect():
        below = sum(1 for v in values if v < row["value"])
        assert abs(below - row["q"] * n) <= 0.01 * n
        assert row["value"] in values


def test_random_surfers_approach_exact_ranks(spark):
    # A small made-up graph with a hub, a dangling page and a link out of the graph.
    pairs = [(1, 2), (2, 3), (3, 1), (4, 1), (5, 1), (5, None), (6, 5), (1, 6)]
    edges = spark.createDataFrame(pairs, "src long, dst long")
    vertices = spark.createDataFrame([(i,) for i in range(1, 8)], "id long")
    exact = {r["id"]: r["rank"] for r in rank_pages(edges, 60, vertices=vertices).ranks.collect()}
    mc = {r["id"]: r["rank"] for r in monte_carlo_ranks(edges, vertices, walkers=4000).collect()}
    assert abs(sum(mc.values()) - 1) < 1e-9
    assert sum(abs(mc[k] - exact[k]) for k in exact) < 0.05


def test_walkers_on_a_page_share_a_row(spark, scratch):
    edges = spark.createDataFrame([(1, 2), (2, 1), (2, 3), (3, None), (3, 1)], "src long, dst long")
    ranks = monte_carlo_ranks(edges, walkers=1000, store=scratch)
    steps = spark.read.parquet(f"{scratch}/steps")
    assert max(r["count"] for r in steps.groupBy("step").count().collect()) == 3
    assert steps.where("step = 0").agg({"n": "sum"}).first()[0] == 3000
    assert abs(ranks.agg({"rank": "sum"}).first()[0] - 1) < 1e-9
