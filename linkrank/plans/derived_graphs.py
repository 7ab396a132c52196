"""Rankings of graphs derived from the crawl: hosts instead of pages, and pages named by URL.

Both reuse the ranking loop unchanged; only the edge and vertex tables differ. The URL graph has
text vertex ids, which the loop handles like numeric ones (it only compares and hashes ids).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.urls import link_target_url, normalise_url
from linkrank.operators.communities import find_communities
from linkrank.operators.rank import rank_pages
from linkrank.plans import web
from linkrank.plans.reports import page_hosts
from linkrank.session import new_folder
from linkrank.sources import tables

ROUNDS = 10

log = logging.getLogger(__name__)


def host_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(src, dst, links)``: links of host ``src`` to one target page, whose host is ``dst``.

    ``dst`` is null when the target is unknown or has no host. Links inside one host become
    self-links and count. Links are counted per host and target before the targets' hosts are looked
    up, so a page that very many links point to costs one row per host.
    """
    hosts = page_hosts(spark, tables_dir)
    edges = web.web_edges(spark, tables_dir)
    src_host = hosts.select(F.col("id").alias("src"), F.col("host").alias("src_host"))
    dst_host = hosts.select(F.col("id").alias("dst"), F.col("host").alias("dst_host"))
    return (
        edges.join(src_host, "src")
        .groupBy("src_host", "dst").agg(F.count(F.lit(1)).alias("links"))
        .join(dst_host, "dst", "left")
        .select(F.col("src_host").alias("src"), F.col("dst_host").alias("dst"), "links")
    )


def host_graph_rank(spark: SparkSession, tables_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """``(host, rank)``: the page link graph collapsed onto host names and ranked."""
    vertices = page_hosts(spark, tables_dir).select(F.col("host").alias("id"))
    run = rank_pages(host_edges(spark, tables_dir), rounds, vertices=vertices)
    return run.ranks.select(F.col("id").alias("host"), "rank")


def site_communities_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write ``(host, community)``: hosts that link among themselves more than their link counts suggest.

    A community is named after its smallest host, and a host without links is one of its own. The
    modularity of the division is logged.
    """
    hosts = page_hosts(spark, tables_dir).select(F.col("host").alias("id")).where("id IS NOT NULL")
    division = find_communities(host_edges(spark, tables_dir), hosts)
    log.info("Modularity of the sites' communities: %.6f", division.modularity)
    output = output or new_folder(spark, "site-communities")
    division.members.withColumnRenamed("id", "host").write.parquet(output)
    return spark.read.parquet(output)


def page_urls(pages: DataFrame) -> DataFrame:
    """``(page_id, url)``: the normalised URL of each page's latest-fetched row.

    Never-fetched rows come last, then the smallest URL. One aggregation picks the row: the
    minimum of a struct ordered as (never fetched, newest fetch first, URL). Spark aggregates it
    partially before the shuffle, so a page with very many rows costs one row per map task.
    """
    fetched = F.col("fetched_at")
    best = F.min(
        F.struct(fetched.isNull().alias("unfetched"), (-F.unix_micros(fetched)).alias("age"), "url")
    ).alias("best")
    return pages.groupBy("page_id").agg(best).select(
        "page_id", normalise_url(F.col("best.url")).alias("url")
    )


def url_graph_rank(spark: SparkSession, tables_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """``(url, rank)``: pages identified by normalised URL, ranked as a text-id graph."""
    pages = tables.web_pages(spark, tables_dir, ["page_id", "url", "fetched_at"])
    links = tables.page_links(spark, tables_dir, ["link_id", "src_id", "dst_url"])
    edges = (
        links.groupBy("link_id")
        .agg(F.first("src_id").alias("page_id"), F.first("dst_url").alias("dst_url"))
        .join(page_urls(pages), "page_id")
        .select(F.col("url").alias("src"), link_target_url(F.col("dst_url")).alias("dst"))
    )
    vertices = pages.select(normalise_url(F.col("url")).alias("id"))
    run = rank_pages(edges, rounds, vertices=vertices)
    return run.ranks.select(F.col("id").alias("url"), "rank")
