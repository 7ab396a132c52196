"""Streaming jobs of the web graph: ingest the link feed and keep counts and ranks current.

Each function takes the feed folder (Parquet files with the ``page_links`` columns, consumed in
file order), the folder holding the other tables, and a work folder for the query's outputs and
checkpoints. A batch takes all files that are new; ``max_files_per_trigger`` and the other options of
:func:`linkrank.streaming.links.link_feed` can be given by name. Run again with the same work folder, a job continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.rank import rank_pages
from linkrank.plans import web
from linkrank.sources import tables
from linkrank.streaming import fetches
from linkrank.streaming import links as stream


def link_stream_ingest(spark: SparkSession, feed: str, workdir: str, **feed_options) -> DataFrame:
    """``(link_id, src, dst, found_at)``: the edge table built from the streamed feed."""
    return stream.ingest_links(spark, feed, f"{workdir}/edges", f"{workdir}/_checkpoints/edges",
                               **feed_options)


def out_degree_stream(spark: SparkSession, feed: str, workdir: str, **feed_options) -> DataFrame:
    """``(id, out_degree, null_links)`` kept current while the feed streams in."""
    return stream.out_degree_stream(spark, feed, workdir, **feed_options)


def in_link_stream(spark: SparkSession, feed: str, workdir: str, **feed_options) -> DataFrame:
    """``(id, in_links, in_sources)`` kept current while the feed streams in."""
    return stream.in_link_stream(spark, feed, workdir, **feed_options)


def hourly_link_discovery_stream(spark: SparkSession, feed: str, workdir: str,
                                 delay: str = stream.DEFAULT_WATERMARK,
                                 **feed_options) -> DataFrame:
    """``(hour_start, hour_end, links)`` per closed hour of discovery time."""
    return stream.hourly_link_discovery(
        spark, feed, f"{workdir}/hourly", f"{workdir}/_checkpoints/hourly", delay, **feed_options
    )


def web_rank_stream_refresh(spark: SparkSession, feed: str, tables_dir: str,
                            workdir: str, **feed_options) -> DataFrame:
    """``(id, rank)``: the web graph re-ranked (10 rounds from 1/N) after every feed batch."""
    pages = web.declared_pages(spark, tables_dir)

    def rank(edges: DataFrame, declared: DataFrame) -> DataFrame:
        return rank_pages(edges.select("src", "dst"), web.ROUNDS, vertices=declared).ranks

    return stream.rank_refresh_stream(spark, feed, pages, workdir, rank, **feed_options)


def crawl_session_stream(spark: SparkSession, feed: str, tables_dir: str, workdir: str, **feed_options) -> DataFrame:
    """``(host, started_at, ended_at, fetches, failed)``: crawl sessions, from a feed of ``web_pages`` rows.

    A session is a run of fetches of one host with at most an hour between them.
    """
    hosts = tables.web_hosts(spark, tables_dir).select("host_id", F.lower("host_name").alias("host"))
    return fetches.crawl_sessions(spark, feed, hosts, workdir, **feed_options)


def link_fetch_match_stream(spark: SparkSession, link_feed: str, page_feed: str, workdir: str, **feed_options) -> DataFrame:
    """``(link_id, id, found_at, fetched_at, http_status)``: each link with the next fetch of its target."""
    return fetches.link_fetch_matches(spark, link_feed, page_feed, workdir, **feed_options)
