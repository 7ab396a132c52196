"""Streaming jobs over a link feed written as several files by the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.operators.rank import rank_pages
from linkrank.plans import streams
from linkrank.sources.tables import PAGE_LINKS, WEB_HOSTS, WEB_PAGES
from tests.oracle import assert_matches, duck, reference_sql

T0 = dt.datetime(2026, 11, 1, 0, 0, 0)


def link(link_id, src, dst, found_h, loaded_h):
    return (link_id, src, dst, None, T0 + dt.timedelta(hours=found_h), T0 + dt.timedelta(hours=loaded_h))


BATCH_1 = [link(1, 10, 20, 0.5, 1), link(2, 10, None, 0.6, 1), link(3, 20, 10, 1.5, 2),
           link(4, 20, 20, 1.6, 2), link(5, 30, 20, 2.5, 3)]
# Batch 2 repeats link 1 and 3 (load retries), adds links, and a row found long before it loaded.
BATCH_2 = [link(1, 10, 20, 0.5, 1), link(3, 20, 10, 1.5, 2), link(6, 30, 20, 10.2, 11),
           link(7, 40, 10, 0.1, 11), link(8, 10, 20, 10.5, 11)]
BATCH_3 = [link(9, 50, None, 20.0, 21), link(6, 30, 20, 10.2, 11)]


def write_part(spark, feed, name, rows):
    spark.createDataFrame(rows, PAGE_LINKS).coalesce(1).write.parquet(f"{feed}/{name}")


def test_ingest_survives_restart_without_losing_or_repeating(spark, scratch):
    feed, work = f"{scratch}/feed", f"{scratch}/work"
    write_part(spark, feed, "p1", BATCH_1)
    write_part(spark, feed, "p2", BATCH_2)
    first = streams.link_stream_ingest(spark, feed, work)
    assert sorted(r["link_id"] for r in first.collect()) == [1, 2, 3, 4, 5, 6, 7, 8]
    write_part(spark, feed, "p3", BATCH_3)
    again = streams.link_stream_ingest(spark, feed, work)
    rows = {r["link_id"]: (r["src"], r["dst"]) for r in again.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7, 8, 9]
    assert again.count() == 9
    assert rows[2] == (10, None)


def test_counts_follow_the_feed(spark, scratch):
    feed, work = f"{scratch}/feed", f"{scratch}/work"
    write_part(spark, feed, "p1", BATCH_1)
    write_part(spark, feed, "p2", BATCH_2)
    streams.out_degree_stream(spark, feed, work)
    write_part(spark, feed, "p3", BATCH_3)
    out = {r["id"]: (r["out_degree"], r["null_links"])
           for r in streams.out_degree_stream(spark, feed, work).collect()}
    assert out == {10: (3, 1), 20: (2, 0), 30: (2, 0), 40: (1, 0), 50: (1, 1)}
    inl = {r["id"]: (r["in_links"], r["in_sources"])
           for r in streams.in_link_stream(spark, feed, f"{scratch}/work2").collect()}
    assert inl == {20: (5, 3), 10: (2, 2)}


def test_hourly_counts_close_hours_and_drop_later_rows(spark, scratch):
    feed, work = f"{scratch}/feed", f"{scratch}/work"
    write_part(spark, feed, "p1", BATCH_1)
    write_part(spark, feed, "p2", BATCH_2)
    write_part(spark, feed, "p3", BATCH_3)
    write_part(spark, feed, "p4", [link(10, 60, 20, 0.2, 22)])
    got = {r["hour_start"]: r["links"]
           for r in streams.hourly_link_discovery_stream(spark, feed, work, "2 hours",
                                                                 max_files_per_trigger=1).collect()}
    # Late rows are judged against the watermark of the batch before (2.5 h - 2 h after the first
    # file, 10.5 h - 2 h after the second, ...): link 7 (found at 0.1 h, second file) still counts,
    # link 10 (found at 0.2 h, fourth file) is dropped, and the repeat of link 6 counts once.
    # Hour 20 is still open when the feed ends, so it is not written.
    assert got == {
        T0: 3,
        T0 + dt.timedelta(hours=1): 2,
        T0 + dt.timedelta(hours=2): 1,
        T0 + dt.timedelta(hours=10): 2,
    }


def test_stream_results_match_reference_sql(spark, scratch, sf0001):
    feed = f"{scratch}/feed"
    links = spark.read.parquet(f"{sf0001}/page_links.parquet")
    parts = links.withColumn("p", F.pmod(F.col("link_id"), F.lit(3)))
    for p in range(3):
        parts.where(F.col("p") == p).drop("p").coalesce(1).write.parquet(f"{feed}/p{p}")
    con = duck(sf0001)
    assert_matches(streams.link_stream_ingest(spark, feed, f"{scratch}/a"), con,
                   reference_sql("link_stream_ingest"))
    assert_matches(streams.out_degree_stream(spark, feed, f"{scratch}/b"), con,
                   reference_sql("out_degree_stream"))
    assert_matches(streams.in_link_stream(spark, feed, f"{scratch}/c"), con,
                   reference_sql("in_link_stream"))


def test_feed_rows_breaking_the_schema_fail(spark, scratch):
    feed = f"{scratch}/feed"
    bad = [(None, 1, 2, None, T0, T0)]
    loose = T.StructType([T.StructField(f.name, f.dataType, True) for f in PAGE_LINKS.fields])
    spark.createDataFrame(bad, loose).coalesce(1).write.parquet(f"{feed}/p1")
    with pytest.raises(StreamingQueryException, match="breaks the schema"):
        streams.link_stream_ingest(spark, feed, f"{scratch}/work")


def test_rank_function_is_the_batch_loop(spark):
    edges = spark.createDataFrame([(1, 2), (2, 1)], "src long, dst long")
    ranks = {r["id"]: r["rank"] for r in rank_pages(edges, 3).ranks.collect()}
    assert ranks == pytest.approx({1: 0.5, 2: 0.5})


def fetch(page, hour, status=200, host=1):
    at = None if hour is None else T0 + dt.timedelta(hours=hour)
    return (page, "http://a.example/", host, T0, at, status)


def write_pages(spark, feed, name, rows):
    spark.createDataFrame(rows, WEB_PAGES).coalesce(1).write.parquet(f"{feed}/{name}")


def test_late_fetch_joins_two_sessions(spark, scratch):
    feed, work = f"{scratch}/feed", f"{scratch}/work"
    hosts = [(1, "A.example", None, T0), (2, "a.example", None, T0), (3, "b.example", None, T0)]
    spark.createDataFrame(hosts, WEB_HOSTS).write.parquet(f"{scratch}/web_hosts.parquet")

    def sessions():
        found = streams.crawl_session_stream(spark, feed, scratch, work).collect()
        hours = lambda at: (at - T0).total_seconds() / 3600
        return sorted((r["host"], hours(r["started_at"]), hours(r["ended_at"]), r["fetches"], r["failed"]) for r in found)

    write_pages(spark, feed, "p1", [fetch(1, 0), fetch(1, 0), fetch(2, 2, 500, 2), fetch(3, 9, None, 3), fetch(4, None), fetch(5, 2, 200, 77)])
    assert sessions() == [("a.example", 0, 0, 1, 0), ("a.example", 2, 2, 1, 1), ("b.example", 9, 9, 1, 0)]
    # Run again without new files, then with a repeat and a late fetch an hour from both.
    assert len(sessions()) == 3
    write_pages(spark, feed, "p2", [fetch(2, 2, 500, 2), fetch(7, 1, 404), fetch(8, 3.5)])
    assert sessions() == [("a.example", 0, 2, 3, 2), ("a.example", 3.5, 3.5, 1, 0), ("b.example", 9, 9, 1, 0)]


def test_links_are_matched_with_the_next_fetch_in_any_order(spark, scratch):
    links, pages, work = f"{scratch}/links", f"{scratch}/pages", f"{scratch}/work"

    def matches():
        found = streams.link_fetch_match_stream(spark, links, pages, work).collect()
        return {r["link_id"]: ((r["fetched_at"] - T0).total_seconds() / 3600, r["http_status"]) for r in found}

    write_part(spark, links, "p1", [link(1, 10, 20, 1, 1), link(1, 10, 20, 1, 1), link(2, 10, 30, 1, 1), link(3, 10, None, 1, 1)])
    write_pages(spark, pages, "p1", [fetch(20, 1), fetch(20, 9), fetch(30, 1 + 30 * 24, 404), fetch(40, 1 + 30 * 24 + 0.01)])
    assert matches() == {1: (9, 200), 2: (721, 404)}
    # An earlier fetch and a link to a page fetched long ago arrive late.
    write_pages(spark, pages, "p2", [fetch(20, 5, 503), fetch(20, 9)])
    write_part(spark, links, "p2", [link(4, 11, 20, 0, 50), link(5, 11, 40, 1, 50)])
    assert matches() == {1: (5, 503), 2: (721, 404), 4: (1, 200)}
