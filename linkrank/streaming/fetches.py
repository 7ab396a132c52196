"""Structured Streaming over the feeds of fetched pages and of links: crawl sessions, and how soon links are followed.

Neither result depends on the order in which rows arrive. So nothing is closed by a watermark: a late row
still counts, and may change what was found before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions.fetches import failed
from linkrank.sources.tables import WEB_PAGES
from linkrank.streaming import links as stream

SESSIONS = ("host string, sessions array<struct<started_at: timestamp, ended_at: timestamp, fetches: bigint, "
            "failed: bigint>>")
SESSION_GAP = "1 hour"
MATCH = "link_id bigint, id bigint, found_at timestamp, fetched_at timestamp, http_status int"
MATCH_WITHIN = "30 days"
#: Tasks that share the links of one page while they wait for its next fetch.
SPREAD = 8


def join_sessions(parts: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Sessions of one host (``started_at``, ``ended_at``, counts) joined where at most ``gap`` lies between them."""
    order = Window.partitionBy("host").orderBy("started_at", "ended_at")
    reached = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("started_at") > reached + F.expr(f"interval {gap}"), F.lit(True))
    numbered = parts.withColumn("opens", opens.cast("int")).withColumn("number", F.sum("opens").over(order))
    return numbered.groupBy("host", "number").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("fetches").alias("fetches"), F.sum("failed").alias("failed")).drop("number")


def crawl_sessions(spark: SparkSession, source: str, hosts: DataFrame, workdir: str, **feed_options) -> DataFrame:
    """Keep each host's crawl sessions current while ``web_pages`` rows stream in: one row per session.

    ``hosts`` has ``host_id`` and ``host``. After each batch, the stored sessions of its hosts are joined
    with the new fetches and written as those hosts' current value; a fetch between two sessions makes them
    one. Fetches of one clock hour always belong together, so they are summed up before a host's rows meet.
    """
    log = f"{workdir}/sessions"
    append = stream.batch_writer(log, "host")
    feed = stream.read_feed(spark, source, WEB_PAGES, **feed_options)
    new = feed.where(F.col("fetched_at").isNotNull()).dropDuplicates(["page_id", "fetched_at"])

    def sessions_of(values: DataFrame) -> DataFrame:
        return values.select("host", F.inline("sessions"))

    def update(batch: DataFrame, batch_id: int) -> None:
        if stream.committed_batches(spark, log, after=f"batch={batch_id - 1:09d}"):
            return  # Written before a restart, with the same rows.
        hours = batch.join(hosts, "host_id").groupBy("host", F.date_trunc("hour", "fetched_at").alias("hour")).agg(
            F.min("fetched_at").alias("started_at"), F.max("fetched_at").alias("ended_at"),
            F.count(F.lit(1)).alias("fetches"), F.count_if(failed(F.col("http_status"))).alias("failed")).drop("hour")
        before = sessions_of(stream.current_values(spark, log, "host", SESSIONS)).join(hours.select("host").distinct(), "host", "left_semi")
        joined = join_sessions(hours.unionByName(before))
        append(joined.groupBy("host").agg(F.collect_list(F.struct("started_at", "ended_at", "fetches", "failed")).alias("sessions")), batch_id)

    stream.run_once(new.select("host_id", "fetched_at", "http_status").writeStream.foreachBatch(update), f"{workdir}/_checkpoints/sessions")
    return sessions_of(stream.current_values(spark, log, "host", SESSIONS))


def link_fetch_matches(spark: SparkSession, link_source: str, page_source: str, workdir: str, **feed_options) -> DataFrame:
    """Match each link with the next fetch of its target within 30 days, from both feeds.

    Both streams keep their rows as state, partitioned by page. The links of one page are dealt to several
    tasks, each of which gets all of its fetches, since a hub draws a large share of all links. Every match is
    written once; the result takes the earliest of each link.
    """
    found = stream.link_feed(spark, link_source, **feed_options).where(F.col("dst_id").isNotNull()).select(
        "link_id", F.col("dst_id").alias("id"), "found_at", F.pmod(F.xxhash64("link_id"), F.lit(SPREAD)).alias("part"))
    pages = stream.read_feed(spark, page_source, WEB_PAGES, **feed_options).where(F.col("fetched_at").isNotNull()).select(
        F.col("page_id").alias("page"), "fetched_at", "http_status", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))).alias("deal"))
    answers = F.expr(f"id = page AND part = deal AND fetched_at > found_at AND fetched_at <= found_at + interval {MATCH_WITHIN}")
    matches = found.join(pages, answers).select("link_id", "id", "found_at", "fetched_at", "http_status")
    stream.run_once(matches.writeStream.format("parquet").option("path", f"{workdir}/matches").outputMode("append"),
                    f"{workdir}/_checkpoints/matches")
    first = F.min(F.struct("fetched_at", "http_status")).alias("first")
    return spark.read.schema(MATCH).parquet(f"{workdir}/matches").groupBy("link_id", "id", "found_at").agg(first).select(
        "link_id", "id", "found_at", "first.*")
