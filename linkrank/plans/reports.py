"""Reports over the final web ranks: top pages, hosts, fetch status and saved earlier runs.

All reports take stored ranks ``(id, rank)``, such as the result of
:func:`linkrank.plans.web.web_rank_job`, and rank the graph themselves (10 rounds) only without them.
They join the ranks to the page and host tables. A page's host is the lower-cased ``host_name`` of the
``host_id`` on its current page row, so hosts registered twice in different letter case are one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank.functions import fetches
from linkrank.functions.status import status_class
from linkrank.functions.urls import link_target_url, normalise_url
from linkrank.operators import graph, steps
from linkrank.plans import web
from linkrank.session import new_folder
from linkrank.sources import tables

TOP_PAGES = 100
TOP_PER_HOST = 3
HOST_SALTS = 64
"""Sub-groups per host for the per-host top list, so one huge host is sorted by many tasks."""


def _ranks(spark, tables_dir, ranks: DataFrame | None) -> DataFrame:
    return web.rank_web(spark, tables_dir).ranks if ranks is None else ranks.select("id", "rank")


def _latest(spark, tables_dir, *columns: str) -> DataFrame:
    """``(id, *columns)`` of each page's current row, reading only these columns."""
    pages = tables.web_pages(spark, tables_dir, {"page_id", "fetched_at", *columns})
    return web.latest_pages(pages, columns).withColumnRenamed("page_id", "id")


def page_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, host)`` for pages whose current row names a known host (lower-cased name)."""
    latest = _latest(spark, tables_dir, "host_id")
    hosts = tables.web_hosts(spark, tables_dir).select(
        "host_id", F.lower("host_name").alias("host")
    )
    return latest.join(hosts, "host_id").select("id", "host")


def page_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, country)`` for pages whose current row names a known host; the country may be null."""
    hosts = tables.web_hosts(spark, tables_dir, ("host_id", "country"))
    return _latest(spark, tables_dir, "host_id").join(hosts, "host_id").select("id", "country")


def top_ranked_pages(spark: SparkSession, tables_dir: str, k: int = TOP_PAGES,
                     ranks: DataFrame | None = None) -> DataFrame:
    """``(position, id, rank, url, host_name)`` for the ``k`` highest-ranked pages."""
    top = web.top_by_rank(_ranks(spark, tables_dir, ranks), k)
    pages = tables.web_pages(spark, tables_dir, ["page_id", "fetched_at", "url", "host_id"])
    pages = pages.join(top.select(F.col("id").alias("page_id")), "page_id", "left_semi")
    latest = web.latest_pages(pages, ("url", "host_id")).withColumnRenamed("page_id", "id")
    hosts = tables.web_hosts(spark, tables_dir)
    return (
        top.join(latest, "id", "left")
        .join(hosts, "host_id", "left")
        .select("position", "id", "rank", "url", "host_name")
    )


def host_rank_totals(spark: SparkSession, tables_dir: str,
                     ranks: DataFrame | None = None) -> DataFrame:
    """``(host, pages, rank_total)``; pages without a known host form the row with null host."""
    ranked = _ranks(spark, tables_dir, ranks).join(page_hosts(spark, tables_dir), "id", "left")
    return ranked.groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("rank").alias("rank_total")
    )


def top_per_group(df: DataFrame, group: str, k: int, salts: int = HOST_SALTS) -> DataFrame:
    """Top ``k`` rows per ``group`` by ``rank`` desc, ``id`` asc, with ``position`` 1..k.

    Two passes keep a very large group from landing in one task: first the top ``k`` of each
    ``(group, hash(id) % salts)`` sub-group, then the top ``k`` among those candidates.
    """
    order = [F.desc("rank"), F.asc("id")]
    salted = df.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(salts)))
    first = salted.withColumn(
        "pos", F.row_number().over(Window.partitionBy(group, "salt").orderBy(*order))
    ).where(F.col("pos") <= k)
    return first.withColumn(
        "position", F.row_number().over(Window.partitionBy(group).orderBy(*order))
    ).where(F.col("position") <= k).drop("salt", "pos")


def host_top_pages(spark: SparkSession, tables_dir: str, k: int = TOP_PER_HOST,
                   ranks: DataFrame | None = None) -> DataFrame:
    """``(host, position, id, rank)``: each host's ``k`` highest-ranked pages."""
    ranked = _ranks(spark, tables_dir, ranks).join(page_hosts(spark, tables_dir), "id")
    return top_per_group(ranked, "host", k).select(
        "host", F.col("position").cast("int"), "id", "rank"
    )


def rank_by_fetch_status(spark: SparkSession, tables_dir: str,
                         ranks: DataFrame | None = None) -> DataFrame:
    """``(status_class, pages, rank_total)``: where the rank sits by fetch outcome."""
    latest = _latest(spark, tables_dir, "fetched_at", "http_status").withColumn("declared", F.lit(True))
    ranked = _ranks(spark, tables_dir, ranks).join(latest, "id", "left")
    cls = status_class(
        F.coalesce("declared", F.lit(False)), F.col("fetched_at"), F.col("http_status")
    )
    return ranked.groupBy(cls.alias("status_class")).agg(
        F.count(F.lit(1)).alias("pages"), F.sum("rank").alias("rank_total")
    )


def prior_ranks_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per saved run, the ranks of its last saved round: the state a resumed run starts from."""
    return web.latest_prior(tables.prior_ranks(spark, tables_dir))


def rank_change_vs_prior(spark: SparkSession, tables_dir: str,
                         run_id: str = "rk-2026-12-08",
                         ranks: DataFrame | None = None) -> DataFrame:
    """``(id, new_rank, prior_rank, change)`` for every vertex against a saved run."""
    prior = prior_ranks_latest(spark, tables_dir).where(F.col("run_id") == run_id).select(
        F.col("page_id").alias("id"), F.col("rank").alias("prior_rank")
    )
    return (
        _ranks(spark, tables_dir, ranks)
        .withColumnRenamed("rank", "new_rank")
        .join(prior, "id", "left")
        .withColumn("change", F.col("new_rank") - F.col("prior_rank"))
    )


def stale_prior_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(run_id, stale_pages, stale_mass, kept_mass)`` for runs holding pages outside the graph."""
    latest = prior_ranks_latest(spark, tables_dir)
    vertices = web.web_vertex_set(spark, tables_dir).select(
        F.col("id").alias("page_id"), F.lit(True).alias("in_graph")
    )
    marked = latest.join(vertices, "page_id", "left")
    stale = F.col("in_graph").isNull()
    return (
        marked.groupBy("run_id")
        .agg(
            F.count_if(stale).alias("stale_pages"),
            F.coalesce(F.sum(F.when(stale, F.col("rank"))), F.lit(0.0)).alias("stale_mass"),
            F.coalesce(F.sum(F.when(~stale, F.col("rank"))), F.lit(0.0)).alias("kept_mass"),
        )
        .where(F.col("stale_pages") > 0)
    )


def _saved_rounds(spark, tables_dir) -> DataFrame:
    """Saved ranks with writer retries removed: one row per (run, iteration, page)."""
    prior = tables.prior_ranks(spark, tables_dir, ["run_id", "iteration", "page_id", "rank"])
    return prior.groupBy("run_id", "iteration", "page_id").agg(F.first("rank").alias("rank"))


def prior_rank_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(run_id, iteration, pages, total_mass)`` per saved round."""
    return _saved_rounds(spark, tables_dir).groupBy("run_id", "iteration").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("rank").alias("total_mass")
    )


def prior_rank_fixed_point_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(run_id, iteration, units, total_mass)``: each saved round summed in 1e-9 units."""
    return steps.fixed_point_mass(
        _saved_rounds(spark, tables_dir), "rank", by=["run_id", "iteration"]
    ).select("run_id", "iteration", "units", "total_mass")


def host_rank_share_by_country(spark: SparkSession, tables_dir: str,
                               ranks: DataFrame | None = None) -> DataFrame:
    """``(country, pages, rank_share)``: how the rank is shared among the hosts' countries.

    Pages without a row, a host or a known country form the row with a null country.
    """
    countries = page_countries(spark, tables_dir)
    return _ranks(spark, tables_dir, ranks).join(countries, "id", "left").groupBy("country").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("rank").alias("rank_share")
    )


def mean_positions(rows: DataFrame, group: str, value: str) -> DataFrame:
    """``(group, value, position)``: where each value stands within its group, from 1.

    Equal values share the mean of their positions. The distinct values are sorted over many tasks;
    each task counts its own, and adds what the tasks before it hold.
    """
    counts = rows.groupBy(group, value).count().repartitionByRange(group, value)
    folder = new_folder(rows.sparkSession, "positions")
    counts.withColumn("part", F.spark_partition_id()).write.parquet(folder)
    counts = rows.sparkSession.read.parquet(folder)
    totals = counts.groupBy(group, "part").agg(F.sum("count").alias("total"))
    earlier = F.sum("total").over(Window.partitionBy(group).orderBy("part")) - F.col("total")
    up_to = F.sum("count").over(Window.partitionBy(group, "part").orderBy(value))
    return counts.withColumn("up_to", up_to).join(
        totals.select(group, "part", earlier.alias("earlier")), [group, "part"]
    ).select(group, value, (F.col("earlier") + F.col("up_to") - (F.col("count") - 1) / 2).alias("position"))


def rank_stability_vs_prior(spark: SparkSession, tables_dir: str, k: int = TOP_PAGES,
                            ranks: DataFrame | None = None) -> DataFrame:
    """How far fresh ranks agree with the last round of every saved run.

    Returns ``(run_id, iteration, common_pages, rank_correlation, top_overlap)``: Spearman's rank
    correlation over the pages that both know (null where one side has a single value), and
    how many pages are among the ``k`` highest of both. Fresh ranks count in multiples of the mean
    rank, rounded to 6 decimals, so that rounding errors don't order equal pages.
    """
    ranks = _ranks(spark, tables_dir, ranks)
    n = ranks.count()
    fresh = ranks.select("id", F.round(F.col("rank") * n, 6).alias("score"))
    saved = prior_ranks_latest(spark, tables_dir).select(
        "run_id", "iteration", F.col("page_id").alias("id"), "rank")
    both = saved.join(fresh, "id", "left")
    runs = both.groupBy("run_id").agg(
        F.max("iteration").alias("iteration"), F.count("score").alias("common_pages"))
    common = both.where(F.col("score").isNotNull())
    placed = (common
              .join(mean_positions(common, "run_id", "score").withColumnRenamed("position", "a"),
                    ["run_id", "score"])
              .join(mean_positions(common, "run_id", "rank").withColumnRenamed("position", "b"),
                    ["run_id", "rank"]))
    agreement = placed.groupBy("run_id").agg(F.try_divide(
        F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")).alias("rank_correlation"))
    top = web.top_by_rank(fresh.withColumnRenamed("score", "rank"), k).select("id")
    overlap = top_per_group(saved, "run_id", k).join(top, "id").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("top_overlap"))
    return runs.join(agreement, "run_id", "left").join(overlap, "run_id", "left").select(
        "run_id", "iteration", "common_pages", "rank_correlation",
        F.coalesce("top_overlap", F.lit(0)).alias("top_overlap"))


def host_rank_flow(spark: SparkSession, tables_dir: str, ranks: DataFrame | None = None) -> DataFrame:
    """``(src_host, dst_host, leaves, links, flow)``: the rank that hosts pass on over their links.

    Every link carries an equal part of its page's rank. ``leaves`` marks rank that leaves the crawl:
    over links without a known target, and all rank of pages without links. Links are summed per
    host and target page before the targets' hosts are looked up, so a hub costs one row per host.
    """
    edges = web.web_edges(spark, tables_dir)
    hosts = page_hosts(spark, tables_dir)
    degrees = graph.out_degrees(edges).select("id", "out_degree")
    sources = (_ranks(spark, tables_dir, ranks).join(degrees, "id", "left").join(hosts, "id", "left")
               .select(F.col("id").alias("src"), F.col("host").alias("src_host"), "rank", "out_degree"))
    part = (F.col("rank") / F.col("out_degree")).alias("flow")
    sent = edges.join(sources, "src").select("src_host", "dst", F.lit(1).alias("links"), part)
    unlinked = sources.where(F.col("out_degree").isNull()).select(
        "src_host", F.lit(None).cast("bigint").alias("dst"), F.lit(0).alias("links"), F.col("rank").alias("flow"))
    sums = F.sum("links").alias("links"), F.sum("flow").alias("flow")
    by_page = sent.unionByName(unlinked).groupBy("src_host", "dst").agg(*sums)
    targets = hosts.select(F.col("id").alias("dst"), F.col("host").alias("dst_host"))
    return by_page.join(targets, "dst", "left").groupBy(
        "src_host", "dst_host", F.col("dst").isNull().alias("leaves")).agg(*sums)


def crawl_frontier_job(spark: SparkSession, tables_dir: str, output: str | None = None,
                       ranks: DataFrame | None = None) -> DataFrame:
    """Write the crawler's fetch queue: ``(id, url, rank)`` of pages never fetched, highest rank first.

    A page without a row in the page table is fetched by the URL that most links to it carry, the
    smallest of equals; without any web address among them its ``url`` is null.
    """
    pages = tables.web_pages(spark, tables_dir, ["page_id", "url", "fetched_at"])
    known = pages.groupBy(F.col("page_id").alias("id")).agg(
        F.min("url").alias("url"), F.max("fetched_at").alias("fetched_at"), F.lit(True).alias("known"))
    links = tables.page_links(spark, tables_dir, ["link_id", "dst_id", "dst_url"])
    named = links.where(F.col("dst_id").isNotNull() & F.col("dst_url").isNotNull()).groupBy("link_id").agg(
        F.first("dst_id").alias("id"), F.first("dst_url").alias("dst_url"))
    counts = named.groupBy("id", link_target_url(F.col("dst_url")).alias("target")).count()
    targets = counts.where(F.col("target").isNotNull()).groupBy("id").agg(
        F.min(F.struct(-F.col("count"), "target"))["target"].alias("target"))
    waiting = _ranks(spark, tables_dir, ranks).join(known, "id", "left").where(F.col("fetched_at").isNull())
    url = F.when(F.col("known"), normalise_url(F.col("url"))).otherwise(F.col("target"))
    queue = waiting.join(targets, "id", "left").select("id", url.alias("url"), "rank")
    output = output or new_folder(spark, "frontier")
    queue.orderBy(F.desc("rank"), "id").write.parquet(output)
    return spark.read.parquet(output)


def link_target_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(link_id, id, found_at, fetched_at, http_status, failing_since)`` for every link to a page.

    The last three tell what was known of the target when the link was found: its latest fetch by then and,
    if that failed, since when it had been failing. They are null where it had not been fetched yet. Each
    page's fetches travel as one list, so a page that very many links point to can be split over tasks.
    """
    pages = tables.web_pages(spark, tables_dir, ["page_id", "fetched_at", "http_status"])
    known = fetches.failing_since(fetches.fetches(pages)).groupBy(F.col("page_id").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("fetched_at", "http_status", "failing_since"))).alias("history"))
    links = tables.page_links(spark, tables_dir, ("link_id", "dst_id", "found_at")).where(F.col("dst_id").isNotNull())
    links = links.groupBy("link_id").agg(F.first("dst_id").alias("id"), F.first("found_at").alias("found_at"))
    by_then = F.filter("history", lambda fetch: fetch["fetched_at"] <= F.col("found_at"))
    return links.join(known, "id", "left").withColumn("last", F.try_element_at(by_then, F.lit(-1))).select(
        "link_id", "id", "found_at", "last.fetched_at", "last.http_status", "last.failing_since")
