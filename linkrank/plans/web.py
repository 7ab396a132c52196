"""The crawled web graph: its edge and vertex tables, their shape, one ranking round and full runs.

The graph is built from two tables:

* ``page_links`` -- one row per link found on a page; load retries repeat rows whole, so the edge
  table keeps one row per ``link_id``. A link whose target is outside the crawl (null ``dst_id``)
  still counts toward its page's out-degree and sends its share to the dangling mass.
* ``web_pages`` -- the pages the crawler knows; a page may have several rows (re-fetches).

The vertex set V is every declared page plus every page a link starts at or points to; N = |V|.
"""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank import ALPHA
from linkrank.operators import graph, regions, steps, structure, updates
from linkrank.operators.rank import RankRun, print_round, rank_pages
from linkrank.session import is_complete, list_children, new_folder, path_exists, write_text_file
from linkrank.sources import tables

ROUNDS = 10
CONVERGENCE_TOLERANCE = 1e-6
CONVERGENCE_MAX_ROUNDS = 100


# ---------------------------------------------------------------- graph tables


def web_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge table ``(link_id, src, dst)``: one row per distinct ``link_id``."""
    return graph.dedupe_links(tables.page_links(spark, tables_dir))


def declared_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id)`` for every row of the page table (repeats allowed)."""
    return tables.web_pages(spark, tables_dir, ["page_id"]).select(F.col("page_id").alias("id"))


def web_graph_edges(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Load the crawl links into the edge table the ranking reads, and store it.

    Checks ``page_links`` against its declared schema, keeps one row per ``link_id`` and writes
    the result as Parquet to ``output`` (default: a new folder under the work folder). Returns the
    stored table ``(link_id, src, dst)``.
    """
    output = output or new_folder(spark, "web-edges")
    web_edges(spark, tables_dir).write.parquet(output)
    return spark.read.parquet(output)


def web_vertex_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, declared)`` for every vertex of the web graph."""
    return graph.vertex_set(web_edges(spark, tables_dir), declared_pages(spark, tables_dir))


def web_out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, out_degree, null_links)`` per page with at least one link."""
    return graph.out_degrees(web_edges(spark, tables_dir))


def web_dangling_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, dangling_fraction)`` for pages that send rank out of the graph."""
    edges = web_edges(spark, tables_dir)
    vertices = graph.vertex_set(edges, declared_pages(spark, tables_dir))
    return graph.dangling_pages(vertices, graph.out_degrees(edges))


def web_graph_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row describing the web graph's size, repeats, self-links and dangling pages."""
    edges = web_edges(spark, tables_dir)
    vertices = graph.vertex_set(edges, declared_pages(spark, tables_dir))
    return graph.graph_profile(vertices, edges)


def web_in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, in_links, in_sources)`` for every vertex, zeros included."""
    edges = web_edges(spark, tables_dir)
    vertices = graph.vertex_set(edges, declared_pages(spark, tables_dir))
    return graph.in_degrees(vertices, edges)


def web_undeclared_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, in_links, out_links)`` for ids that links mention but the page table lacks."""
    edges = web_edges(spark, tables_dir)
    vertices = graph.vertex_set(edges, declared_pages(spark, tables_dir))
    undeclared = vertices.where(~F.col("declared")).select("id")
    inbound = edges.where(F.col("dst").isNotNull()).groupBy(F.col("dst").alias("id")).agg(
        F.count(F.lit(1)).alias("in_links")
    )
    outbound = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_links"))
    return (
        undeclared.join(inbound, "id", "left")
        .join(outbound, "id", "left")
        .select(
            "id",
            F.coalesce("in_links", F.lit(0)).alias("in_links"),
            F.coalesce("out_links", F.lit(0)).alias("out_links"),
        )
    )


def web_bow_tie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, region)``: each page's place around the core in which rank circulates."""
    links, vertices = _stored_graph(spark, tables_dir, "bow-tie")
    return regions.bow_tie(links.where(F.col("dst").isNotNull()), vertices)


def _stored_graph(spark: SparkSession, tables_dir: str, label: str) -> tuple[DataFrame, DataFrame]:
    """The web's distinct links ``(src, dst)`` and its vertices ``(id)``, written once to the work folder."""
    folder = new_folder(spark, label)
    graph.link_pairs(web_edges(spark, tables_dir)).select("src", "dst").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    graph.vertex_set(links, declared_pages(spark, tables_dir)).select("id").write.parquet(f"{folder}/vertices")
    return links, spark.read.parquet(f"{folder}/vertices")


def web_page_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, triangles, clustering)``: link triangles around each page, and how closely its neighbours are linked."""
    return structure.triangles(*_stored_graph(spark, tables_dir, "web-triangles"))


def web_page_cores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, neighbours, core)``: core numbers, which are high in dense knots of pages such as link farms."""
    return structure.core_numbers(*_stored_graph(spark, tables_dir, "web-cores"))


def web_harmonic_centrality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, centrality)``: how close each page is to all pages from which links lead to it, estimated."""
    return structure.harmonic_centrality(*_stored_graph(spark, tables_dir, "web-centrality"))


PAGE_COLUMNS = ("url", "host_id", "first_seen", "fetched_at", "http_status")


def latest_pages(pages: DataFrame, columns: tuple[str, ...] = PAGE_COLUMNS) -> DataFrame:
    """One row per page: its latest fetch, or a never-fetched row when it has no fetch.

    A single aggregation: the maximum of a struct led by ``fetched_at`` picks the latest fetch,
    and nulls sort lowest, so a never-fetched row only wins when nothing was fetched. Only
    ``fetched_at`` and the wanted ``columns`` are read.
    """
    best = F.max(F.struct("fetched_at", *(c for c in columns if c != "fetched_at"))).alias("best")
    return pages.groupBy("page_id").agg(best).select(
        "page_id", *(F.col(f"best.{c}").alias(c) for c in columns)
    )


def web_pages_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page table reduced to one current row per page."""
    return latest_pages(tables.web_pages(spark, tables_dir))


# ---------------------------------------------------------------- one round, step by step


def _graph(spark, tables_dir):
    edges = web_edges(spark, tables_dir)
    vertices = graph.vertex_set(edges, declared_pages(spark, tables_dir)).select("id")
    return edges, vertices, vertices.count()


def web_uniform_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, rank)`` with every vertex at 1/N."""
    _, vertices, n = _graph(spark, tables_dir)
    return steps.uniform_ranks(vertices, n)


def _uniform_shares(spark, tables_dir):
    edges, vertices, n = _graph(spark, tables_dir)
    ranks = steps.uniform_ranks(vertices, n)
    degrees = graph.out_degrees(edges)
    return edges, vertices, n, ranks, degrees, steps.link_shares(edges, ranks, degrees)


def web_link_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(link_id, src, dst, share)``: the uniform start split evenly over each page's links."""
    shares = _uniform_shares(spark, tables_dir)[-1]
    return shares.select("link_id", "src", "dst", "share")


def web_inflow_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, inflow)`` per linked-to page, one round from the uniform start."""
    return steps.inflow_sum(_uniform_shares(spark, tables_dir)[-1])


def web_inflow_all_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, inflow)`` for every vertex, 0.0 where nothing flows in."""
    _, vertices, _, _, _, shares = _uniform_shares(spark, tables_dir)
    return steps.fill_unlinked(steps.inflow_sum(shares), vertices)


def web_damped_ranks(spark: SparkSession, tables_dir: str, alpha: float = ALPHA) -> DataFrame:
    """``(id, rank)`` after damping one round's inflow, before dangling mass is spread."""
    _, vertices, n, _, _, shares = _uniform_shares(spark, tables_dir)
    inflow = steps.fill_unlinked(steps.inflow_sum(shares), vertices)
    return steps.apply_damping(inflow, n, alpha)


def web_dangling_mass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the rank that leaves the graph in one round from the uniform start."""
    _, _, _, ranks, degrees, _ = _uniform_shares(spark, tables_dir)
    return steps.dangling_mass(ranks, degrees)


# ---------------------------------------------------------------- full runs


def rank_web(spark: SparkSession, tables_dir: str, rounds: int = ROUNDS, **options) -> RankRun:
    """Rank the web graph; ``options`` go to :func:`~linkrank.operators.rank.rank_pages`."""
    return rank_pages(
        web_edges(spark, tables_dir), rounds, vertices=declared_pages(spark, tables_dir), **options
    )


def web_rank_one_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, rank)`` after one full round from the uniform start."""
    return rank_web(spark, tables_dir, 1).ranks


def web_rank_job(spark: SparkSession, tables_dir: str, output: str | None = None,
                 store: str | None = None, rounds: int = ROUNDS) -> DataFrame:
    """Rank every page for 10 rounds from the raw tables and store the rank table.

    Writes the edge table, then ranks it; every finished round is stored under ``store`` so a
    stopped run resumes from its last round when called again with the same ``store``. The
    dangling mass and rank total of each round are printed. The final ``(id, rank)`` table is
    written to ``output`` and returned from there; a finished run called again returns it as it is.
    """
    store = store or new_folder(spark, "web-rank")
    edges = _stored_once(spark, f"{store}/edge_table", lambda: web_edges(spark, tables_dir))
    run = rank_pages(
        edges, rounds, vertices=declared_pages(spark, tables_dir),
        store=f"{store}/rounds", resume=True, on_round=print_round,
    )
    if output is None:
        return _stored_once(spark, f"{store}/ranks-{rounds}", lambda: run.ranks)
    claim = f"{store}/output-{rounds}-{zlib.crc32(output.encode()):08x}"
    if not path_exists(spark, claim):
        if path_exists(spark, output):
            raise FileExistsError(f"{output} exists and is not the output of {store}")
        write_text_file(spark, claim, output)
    if not is_complete(spark, output):
        if any(not name.startswith(("_", ".")) for name in list_children(spark, output)):
            raise FileExistsError(f"{output} is half written: name another output")
        run.ranks.write.mode("append").parquet(output)
    return spark.read.parquet(output)


def _stored_once(spark: SparkSession, folder: str, table) -> DataFrame:
    """The table an earlier call wrote under ``folder``, or else ``table()``, written there now.

    Every attempt writes a folder of its own, so one that was stopped is not in the way.
    """
    for attempt in list_children(spark, folder):
        if is_complete(spark, f"{folder}/{attempt}"):
            return spark.read.parquet(f"{folder}/{attempt}")
    path = f"{folder}/{uuid.uuid4().hex[:8]}"
    table().write.parquet(path)
    return spark.read.parquet(path)


def web_rank_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per round: N, dangling mass going in, rank total coming out."""
    return rank_web(spark, tables_dir).trace()


def web_rank_fixed_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10 rounds with the dangling mass summed in fixed point (terms truncated to 1e-9)."""
    return rank_web(spark, tables_dir, mass_scale=steps.FIXED_POINT_SCALE).ranks


def web_rank_until_converged(spark: SparkSession, tables_dir: str,
                             tolerance: float = CONVERGENCE_TOLERANCE,
                             max_rounds: int = CONVERGENCE_MAX_ROUNDS) -> DataFrame:
    """Rank until the total absolute change of a round drops below ``tolerance``.

    Returns ``(id, rank, rounds)``; each round's change and dangling mass are printed.
    """
    run = rank_web(spark, tables_dir, max_rounds, tolerance=tolerance, on_round=print_round)
    return run.ranks.withColumn("rounds", F.lit(run.rounds))


def web_rank_convergence_trace(spark: SparkSession, tables_dir: str,
                               tolerance: float = CONVERGENCE_TOLERANCE,
                               max_rounds: int = CONVERGENCE_MAX_ROUNDS) -> DataFrame:
    """Per round of the run to convergence: ``(iteration, dangling_mass, total_mass, delta)``.

    ``delta`` is the total absolute change of the round; the last row is the first round whose
    change fell below ``tolerance`` (or round ``max_rounds``).
    """
    run = rank_web(spark, tables_dir, max_rounds, tolerance=tolerance)
    rows = [(r.iteration, r.dangling_mass, r.total_mass, r.delta) for r in run.reports]
    return spark.createDataFrame(
        rows, "iteration int, dangling_mass double, total_mass double, delta double"
    )


def latest_prior(prior: DataFrame) -> DataFrame:
    """Per run, the rows of its highest saved iteration; writer retries count once.

    The last iterations come as one map with an entry per run, so the saved ranks are filtered
    where they are read and never gathered by run.
    """
    top = prior.groupBy("run_id").agg(F.max("iteration").alias("iteration"))
    last = top.agg(F.map_from_entries(F.collect_list(F.struct("run_id", "iteration")))).scalar()
    return (
        prior.where(F.col("iteration") == F.try_element_at(last, F.col("run_id")))
        .groupBy("run_id", "page_id")
        .agg(
            F.first("iteration").alias("iteration"),
            F.first("rank").alias("rank"),
            F.first("saved_at").alias("saved_at"),
        )
        .select("run_id", "page_id", "iteration", "rank", "saved_at")
    )


def web_rank_resume(spark: SparkSession, tables_dir: str, run_id: str = "rk-2026-12-08",
                    rounds: int = 5) -> DataFrame:
    """Continue from the last saved round of an earlier run (ranks used as given)."""
    start = latest_prior(tables.prior_ranks(spark, tables_dir)).where(F.col("run_id") == run_id)
    run = rank_web(spark, tables_dir, rounds,
                   initial=start.select(F.col("page_id").alias("id"), "rank"))
    return run.ranks


def web_rank_as_of(spark: SparkSession, tables_dir: str,
                   cutoff: str = "2026-12-01 00:00:00") -> DataFrame:
    """Rank the graph as it stood at ``cutoff`` (UTC): links found and pages seen before it."""
    at = F.lit(f"{cutoff} UTC").cast("timestamp")
    links = tables.page_links(spark, tables_dir, ("link_id", "src_id", "dst_id", "found_at"))
    edges = graph.dedupe_links(links.where(F.col("found_at") < at))
    pages = tables.web_pages(spark, tables_dir, ["page_id", "first_seen"]).where(
        F.col("first_seen") < at
    )
    run = rank_pages(edges, ROUNDS, vertices=pages.select(F.col("page_id").alias("id")))
    return run.ranks


def web_rank_update_job(spark: SparkSession, tables_dir: str, cutoff: str = "2026-12-31 00:00:00",
                        store: str | None = None) -> DataFrame:
    """Bring long-run ranks up to date after the links loaded since ``cutoff`` (UTC): ``(id, old_rank, rank)``.

    The graph as it was before ``cutoff`` is ranked first, unless ``store`` holds it already. The update
    starts from those ranks and works only on pages whose rank is still off. It becomes the newest version in
    ``store``. ``old_rank`` is null for pages new to the graph.
    """
    store = store or new_folder(spark, "rank-updates")
    at = F.lit(f"{cutoff} UTC").cast("timestamp")
    links = tables.page_links(spark, tables_dir, ("link_id", "src_id", "dst_id", "loaded_at"))
    pages = tables.web_pages(spark, tables_dir, ["page_id", "first_seen"]).withColumnRenamed("page_id", "id")
    if updates.newest_version(spark, store) is None:
        updates.take_in(store, graph.dedupe_links(links.where(F.col("loaded_at") < at)), pages.where(F.col("first_seen") < at))
    before = updates.long_run_ranks(spark, store).withColumnRenamed("rank", "old_rank")
    after = updates.take_in(store, graph.dedupe_links(links.where(F.col("loaded_at") >= at)), pages)
    return after.join(before, "id", "left").select("id", "old_rank", "rank")


def web_ranked_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, out_links, rank)`` for every vertex after the 10-round run."""
    return rank_web(spark, tables_dir).adjacency()


def top_by_rank(ranks: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest ranks (ties by id) with ``position`` 1..k.

    ``orderBy().limit()`` plans as a distributed top-k: each task keeps its own best ``k`` rows
    and only those reach the final merge, so the window below sees at most ``k`` rows.
    """
    top = ranks.orderBy(F.desc("rank"), F.asc("id")).limit(k)
    order = Window.orderBy(F.desc("rank"), F.asc("id"))
    return top.withColumn("position", F.row_number().over(order))
