"""Graph-shape operators over an edge table ``(src, dst)`` and a vertex table ``(id, ...)``.

Conventions used throughout the package:

* An edge with a null ``dst`` leaves the graph (the "dummy page"). It counts toward its source's
  out-degree and sends that share of the source's rank to the dangling mass.
* Repeated edges and self-links count, once per occurrence.
* The vertex set is the declared vertices plus every non-null edge endpoint.

Every aggregation here is a plain ``groupBy``, so Spark aggregates partially before the shuffle:
a hub page that draws a large share of all links is reduced to one row per map task before its
rows meet in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_links(links: DataFrame) -> DataFrame:
    """Edge table from raw crawl links: one row per ``link_id`` (load retries repeat rows whole).

    Input columns ``link_id, src_id, dst_id``; output ``link_id, src, dst``.
    """
    return (
        links.groupBy("link_id")
        .agg(F.first("src_id").alias("src"), F.first("dst_id").alias("dst"))
        .select("link_id", "src", "dst")
    )


def vertex_set(edges: DataFrame, declared: DataFrame | None = None) -> DataFrame:
    """Distinct vertex ids ``(id, declared)``: declared ids plus all non-null edge endpoints.

    ``declared`` holds a column ``id`` (repeats allowed); ``declared`` in the output is true when
    the id is among them.
    """
    parts = [
        edges.select(F.col("src").alias("id"), F.lit(False).alias("declared")),
        edges.where(F.col("dst").isNotNull()).select(
            F.col("dst").alias("id"), F.lit(False).alias("declared")
        ),
    ]
    if declared is not None:
        parts.append(declared.select(F.col("id"), F.lit(True).alias("declared")))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("id").agg(F.max("declared").alias("declared"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """``(id, out_degree, null_links)`` for every source with at least one edge."""
    return edges.groupBy(F.col("src").alias("id")).agg(
        F.count(F.lit(1)).alias("out_degree"),
        F.count_if(F.col("dst").isNull()).alias("null_links"),
    )


def dangling_pages(vertices: DataFrame, degrees: DataFrame) -> DataFrame:
    """Vertices that send rank out of the graph, with the fraction that leaves.

    A vertex without edges sends all of it (1.0); one with some null-target edges sends
    ``null_links / out_degree``. Vertices whose edges all have a target are left out.
    """
    joined = vertices.select("id").join(degrees, "id", "left")
    fraction = (
        F.when(F.col("out_degree").isNull(), F.lit(1.0))
        .otherwise(F.col("null_links") / F.col("out_degree"))
    )
    return joined.select("id", fraction.alias("dangling_fraction")).where(
        F.col("dangling_fraction") > 0
    )


def link_pairs(edges: DataFrame) -> DataFrame:
    """``(src, dst, links)``: each distinct pair with its multiplicity (null targets kept).

    Rows that already stand for several links say how many in a column ``links``.
    """
    links = F.sum("links") if "links" in edges.columns else F.count(F.lit(1))
    return edges.groupBy("src", "dst").agg(links.alias("links"))


def in_degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, in_links, in_sources)`` for every vertex; zero for vertices nobody links to.

    Counting distinct sources goes through the distinct ``(dst, src)`` pairs first, so a hub's
    sources are spread over many tasks by the pair hash instead of meeting in one.
    """
    pairs = link_pairs(edges.where(F.col("dst").isNotNull()))
    per_dst = pairs.groupBy(F.col("dst").alias("id")).agg(
        F.sum("links").alias("in_links"), F.count(F.lit(1)).alias("in_sources")
    )
    return vertices.select("id").join(per_dst, "id", "left").select(
        "id",
        F.coalesce("in_links", F.lit(0)).cast("bigint").alias("in_links"),
        F.coalesce("in_sources", F.lit(0)).cast("bigint").alias("in_sources"),
    )


def graph_profile(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """One row describing the graph's shape before ranking.

    Columns: ``vertices, edges, null_links, distinct_edges, self_links, dangling, no_in_links,
    max_out_degree``. Built as one plan: pair counts, per-source totals, a join onto the vertices
    and a final one-row aggregate.
    """
    pairs = link_pairs(edges)
    per_src = pairs.groupBy(F.col("src").alias("id")).agg(
        F.sum("links").alias("out_degree"),
        F.sum(F.when(F.col("dst").isNull(), F.col("links")).otherwise(0)).alias("null_links"),
        F.sum(F.when(F.col("dst") == F.col("src"), F.col("links")).otherwise(0)).alias("self_links"),
        F.count(F.lit(1)).alias("distinct_pairs"),
    )
    linked_to = pairs.where(F.col("dst").isNotNull()).select(F.col("dst").alias("id")).distinct()
    per_vertex = (
        vertices.select("id")
        .join(per_src, "id", "left")
        .join(linked_to.withColumn("has_in", F.lit(True)), "id", "left")
    )
    return per_vertex.agg(
        F.count(F.lit(1)).alias("vertices"),
        F.coalesce(F.sum("out_degree"), F.lit(0)).cast("bigint").alias("edges"),
        F.coalesce(F.sum("null_links"), F.lit(0)).cast("bigint").alias("null_links"),
        F.coalesce(F.sum("distinct_pairs"), F.lit(0)).cast("bigint").alias("distinct_edges"),
        F.coalesce(F.sum("self_links"), F.lit(0)).cast("bigint").alias("self_links"),
        F.count_if(F.col("out_degree").isNull()).alias("dangling"),
        F.count_if(F.col("has_in").isNull()).alias("no_in_links"),
        F.coalesce(F.max("out_degree"), F.lit(0)).cast("bigint").alias("max_out_degree"),
    )


def adjacency_edges(adjacency: DataFrame) -> DataFrame:
    """Unnest adjacency records ``(id, out_links, ...)`` into an edge multiset ``(src, dst)``.

    Each list entry gives one edge, repeats kept; a null entry is a link out of the graph; an
    empty list becomes one such link, so the record still sends its whole rank to the dangling
    mass.
    """
    links = F.when(F.size("out_links") > 0, F.col("out_links")).otherwise(
        F.array(F.lit(None).cast(adjacency.schema["out_links"].dataType.elementType))
    )
    return adjacency.select(F.col("id").alias("src"), F.explode(links).alias("dst"))


def ranked_adjacency(state: DataFrame, pairs: DataFrame) -> DataFrame:
    """Adjacency records ``(id, out_links, rank)`` for every vertex of ``state`` (id, null_links, rank).

    ``out_links`` holds one entry per link of ``pairs`` (see :func:`link_pairs`), repeats included,
    sorted, with a null for every link out of the graph at the end; it is empty for a vertex without
    links. Spark gathers each list after a shuffle on ``src``, where repeats still are one row.
    """
    elem = pairs.schema["dst"].dataType.simpleString()
    lists = pairs.where(F.col("dst").isNotNull()).groupBy(F.col("src").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("dst", "links"))).alias("linked"))
    repeated = F.flatten(F.transform("linked", lambda x: F.array_repeat(x["dst"], x["links"].cast("int"))))
    out_links = F.concat(F.coalesce(repeated, F.array().cast(f"array<{elem}>")),
                         F.array_repeat(F.lit(None).cast(elem), F.col("null_links").cast("int")))
    return state.join(lists, "id", "left").select("id", out_links.alias("out_links"), "rank")
