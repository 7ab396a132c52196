"""The pieces of one ranking round, as DataFrame operators.

For a vertex set V of size N, damping ``alpha`` and ranks r:

* ``share(u -> v) = r(u) / out(u)``, where ``out(u)`` counts all of u's edges, null targets too;
* ``inflow(v) = sum of shares over edges u -> v``;
* ``D = sum of shares on null-target edges + r(u) of every vertex without edges`` (dangling mass);
* ``r'(v) = (1 - alpha) / N + alpha * inflow(v) + alpha * D / N``.

The iterative loop in :mod:`linkrank.operators.rank` runs exactly these steps on a prepared,
pre-partitioned copy of the edges; the functions here also serve the one-round reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank import ALPHA

FIXED_POINT_SCALE = 10**9
"""Units per rank in fixed-point sums: ranks are truncated to multiples of 1e-9."""


def teleport(n: int, alpha: float = ALPHA) -> float:
    """The rank every vertex receives from random jumps, ``(1 - alpha) / N``."""
    return (1.0 - alpha) / n if n else 0.0


def uniform_ranks(vertices: DataFrame, n: int | None = None) -> DataFrame:
    """``(id, rank)`` with every vertex at ``1/N``. An empty vertex set gives no rows."""
    n = vertices.count() if n is None else n
    return vertices.select("id", F.lit(1.0 / n if n else 0.0).alias("rank"))


def link_shares(edges: DataFrame, ranks: DataFrame, degrees: DataFrame) -> DataFrame:
    """One share per edge: ``rank(src) / out_degree(src)``; the edge's other columns are kept."""
    src_info = ranks.select(F.col("id").alias("src"), "rank").join(
        degrees.select(F.col("id").alias("src"), "out_degree"), "src"
    )
    return edges.join(src_info, "src").withColumn(
        "share", F.col("rank") / F.col("out_degree")
    ).drop("rank", "out_degree")


def inflow_sum(shares: DataFrame) -> DataFrame:
    """``(id, inflow)``: shares summed per non-null target (partial aggregation before shuffle)."""
    return (
        shares.where(F.col("dst").isNotNull())
        .groupBy(F.col("dst").alias("id"))
        .agg(F.sum("share").alias("inflow"))
    )


def fill_unlinked(inflow: DataFrame, vertices: DataFrame) -> DataFrame:
    """``(id, inflow)`` for every vertex, 0.0 where nothing flows in.

    Written as a union and one aggregation instead of an outer join: the vertex rows and the
    inflow rows meet in a single shuffle on ``id``.
    """
    rows = vertices.select("id", F.lit(True).alias("is_vertex"), F.lit(0.0).alias("inflow"))
    rows = rows.unionByName(
        inflow.select("id", F.lit(False).alias("is_vertex"), F.col("inflow"))
    )
    return (
        rows.groupBy("id")
        .agg(F.max("is_vertex").alias("is_vertex"), F.sum("inflow").alias("inflow"))
        .where(F.col("is_vertex"))
        .select("id", "inflow")
    )


def damped(inflow: Column, n: int, alpha: float = ALPHA) -> Column:
    """``(1 - alpha)/N + alpha * inflow`` as a column expression."""
    return F.lit(teleport(n, alpha)) + F.lit(alpha) * inflow


def apply_damping(inflow_all: DataFrame, n: int, alpha: float = ALPHA) -> DataFrame:
    """``(id, rank)`` before the dangling mass is spread: teleport share plus damped inflow."""
    return inflow_all.select("id", damped(F.col("inflow"), n, alpha).alias("rank"))


def dangling_term(rank: Column, out_degree: Column, null_links: Column) -> Column:
    """Rank a vertex sends out of the graph: all of it without edges, else its null-link shares."""
    return F.when(out_degree == 0, rank).otherwise(rank / out_degree * null_links)


def dangling_units(rank: Column, out_degree: Column, null_links: Column,
                   scale: int = FIXED_POINT_SCALE) -> Column:
    """The dangling term in fixed point: each null-link share (or whole rank) truncated to units."""
    return F.when(out_degree == 0, F.floor(rank * F.lit(float(scale)))).otherwise(
        null_links * F.floor(rank / out_degree * F.lit(float(scale)))
    ).cast("bigint")


def dangling_mass(ranks: DataFrame, degrees: DataFrame) -> DataFrame:
    """One row ``dangling_mass``: the rank that leaves the graph in one round; 0.0 if none."""
    joined = ranks.select("id", "rank").join(degrees, "id", "left")
    term = dangling_term(
        F.col("rank"), F.coalesce("out_degree", F.lit(0)), F.coalesce("null_links", F.lit(0))
    )
    return joined.agg(F.coalesce(F.sum(term), F.lit(0.0)).alias("dangling_mass"))


def fixed_units(value: Column, scale: int = FIXED_POINT_SCALE) -> Column:
    """``floor(value * scale)`` as a 64-bit integer."""
    return F.floor(value * F.lit(float(scale))).cast("bigint")


def fixed_point_mass(df: DataFrame, column: str = "rank", scale: int = FIXED_POINT_SCALE,
                     by: list[str] | None = None) -> DataFrame:
    """Sum ``column`` in fixed point: each value truncated to ``1/scale`` units, then added.

    Integer addition makes the total independent of row order; truncation makes it never exceed
    the exact sum. Output ``units`` (BIGINT) and ``total_mass = units / scale``.
    """
    grouped = df.groupBy(*by) if by else df.groupBy()
    out = grouped.agg(F.coalesce(F.sum(fixed_units(F.col(column), scale)), F.lit(0)).alias("units"))
    return out.withColumn("total_mass", F.col("units") / F.lit(float(scale)))


def with_dummy_page(ranks: DataFrame) -> DataFrame:
    """Append the dummy page ``(0, 0.0)`` that the text formats use as the target of lost rank.

    A real page with id 0 fails the job, since it could not be told from the dummy page.
    """
    spark = ranks.sparkSession
    dummy = spark.createDataFrame([(0, 0.0)], "id bigint, rank double")
    page = F.col("id").cast("bigint")
    checked = F.when(page == 0, F.raise_error(F.lit("page id 0 is reserved for the dummy page"))).otherwise(page)
    return ranks.select(checked.alias("id"), "rank").unionByName(dummy)
