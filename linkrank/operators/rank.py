"""The iterative ranking loop.

One call ranks any edge table for a fixed number of rounds (or until the ranks stop moving) and
returns the final ``(id, rank)`` table plus a per-round report.

How a run is laid out, and why:

* **Prepared once.** The vertex table ``(id, out_degree, null_links, buckets)`` and the link table
  ``(src, salt, dst, links)`` are written to the run's store. ``links`` is the number of
  ``src -> dst`` edges, so repeated links collapse into one row carrying their multiplicity.
  The link table is read back, hash-partitioned on its source key and persisted: later rounds
  never shuffle it again, only the much smaller rank vector moves.
* **Text ids are numbered.** Rounds then shuffle and store numbers; the table ``names`` leads back to the text.
* **Hot sources are split.** A source with more than ``split_links`` distinct targets spreads its
  links over ``buckets`` salt values (by a hash of the target), and its rank row is replicated
  once per bucket before the join, so no single task holds one page's whole link list.
* **One round = one Spark job.** Shares come from a merge join: the rank rows (one per source and
  salt) are shuffled to the link table's partitioning and sorted, which can spill. The persisted link
  rows are partitioned and sorted already, so no round moves or sorts them. Shares
  are summed by target (partially before the shuffle, so a hub that draws a tenth of all links costs
  one row per map task) and then joined to the vertex rows. ``observe`` collects the next round's
  dangling mass, the rank total and the change since the previous round in that same job.
* **Lineage is cut every round.** Each round is written to the store and the next round reads it
  back, so the plan stays the same size at any round count and a lost executor's work is
  recomputed from the last stored round only.
* **Resumable.** Every attempt to prepare a run has a folder of its own, and ``_run.json``, written
  last, names the one that counts. Each stored round lies in its own folder with Spark's ``_SUCCESS``
  marker. A run started with ``resume=True`` on an existing store continues after its last complete
  round; whatever was only partly written is ignored, never deleted.
"""

from __future__ import annotations

import json
import logging
import math
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from linkrank import ALPHA
from linkrank.operators import graph, steps
from linkrank.session import (
    folder_bytes,
    is_complete,
    list_children,
    new_folder,
    path_exists,
    read_text_file,
    write_text_file,
)

log = logging.getLogger("linkrank")

DEFAULT_SPLIT_LINKS = 1_000_000
"""Distinct targets per salt bucket before a source's links are split over several tasks."""
LINK_TASK_BYTES = 64 << 20
"""Stored bytes of the link table per task of a round, unless the session asks for more tasks."""


_ROUND_TEMPLATE = """
SELECT v.id, v.out_degree, v.null_links, v.buckets, v.rank AS prev_rank,
       :teleport + :alpha * coalesce(i.inflow, 0.0D) + :spread AS rank
FROM {{prev}} v
LEFT JOIN (
  SELECT /*+ MERGE(s) */ l.dst, sum(s.unit_share * l.links) AS inflow
  FROM {{links}} l
  JOIN (
    SELECT id AS src, rank / out_degree AS unit_share{salt_column}
    FROM {{prev}}
    WHERE out_degree > null_links
  ) s ON {join_condition}
  GROUP BY l.dst
) i ON v.id = i.dst
"""

_ROUND_SQL = _ROUND_TEMPLATE.format(salt_column="", join_condition="l.src = s.src")
"""One round: link shares are summed by target and joined to the vertex rows.

``prev`` is the stored state ``(id, out_degree, null_links, buckets, rank)`` of the previous
round and ``links`` the persisted ``(src, dst, links)`` table. Each sender's rank row is shuffled
to the link partitioning and merged with the sorted links. Shares, by far the most rows, are shuffled
with nothing but their target. The new rank is
``teleport + alpha * inflow + spread``. The round is a single SQL statement so that Spark analyses
its plan once, rather than once per DataFrame step. ``prev`` and ``links`` are names of temporary
views that stay registered for the whole run: dropping a view uncaches the DataFrame behind it, so
they are dropped only after the run has released its persisted tables.
"""

_ROUND_SALTED_SQL = _ROUND_TEMPLATE.format(
    salt_column=", explode(sequence(0, buckets - 1)) AS salt",
    join_condition="l.src = s.src AND l.salt = s.salt",
)
"""The same round for a link table with salt buckets: each rank row is sent once per bucket."""


@dataclass
class RoundReport:
    """What one round measured. ``dangling_mass`` is the mass that went into the round."""

    iteration: int
    n_pages: int
    dangling_mass: float
    total_mass: float
    delta: float | None = None
    dangling_units: int | None = None
    total_units: int | None = None


@dataclass
class RankRun:
    """Result of :func:`rank_pages`."""

    spark: SparkSession
    store: str
    folder: str
    n: int
    rounds: int
    reports: list[RoundReport] = field(default_factory=list)

    def round_path(self, t: int) -> str:
        return _complete_rounds(self.spark, self.folder)[t]

    def state(self, t: int | None = None) -> DataFrame:
        """The stored vertex state after round ``t`` (default: the last round)."""
        t = self.rounds if t is None else t
        return _named(self.spark, self.folder, self.spark.read.parquet(self.round_path(t)))

    @property
    def ranks(self) -> DataFrame:
        """Final ``(id, rank)``."""
        return self.state().select("id", "rank")

    def adjacency(self) -> DataFrame:
        """``(id, out_links, rank)``: every vertex's links, from the run's stored pairs, and its final rank."""
        pairs = self.spark.read.parquet(f"{self.folder}/pairs")
        return graph.ranked_adjacency(self.state().select("id", "null_links", "rank"), pairs)

    def trace(self) -> DataFrame:
        """``(iteration, n_pages, dangling_mass, total_mass)`` per round run in this call."""
        rows = [(r.iteration, r.n_pages, r.dangling_mass, r.total_mass) for r in self.reports]
        return self.spark.createDataFrame(
            rows, "iteration int, n_pages bigint, dangling_mass double, total_mass double"
        )


def _round_name(t: int, attempt: str) -> str:
    return f"round={t:06d}-{attempt}"


def _complete_rounds(spark: SparkSession, store: str) -> dict[int, str]:
    """Round number -> folder, for every round whose write committed."""
    found = {}
    for name in list_children(spark, store):
        if not name.startswith("round="):
            continue
        path = f"{store}/{name}"
        t = int(name[len("round="):].split("-", 1)[0])
        if t not in found and is_complete(spark, path):
            found[t] = path
    return found


def _named(spark: SparkSession, folder: str, state: DataFrame) -> DataFrame:
    """``state`` with text ids again, if the run in ``folder`` numbered them."""
    if not is_complete(spark, f"{folder}/names"):
        return state
    names = spark.read.parquet(f"{folder}/names").select("number", "id")
    return state.withColumnRenamed("id", "number").join(names, "number").select("id", *state.columns[1:])


def _observed_write(df: DataFrame, path: str, metrics: dict, drop: tuple = ()) -> dict:
    """Write ``df`` to ``path`` and return ``metrics`` computed over its rows in the same job."""
    obs = Observation(f"linkrank_{uuid.uuid4().hex[:10]}")
    observed = df.observe(obs, *[expr.alias(name) for name, expr in metrics.items()])
    observed.drop(*drop).write.parquet(path)
    return obs.get


def _state_metrics(mass_scale: int | None, with_delta: bool) -> dict:
    rank, out_deg, nulls = F.col("rank"), F.col("out_degree"), F.col("null_links")
    metrics = {
        "n": F.count(F.lit(1)),
        "total": F.coalesce(F.sum(rank), F.lit(0.0)),
        "dangling": F.coalesce(F.sum(steps.dangling_term(rank, out_deg, nulls)), F.lit(0.0)),
    }
    if mass_scale:
        metrics["dangling_units"] = F.coalesce(
            F.sum(steps.dangling_units(rank, out_deg, nulls, mass_scale)), F.lit(0)
        )
        metrics["total_units"] = F.coalesce(F.sum(steps.fixed_units(rank, mass_scale)), F.lit(0))
    if with_delta:
        metrics["delta"] = F.coalesce(F.sum(F.abs(rank - F.col("prev_rank"))), F.lit(0.0))
    return metrics


def _mass_from(metrics: dict, mass_scale: int | None) -> float:
    if mass_scale:
        return metrics["dangling_units"] / mass_scale
    return metrics["dangling"]


def print_round(report: RoundReport) -> None:
    """Print what a round measured: its rank total, the dangling mass going in, and the change."""
    units = report.total_units
    total = repr(report.total_mass) if units is None else (
        f"{units / steps.FIXED_POINT_SCALE:.9f} ({units} units)")
    change = "" if report.delta is None else f", change {report.delta!r}"
    print(f"round {report.iteration}: total rank {total}, "
          f"dangling mass in {report.dangling_mass!r}{change}")


def _prepare(spark, store, edges, vertices, initial, n, split_links, mass_scale, alpha):
    """Write the pair table, round 0 (and the vertex and link tables where needed) into a new
    folder of ``store``; return the run metadata, which names that folder.

    The edges are reduced once to ``(src, dst, links)`` pairs; everything else is derived from
    that stored table, so the (possibly expensive) edge plan runs a single time.
    """
    attempt = uuid.uuid4().hex[:8]
    name = f"run-{attempt}"
    folder = f"{store}/{name}"
    graph.link_pairs(edges).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    degrees = pairs.groupBy(F.col("src").alias("id")).agg(
        F.sum("links").alias("out_degree"),
        F.sum(F.when(F.col("dst").isNull(), F.col("links")).otherwise(0)).alias("null_links"),
    )
    declared = vertices.select("id") if vertices is not None else None
    ids = graph.vertex_set(pairs, declared).select("id")
    topo = ids.join(degrees, "id", "left").select(
        "id",
        F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
        F.coalesce("null_links", F.lit(0)).cast("bigint").alias("null_links"),
        F.coalesce(
            F.ceil((F.col("out_degree") - F.col("null_links")) / F.lit(float(split_links))),
            F.lit(1),
        ).cast("int").alias("buckets"),
    ).withColumn("buckets", F.greatest(F.lit(1), F.col("buckets")))
    real = pairs.where(F.col("dst").isNotNull())
    numbered = isinstance(pairs.schema["src"].dataType, StringType)
    if numbered:
        # Text ids can be long, and every round shuffles one with each share. Rounds use numbers instead.
        topo.withColumn("number", F.monotonically_increasing_id()).write.parquet(f"{folder}/names")
        names = spark.read.parquet(f"{folder}/names")
        topo = names.select(F.col("number").alias("id"), "out_degree", "null_links", "buckets")
        for end in ("src", "dst"):
            real = real.withColumnRenamed(end, "id").join(names.select("id", F.col("number").alias(end)), "id").drop("id")
        if initial is not None:
            initial = initial.join(names, "id").select(F.col("number").alias("id"), "rank")
    round0 = f"{folder}/{_round_name(0, attempt)}"
    shape = {"n": F.count(F.lit(1)), "max_buckets": F.max("buckets")}
    if initial is None and n is None:
        # The uniform start needs N first: store the vertex table, then round 0 from it.
        found = _observed_write(topo, f"{folder}/vertices", shape)
        topo = spark.read.parquet(f"{folder}/vertices")
        start = topo.withColumn("rank", F.lit(1.0 / found["n"] if found["n"] else 0.0))
        metrics = _observed_write(start, round0, _state_metrics(mass_scale, False))
    else:
        # The start does not depend on the vertex count: round 0 is the vertex table.
        if initial is None:
            start = topo.withColumn("rank", F.lit(1.0 / int(n) if int(n) else 0.0))
        else:
            start = topo.join(
                initial.select("id", F.col("rank").cast("double").alias("rank")), "id", "left"
            ).withColumn("rank", F.coalesce("rank", F.lit(0.0)))
        metrics = _observed_write(start, round0, {**_state_metrics(mass_scale, False), **shape})
        found = metrics
        topo = spark.read.parquet(round0)
    count = int(found["n"])
    n = count if n is None else int(n)
    salted = int(found["max_buckets"] or 1) > 1

    if salted:
        real = real.join(topo.select(F.col("id").alias("src"), "buckets"), "src").select(
            "src",
            F.pmod(F.xxhash64("dst"), F.col("buckets")).cast("int").alias("salt"),
            "dst",
            "links",
        )
    if salted or numbered:
        real.write.parquet(f"{folder}/links")

    meta = {
        "folder": name,
        "n": n,
        "vertex_count": count,
        "salted": salted,
        "links": "links" if salted or numbered else "pairs",
        "alpha": alpha,
        "mass_scale": mass_scale,
        "start_total": metrics["total"],
    }
    write_text_file(spark, f"{store}/_run.json", json.dumps(meta))
    log.info("prepared %d vertices (N=%d) in %s", count, n, folder)
    return meta, metrics


def rank_pages(
    edges: DataFrame,
    iterations: int,
    vertices: DataFrame | None = None,
    initial: DataFrame | None = None,
    alpha: float = ALPHA,
    n: int | None = None,
    mass_scale: int | None = None,
    tolerance: float | None = None,
    store: str | None = None,
    resume: bool = False,
    split_links: int = DEFAULT_SPLIT_LINKS,
    partitions: int | None = None,
    on_round: Callable[[RoundReport], None] | None = None,
) -> RankRun:
    """Rank the vertices of ``edges`` (``src, dst``; null ``dst`` leaves the graph).

    A row of ``edges`` is one link, or as many as its optional column ``links`` says.

    :param iterations: rounds to run (the maximum when ``tolerance`` is given); 0 returns the start.
    :param vertices: optional table with column ``id``; the vertex set is these ids plus all
        non-null edge endpoints.
    :param initial: optional ``(id, rank)`` start, used as given; vertices missing from it start
        at 0 and ids outside the vertex set are ignored. Default: ``1/N`` everywhere.
    :param n: override for N (default: the size of the vertex set).
    :param mass_scale: when set (e.g. ``10**9``), the dangling mass is summed in fixed point,
        each dangling term truncated to ``1/mass_scale`` units.
    :param tolerance: stop after the first round whose total absolute change is below this.
    :param store: folder for the run's tables (default: a new folder under the work folder).
    :param resume: continue the run stored in ``store`` after its last complete round.
    :param split_links: distinct targets per salt bucket for very large out-link lists.
    :param partitions: partitions of the persisted link table (default: by its
        stored size, and the session's shuffle partitions at least).
    :param on_round: called with each :class:`RoundReport` as soon as its round is stored.
    """
    if iterations < 0:
        raise ValueError("iterations must be >= 0")
    if not 0.0 <= alpha <= 1.0:
        raise ValueError("alpha must lie in [0, 1]")
    if split_links < 1:
        raise ValueError("split_links must be >= 1")
    spark = edges.sparkSession
    store = store.rstrip("/") if store else new_folder(spark, "rank")
    known = path_exists(spark, f"{store}/_run.json")
    if known and not resume:
        raise FileExistsError(f"{store} holds a run: resume it or name another store")
    if known:
        meta = json.loads(read_text_file(spark, f"{store}/_run.json"))
        if meta["alpha"] != alpha or meta["mass_scale"] != mass_scale:
            raise ValueError("stored run used other alpha or mass_scale")
        done = _complete_rounds(spark, f"{store}/{meta['folder']}")
        last = max(number for number in done if number <= iterations)
        metrics = spark.read.parquet(done[last]).agg(
            *[e.alias(k) for k, e in _state_metrics(mass_scale, False).items()]
        ).first().asDict()
        log.info("resuming %s after round %d", store, last)
    else:
        meta, metrics = _prepare(
            spark, store, edges, vertices, initial, n, split_links, mass_scale, alpha
        )
        last = 0
    n_value, salted = int(meta["n"]), bool(meta["salted"])
    mass = _mass_from(metrics, mass_scale)
    folder = f"{store}/{meta['folder']}"
    run = RankRun(spark, store, folder, n_value, last)
    if last >= iterations:
        return run

    keys = ["src", "salt"] if salted else ["src"]
    links_path = f"{folder}/{meta['links']}"
    partitions = partitions or max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(folder_bytes(spark, links_path) / LINK_TASK_BYTES),
    )
    links = spark.read.parquet(links_path).where(F.col("dst").isNotNull())
    links = links.repartition(partitions, *keys).sortWithinPartitions(*keys)
    links = links.persist(StorageLevel.MEMORY_AND_DISK)
    prev_path = run.round_path(last)
    state_schema = spark.read.parquet(prev_path).schema
    teleport = steps.teleport(n_value, alpha)
    attempt = uuid.uuid4().hex[:8]
    metric_exprs = _state_metrics(mass_scale, True)
    round_sql = _ROUND_SALTED_SQL if salted else _ROUND_SQL
    views: list[str] = []

    def view(df: DataFrame, label: str) -> str:
        name = f"linkrank_{label}_{uuid.uuid4().hex[:12]}"
        df.createTempView(name)
        views.append(name)
        return name

    try:
        links_view = view(links, "links")
        for t in range(last + 1, iterations + 1):
            prev = spark.read.schema(state_schema).parquet(prev_path)
            spread = alpha * mass / n_value if n_value else 0.0
            new = spark.sql(
                round_sql.format(prev=view(prev, "state"), links=links_view),
                args={"teleport": teleport, "alpha": float(alpha), "spread": spread},
            )
            prev_path = f"{folder}/{_round_name(t, attempt)}"
            found = _observed_write(new, prev_path, metric_exprs, drop=("prev_rank",))
            report = RoundReport(
                iteration=t,
                n_pages=n_value,
                dangling_mass=mass,
                total_mass=found["total"],
                delta=found["delta"],
                dangling_units=metrics.get("dangling_units") if mass_scale else None,
                total_units=found.get("total_units"),
            )
            run.reports.append(report)
            run.rounds = t
            log.info("round %s", json.dumps(asdict(report)))
            if on_round is not None:
                on_round(report)
            metrics = found
            mass = _mass_from(found, mass_scale)
            if tolerance is not None and found["delta"] < tolerance:
                break
    finally:
        links.unpersist()
        for name in views:
            spark.catalog.dropTempView(name)
    return run
