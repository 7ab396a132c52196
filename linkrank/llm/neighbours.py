"""Approximate nearest neighbours by cosine, with a neighbour graph built by NN-descent.

A neighbour of a neighbour is likely a neighbour. Starting from groups of vectors on the same side of
random planes, each round compares all vectors that have a common neighbour and keeps the best links of
each, until hardly any link changes. A query then walks the graph greedily from its own vector: it looks
at the neighbours of the best vectors seen so far until none of them is new.

Both work on the original vectors in double precision, so near copies are told apart however close.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.shared import discard, stored

#: Links kept per vector.
LINKS = 24
#: The graph is finished when a round renews no more than this share of its links.
SETTLED = 0.005
#: Vectors compared at once; longer lists of neighbours are compared in parts.
GROUP = 128
#: New links that each vector takes from one group.
OFFERS = 12
#: Orders by random planes that start the graph.
STARTS = 4
#: Best vectors a query keeps at least; in large tables it keeps the square root of their number.
BEAM = 160
#: Candidates of a query that are scored again at the end, per result asked for.
RESCORED = 8

_LINK = "a long, b long, near double, fresh boolean"


def _unit(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of length 1."""
    if not len(vectors):
        return np.empty((0, 0))
    rows = pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _best_in_group(ids: np.ndarray, rows: np.ndarray, floors: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    near = rows @ rows.T
    np.fill_diagonal(near, -2)
    count = min(count, len(ids) - 1)
    best = np.argpartition(-near, count - 1, axis=1)[:, :count]
    near = np.take_along_axis(near, best, 1)
    one, place = np.nonzero(near > floors[:, None])
    return ids[one], ids[best[one, place]], near[one, place]


def _compare(rows: DataFrame, by: str | None, count: int) -> DataFrame:
    """The best ``count`` links of each vector inside its group: up to GROUP rows in a row with equal ``by``.

    Links not above the vector's ``floor`` are left out.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(groups: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
            found = [_best_in_group(*group, count) for group in groups if len(group[0]) > 1]
            if found:
                a, b, near = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(near), pa.array(np.ones(len(a), bool))],
                                                 names=["a", "b", "near", "fresh"])

        # The last group of a batch may go on in the next one.
        rest = None
        for batch in batches:
            if not len(batch):
                continue
            at = batch.column(by).to_numpy() if by else np.zeros(len(batch), np.int64)
            own = (at, batch.column("id").to_numpy(), _unit(batch.column("code")), batch.column("floor").to_numpy())
            if rest:
                own = tuple(map(np.concatenate, zip(rest, own)))
            place = np.arange(len(own[0]))
            first = np.maximum.accumulate(np.where(np.diff(own[0], prepend=own[0][0] - 1) != 0, place, 0))
            cuts = np.flatnonzero((place - first) % GROUP == 0)
            groups = [tuple(column[start:end] for column in own[1:]) for start, end in zip(cuts, cuts[1:])]
            rest = tuple(column[cuts[-1]:] for column in own)
            yield from links(groups)
        if rest:
            yield from links([rest[1:]])

    return rows.mapInArrow(compare, _LINK)


def _keep_best(links: DataFrame, count: int) -> DataFrame:
    """The ``count`` nearest different links of each vector; ``fresh`` are those not known before."""
    different = links.groupBy("a", "b").agg(F.max("near").alias("near"), F.min("fresh").alias("fresh"))
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("near"), "b"))
    return different.withColumn("place", place).where(F.col("place") <= count).drop("place")


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def _sides(seed: int) -> Callable:
    """On which sides of 24 random planes vectors lie, as one number."""

    @F.arrow_udf("long")
    def sides(rows: pa.Array) -> pa.Array:
        unit = _unit(rows)
        planes = np.random.default_rng(seed).normal(size=(unit.shape[1], 24))
        return pa.array((unit @ planes > 0) @ (1 << np.arange(24)[::-1]), pa.int64())

    return sides


def build_graph(codes: DataFrame) -> DataFrame:
    """Links (a, b, near) of every vector in ``codes`` (id, code) to its nearest ones."""
    links = None
    for start in range(STARTS):
        placed = codes.withColumn("side", _sides(start)(F.col("code"))).withColumn("floor", F.lit(-2.0))
        # Near copies lie on the same sides; another order each time links all of them.
        order = ["side", F.xxhash64("id", F.lit(start)), "id"]
        near = _compare(placed.repartitionByRange(*order).sortWithinPartitions(*order), None, LINKS // 2)
        links = near if links is None else links.unionByName(near)
    links = stored(_keep_best(links, LINKS), "graph")
    turn = 0
    while True:
        # A vector with all its links takes only nearer ones.
        full = links.groupBy("a").agg(F.min("near").alias("floor"), F.count("*").alias("n")).where(F.col("n") == LINKS)
        known = codes.join(full.select(F.col("a").alias("id"), "floor"), "id", "left").fillna(-2.0, ["floor"])
        around = _both_ways(links).withColumnRenamed("b", "id").join(known, "id")
        # A random order deals a long list of neighbours into other parts each round.
        met = around.repartition("a").sortWithinPartitions("a", F.rand(turn))
        before = links.withColumn("fresh", F.lit(False))
        renewed = stored(_keep_best(before.unionByName(_compare(met, "a", OFFERS)), LINKS), "graph")
        discard(links)
        links, turn = renewed, turn + 1
        fresh, total = links.agg(F.count_if("fresh"), F.count("*")).first()
        if fresh <= SETTLED * total:
            return links


def _walk(queries: DataFrame, links: DataFrame, codes: DataFrame, count: int) -> DataFrame:
    """The ``count`` best vectors that each query (id, code) finds, as (query, id)."""
    ways = stored(_both_ways(links), "graph")
    beam = max(BEAM, 2 * count, isqrt(codes.count()))
    state = stored(queries.select(
        F.col("id").alias("query"), "code", F.array("id").alias("seen"), F.array("id").alias("best"),
        F.array(F.lit(-2.0)).alias("near"), F.array("id").alias("next"), F.array("id").alias("past")), "walk")

    def look(old: pa.Table, new: pa.Table) -> pa.Table:
        seen, best, near, past = (old.column(c)[0].values.to_numpy() for c in ("seen", "best", "near", "past"))
        if len(new):
            ids = new.column("id").to_numpy()
            seen, best = np.concatenate([seen, ids]), np.concatenate([best, ids])
            near = np.concatenate([near, _unit(new.column("code")) @ _unit(old.column("code"))[0]])
        order = np.lexsort((best, -near))[:beam]
        best, near = best[order], near[order]
        ahead = best[~np.isin(best, past)][:beam // 4]
        # What has left the best never comes back.
        past = np.concatenate([past[np.isin(past, best)], ahead])
        for name, values in (("seen", seen), ("best", best), ("near", near), ("next", ahead), ("past", past)):
            place = old.schema.get_field_index(name)
            old = old.set_column(place, name, pa.array([values], pa.list_(pa.float64() if name == "near" else pa.int64())))
        return old

    while not state.where(F.size("next") > 0).isEmpty():
        ahead = state.select(F.col("query").alias("by"), F.explode("next").alias("a"))
        around = ahead.join(ways, "a").groupBy("by").agg(F.collect_set("b").alias("around"))
        new = around.join(state.select(F.col("query").alias("by"), "seen"), "by").select(
            "by", F.explode(F.array_except("around", "seen")).alias("id"))
        looked = stored(state.groupBy("query").cogroup(new.join(codes, "id").groupBy("by")).applyInArrow(look, state.schema), "walk")
        discard(state)
        state = looked
    return state.select("query", F.explode(F.slice("best", 1, count + 1)).alias("id")).where("query != id")


def nearest(vectors: DataFrame, is_query: Callable, count: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``key`` and ``score`` of each query's ``count`` nearest vectors.

    Rows whose key fulfils ``is_query`` are queries against all other rows. ``score`` is the cosine in
    double precision; equal scores are ranked by key. Null and zero vectors, and those with null, NaN or
    infinite components, take no part, nor do rows without key. Of rows with the same key one counts, and
    so do vectors of the most frequent length only. Equal vectors share their place in the graph.
    """
    size = F.size(vector)
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).where(
        sound & F.exists(vector, lambda x: x != 0))
    common = rows.groupBy(size.alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common:
        rows = rows.where(size == common["size"])
    rows = rows.groupBy(F.col(key).cast("long").alias("id")).agg(F.min(vector).alias("vector"))
    # Of equal vectors, the first few can be results; the smallest key stands for all in the graph.
    same = Window.partitionBy("vector")
    rows = stored(rows.select("id", "vector", F.min("id").over(same).alias("node"),
                              F.row_number().over(same.orderBy("id")).alias("copy")), "vectors")
    codes = stored(rows.where("id = node").select("id", F.col("vector").alias("code")), "codes")
    links = build_graph(codes)

    asked = rows.where(is_query(F.col("id")))
    starts = codes.join(asked.select(F.col("node").alias("id")).distinct(), "id", "left_semi")
    found = _walk(starts, links, codes, count * RESCORED)
    nodes = found.unionByName(starts.select(F.col("id").alias("query"), "id"))
    results = rows.where(F.col("copy") <= count + 1).select("node", F.col("id").alias("found"), F.col("vector").alias("other"))
    pairs = (asked.select(F.col("id").alias("query_id"), F.col("node").alias("query"), "vector").join(nodes, "query")
             .join(results.withColumnRenamed("node", "at"), F.col("id") == F.col("at")).where("query_id != found"))
    score = F.arrow_udf(_cosines, "double")(F.col("vector"), F.col("other"))
    scored = pairs.select("query_id", F.col("found").alias(key), score.alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), key))
    return scored.select("query_id", rank.alias("rank"), key, "score").where(F.col("rank") <= count)


def _cosines(left: pa.Array, right: pa.Array) -> pa.Array:
    found = []
    for a, b in zip(left, right):
        a, b = np.asarray(a.values, np.float64), np.asarray(b.values, np.float64)
        found.append(float(a @ b / (np.sqrt(a @ a) * np.sqrt(b @ b))))
    return pa.array(found, pa.float64())
