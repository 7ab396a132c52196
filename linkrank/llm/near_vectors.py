"""Groups of nearly equal vectors by cosine, found with product quantisation.

Vectors are dealt into coarse lists, each around a centre. What separates a vector from its centre is cut
into parts, and each part is stored as the number of the closest codeword. A vector looks for partners in
every list that may hold one: it computes its distances to all codewords once, reads the distance to each
vector of the list from that table, and compares only those that may be near by their exact cosines.

Centres and codewords are learnt from a bounded sample; every vector is indexed and searched. A code's
own error is known and added to the reach, so codes drop no match. Lists are left out by the distance to
their border, as far as a step to a match goes in that direction. A step of random direction goes further
in one case in a thousand at most, and then only matches across that border are missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.components import connected_components
from linkrank.llm.shared import as_matrix, is_sound, of_main_length, stored

#: Vectors per list aimed at, and most lists.
LIST_ROWS, MOST_LISTS = 2048, 4096
#: Sampled vectors per list, and the least sample.
SAMPLED, LEAST_SAMPLE = 32, 8192
#: Parts of a vector, and codewords for each.
PARTS, WORDS = 8, 256
#: Vectors of a list that one task holds; larger lists are searched in pieces.
PIECE = 32_768
#: Table rows above which visitors of a list are dealt to several tasks, one more per so many.
VISITORS = 2_000_000
#: Distances looked up at once.
LOOKED_UP = 1 << 21
#: How far a step of random direction goes towards a border, in standard deviations.
STEADY = 3


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to all centres."""
    return np.maximum((rows ** 2).sum(1)[:, None] - 2 * rows @ centres.T + (centres ** 2).sum(1), 0)


def _centres(rows: np.ndarray, count: int, seed: int) -> np.ndarray:
    """``count`` centres of ``rows``, or all different rows if there are fewer."""
    rows = np.unique(rows, axis=0)
    centres = rows[np.random.default_rng(seed).permutation(len(rows))[:count]]
    for _ in range(8):
        nearest = np.concatenate([_distances(part, centres).argmin(1) for part in np.array_split(rows, len(rows) // 4096 + 1)])
        members = np.bincount(nearest, minlength=len(centres))
        sums = np.stack([np.bincount(nearest, column, len(centres)) for column in rows.T], 1)
        centres = np.where(members[:, None] > 0, sums / np.maximum(members, 1)[:, None], centres)
    return centres


@dataclass
class Quantiser:
    """Coarse centres, and codewords for each part of what separates a vector from its centre."""

    centres: np.ndarray
    parts: list[np.ndarray]
    words: list[np.ndarray]

    @classmethod
    def learn(cls, sample: np.ndarray, lists: int) -> Quantiser:
        centres = _centres(sample, lists, 1)
        rest = sample - centres[_distances(sample, centres).argmin(1)]
        parts = np.array_split(np.arange(sample.shape[1]), min(PARTS, sample.shape[1]))
        return cls(centres, parts, [_centres(rest[:, part], WORDS, 2) for part in parts])

    def place(self, rows: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Each row's list, and which lists may hold vectors within ``reach`` of it."""
        apart = _distances(rows, self.centres)
        own = apart.argmin(1)
        between = np.sqrt(_distances(self.centres, self.centres))[own]
        side = min(1, STEADY / np.sqrt(rows.shape[1]))
        return own, apart - apart.min(1)[:, None] <= 2 * reach * side * between

    def encode(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of vectors relative to their centre, and how far off the codes are."""
        found = [_distances(rest[:, part], words) for part, words in zip(self.parts, self.words)]
        return np.stack([d.argmin(1) for d in found], 1), np.sqrt(sum(d.min(1) for d in found))

    def look_up(self, rest: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Squared distances of vectors to coded ones, all relative to the centre of the coded ones."""
        return sum(_distances(rest[:, part], words)[:, code] for part, words, code in zip(self.parts, self.words, codes.T))


class Piece:
    """The vectors of one list, or of a part of it, ready to be searched."""

    def __init__(self, quantiser: Quantiser, number: int, ids: np.ndarray, copies: np.ndarray, rows: np.ndarray, threshold: float):
        self.quantiser, self.centre = quantiser, quantiser.centres[number]
        self.ids, self.copies, self.rows, self.threshold = ids, copies, rows, threshold
        self.codes, error = quantiser.encode(rows - self.centre)
        self.reach = (np.sqrt(2 - 2 * threshold) + error + 1e-6) ** 2
        self.links, self.group = np.zeros(len(ids), np.int64), ids.copy()

    def search(self, ids: np.ndarray, copies: np.ndarray, rows: np.ndarray, first: int | None = None) -> Iterator[tuple[np.ndarray, ...]]:
        """Link rows with the vectors of this piece; yields (id, links, other id of the group).

        ``first`` is the place of the rows in this piece if they belong to it: they meet later ones only.
        """
        near = self.quantiser.look_up(rows - self.centre, self.codes) <= self.reach
        if first is not None:
            near = np.triu(near, first + 1)
        own, other = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
        if not len(own):
            return
        match = (rows[own] @ self.rows[other].T >= self.threshold) & near[np.ix_(own, other)]
        self.links[other] += copies[own] @ match
        found = match.any(1)
        own, match = own[found], match[found]
        if not len(own):
            return
        # Every vector takes the smallest name among those it is linked with, until none changes.
        before, names = self.group[other], self.group[other]
        while True:
            least = np.where(match, names, np.iinfo(np.int64).max).min(1)
            renewed = np.minimum(names, np.where(match, least[:, None], np.iinfo(np.int64).max).min(0))
            if (renewed == names).all():
                break
            names = renewed
        self.group[other] = names
        yield ids[own], match @ self.copies[other], least
        changed = before != names
        yield before[changed], np.zeros(changed.sum(), np.int64), names[changed]


def _search_lists(met: DataFrame, quantiser: Quantiser, threshold: float) -> DataFrame:
    """Links per vector and task, and pairs of ids of one group, from vectors brought to the lists they visit.

    Rows of ``met`` with equal ``list``, ``piece`` and ``deal`` meet: the list's own come first, then visitors.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, own, piece = None, [], None

        def built() -> Iterator[tuple[np.ndarray, ...]]:
            ids, copies, rows = (np.concatenate(column) for column in zip(*own))
            made = Piece(quantiser, at[0], ids, copies, rows, threshold)
            if at[2] == 0:
                step = max(1, LOOKED_UP // len(ids))
                for k in range(0, len(ids), step):
                    yield from made.search(ids[k:k + step], copies[k:k + step], rows[k:k + step], k)
            return made

        def runs() -> Iterator[tuple[np.ndarray, ...]]:
            nonlocal at, own, piece
            for batch in batches:
                if not len(batch):
                    continue
                place = np.stack([batch.column(c).to_numpy() for c in ("list", "piece", "deal", "visits")], 1)
                ids, copies = (batch.column(c).to_numpy() for c in ("id", "copies"))
                rows = as_matrix(batch.column("unit"))
                cuts = [0, *(np.flatnonzero((np.diff(place, axis=0) != 0).any(1)) + 1), len(batch)]
                for start, end in zip(cuts, cuts[1:]):
                    if at != tuple(place[start, :3]):
                        if own and piece is None:
                            piece = yield from built()
                        if piece is not None:
                            yield piece.ids, piece.links, piece.ids
                        at, own, piece = tuple(place[start, :3]), [], None
                    part = ids[start:end], copies[start:end], rows[start:end]
                    if not place[start, 3]:
                        own.append(part)
                        continue
                    if own and piece is None:
                        piece = yield from built()
                    if piece is not None:
                        step = max(1, LOOKED_UP // len(piece.ids))
                        for k in range(0, end - start, step):
                            yield from piece.search(*(column[k:k + step] for column in part))
            if own and piece is None:
                piece = yield from built()
            if piece is not None:
                yield piece.ids, piece.links, piece.ids

        for ids, links, group in runs():
            told = (links > 0) | (ids != group)
            yield pa.RecordBatch.from_arrays([pa.array(column[told].astype(np.int64)) for column in (ids, links, group)],
                                             names=["id", "links", "mate"])

    together = met.repartition("list", "piece", "deal").sortWithinPartitions("list", "piece", "deal", "visits")
    return together.mapInArrow(search, "id long, links long, mate long")


def _placed(nodes: DataFrame, quantiser: Quantiser, reach: float) -> DataFrame:
    """``nodes`` with their list and the later lists that may hold partners."""

    @F.arrow_udf("struct<list: int, others: array<int>>")
    def place(units: pa.Array) -> pa.Array:
        own, near = quantiser.place(as_matrix(units), reach) if len(units) else (np.empty(0, int), np.empty((0, 0), bool))
        near &= np.arange(near.shape[1]) > own[:, None]
        ends = np.concatenate([[0], np.cumsum(near.sum(1))])
        others = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.nonzero(near)[1], pa.int32()))
        return pa.StructArray.from_arrays([pa.array(own, pa.int32()), others], names=["list", "others"])

    return nodes.withColumn("place", place("unit")).select("id", "copies", "unit", "place.*")


def link_near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """``(key, n_links, component_id)`` for every row of ``vectors``.

    Two vectors are linked when their cosine, in double precision, is at least ``threshold``. ``n_links``
    counts the other rows linked with a row, and ``component_id`` is the smallest key that links reach.
    Equal vectors are linked and searched once. Vectors that are null, empty or zero, or hold null, NaN or
    infinite components, are linked with nothing, nor are those of another length than most.
    """
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector"))
    sound = of_main_length(rows.where(is_sound("vector") & F.exists("vector", lambda x: x != 0)), "vector")
    nodes = sound.groupBy("vector").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("copies"))
    nodes = stored(nodes.withColumn("id", F.monotonically_increasing_id()), "vectors")
    count = nodes.count()
    if not count:
        return rows.select(F.col("key").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))

    @F.arrow_udf("array<double>")
    def unit(values: pa.Array) -> pa.Array:
        rows = as_matrix(values).astype(np.float64)
        if len(rows):
            rows /= np.abs(rows).max(1, keepdims=True)
            rows /= np.linalg.norm(rows, axis=1, keepdims=True)
        ends = np.arange(len(rows) + 1) * (rows.shape[1] if len(rows) else 0)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rows.ravel()))

    lists = min(MOST_LISTS, -(-count // LIST_ROWS))
    sample = nodes.orderBy(F.xxhash64("vector"), "id").limit(max(LEAST_SAMPLE, SAMPLED * lists)).select(unit("vector").alias("unit"))
    quantiser = Quantiser.learn(as_matrix(sample.toArrow().column("unit").combine_chunks()), lists)
    placed = stored(_placed(nodes.select("id", "copies", unit("vector").alias("unit")), quantiser, np.sqrt(2 - 2 * threshold)), "placed")

    # A large list is cut into pieces; a vector also visits the later pieces of its own list.
    sizes = {row["list"]: row["count"] for row in placed.groupBy("list").count().collect()}
    pieces = F.lit([-(-sizes.get(k, 1) // PIECE) for k in range(len(quantiser.centres))])
    deals = 1 + count // VISITORS
    own = placed.withColumn("piece", F.pmod(F.xxhash64("id"), F.get(pieces, F.col("list"))).cast("int"))
    every = lambda k, least: F.transform(
        F.filter(F.sequence(F.lit(0), F.get(pieces, k) - 1), lambda p: p >= least), lambda p: F.struct(k.alias("list"), p.alias("piece")))
    goals = F.concat(every(F.col("list"), F.col("piece") + 1), F.flatten(F.transform("others", lambda k: every(k, F.lit(0)))))
    visitors = own.select("id", "copies", "unit", F.explode(goals).alias("goal")).select(
        "id", "copies", "unit", "goal.list", "goal.piece", F.pmod(F.xxhash64("id"), F.lit(deals)).cast("int").alias("deal"), F.lit(1).alias("visits"))
    own = own.select("id", "copies", "unit", "list", "piece", F.explode(F.sequence(F.lit(0), F.lit(deals - 1))).alias("deal"), F.lit(0).alias("visits"))
    found = stored(_search_lists(own.unionByName(visitors), quantiser, threshold), "vector-links")

    groups = connected_components(found.select(F.col("id").alias("a"), F.col("mate").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = nodes.join(links, "id", "left").join(groups, "id", "left").select(
        "vector", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    known = named.join(least, "component").select("vector", "n_links", "component_id")
    return rows.join(known, "vector", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "key").alias("component_id"))
