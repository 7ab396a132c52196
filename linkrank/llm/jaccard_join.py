"""Near-duplicate documents: an exact join on the Jaccard distance of their word shingles.

Most documents are as far from each other as can be, and no pivot tells them apart. So documents
first meet in regions by keys that similar sets share: each key joins three minimum hashes, and of
two sets at the threshold one in 10^11 pairs shares none of the 48 keys. Inside a region the join is
exact. A pivot's distances to all documents up to the boundary are measured once, found by their rarest
shingles, and by the triangle inequality only documents whose distances to the pivot differ by no more than
the threshold can match. A region too
large for one task is first divided the same way: documents near its pivot and those on the boundary
are dealt into parts, every part of one kind meets every part of the other, and the rest form a region
with a pivot of its own. Where a pivot has hardly any documents near it, as among texts that share a
template, all parts of the region meet each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.components import connected_components
from linkrank.llm.shared import stored
from linkrank.llm.shingles import set_key, shingle_sets

#: Links join sets with 100 * intersection >= 75 * union.
SHARE = 75
#: Sets that a near set of the pivot can link to have at least this similarity with the pivot, in percent.
BOUNDARY = 2 * SHARE - 100
KEYS, HASHES = 48, 3
#: Shingles of a region that one task joins (eight bytes each).
REGION_SHINGLES = 16_000_000

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(0, 2**31, KEYS * HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, KEYS * HASHES, dtype=np.uint32)


def region_keys(own: np.ndarray) -> np.ndarray:
    """Keys of a set; two sets share a key with the cube of their similarity."""
    top = (own >> np.uint64(32)).astype(np.uint32)
    least = np.full(KEYS * HASHES, 2**32 - 1, np.uint32)
    for at in range(0, len(top), 4096):
        least = np.minimum(least, (top[at:at + 4096, None] * _FACTORS + _SHIFTS).min(0))
    key = np.arange(KEYS, dtype=np.uint64)
    for part in least.reshape(KEYS, HASHES).T.astype(np.uint64):
        key = (key ^ part) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(32)
    return key.view(np.int64)


class Region:
    """Sets of one region, ready for distances from one to those that can be near it.

    Each set's shingles are ordered from the rarest in the region to the most frequent. Two sets with a
    similarity of ``s`` share one of their rarest shingles, as soon as these are more than ``1 - s`` of
    each. So only those are looked up, and passages that many texts share don't make their texts meet.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.cumsum(self.sizes) - self.sizes
        _, codes, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        places = np.empty(len(uses), np.int64)
        places[np.argsort(uses, kind="stable")] = np.arange(len(uses))
        owners = np.repeat(np.arange(len(sets), dtype=np.int32), self.sizes)
        codes = places[codes]
        codes += owners.astype(np.int64) * len(uses)
        codes.sort()
        self.codes = (codes % len(uses)).astype(np.int32)
        self.marks = np.zeros(len(uses), np.int32)
        self.group = np.full(len(sets), -1)
        rare = np.arange(len(owners)) - self.starts[owners] < self._rarest(self.sizes, BOUNDARY)[owners]
        order = np.argsort(self.codes[rare], kind="stable")
        self.listed, self.owners = self.codes[rare][order], owners[rare][order]
        self._list()

    @staticmethod
    def _rarest(size, share: int):
        """How many of a set's shingles hold one of each set with that similarity in percent."""
        return size - (size * share + 99) // 100 + 1

    def _list(self) -> None:
        """List the sets without a group by their rarest shingles."""
        open_ = self.group[self.owners] < 0
        self.listed, self.owners = self.listed[open_], self.owners[open_]
        self.firsts = np.searchsorted(self.listed, np.arange(len(self.marks) + 1))
        self.passed = 0

    def near(self, one: int, share: int) -> np.ndarray:
        """Sets without a group that can have a similarity of ``share`` percent (50 at least) with ``one``."""
        n = self.sizes[one]
        own = self.codes[self.starts[one]:self.starts[one] + self._rarest(n, share)]
        first, counts = self.firsts[own], self.firsts[own + 1] - self.firsts[own]
        ends = np.cumsum(counts)
        found = self.owners[np.repeat(first - ends + counts, counts) + np.arange(ends[-1])]
        others = found[self.group[found] < 0]
        self.passed += len(found) - len(others)
        if self.passed > len(self.listed) + len(self.marks):
            self._list()
        others = np.unique(others)
        sizes = self.sizes[others]
        return others[100 * np.minimum(n, sizes) >= share * np.maximum(n, sizes)]

    def shared(self, one: int, others: np.ndarray) -> np.ndarray:
        """Shingles that set ``one`` shares with each of ``others``."""
        own = self.codes[self.starts[one]:self.starts[one] + self.sizes[one]]
        sizes = self.sizes[others]
        first = np.cumsum(sizes) - sizes
        places = np.repeat(self.starts[others] - first, sizes) + np.arange(sizes.sum())
        self.marks[own] = 1
        found = np.add.reduceat(self.marks[self.codes[places]], first)
        self.marks[own] = 0
        return found


def join_region(sets: list[np.ndarray]) -> list[int]:
    """For each non-empty set, the position of the first set of its group."""
    region = Region(sets)
    group = region.group
    # The distance to the pivot lies between these. Sets that it isn't measured for are beyond the boundary.
    beyond = 1 - BOUNDARY / 100
    least, most = np.full(len(sets), beyond), np.ones(len(sets))
    for pivot in range(len(sets)):
        if group[pivot] >= 0:
            continue
        group[pivot] = pivot
        measured, waiting = None, [pivot]
        while waiting:
            one = waiting.pop()
            others = region.near(one, BOUNDARY if one == pivot else SHARE)
            if one != pivot:
                gap = np.maximum(least[others] - most[one], least[one] - most[others])
                others = others[gap <= 1 - SHARE / 100 + 1e-9]
            if not len(others):
                continue
            shared = region.shared(one, others)
            union = region.sizes[one] + region.sizes[others] - shared
            if one == pivot:
                measured = others
                least[others] = most[others] = 1 - shared / union
            found = others[100 * shared >= SHARE * union]
            group[found] = pivot
            waiting += found.tolist()
        if measured is not None:
            least[measured], most[measured] = beyond, 1
    return group.tolist()


def _sketch(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Per row: document key, number of shingles, name of the set, and region keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, keys = [], [], []
            for own in shingle_sets(batch.column(1).to_pylist()):
                sizes.append(len(own))
                names.append(set_key(own))
                keys.append(region_keys(own))
            flat = pa.array(np.concatenate(keys) if keys else np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * KEYS, pa.int32()), flat)],
                names=["key", "n", "name", "keys"])

    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(
        sketch, "key long, n long, name long, keys array<long>")


def _divide(members: DataFrame, limit: int) -> tuple[DataFrame, DataFrame | None]:
    """Regions that fit one task, and links found while dividing larger ones.

    ``members`` has columns region, name, n and text.
    """
    links = ready = None
    parts = lambda size: F.ceil(size * 2 / limit).cast("long")
    while True:
        sizes = members.groupBy("region").agg(F.sum("n").alias("total"), F.min("name").alias("pivot"))
        large = sizes.where(F.col("total") > limit)
        small = members.join(large.select("region"), "region", "left_anti")
        ready = small if ready is None else ready.unionByName(small)
        if large.isEmpty():
            return ready, links
        pivots = large.join(members.select("region", F.col("name").alias("pivot"), F.col("text").alias("pivot_text")),
                            ["region", "pivot"])

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known: dict[str, np.ndarray] = {}
            for batch in batches:
                rows = batch.to_pydict()
                apart = []
                for own, text in zip(shingle_sets(rows["text"]), rows["pivot_text"]):
                    if text not in known:
                        known.clear()
                        known[text] = next(shingle_sets([text]))
                    shared = len(np.intersect1d(own, known[text], assume_unique=True))
                    union = len(own) + len(known[text]) - shared
                    near = 100 * shared >= SHARE * union
                    apart.append(0 if near else 1 if 100 * shared >= BOUNDARY * union else 2)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in ("region", "name", "n", "text", "pivot", "total")),
                     pa.array(apart, pa.int32())],
                    names=["region", "name", "n", "text", "pivot", "total", "apart"])

        placed = stored(members.join(pivots, "region").mapInArrow(
            measure, "region long, name long, n long, text string, pivot long, total long, apart int"), "regions")
        inner = placed.where("apart = 0 and name != pivot").select(F.col("name").alias("a"), F.col("pivot").alias("b"))
        links = inner if links is None else links.unionByName(inner)
        # Inner documents are linked already. They only have to meet those on the boundary.
        size = lambda kind: F.sum(F.when(kind, F.col("n")).otherwise(0))
        shares = placed.groupBy("region").agg(size(F.expr("apart = 0 and name != pivot")).alias("inner"),
                                              size(F.col("apart") == 1).alias("edge"), size(F.col("apart") > 0).alias("outer"))
        placed = placed.where("name != pivot").join(shares, "region")
        inner, edge, outer = parts(F.col("inner")), parts(F.col("edge")), parts(F.col("outer"))
        own = lambda count: F.pmod("name", count)
        each = lambda count, cell: F.transform(F.sequence(F.lit(0).cast("long"), count - 1), cell)
        across = placed.where("inner > 0 and edge > 0 and apart < 2").withColumn("cells", F.when(
            F.col("apart") == 0, each(edge, lambda k: F.xxhash64("region", F.lit(0), own(inner), k))).otherwise(
            each(inner, lambda k: F.xxhash64("region", F.lit(0), k, own(edge)))))
        # A pivot that takes less than an eighth away would leave too many rounds to come.
        stuck = (F.col("outer") > limit) & (F.col("outer") * 8 > F.col("total") * 7)
        outside = placed.where("apart > 0")
        paired = outside.where(stuck).withColumn("cells", F.filter(each(outer, lambda k: F.when(
            k != own(outer), F.xxhash64("region", F.lit(1), F.least(k, own(outer)), F.greatest(k, own(outer))))),
            lambda cell: cell.isNotNull()))
        for met in (across, paired):
            ready = ready.unionByName(met.select(F.explode("cells").alias("region"), "name", "n", "text"))
        members = stored(outside.where(~stuck).select(
            F.xxhash64("region", F.lit(-1)).alias("region"), "name", "n", "text"), "regions")


def _region_links(members: DataFrame) -> DataFrame:
    """Links (a, b) that tie each group of similar sets in a region together."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(names: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
            group = join_region(sets)
            pairs = [(names[k], names[g]) for k, g in enumerate(group) if k != g]
            return pa.RecordBatch.from_arrays(
                [pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], names=["a", "b"])

        region, names, sets = None, [], []
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for at, name, own in zip(batch.column("region").to_pylist(), batch.column("name").to_pylist(),
                                     shingle_sets(texts)):
                if at != region and len(names) > 1:
                    yield links(names, sets)
                if at != region:
                    region, names, sets = at, [], []
                names.append(name)
                sets.append(own)
        if len(names) > 1:
            yield links(names, sets)

    together = members.select("region", "name", "text").repartition("region").sortWithinPartitions("region", "name")
    return together.mapInArrow(join, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    limit: int = REGION_SHINGLES) -> DataFrame:
    """``(key, n_shingles, component_id)`` for every row of ``docs``.

    Documents link when their shingle sets have a Jaccard similarity of 0.75 or more, and
    ``component_id`` is the smallest key that links reach. Texts without words, and null texts, have
    no shingles and stay alone, as ``component_id`` their own key. Rows with the same key are judged
    by their own texts. A null key keeps a null ``component_id`` unless a linked row has a key.
    """
    rows = stored(_sketch(docs, key, text), "sketches")
    sets = rows.where("n > 0").groupBy("name").agg(F.min("key").alias("first"), F.max("n").alias("n"))
    met = rows.where("n > 0").select("name", F.explode("keys").alias("meet")).distinct()
    met = met.withColumn("first", F.min("name").over(Window.partitionBy("meet")))
    regions = connected_components(met.where("name != first").select(F.col("name").alias("a"), F.col("first").alias("b")))

    # One text per set; a key can repeat with other texts, so the text's own set is named again.
    chosen = regions.join(sets, F.col("id") == F.col("name")).select(
        "name", "n", F.col("component").alias("region"), F.col("first").alias("key"))
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    members = chosen.join(texts, chosen["key"].eqNullSafe(texts["key"])).select("region", "name", "n", "text")
    members = stored(_own_texts(members), "regions")
    members, found = _divide(members, limit)
    links = _region_links(members)
    groups = connected_components(links if found is None else links.unionByName(found))

    named = sets.join(groups, F.col("name") == F.col("id"), "left").select(
        "name", "first", F.coalesce("component", "name").alias("component"))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = named.join(least, "component").select("name", "component_id")
    joined = rows.select("key", "n", F.when(F.col("n") > 0, F.col("name")).alias("name")).join(classes, "name", "left")
    return joined.select(F.col("key").alias(key), F.col("n").alias("n_shingles"),
                         F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"))


def _own_texts(members: DataFrame) -> DataFrame:
    """Only rows whose text has the named set, one for each set."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("name").to_pylist()
            right = [set_key(own) == name for own, name in zip(shingle_sets(batch.column("text").to_pylist()), names)]
            yield batch.filter(pa.array(right, pa.bool_()))

    return members.mapInArrow(check, members.schema).dropDuplicates(["region", "name"])
