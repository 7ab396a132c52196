"""Communities: groups of vertices that link among themselves more than their numbers of links suggest."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from linkrank.session import new_folder

#: Changes that raise the modularity by less are left undone.
LEAST_GAIN = 1e-10
#: Vertices move at once by halves, quarters and so on down to this part; after that only moves that can't disturb each other.
LAST_SHARE = 64


@dataclass(frozen=True)
class Division:
    """``members`` is ``(id, community)``; a community is named after its smallest member."""

    members: DataFrame
    modularity: float


def _weighed(members: DataFrame, near: DataFrame, m: int, turn: int) -> DataFrame:
    """Every vertex with its best move (``to`` and ``gain``), and ``held``, its part of the modularity.

    Only communities of neighbours and an empty one can be the best.
    """
    sizes = members.groupBy("community").agg(F.sum("ends").alias("size"))
    around = near.join(members.select(F.col("id").alias("other"), "community"), "other").groupBy("id", "community").agg(
        F.sum("links").alias("links"))
    at_home = around.withColumnRenamed("links", "inside")
    homes = members.join(sizes, "community").join(at_home, ["id", "community"], "left").fillna(0, ["inside"])
    away = around.join(sizes, "community").select("id", F.struct(F.col("community").alias("to"), "links", "size").alias("there"))
    new = F.struct(F.concat_ws("\n", F.col("id").cast("string"), F.lit(turn)).alias("to"),
                   F.lit(0).cast("long").alias("links"), F.lit(0).cast("long").alias("size"))
    there, ends = F.col("there"), F.col("ends")
    gain = (there["links"] - F.col("inside")) / m - ends / (2 * m) * ((there["size"] - F.col("size") + ends) / m)
    moves = homes.join(away, "id").unionByName(homes.withColumn("there", new))
    best = F.max(F.struct(F.when(there["to"] == F.col("community"), 0.0).otherwise(gain).alias("gain"), there["to"].alias("to"))).alias("best")
    held = (F.col("inside") + 2 * F.col("loops")) / (2 * m) - ends / (2 * m) * (F.col("size") / (2 * m))
    return moves.groupBy("id", "community", "ends", "loops", held.alias("held")).agg(best).select(
        "id", "community", "ends", "loops", "held", "best.*")


def _apart(moves: DataFrame) -> DataFrame:
    """Ids of the moves that are the best of both communities they touch, so that their gains add up."""
    key = F.struct("gain", "id")
    touched = moves.select(F.explode(F.array("community", "to")).alias("touched"), key.alias("move"))
    first = touched.groupBy("touched").agg(F.max("move").alias("move"))
    return first.groupBy(F.col("move.id").alias("id")).count().where("count = 2").select("id")


def _after(weighed: DataFrame, moving: Column) -> DataFrame:
    return weighed.select("id", F.when(moving, F.col("to")).otherwise(F.col("community")).alias("community"), "ends", "loops")


def _merged(members: DataFrame, near: DataFrame, m: int) -> DataFrame:
    """``(community, into)``: pairs of communities that gain most by joining each other."""
    sizes = members.groupBy("community").agg(F.sum("ends").alias("size"))
    home = members.select("id", F.col("community").alias("a"))
    between = near.where("id < other").join(home, "id").join(home.toDF("other", "b"), "other").where("a != b").groupBy(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("links").alias("links"))
    both = between.join(sizes.toDF("a", "m"), "a").join(sizes.toDF("b", "n"), "b")
    pair = F.struct((F.col("links") / m - F.col("m") / (2 * m) * (F.col("n") / m)).alias("gain"), "a", "b").alias("pair")
    best = both.select(pair).where(F.col("pair.gain") > LEAST_GAIN).select(
        F.explode(F.array("pair.a", "pair.b")).alias("end"), "pair").groupBy("end").agg(F.max("pair").alias("pair"))
    return best.groupBy("pair").count().where("count = 2").select(F.col("pair.b").alias("community"), F.col("pair.a").alias("into"))


def find_communities(edges: DataFrame, vertices: DataFrame) -> Division:
    """Divide ``vertices`` (``id``) by the links of ``edges`` (``src``, ``dst``, ``links``), whatever their direction.

    In the end, neither moving one vertex nor joining two communities raises the modularity. Vertices start
    alone. Many move at once to the community where each gains most; when such a step doesn't raise the
    modularity, it is taken back and fewer move. Then communities join in pairs, and vertices move again.
    Every step is stored, and each only needs the one before.
    """
    spark, folder, steps = edges.sparkSession, new_folder(edges.sparkSession, "communities"), count()

    def stored(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(steps)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    ends = F.explode(F.array(F.struct(F.col("src").alias("id"), F.col("dst").alias("other")),
                             F.struct(F.col("dst").alias("id"), F.col("src").alias("other")))).alias("end")
    both = stored(edges.where("src IS NOT NULL AND dst IS NOT NULL").select(ends, "links").groupBy("end").agg(
        F.sum("links").alias("links")).select("end.*", "links"))
    near = both.where("id != other")
    looped = F.when(F.col("id") == F.col("other"), F.col("links")).otherwise(0)
    degrees = both.groupBy("id").agg(F.sum("links").alias("ends"), (F.sum(looped) / 2).cast("long").alias("loops"))
    members = stored(degrees.select("id", F.col("id").cast("string").alias("community"), "ends", "loops"))
    m = (members.agg(F.sum("ends")).first()[0] or 0) // 2
    modularity = 0.0
    while m:
        kept, share = None, 2
        while True:
            turn, seen = next(steps), Observation()
            weighed = stored(_weighed(members, near, m, turn).observe(
                seen, F.sum("held").alias("modularity"), F.count_if(F.col("gain") > LEAST_GAIN).alias("movers")))
            found = seen.get
            if kept is None or share > LAST_SHARE or found["modularity"] > modularity + LEAST_GAIN:
                kept, modularity, movers = weighed, found["modularity"], found["movers"]
            else:
                share *= 2
            if not movers:
                break
            gains = F.col("gain") > LEAST_GAIN
            if share > LAST_SHARE:
                chosen = _apart(kept.where(gains)).withColumn("chosen", F.lit(True))
                members = _after(kept.join(chosen, "id", "left"), F.col("chosen").isNotNull())
            else:
                members = _after(kept, gains & (F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(share)) == 0))
        members, joined = kept.select("id", "community", "ends", "loops"), False
        while not (pairs := stored(_merged(members, near, m))).isEmpty():
            members, joined = stored(members.join(pairs, "community", "left").select(
                "id", F.coalesce("into", "community").alias("community"), "ends", "loops")), True
        if not joined:
            break
    names = members.groupBy("community").agg(F.min("id").alias("name"))
    named = members.join(names, "community").select("id", "name")
    return Division(vertices.select("id").distinct().join(named, "id", "left").select(
        "id", F.coalesce("name", "id").alias("community")), modularity)
