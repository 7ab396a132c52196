"""Random order and even shards for a whole table, with DataFrame operations only.

An external shuffle in two passes: rows are first scattered over buckets that fit in memory, by a
seeded hash, and then each bucket is put into random order on its own and written. Reading the
buckets one after another gives a uniform random order of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.shared import stored

#: Text bytes that one bucket holds on average. A bucket is shuffled in the memory of one task.
BUCKET_BYTES = 16 << 20
SEED = 20_261


def shuffle_into_shards(docs: DataFrame, shards: int, text: str = "text", seed: int = SEED) -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, with its ``shard`` and its ``slot`` there, from 0.

    Row counts of shards differ by one at most, and slots have no gaps; with fewer rows than
    shards, the last shards stay empty. The shuffled rows are stored in the work folder, in bucket
    order. Rows are told apart by their place in the table and not by their contents, so repeated
    rows and null or repeated keys scatter like all others. The same files, read with the same
    settings, give the same order for the same seed.
    """
    total = docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 1)).first()[0] or 0
    buckets = total // BUCKET_BYTES + 1
    row = F.monotonically_increasing_id()
    scattered = docs.select(F.struct("*").alias("doc"), row.alias("row")).withColumn(
        "bucket", F.pmod(F.xxhash64(F.lit(seed), F.col("row")), F.lit(buckets)))
    # Partial lists before the exchange would only copy the texts once more.
    together = scattered.repartition("bucket").groupBy("bucket").agg(
        F.array_sort(F.collect_list(F.struct("row", "doc")), lambda a, b: F.when(
            a["row"] < b["row"], -1).when(a["row"] > b["row"], 1).otherwise(0)).alias("rows"))
    # shuffle() is a Fisher-Yates shuffle of the array.
    mixed = together.select("bucket", F.posexplode(F.shuffle("rows", seed)).alias("place", "item"))
    written = stored(mixed.select("bucket", "place", "item.doc"), "shuffled")

    counts = written.groupBy("bucket").count()
    before = F.sum("count").over(Window.orderBy("bucket")) - F.col("count")
    starts = counts.select("bucket", before.alias("before"))
    n_rows = counts.agg(F.sum("count")).first()[0] or 0
    small, larger = divmod(n_rows, shards)  # the first shards hold one row more
    at = F.col("before") + F.col("place")
    edge = larger * (small + 1)
    in_larger = at < edge
    rest = at - edge
    size = max(small, 1)
    return written.join(starts, "bucket").select(
        "doc",
        F.when(in_larger, F.floor(at / (small + 1))).otherwise(larger + F.floor(rest / size)).cast("int").alias("shard"),
        F.when(in_larger, at % (small + 1)).otherwise(rest % size).cast("long").alias("slot"))
