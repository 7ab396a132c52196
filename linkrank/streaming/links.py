"""Structured Streaming over the crawl link feed.

The feed is a folder of Parquet files with the ``page_links`` columns, read with the declared
schema. Every stream below drops load-retry repeats of a ``link_id`` with Spark's streaming
deduplication: the ids already seen live in the state store, partitioned by id across tasks, so a
repeat is dropped however late it arrives, and the state survives restarts through the query's
checkpoint folder.

Outputs are written so that a restart neither loses nor repeats rows:

* the edge table uses the file sink, whose commit log makes each batch's files visible exactly
  once;
* count tables are kept as a log of per-batch updates under ``batch=<id>``. Each attempt of a
  batch writes its own folder and only committed attempts count, so a replayed batch (same id,
  same rows) never doubles a count and nothing written earlier has to be deleted. The current
  value of a key is the one from the highest batch that touched it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkrank.session import is_complete, list_children
from linkrank.sources.tables import PAGE_LINKS

DEFAULT_WATERMARK = "6 hours"


def read_feed(spark: SparkSession, source: str, schema: StructType, file_glob: str | None = None,
              max_files_per_trigger: int | None = None, recursive: bool = True) -> DataFrame:
    """Streaming DataFrame of the Parquet files under ``source``, read with ``schema``.

    A row with a null where the schema allows none fails its batch. A batch takes all new files, or at
    most ``max_files_per_trigger``.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    stream = reader.parquet(source)
    required = [f.name for f in schema.fields if not f.nullable]
    broken = F.lit(False)
    for name in required:
        broken = broken | F.col(name).isNull()
    message = F.concat(F.lit("feed row breaks the schema: "), F.to_json(F.struct(*required)))
    key = required[0]
    return stream.withColumn(key, F.when(broken, F.raise_error(message)).otherwise(F.col(key)))


def link_feed(spark: SparkSession, source: str, **feed_options) -> DataFrame:
    """The feed of ``page_links`` rows; for the options see :func:`read_feed`."""
    return read_feed(spark, source, PAGE_LINKS, **feed_options)


def new_links(feed: DataFrame) -> DataFrame:
    """``(link_id, src, dst, found_at)`` with every ``link_id`` kept once across all batches."""
    return feed.dropDuplicates(["link_id"]).select(
        "link_id", F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), "found_at"
    )


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_once(writer, checkpoint: str) -> None:
    """Take in everything that is new, then stop.

    State, such as the link ids seen so far, is kept in RocksDB, since Spark's default store holds
    all of it in executor memory. The session's own setting is put back afterwards.
    """
    conf = SparkSession.active().conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        conf.set(STATE_STORE, before)
    query.awaitTermination()


def ingest_links(spark: SparkSession, source: str, edge_table: str, checkpoint: str,
                 **feed_options) -> DataFrame:
    """Append the feed's new links to the Parquet edge table; returns the table as a batch view."""
    links = new_links(link_feed(spark, source, **feed_options))
    run_once(links.writeStream.format("parquet").option("path", edge_table).outputMode("append"),
         checkpoint)
    return spark.read.parquet(edge_table)


# ---------------------------------------------------------------- update logs


MERGE_EVERY = 50
"""Batches of an update log after which the current values are written as one table."""


def batch_writer(log_dir: str, key: str) -> Callable[[DataFrame, int], None]:
    attempt = uuid.uuid4().hex[:8]

    def write(batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("long").alias("batch")
        batch.select("*", number).write.parquet(f"{log_dir}/batch={batch_id:09d}/attempt={attempt}")
        if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
            values = current_values(batch.sparkSession, log_dir, key, batch.schema)
            values.select("*", number).write.parquet(f"{log_dir}/merged={batch_id:09d}/attempt={attempt}")

    return write


def committed_batches(spark: SparkSession, log_dir: str, kind: str = "batch", after: str = "") -> list[str]:
    """One committed attempt folder per batch of an update log, of those named later than ``after``."""
    chosen = []
    for batch in list_children(spark, log_dir):
        if not batch.startswith(f"{kind}=") or batch <= after:
            continue
        for attempt in list_children(spark, f"{log_dir}/{batch}"):
            path = f"{log_dir}/{batch}/{attempt}"
            if is_complete(spark, path):
                chosen.append(path)
                break
    return chosen


def current_values(spark: SparkSession, log_dir: str, key: str, schema) -> DataFrame:
    """Latest value of every key in an update log (the row from the highest batch).

    One scan reads the last merged table and the batches after it.
    """
    paths = committed_batches(spark, log_dir, "merged")[-1:]
    after = paths[0].split("/merged=")[1].split("/")[0] if paths else ""
    paths += committed_batches(spark, log_dir, after=f"batch={after}")
    if not paths:
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(*paths)
    values = [c for c in log.columns if c not in (key, "batch")]
    latest = log.groupBy(key).agg(F.max_by(F.struct(*values), "batch").alias("v"))
    return latest.select(key, *[F.col(f"v.{c}").alias(c) for c in values])


def maintain_counts(stream: DataFrame, log_dir: str, checkpoint: str, key: str = "id") -> None:
    """Run an aggregating stream in update mode, logging each batch's changed rows."""
    run_once(stream.writeStream.outputMode("update").foreachBatch(batch_writer(log_dir, key)), checkpoint)


def out_degree_stream(spark: SparkSession, source: str, workdir: str,
                      **feed_options) -> DataFrame:
    """Keep ``(id, out_degree, null_links)`` current per source page while links stream in."""
    links = new_links(link_feed(spark, source, **feed_options))
    counts = links.groupBy(F.col("src").alias("id")).agg(
        F.count(F.lit(1)).alias("out_degree"),
        F.count_if(F.col("dst").isNull()).alias("null_links"),
    )
    maintain_counts(counts, f"{workdir}/out_degrees", f"{workdir}/_checkpoints/out_degrees")
    return current_values(spark, f"{workdir}/out_degrees", "id",
                          "id bigint, out_degree bigint, null_links bigint")


def in_link_stream(spark: SparkSession, source: str, workdir: str, **feed_options) -> DataFrame:
    """Keep ``(id, in_links, in_sources)`` current per linked-to page while links stream in.

    Two stateful streams share the feed: distinct links per target, and distinct
    ``(target, source)`` pairs per target. Both aggregate partially before their shuffle, so a hub
    target costs one row per task and batch.
    """
    feed = link_feed(spark, source, **feed_options)
    links = new_links(feed).where(F.col("dst").isNotNull())
    in_links = links.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_links"))
    pairs = (
        feed.where(F.col("dst_id").isNotNull())
        .select(F.col("dst_id").alias("id"), F.col("src_id").alias("src"))
        .dropDuplicates(["id", "src"])
    )
    in_sources = pairs.groupBy("id").agg(F.count(F.lit(1)).alias("in_sources"))
    maintain_counts(in_links, f"{workdir}/in_links", f"{workdir}/_checkpoints/in_links")
    maintain_counts(in_sources, f"{workdir}/in_sources", f"{workdir}/_checkpoints/in_sources")
    a = current_values(spark, f"{workdir}/in_links", "id", "id bigint, in_links bigint")
    b = current_values(spark, f"{workdir}/in_sources", "id", "id bigint, in_sources bigint")
    return a.join(b, "id", "full").select(
        "id",
        F.coalesce("in_links", F.lit(0)).alias("in_links"),
        F.coalesce("in_sources", F.lit(0)).alias("in_sources"),
    )


def hourly_link_discovery(spark: SparkSession, source: str, output: str, checkpoint: str,
                          delay: str = DEFAULT_WATERMARK, **feed_options) -> DataFrame:
    """Links discovered per hour of ``found_at``, each hour closed once the watermark passes.

    The watermark trails the latest ``found_at`` seen by ``delay``; an hour is written when the
    watermark passes its end, and rows arriving after that are dropped from the counts (the
    feature: finished hours are final). Repeats of a link within the watermark count once.
    """
    feed = link_feed(spark, source, **feed_options).withWatermark("found_at", delay)
    counts = (
        feed.dropDuplicatesWithinWatermark(["link_id"])
        .groupBy(F.window("found_at", "1 hour").alias("hour"))
        .agg(F.count(F.lit(1)).alias("links"))
        .select(
            F.col("hour.start").alias("hour_start"), F.col("hour.end").alias("hour_end"), "links"
        )
    )
    run_once(counts.writeStream.format("parquet").option("path", output).outputMode("append"),
         checkpoint)
    return spark.read.parquet(output)


def rank_refresh_stream(spark: SparkSession, source: str, pages: DataFrame, workdir: str,
                        rank: Callable[[DataFrame, DataFrame], DataFrame],
                        **feed_options) -> DataFrame:
    """Re-rank after every batch of new links and replace the rank table.

    New links are appended per batch to ``workdir/edges``; then ``rank(edges, pages)`` runs over
    all links seen so far and its result becomes the new version ``workdir/ranks/batch=<id>``.
    Returns the current (latest committed) rank table.
    """
    attempt = uuid.uuid4().hex[:8]
    edge_log = f"{workdir}/edges"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{edge_log}/batch={batch_id:09d}/attempt={attempt}")
        edges = spark.read.parquet(*committed_batches(spark, edge_log))
        rank(edges, pages).write.parquet(
            f"{workdir}/ranks/batch={batch_id:09d}/attempt={attempt}"
        )

    links = new_links(link_feed(spark, source, **feed_options))
    run_once(links.writeStream.foreachBatch(refresh), f"{workdir}/_checkpoints/ranks")
    return current_rank_table(spark, workdir)


def current_rank_table(spark: SparkSession, workdir: str) -> DataFrame:
    """The rank table written after the latest committed batch."""
    versions = committed_batches(spark, f"{workdir}/ranks")
    if not versions:
        raise FileNotFoundError(f"no rank table under {workdir}/ranks")
    return spark.read.parquet(versions[-1])
