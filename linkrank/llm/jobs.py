"""The text jobs over the tables of a folder, each as a function of (spark, tables_dir).

Vocabulary files are found in the folder that ``TOKENIZER_DIR`` names; every executor must be able
to open it.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import (
    conversations,
    decontaminate,
    jaccard_join,
    language,
    line_dedup,
    main_text,
    near_vectors,
    neighbours,
    pieces,
    sharding,
    token_files,
    warc,
    whitening,
)
from linkrank.llm.shared import is_sound, of_main_length, read_columns, stored
from linkrank.session import new_folder

SHARDS = 8
COMPONENTS = 8


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def deduplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without lines that repeat or nearly repeat an earlier line."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    found = line_dedup.remove_repeated_lines(docs)
    return found.select("doc.doc_id", F.col("kept_text").alias("text"), "n_lines", "n_removed")


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from two thirds of the labelled documents."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text", "lang")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    learnt = language.learn_dictionaries(docs.where(~held_out))
    found = language.classify_languages(docs.select("doc_id", "text"), learnt)
    return found.select("doc.doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def find_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words inside benchmark windows and the items those belong to."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    items = read_columns(spark, tables_dir, "benchmark", "item_id", "text")
    windows = stored(decontaminate.benchmark_windows(items), "windows")
    found = decontaminate.items_hit(decontaminate.find_benchmark_text(docs, windows), windows)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def store_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into token files and read the place, size and checksum of each back."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    folder = new_folder(spark, "tokens")
    files = token_files.write_token_files(docs, vocabulary("byte_bpe_50k.json"), folder)
    return token_files.read_token_files(spark, files, folder)


def shuffle_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in random order over eight shards of equal row counts."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    return sharding.shuffle_into_shards(docs, SHARDS).select(
        "doc.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    found = pieces.tokenize_documents(docs, vocabulary("piece_bpe_32k.model"))
    return found.select(
        "doc.doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_columns(spark, tables_dir, "pages", "page_id", "url", "html")
    found = pages.select("page_id", "url", main_text.extract_main_text(F.col("html")).alias("text"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read every record back through the index."""
    pages = read_columns(spark, tables_dir, "pages", "page_id", "url", "html")
    folder = new_folder(spark, "warc")
    records = warc.read_records(warc.write_archives(pages, folder), folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with the smallest id of their group of near duplicates."""
    return jaccard_join.near_duplicates(read_columns(spark, tables_dir, "documents", "doc_id", "text"))


def find_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth id, searched among all vectors."""
    vectors = read_columns(spark, tables_dir, "embeddings", "vec_id", "embedding")
    return neighbours.nearest(vectors, lambda vec_id: vec_id % 50 == 0, count=5)


def whiten_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every vector along the eight strongest components, in standard deviations.

    Entries become whole numbers first, so sums and ``deviation`` are exact.
    """
    vectors = read_columns(spark, tables_dir, "embeddings", "vec_id", "embedding")
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    vectors = stored(of_main_length(vectors.where(is_sound("embedding")), "embedding").select("vec_id", whole.alias("x")), "vectors")
    found = whitening.find_components(vectors, COMPONENTS, "x")
    if found is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    placed = stored(vectors.select("vec_id", "x", found.apply(F.col("x")).alias("whitened")), "whitened")
    error = abs(whitening.covariance(placed, "whitened") - np.eye(len(found.variances))).max()
    apart = F.zip_with("x", F.lit([int(s) for s in found.total]), lambda x, s: x * found.count - s)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, one: total + one * one)
    return placed.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(found.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit(found.explained.tolist()), F.col("place")).alias("explained"), F.lit(float(error)).alias("identity_error"))


def group_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors whose cosine is at least 0.95, with the smallest id of each."""
    vectors = read_columns(spark, tables_dir, "embeddings", "vec_id", "embedding")
    groups = near_vectors.link_near_vectors(vectors)
    return groups.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def repair_turns(turns: DataFrame, listed: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text for every ``conv_id`` of ``listed``.

    Conversations of which ``turns`` has none left have zeros, no edits and the digest of an empty text.
    """
    report, repaired = conversations.repair_conversations(turns)
    line = F.concat("role", F.lit(":"), "text").alias("line")
    digests = conversations.digest_in_order(repaired.select("conv_id", "place", line), "conv_id", "place", "line")
    same = lambda table: listed["conv_id"].eqNullSafe(table["conv_id"])
    listed = listed.select("conv_id").distinct()
    found = listed.join(report, same(report), "left").join(digests, same(digests), "left")
    numbers = [F.coalesce(report[c], F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select(listed["conv_id"], *numbers, F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
