"""From raw documents to token ids: the stages that prepare a training corpus.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. All but the last return the
columns of ``docs``. Between stages the documents are written as Parquet and read again, so a stopped
run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.decontaminate import benchmark_windows, find_benchmark_text
from linkrank.llm.jaccard_join import near_duplicates
from linkrank.llm.jobs import vocabulary
from linkrank.llm.language import classify_languages, learn_dictionaries
from linkrank.llm.line_dedup import remove_repeated_lines
from linkrank.llm.pieces import encode_pieces
from linkrank.llm.shared import keep_splits, read_columns, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language is unclear, those without letters among them.

    Without any labelled document no language can be told, and all documents stay.
    """
    learnt = learn_dictionaries(docs)
    if not learnt:
        return docs
    return classify_languages(docs, learnt).where(~F.col("rejected")).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that repeat earlier ones, and drop documents of which no line is left."""
    found = remove_repeated_lines(docs)
    kept = found.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_lines")))
    renewed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return kept.select(*(
        renewed[c].cast(docs.schema[c].dataType).alias(c) if c in renewed else F.col("doc")[c].alias(c)
        for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the first in the table."""
    keep_splits(spark)
    rows = docs.select(F.struct("*").alias("doc"), F.col("text"), F.monotonically_increasing_id().alias("row"))
    groups = near_duplicates(rows, key="row")
    first = groups.where("row = component_id").select("row")
    return rows.join(first, "row", "left_semi").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    benchmark = read_columns(spark, tables_dir, "benchmark", "item_id", "text")
    windows = stored(benchmark_windows(benchmark), "windows")
    return find_benchmark_text(docs, windows).where("n_hit = 0").select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    ids = encode_pieces(F.col("text"), vocabulary("piece_bpe_32k.model"))
    return docs.select("doc_id", ids.alias("ids"))


STAGES = [
    ("languages", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
