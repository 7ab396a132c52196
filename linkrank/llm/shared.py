"""Helpers the text operators share: stored intermediate tables and files in the work folder."""

from __future__ import annotations

from urllib.parse import urlparse
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.session import delete_own, new_folder
from linkrank.sources.tables import table_path


def read_columns(spark: SparkSession, tables_dir: str, table: str, *columns: str) -> DataFrame:
    """Only the named columns of a Parquet table, so the scan reads nothing else."""
    return spark.read.parquet(table_path(tables_dir, table)).select(*columns)


#: Folders that :func:`stored` wrote in this process, by the table read from each.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared work folder and read it back.

    This cuts the lineage: later stages restart from the files when an executor is lost.
    """
    folder = new_folder(df.sparkSession, label)
    df.write.parquet(folder)
    table = df.sparkSession.read.schema(df.schema).parquet(folder)
    _written[table] = folder
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that :func:`stored` returned and that no later result reads."""
    for table in tables:
        delete_own(table.sparkSession, _written.pop(table))


def keep_splits(spark: SparkSession) -> None:
    """Have files cut into the same parts from now on, whatever executors come and go in this session.

    Rows numbered by ``monotonically_increasing_id`` straight from files get the same numbers in every job
    only then: by default Spark cuts files by the cores it has at that moment.
    """
    if spark.conf.get("spark.sql.files.minPartitionNum", None) is None:
        cores = spark.conf.get("spark.sql.leafNodeDefaultParallelism", None) or spark.sparkContext.defaultParallelism
        spark.conf.set("spark.sql.files.minPartitionNum", cores)


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder named by URI or absolute path, and the path inside it.

    Tasks use this to write and read binary files in the shared work folder.
    """
    if urlparse(path).scheme in ("", "file"):
        return fs.LocalFileSystem(), urlparse(path).path
    return fs.FileSystem.from_uri(path)


def lower_ascii(text):
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def is_sound(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    number = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & F.coalesce(number, F.lit(False))


def of_main_length(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has the most frequent length, the smaller one of a tie."""
    size = F.size(vector)
    common = rows.groupBy(size.alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(size == common["size"]) if common else rows


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    if not len(vectors):
        return np.empty((0, 0))
    return pc.list_flatten(vectors).to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
