"""Readers for the crawl tables, each checked against a declared schema on read.

Every reader selects only the columns it needs, so the Parquet scan reads just those (column
pruning) and filters placed on the result reach the scan as pushed filters. A table whose columns
are missing or have an incompatible type fails at once with :class:`SchemaMismatch` instead of
producing wrong ranks later.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """A table does not have the columns or types the job declares for it."""


PAGE_LINKS = T.StructType(
    [
        T.StructField("link_id", T.LongType(), False),
        T.StructField("src_id", T.LongType(), False),
        T.StructField("dst_id", T.LongType(), True),
        T.StructField("dst_url", T.StringType(), True),
        T.StructField("found_at", T.TimestampType(), False),
        T.StructField("loaded_at", T.TimestampType(), False),
    ]
)

WEB_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType(), False),
        T.StructField("url", T.StringType(), False),
        T.StructField("host_id", T.LongType(), True),
        T.StructField("first_seen", T.TimestampType(), False),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("http_status", T.IntegerType(), True),
    ]
)

WEB_HOSTS = T.StructType(
    [
        T.StructField("host_id", T.LongType(), False),
        T.StructField("host_name", T.StringType(), False),
        T.StructField("country", T.StringType(), True),
        T.StructField("added_at", T.TimestampType(), False),
    ]
)

PRIOR_RANKS = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("iteration", T.IntegerType(), False),
        T.StructField("page_id", T.LongType(), False),
        T.StructField("rank", T.DoubleType(), False),
        T.StructField("saved_at", T.TimestampType(), False),
    ]
)

ADJACENCY_TEXT = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("value", T.StringType(), False),
    ]
)

LINEITEM = T.StructType(
    [
        T.StructField("l_orderkey", T.LongType(), False),
        T.StructField("l_partkey", T.LongType(), True),
        T.StructField("l_linenumber", T.IntegerType(), True),
        T.StructField("l_returnflag", T.StringType(), True),
    ]
)

PART = T.StructType([T.StructField("p_partkey", T.LongType(), False)])

SCHEMAS = {
    "page_links": PAGE_LINKS,
    "web_pages": WEB_PAGES,
    "web_hosts": WEB_HOSTS,
    "prior_ranks": PRIOR_RANKS,
    "adjacency_text": ADJACENCY_TEXT,
    "lineitem": LINEITEM,
    "part": PART,
}

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _compatible(found: T.DataType, wanted: T.DataType) -> bool:
    if isinstance(wanted, _INTEGRAL):
        return isinstance(found, _INTEGRAL)
    if isinstance(wanted, T.DoubleType):
        return isinstance(found, (T.DoubleType, T.FloatType) + _INTEGRAL)
    if isinstance(wanted, T.TimestampType):
        return isinstance(found, (T.TimestampType, T.TimestampNTZType))
    return type(found) is type(wanted)


def check_schema(df: DataFrame, schema: T.StructType, columns: Iterable[str] | None = None,
                 table: str = "table") -> DataFrame:
    """Return ``df`` restricted to ``columns`` and cast to ``schema``; raise on a mismatch."""
    wanted = [f for f in schema.fields if columns is None or f.name in set(columns)]
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in wanted:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif not _compatible(found[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in wanted])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema, keeping ``columns``."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return check_schema(df, SCHEMAS[name], columns, table=name)


def page_links(spark: SparkSession, tables_dir: str, columns=("link_id", "src_id", "dst_id")):
    return read_table(spark, tables_dir, "page_links", columns)


def web_pages(spark: SparkSession, tables_dir: str, columns=None):
    return read_table(spark, tables_dir, "web_pages", columns)


def web_hosts(spark: SparkSession, tables_dir: str, columns=("host_id", "host_name")):
    return read_table(spark, tables_dir, "web_hosts", columns)


def prior_ranks(spark: SparkSession, tables_dir: str, columns=None):
    return read_table(spark, tables_dir, "prior_ranks", columns)


def adjacency_text(spark: SparkSession, tables_dir: str):
    return read_table(spark, tables_dir, "adjacency_text")
