"""The fetch history of pages: one row per fetch, and since when a page has been failing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def failed(http_status: Column) -> Column:
    """Whether a fetch failed: status 400 or more. A fetch without status did not."""
    return F.coalesce(http_status >= 400, F.lit(False))


def fetches(pages: DataFrame) -> DataFrame:
    """``(page_id, fetched_at, http_status)``: every fetch once, from the rows of the page table."""
    return pages.where(F.col("fetched_at").isNotNull()).groupBy("page_id", "fetched_at").agg(F.first("http_status").alias("http_status"))


def failing_since(history: DataFrame) -> DataFrame:
    """``history`` (see :func:`fetches`) with the first fetch of the unbroken run of failures that each failed one is in."""
    order = Window.partitionBy("page_id").orderBy("fetched_at")
    bad = failed(F.col("http_status"))
    begins = F.when(F.col("bad") & ~F.coalesce(F.lag("bad").over(order), F.lit(False)), F.col("fetched_at"))
    return history.withColumn("bad", bad).withColumn("begins", begins).select(
        "page_id", "fetched_at", "http_status", F.when(F.col("bad"), F.max("begins").over(order)).alias("failing_since"))
