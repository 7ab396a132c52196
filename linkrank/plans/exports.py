"""Exports of the ranked web graph as text: adjacency records and ``(id,rank)`` tuples.

Both writers produce text that this package reads back exactly: ranks are written in Spark's
shortest round-trip form of a double, so reading a line gives the same double that was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import graph, steps
from linkrank.operators.rank import print_round, rank_pages
from linkrank.plans import web
from linkrank.session import new_folder
from linkrank.sources import tables, textio


def web_adjacency_export(spark: SparkSession, tables_dir: str,
                         output: str | None = None) -> DataFrame:
    """Write the ranked web graph as adjacency text (lines sorted by id as text in each file).

    Returns the written files parsed back: ``(id, out_links, rank)``. Fails on a vertex id 0,
    which the text format reserves for the dummy page.
    """
    output = output or new_folder(spark, "web-adjacency")
    textio.write_adjacency(web.rank_web(spark, tables_dir).adjacency(), output, sort_by_id=True)
    return textio.read_adjacency(spark, output).records


def web_rank_tuples_export(spark: SparkSession, tables_dir: str,
                           output: str | None = None) -> DataFrame:
    """Write the final web ranks as ``(id,rank)`` lines; returns them read back."""
    output = output or new_folder(spark, "web-rank-tuples")
    textio.write_rank_tuples(web.rank_web(spark, tables_dir).ranks, output)
    return textio.read_rank_tuples(spark, output)


def adjacency_rank_tuples_job(spark: SparkSession, tables_dir: str, output: str | None = None,
                              rounds: int = web.ROUNDS) -> DataFrame:
    """Rank the stored text graph from the uniform start and write ``(id,rank)`` lines.

    Ranks in the text are ignored. The dummy page, which the text format uses for lost rank, is written as
    ``(0,0.0)``, so every id that the text names has a line; a real page 0 fails the job. Each round's rank
    total is printed. Returns the lines read back.
    """
    output = output or new_folder(spark, "adjacency-rank-tuples")
    records = textio.parse_adjacency(tables.adjacency_text(spark, tables_dir)).records
    run = rank_pages(graph.adjacency_edges(records), rounds, vertices=records.select("id"), on_round=print_round)
    textio.write_rank_tuples(steps.with_dummy_page(run.ranks), output)
    return textio.read_rank_tuples(spark, output)
