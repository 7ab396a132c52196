"""Command-line jobs for ``spark-submit``.

Examples::

    spark-submit linkrank/jobs.py rank-files --input graph/ --output ranked/ --rounds 5 \\
        --snapshots snaps/
    spark-submit linkrank/jobs.py resume-files --snapshots snaps/ --output ranked2/ --rounds 5
    spark-submit linkrank/jobs.py rank-web --tables /data/crawl --output ranks/ --store runs/r1
    spark-submit linkrank/jobs.py generate-chain --k 100 --output chain-graph/
    spark-submit linkrank/jobs.py rank-chain --k 100 --rounds 10 --output chain-ranks/
    spark-submit linkrank/jobs.py chain-cluster --k 10000 --rounds 10

Every job writes its results under an explicit output folder and keeps its intermediate tables
under ``spark.checkpoint.dir``, which must name a folder all executors can reach.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="linkrank")
    sub = p.add_subparsers(dest="job", required=True)

    f = sub.add_parser("rank-files", help="rank an adjacency-text graph file-to-file")
    f.add_argument("--input", required=True)
    f.add_argument("--output", required=True)
    f.add_argument("--rounds", type=int, default=5)
    f.add_argument("--snapshots")
    f.add_argument("--id-type", choices=["long", "string"], default="long")
    f.add_argument("--double-mass", action="store_true",
                   help="sum the dangling mass in doubles instead of 1e-9 fixed point")

    r = sub.add_parser("resume-files", help="finish a stopped file-to-file run from its snapshots")
    r.add_argument("--snapshots", required=True)
    r.add_argument("--output", required=True)
    r.add_argument("--rounds", type=int, default=5)

    w = sub.add_parser("rank-web", help="rank the crawl tables (page_links, web_pages)")
    w.add_argument("--tables", required=True)
    w.add_argument("--output", required=True)
    w.add_argument("--store", help="run folder; reuse it to resume a stopped run")
    w.add_argument("--rounds", type=int, default=10)

    g = sub.add_parser("generate-chain", help="write the k x k chain graph as adjacency text")
    g.add_argument("--k", type=int, required=True)
    g.add_argument("--output", required=True)

    c = sub.add_parser("rank-chain", help="rank the chain graph and write (id,rank) lines")
    c.add_argument("--k", type=int, required=True)
    c.add_argument("--rounds", type=int, default=10)
    c.add_argument("--output", required=True)

    k = sub.add_parser("chain-cluster", help="the large chain workload with a run summary")
    k.add_argument("--k", type=int, default=10_000)
    k.add_argument("--rounds", type=int, default=10)
    k.add_argument("--partitions", type=int)
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"linkrank-{args.job}").getOrCreate()

    from linkrank.operators import steps
    from linkrank.plans import adjacency_jobs, chain, web
    from linkrank.sources import textio

    if args.job == "rank-files":
        lines = textio.read_adjacency_lines(spark, args.input)
        scale = None if args.double_mass else steps.FIXED_POINT_SCALE
        adjacency_jobs.rank_files(spark, lines, args.output, args.rounds, args.snapshots,
                                  args.id_type, scale)
    elif args.job == "resume-files":
        adjacency_jobs.resume_rank_files(spark, args.snapshots, args.output, args.rounds)
    elif args.job == "rank-web":
        web.web_rank_job(spark, args.tables, args.output, args.store, args.rounds)
    elif args.job == "generate-chain":
        chain.chain_graph_generate_job(spark, args.k, args.output)
    elif args.job == "rank-chain":
        chain.chain_rank_job(spark, args.k, args.rounds, args.output)
    elif args.job == "chain-cluster":
        chain.chain_rank_cached_job(spark, args.k, args.rounds, args.partitions).show()
    spark.stop()


if __name__ == "__main__":
    main(sys.argv[1:])
