"""Reports, restarts and update logs on small hand-worked tables."""

from __future__ import annotations

import pytest

from linkrank.operators import rank
from linkrank.plans import reports, web
from linkrank.streaming import links as stream

RANKS = [(10, 0.4), (11, 0.2), (12, 0.1), (13, 0.1), (14, 0.2)]


def test_reports_on_stored_ranks(spark, crawl, monkeypatch):
    def no_run(*args, **options):
        raise AssertionError("a report on stored ranks must not rank again")

    monkeypatch.setattr(web, "rank_pages", no_run)
    ranks = spark.createDataFrame(RANKS, "id long, rank double")

    def rows(report, **options):
        found = report(spark, crawl, ranks=ranks, **options).collect()
        return {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in found}

    assert rows(reports.host_rank_totals) == {("a.example", 2, 0.6), ("b.example", 1, 0.1), (None, 2, 0.3)}
    assert rows(reports.host_rank_share_by_country) == {("DE", 1, 0.4), ("FR", 1, 0.2), (None, 3, 0.4)}
    assert rows(reports.host_top_pages, k=1) == {("a.example", 1, 10, 0.4), ("b.example", 1, 12, 0.1)}
    assert rows(reports.top_ranked_pages, k=2) == {
        (1, 10, 0.4, "http://a.example/", "A.example"), (2, 11, 0.2, "http://a.example/x", "a.example")}
    assert rows(reports.rank_stability_vs_prior, k=2) == {
        ("even", 2, 4, 1.0, 1), ("turned", 3, 3, -1.0, 1), ("single", 1, 1, None, 1)}


def test_page_hosts_reads_only_its_columns(spark, crawl):
    plan = reports.page_hosts(spark, crawl)._jdf.queryExecution().executedPlan().toString()
    assert "host_id" in plan and "url" not in plan


def test_a_run_stopped_anywhere_can_be_finished(spark, crawl, scratch, monkeypatch):
    class Stop(Exception):
        pass

    def stop(*args, **options):
        raise Stop

    # After the edge table, after the pair table, and after round 0.
    for module, step in ((web, "rank_pages"), (rank, "_observed_write"), (rank, "write_text_file")):
        with monkeypatch.context() as patched, pytest.raises(Stop):
            patched.setattr(module, step, stop)
            web.web_rank_job(spark, crawl, store=scratch, rounds=3)
    want = {r["id"]: r["rank"] for r in web.rank_web(spark, crawl, 3).ranks.collect()}
    for _ in range(2):
        found = web.web_rank_job(spark, crawl, store=scratch, rounds=3, output=f"{scratch}/out")
        assert {r["id"]: r["rank"] for r in found.collect()} == pytest.approx(want)
    earlier = {r["id"]: r["rank"] for r in web.web_rank_job(spark, crawl, store=scratch, rounds=1).collect()}
    assert earlier == pytest.approx({r["id"]: r["rank"] for r in web.web_rank_one_step(spark, crawl).collect()})


def test_run_stops_once_ranks_move_less_than_the_tolerance(spark):
    # Two pages that link to each other stay at 1/2 each from the start.
    edges = spark.createDataFrame([(1, 2), (2, 1)], "src long, dst long")
    assert rank.rank_pages(edges, 5, tolerance=1e-6).rounds == 1


def test_update_log_is_merged(spark, scratch, monkeypatch):
    monkeypatch.setattr(stream, "MERGE_EVERY", 2)
    write = stream.batch_writer(scratch, "id")
    for batch in range(5):
        write(spark.createDataFrame([(0, batch), (batch, batch)][: 1 + (batch > 0)], "id long, n long"), batch)
    values = stream.current_values(spark, scratch, "id", "id long, n long")
    assert sorted(map(tuple, values.collect())) == [(0, 4), (1, 1), (2, 2), (3, 3), (4, 4)]
    assert len({f.rsplit("/attempt=", 1)[0] for f in values.inputFiles()}) == 2
