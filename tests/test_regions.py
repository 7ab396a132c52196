"""Regions, group ranks, rank flows and the fetch queue, against brute force and hand-worked rows."""

from __future__ import annotations

import random

import pytest

from linkrank.operators.regions import bow_tie
from linkrank.plans import country_ranks, reports, web
from linkrank.plans.country_ranks import country_rank_job, rank_by_group
from tests.test_reports import RANKS


def regions_by_hand(links, vertices):
    def reach(ahead, start):
        seen, todo = {start}, [start]
        while todo:
            for v in ahead.get(todo.pop(), ()):
                if v not in seen:
                    seen.add(v)
                    todo.append(v)
        return seen

    ahead, back, both = {}, {}, {}
    for a, b in links:
        ahead.setdefault(a, set()).add(b)
        back.setdefault(b, set()).add(a)
        both.setdefault(a, set()).add(b)
        both.setdefault(b, set()).add(a)
    cores = [reach(ahead, v) & reach(back, v) for v in vertices]
    core = min(cores, key=lambda c: (-len(c), min(c)))
    first = min(core)
    names = [("core", core), ("in", reach(back, first)), ("out", reach(ahead, first)), ("attached", reach(both, first))]
    return {v: next((name for name, part in names if v in part), "island") for v in vertices}


@pytest.mark.parametrize("seed, size, count", [(1, 30, 34), (2, 24, 20), (3, 12, 0)])
def test_regions_match_brute_force(spark, seed, size, count):
    rng = random.Random(seed)
    links = [(rng.randrange(size), rng.randrange(size)) for _ in range(count)]
    links += links[:3]
    found = bow_tie(spark.createDataFrame(links, "src long, dst long"), spark.range(size)).collect()
    assert dict(map(tuple, found)) == regions_by_hand(links, range(size))
    assert len(found) == size


def test_equal_cores_and_no_vertices(spark):
    links = spark.createDataFrame([(5, 6), (6, 5), (2, 9), (9, 2), (2, 5)], "src long, dst long")
    found = bow_tie(links, spark.createDataFrame([(i,) for i in (2, 5, 6, 9)], "id long"))
    assert dict(map(tuple, found.collect())) == {2: "core", 9: "core", 5: "out", 6: "out"}
    assert bow_tie(links.limit(0), spark.range(0)).collect() == []


def test_group_of_all_vertices_ranks_like_the_whole_graph(spark, crawl, capsys):
    edges, vertices = web.web_edges(spark, crawl), web.web_vertex_set(spark, crawl)
    members = vertices.selectExpr("'all' AS group", "id")
    found = {r["id"]: r["rank"] for r in rank_by_group(edges, vertices, members, 10).collect()}
    assert found == pytest.approx({r["id"]: r["rank"] for r in web.rank_web(spark, crawl).ranks.collect()})
    assert "round 10, all: total rank" in capsys.readouterr().out


def test_country_ranks(spark, crawl):
    # Page 10 is in DE, page 11 in FR. Page 10 links to 11 and 12, page 11 to 10.
    found = {(r["country"], r["id"]): r["rank"] for r in country_rank_job(spark, crawl, rounds=1).collect()}
    assert found == pytest.approx({("DE", 10): 0.15, ("DE", 11): 0.425, ("DE", 12): 0.425,
                                   ("FR", 11): 0.15, ("FR", 10): 0.85})


def test_groups_share_a_row_and_any_number_of_groups_is_ranked(spark, crawl, monkeypatch):
    edges, vertices = web.web_edges(spark, crawl), web.web_vertex_set(spark, crawl)
    members = vertices.selectExpr("explode(array('all', 'even', 'odd')) AS group", "id").where(
        "group = 'all' OR (id % 2 = 0) = (group = 'even')")
    together = rank_by_group(edges, vertices, members, 2)
    stored = spark.read.parquet(*together.inputFiles())
    assert stored.count() == stored.select("id").distinct().count()
    monkeypatch.setattr(country_ranks, "GROUPS_PER_ROW", 2)
    expected = {tuple(r)[:2]: r["rank"] for r in together.collect()}
    assert {g for g, _ in expected} == {"all", "even", "odd"}
    assert {tuple(r)[:2]: r["rank"] for r in rank_by_group(edges, vertices, members, 2).collect()} == pytest.approx(expected)


def test_rank_flow(spark, crawl):
    ranks = spark.createDataFrame(RANKS, "id long, rank double")
    found = {tuple(r)[:4]: r["flow"] for r in reports.host_rank_flow(spark, crawl, ranks=ranks).collect()}
    assert found == pytest.approx({
        ("a.example", "a.example", False, 2): 0.4, ("a.example", "b.example", False, 1): 0.2,
        ("b.example", None, True, 1): 0.1, (None, None, False, 1): 0.1, (None, None, True, 0): 0.2})


def test_fetch_queue(spark, crawl, scratch):
    ranks = spark.createDataFrame(RANKS, "id long, rank double")
    found = reports.crawl_frontier_job(spark, crawl, ranks=ranks)
    assert [tuple(r) for r in found.collect()] == [(14, None, 0.2), (12, "http://b.example/", 0.1)]
    links = [(n, 1, 14, url) for n, url in enumerate(
        ["HTTP://B.example/x", "http://b.example/x#top", "http://a.example/", " http://a.example/ ", "mailto:a", "mailto:a", "mailto:a"])]
    times = "timestamp'2026-11-01' AS found_at", "timestamp'2026-11-01' AS loaded_at"
    spark.createDataFrame(links + links[:1], "link_id long, src_id long, dst_id long, dst_url string").selectExpr(
        "*", *times).write.parquet(f"{scratch}/page_links.parquet")
    spark.read.parquet(f"{crawl}/web_pages.parquet").write.parquet(f"{scratch}/web_pages.parquet")
    queue = reports.crawl_frontier_job(spark, scratch, ranks=ranks).collect()
    assert queue[0]["url"] == "http://a.example/"
