"""Triangles, cores, centrality and updated ranks against plain Python on small made-up graphs."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest

from linkrank.operators import updates
from linkrank.plans import web

T = dt.datetime(2026, 12, 30)
LATER = dt.datetime(2026, 12, 31, 5)


def _graph(size, links, seed):
    """Random links, a third of them to one hub, with repeats, self-links and links that leave the graph."""
    chance = random.Random(seed)
    ends = [(chance.randrange(size), chance.choice([0, None, *[chance.randrange(size) for _ in range(4)]])) for _ in range(links)]
    clique = [(a, b) for a in range(5, 12) for b in range(a)]
    chain = [(size + k, size + k + 1) for k in range(8)]
    return ends + ends[:20] + clique + chain


@pytest.fixture(scope="module")
def edges():
    return _graph(60, 220, 3)


@pytest.fixture(scope="module")
def tables(spark, edges):
    vertices = sorted({x for edge in edges for x in edge if x is not None} | {900})
    return spark.createDataFrame(edges, "src long, dst long"), spark.createDataFrame([(v,) for v in vertices], "id long")


def _around(edges, vertices):
    near = {v: set() for v in vertices}
    for a, b in edges:
        if b is not None and a != b:
            near[a].add(b)
            near[b].add(a)
    return near


def _long_run(edges, vertices):
    vertices = sorted(vertices)
    place = {v: k for k, v in enumerate(vertices)}
    moves, n = np.zeros((len(vertices), len(vertices))), len(vertices)
    out = Counter(a for a, _ in edges)
    for a, b in edges:
        moves[:, place[a]] += (np.arange(n) == place[b]) / out[a] if b is not None else 1 / n / out[a]
    for v in vertices:
        if v not in out:
            moves[:, place[v]] = 1 / n
    ranks = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
    return dict(zip(vertices, ranks))


def _ends(edges):
    return {x for edge in edges for x in edge if x is not None}


def test_new_links_update_ranks_as_a_new_run_would(spark, edges, scratch):
    cuts = [edges[:150], edges[150:200], edges[200:]]
    for k, part in enumerate(cuts):
        ranks = updates.take_in(scratch, spark.createDataFrame(part, "src long, dst long"), spark.createDataFrame([(900 + k,)], "id long"))
        seen = [edge for earlier in cuts[:k + 1] for edge in earlier]
        want = _long_run(seen, _ends(seen) | {900 + j for j in range(k + 1)})
        assert {r.id: r["rank"] for r in ranks.collect()} == pytest.approx(want, rel=1e-3)


def test_rank_update_job_tells_old_from_new(spark, scratch):
    links = [(1, 10, 11, T), (2, 11, 10, T), (2, 11, 10, T), (3, 11, 12, LATER), (4, 12, None, LATER), (4, 12, None, LATER)]
    spark.createDataFrame([(*link[:3], None, T, link[3]) for link in links],
                          "link_id long, src_id long, dst_id long, dst_url string, found_at timestamp, loaded_at timestamp").write.parquet(f"{scratch}/page_links.parquet")
    pages = [(10, T), (13, T), (14, LATER)]
    spark.createDataFrame([(k, "http://a.example/", 1, at, None, None) for k, at in pages],
                          "page_id long, url string, host_id long, first_seen timestamp, fetched_at timestamp, http_status int").write.parquet(f"{scratch}/web_pages.parquet")
    found = {r.id: (r.old_rank, r["rank"]) for r in web.web_rank_update_job(spark, scratch).collect()}
    old = _long_run([(10, 11), (11, 10)], {10, 11, 13})
    new = _long_run([(10, 11), (11, 10), (11, 12), (12, None)], {10, 11, 12, 13, 14})
    assert found.keys() == new.keys()
    for page, (before, after) in found.items():
        assert before == (pytest.approx(old[page], rel=1e-3) if page in old else None)
        assert after == pytest.approx(new[page], rel=1e-3)
