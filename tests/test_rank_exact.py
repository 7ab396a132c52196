"""Exact values of the ranking recurrence on small graphs, and its invariants."""

from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from linkrank.operators.rank import rank_pages
from linkrank.plans import chain
from linkrank.sources import generate

ALPHA = 0.85


def exact_ranks(vertices, edges, rounds, alpha=Fraction(85, 100), start=None):
    """Brute-force recurrence in rational arithmetic (the definition, written out)."""
    n = len(vertices)
    rank = dict(start) if start else {v: Fraction(1, n) for v in vertices}
    out = {v: [] for v in vertices}
    for s, d in edges:
        out[s].append(d)
    trace = []
    for _ in range(rounds):
        inflow = {v: Fraction(0) for v in vertices}
        dangling = Fraction(0)
        for v in vertices:
            if not out[v]:
                dangling += rank[v]
                continue
            share = rank[v] / len(out[v])
            for d in out[v]:
                if d is None:
                    dangling += share
                else:
                    inflow[d] += share
        rank = {v: (1 - alpha) / n + alpha * inflow[v] + alpha * dangling / n for v in vertices}
        trace.append((dangling, sum(rank.values())))
    return rank, trace


GENERAL_EDGES = [(1, 2), (1, 3), (2, 3), (2, 3), (2, 2), (3, 1), (3, None)]


def general(spark):
    edges = spark.createDataFrame(GENERAL_EDGES, "src long, dst long")
    vertices = spark.createDataFrame([(i,) for i in range(1, 6)], "id long")
    return edges, vertices


def as_dict(df):
    return {r["id"]: r["rank"] for r in df.collect()}


@pytest.mark.parametrize("split_links", [1_000_000, 1])
def test_general_graph_matches_rational_arithmetic(spark, split_links):
    edges, vertices = general(spark)
    run = rank_pages(edges, 10, vertices=vertices, split_links=split_links)
    want, trace = exact_ranks([1, 2, 3, 4, 5], GENERAL_EDGES, 10)
    got = as_dict(run.ranks)
    for v, r in want.items():
        assert got[v] == pytest.approx(float(r), rel=1e-12)
    assert [r.dangling_mass for r in run.reports] == pytest.approx([float(d) for d, _ in trace])
    assert run.reports[0].dangling_mass == pytest.approx(0.5)
    assert got[1] == pytest.approx(0.230073679502, abs=1e-12)
    assert got[4] == pytest.approx(0.088389367941, abs=1e-12)


def test_chain_k3_five_rounds(spark):
    run = chain.rank_chain(spark, 3, 5)
    got = as_dict(run.ranks)
    assert got[1] == pytest.approx(0.061329148091, abs=1e-12)
    assert got[5] == pytest.approx(0.111734417724, abs=1e-12)
    assert got[9] == pytest.approx(0.160269767518, abs=1e-12)
    assert [round(r.dangling_mass, 12) for r in run.reports] == [
        0.333333333333, 0.427777777778, 0.534814814815, 0.451415123457, 0.472896862140
    ]


def test_chain_k3_fixed_point(spark):
    run = chain.rank_chain(spark, 3, 5, mass_scale=10**9)
    got = as_dict(run.ranks)
    assert got[1] == pytest.approx(0.061329147700, abs=1e-12)
    assert got[2] == pytest.approx(0.111734417136, abs=1e-12)
    assert got[3] == pytest.approx(0.160269766738, abs=1e-12)
    assert run.reports[-1].dangling_units == 472896858
    assert run.reports[-1].total_units == 999999990


def test_chain_k100_three_rounds_matches_saved_output(spark):
    run = chain.rank_chain(spark, 100, 3)
    got = as_dict(run.ranks)
    assert len(got) == 10_000
    expected = {1: 1.5863427662500005e-05, 2: 2.934206891250001e-05, 3: 4.0793693912500005e-05}
    for v, r in got.items():
        want = expected.get((v - 1) % 100 + 1, 1.0220619391249999e-04)
        assert r == pytest.approx(want, rel=1e-12)


def test_chain_k100_ten_rounds(spark):
    got = as_dict(chain.rank_chain(spark, 100, 10).ranks)
    assert got[1] == pytest.approx(1.5888125735610845e-05, rel=1e-12)
    assert got[10] == pytest.approx(8.501325886262295e-05, rel=1e-12)
    assert got[55] == pytest.approx(1.0470069929669521e-04, rel=1e-12)


def test_mass_and_floor(spark):
    edges, vertices = general(spark)
    run = rank_pages(edges, 7, vertices=vertices)
    ranks = as_dict(run.ranks)
    assert sum(ranks.values()) == pytest.approx(1.0, abs=1e-12)
    assert min(ranks.values()) >= (1 - ALPHA) / 5 - 1e-15
    assert all(r.total_mass == pytest.approx(1.0, abs=1e-12) for r in run.reports)


def test_rounds_compose(spark):
    edges, vertices = general(spark)
    whole = as_dict(rank_pages(edges, 6, vertices=vertices).ranks)
    first = rank_pages(edges, 2, vertices=vertices).ranks
    rest = as_dict(rank_pages(edges, 4, vertices=vertices, initial=first).ranks)
    for v in whole:
        assert rest[v] == pytest.approx(whole[v], rel=1e-12)


def test_resume_stored_run_runs_only_missing_rounds(spark, scratch):
    edges, vertices = general(spark)
    rank_pages(edges, 3, vertices=vertices, store=scratch)
    resumed = rank_pages(edges, 6, vertices=vertices, store=scratch, resume=True)
    assert [r.iteration for r in resumed.reports] == [4, 5, 6]
    whole = as_dict(rank_pages(edges, 6, vertices=vertices).ranks)
    for v, r in as_dict(resumed.ranks).items():
        assert r == pytest.approx(whole[v], rel=1e-12)


def test_relabelling_and_text_ids_change_nothing(spark):
    edges, vertices = general(spark)
    base = as_dict(rank_pages(edges, 5, vertices=vertices).ranks)
    text_edges = edges.select(
        F.concat(F.lit("p"), F.col("src").cast("string")).alias("src"),
        F.concat(F.lit("p"), F.col("dst").cast("string")).alias("dst"),
    )
    text_vertices = vertices.select(F.concat(F.lit("p"), F.col("id").cast("string")).alias("id"))
    text = as_dict(rank_pages(text_edges, 5, vertices=text_vertices).ranks)
    for v, r in base.items():
        assert text[f"p{v}"] == pytest.approx(r, rel=1e-12)


def test_zero_rounds_and_supplied_start(spark):
    edges, vertices = general(spark)
    start = spark.createDataFrame([(1, 0.5), (2, 0.25), (99, 1.0)], "id long, rank double")
    run = rank_pages(edges, 0, vertices=vertices, initial=start)
    assert as_dict(run.ranks) == {1: 0.5, 2: 0.25, 3: 0.0, 4: 0.0, 5: 0.0}


def test_resumed_total_follows_closed_form(spark):
    edges, vertices = general(spark)
    start = spark.createDataFrame([(1, 0.5), (2, 0.25)], "id long, rank double")
    run = rank_pages(edges, 4, vertices=vertices, initial=start)
    for r in run.reports:
        assert r.total_mass == pytest.approx(1 - ALPHA**r.iteration * (1 - 0.75), abs=1e-12)


def test_empty_graph(spark):
    edges = spark.createDataFrame([], "src long, dst long")
    run = rank_pages(edges, 3)
    assert run.ranks.count() == 0
    assert run.n == 0


def test_chain_generator(spark):
    rows = sorted(tuple(r) for r in generate.chain_edges(spark, 3).collect())
    assert rows == [(1, 2), (2, 3), (3, None), (4, 5), (5, 6), (6, None), (7, 8), (8, 9), (9, None)]
    with pytest.raises(ValueError):
        generate.chain_edges(spark, 0)


def test_run_leaves_session_views_and_caches_as_it_found_them(spark):
    """A run keeps its link table cached throughout, and leaves the session's views and caches."""
    mine = spark.range(5).selectExpr("id", "id * 2 AS v").persist()
    mine.count()
    mine.createOrReplaceTempView("callers_view")
    try:
        edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, None)], "src long, dst long")
        storage = spark.sparkContext._jsc.sc().getRDDStorageInfo
        before = len(storage())
        cached_per_round = []
        rank_pages(edges, 3, on_round=lambda r: cached_per_round.append(len(storage()) > before))
        assert cached_per_round == [True, True, True]
        names = {t.name for t in spark.catalog.listTables()}
        assert "callers_view" in names
        assert not [n for n in names if n.startswith("linkrank_")]
        assert "InMemoryTableScan" in mine._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.catalog.dropTempView("callers_view")
        mine.unpersist()


def test_rounds_move_numbers_instead_of_text_ids(spark):
    name = lambda k: f"http://a.example/{k}"
    links = [(1, 2), (1, 2), (2, 3), (3, 1), (3, None), (4, 4), (None, 2)]
    edges = spark.createDataFrame(links, "src long, dst long")
    texts = spark.createDataFrame([tuple(None if k is None else name(k) for k in link) for link in links], "src string, dst string")
    start = [(1, 0.5), (3, 0.5), (9, 1.0)]
    for split_links in (1_000_000, 1):
        options = {"iterations": 3, "split_links": split_links}
        plain = rank_pages(edges, initial=spark.createDataFrame(start, "id long, rank double"), **options)
        run = rank_pages(texts, initial=spark.createDataFrame([(name(k), r) for k, r in start], "id string, rank double"), **options)
        expected = {None if r["id"] is None else name(r["id"]): r["rank"] for r in plain.ranks.collect()}
        assert {r["id"]: r["rank"] for r in run.ranks.collect()} == pytest.approx(expected, abs=1e-15)
        assert spark.read.parquet(run.round_path(3)).schema["id"].dataType.typeName() == "long"
        resumed = rank_pages(texts, 4, store=run.store, resume=True, split_links=split_links)
        assert {r["id"] for r in resumed.ranks.collect()} == set(expected)
