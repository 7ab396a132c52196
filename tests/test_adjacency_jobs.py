"""File-to-file ranking: snapshots, restart after a stop, text ids and the chain end-to-end run."""

from __future__ import annotations

import pytest

from linkrank.plans import chain, exports
from linkrank.sources import tables


def test_chain_end_to_end_from_text(spark, scratch):
    result = chain.chain_generate_then_rank(spark, 3, 5, workdir=scratch)
    got = {r["id"]: r["rank"] for r in result.records.collect()}
    assert got[1] == pytest.approx(0.061329147700, abs=1e-12)
    assert got[9] == pytest.approx(0.160269766738, abs=1e-12)
    lines = [r["value"] for r in spark.read.text(f"{scratch}/graph").collect()]
    assert "3,[0],0.1111111111111111" in lines


def test_chain_rank_job_adds_dummy_page(spark, scratch):
    rows = chain.chain_rank_job(spark, 100, 3, output=scratch).collect()
    assert len(rows) == 10_001
    assert {r["rank"] for r in rows if r["id"] == 0} == {0.0}


def test_rank_tuples_of_a_text_graph(spark, scratch):
    lines = [(1, "1,[2,0,2],0.5 2,[3],7"), (2, "3,[],1e-3\t4,[4],0.1"), (3, " ")]
    spark.createDataFrame(lines, "line_id long, value string").write.parquet(f"{scratch}/adjacency_text.parquet")
    links = {1: [2, None, 2], 2: [3], 3: [None], 4: [4]}
    ranks = dict.fromkeys(links, 0.25)
    for _ in range(10):
        inflow = dict.fromkeys([*links, None], 0.0)
        for page, targets in links.items():
            for target in targets:
                inflow[target] += ranks[page] / len(targets)
        ranks = {page: 0.15 / 4 + 0.85 * (inflow[page] + inflow[None] / 4) for page in links}
    rows = exports.adjacency_rank_tuples_job(spark, scratch).collect()
    assert {r["id"]: r["rank"] for r in rows} == pytest.approx(ranks | {0: 0.0}, abs=1e-12)
    assert len(rows) == 5


def test_rank_tuples_reject_a_real_page_zero(spark, scratch):
    spark.createDataFrame([(1, "0,[2],0.5")], "line_id long, value string").write.parquet(f"{scratch}/adjacency_text.parquet")
    with pytest.raises(Exception, match="reserved"):
        exports.adjacency_rank_tuples_job(spark, scratch)
