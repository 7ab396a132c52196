"""Hand-worked cases: odd URLs, the dummy page, and resuming for fewer rounds than are stored."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linkrank.functions.urls import normalise_url
from linkrank.operators.rank import rank_pages
from linkrank.operators.steps import with_dummy_page
from linkrank.plans.sketches import hot_targets


def test_urls_are_cut_trimmed_and_lowered_up_to_the_path(spark):
    cases = {
        "http://Ex.com/a\nB": "http://ex.com/a\nB",
        "HTTP://A.b/C#d": "http://a.b/C",
        " https://A.example/x\t#ash": "https://a.example/x",
        "HTTPS://A.Example?Q": "https://a.example?q",
        "Mailto:Me": "mailto:me",
        "/Go?to=http://X.com/Y": "/go?to=http://x.com/Y",
        "#top": "",
    }
    rows = spark.createDataFrame([(url,) for url in cases], "url string")
    assert [r[0] for r in rows.select(normalise_url(F.col("url"))).collect()] == list(cases.values())


def test_dummy_page_rejects_a_real_page_zero(spark):
    assert with_dummy_page(spark.createDataFrame([(1, 0.5)], "id long, rank double")).count() == 2
    with pytest.raises(Exception, match="reserved"):
        with_dummy_page(spark.createDataFrame([(0, 0.5)], "id long, rank double")).collect()


def test_resume_returns_the_round_asked_for(spark, scratch):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 2)], "src long, dst long")
    rank_pages(edges, 4, store=scratch)
    two = {r["id"]: r["rank"] for r in rank_pages(edges, 2, store=scratch, resume=True).ranks.collect()}
    fresh = {r["id"]: r["rank"] for r in rank_pages(edges, 2).ranks.collect()}
    assert two == pytest.approx(fresh, abs=1e-12)


def test_every_hot_target_is_reported_at_a_small_share(spark):
    edges = spark.range(4000).select(F.lit(1).alias("src"), (F.col("id") % 400).alias("dst"))
    assert hot_targets(edges, share=0.002).count() == 400
