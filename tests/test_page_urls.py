"""Which URL names a page when the page table holds several rows for it."""

from __future__ import annotations

import datetime as dt

from linkrank.plans.derived_graphs import page_urls

T = dt.datetime(2026, 1, 1)


def test_latest_fetch_wins_then_smallest_url(spark):
    rows = [
        # page 1: three rows fetched at the same time; a null URL sorts first
        (1, "http://b.example/", T),
        (1, "http://a.example/", T),
        (1, None, T),
        # page 2: never fetched; the smallest URL wins
        (2, "http://z.example/", None),
        (2, "http://y.example/", None),
        # page 3: the newest fetch wins over older and never-fetched rows
        (3, "http://c.example/", None),
        (3, "http://d.example/", T - dt.timedelta(days=1)),
        (3, "http://e.example/", T),
        # page 4: one row repeated many times, as a hot key
    ] + [(4, "http://f.example/", T)] * 500
    pages = spark.createDataFrame(rows, "page_id int, url string, fetched_at timestamp")
    got = {r["page_id"]: r["url"] for r in page_urls(pages).collect()}
    assert got == {
        1: None,
        2: "http://y.example/",
        3: "http://e.example/",
        4: "http://f.example/",
    }
