"""Communities against the modularity of every single change, on small made-up graphs."""

from __future__ import annotations

import random

import pytest

from linkrank.operators.communities import find_communities


def _modularity(edges, home):
    m = sum(n for _, _, n in edges)
    inside, ends = dict.fromkeys(home.values(), 0), dict.fromkeys(home.values(), 0)
    for a, b, n in edges:
        ends[home[a]] += n
        ends[home[b]] += n
        inside[home[a]] += n * (home[a] == home[b])
    return sum(inside[c] / m - (ends[c] / (2 * m)) ** 2 for c in ends)


def _divide(spark, edges, vertices):
    division = find_communities(spark.createDataFrame(edges, "src string, dst string, links long"),
                                spark.createDataFrame([(v,) for v in vertices], "id string"))
    rows = division.members.collect()
    home = {r["id"]: r["community"] for r in rows}
    assert len(rows) == len(home) == len(set(vertices))
    return home, division.modularity


def test_no_single_change_improves_a_division(spark):
    chance = random.Random(5)
    names = [f"h{k:02}" for k in range(36)]
    ends = [(chance.choice(names[:30]), chance.choice([names[0], *chance.sample(names[:30], 3)]), chance.randint(1, 3)) for _ in range(90)]
    home, modularity = _divide(spark, [*ends, ("h01", None, 4)], names)
    best = _modularity(ends, home)
    assert modularity == pytest.approx(best, abs=1e-9)
    assert all(home[v] == min(w for w in home if home[w] == home[v]) for v in home)
    assert all(home[v] == v for v in names[30:])
    groups = set(home.values())
    moved = [home | {v: c} for v in names for c in groups | {"new"}]
    joined = [{v: a if c == b else c for v, c in home.items()} for a in groups for b in groups if a < b]
    assert max(_modularity(ends, other) for other in moved + joined) <= best + 1e-9


def test_two_knots_joined_by_one_link_are_two_communities(spark):
    knots = [(f"{side}{a}", f"{side}{b}", 1) for side in "xy" for a in range(5) for b in range(a)]
    home, _ = _divide(spark, [*knots, ("x0", "y0", 1)], [f"{side}{a}" for side in "xy" for a in range(5)])
    assert home == {v: f"{v[0]}0" for v in home}


def test_graph_without_links(spark):
    assert _divide(spark, [("a", None, 2)], ["a", "b", "b"]) == ({"a": "a", "b": "b"}, 0.0)
