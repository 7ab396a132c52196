"""Whitening and groups of near vectors against plain matrix computations."""

from __future__ import annotations

import numpy as np
import pytest

from linkrank.llm import jobs, near_vectors, whitening

SCHEMA = "vec_id long, embedding array<float>, label int"
ODD = [None, [], [1.0, None, 2.0], [float("nan"), 0.0, 1.0], [float("inf"), 0.0, 1.0], [1.0, 2.0]]


def _table(spark, scratch, vectors):
    rows = [(k, None if v is None else [None if x is None else float(x) for x in v], None) for k, v in vectors]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    return scratch


def _groups(vectors, threshold=0.95):
    """(links, smallest id reached) per vector, by comparing all pairs."""
    ids = np.array([k for k, _ in vectors])
    rows = np.array([v for _, v in vectors], float)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    near = rows @ rows.T >= threshold
    np.fill_diagonal(near, False)
    names = ids.copy()
    for _ in ids:
        names = np.minimum(names, np.where(near, names, ids.max()).min(1))
    return {int(k): (int(n), int(c)) for k, n, c in zip(ids, near.sum(1), names)}


def _cloud(size, count, seed):
    """Vectors around a few centres, among them chains of near ones and exact copies."""
    random = np.random.default_rng(seed)
    near = np.repeat(random.normal(size=(count // 10, size)), 5, 0)
    near += random.normal(size=near.shape) * random.choice([0, 0.1, 0.25], (len(near), 1))
    rows = np.concatenate([near, random.normal(size=(count - len(near), size))]).astype(np.float32)
    return list(zip(random.permutation(10 * count)[:count].tolist(), rows.tolist()))


def test_near_vectors_match_all_pairs(spark, scratch, monkeypatch):
    monkeypatch.setattr(near_vectors, "LIST_ROWS", 50)
    monkeypatch.setattr(near_vectors, "PIECE", 20)
    monkeypatch.setattr(near_vectors, "VISITORS", 200)
    vectors = _cloud(16, 600, 1)
    found = jobs.group_near_vectors(spark, _table(spark, scratch, vectors)).collect()
    want = _groups(vectors)
    right = sum((row.n_links, row.component_id) == want[row.vec_id] for row in found)
    assert len(found) == 600 and right >= 594
    assert all(row.kept == (row.vec_id == row.component_id) for row in found)


def test_one_group_of_near_vectors_is_counted_whole(spark, scratch):
    random = np.random.default_rng(2)
    rows = random.normal(size=8) + random.normal(size=(3000, 8)) * 0.02
    found = jobs.group_near_vectors(spark, _table(spark, scratch, list(enumerate(rows.tolist())))).collect()
    assert {(row.n_links, row.component_id) for row in found} == {(2999, 0)}


def test_odd_vectors_link_with_nothing(spark, scratch):
    vectors = [(k, v) for k, v in enumerate([*ODD, [0.0, 0.0, 0.0], [1.0, 2.0, 3.0], [2.0, 4.0, 6.0], [1.0, 2.0, 3.0]])]
    found = {row.vec_id: (row.n_links, row.component_id) for row in jobs.group_near_vectors(spark, _table(spark, scratch, vectors)).collect()}
    assert found == {k: (0, k) for k in range(7)} | {7: (2, 7), 8: (2, 7), 9: (2, 7)}


def test_empty_tables_give_no_rows(spark, scratch):
    table = _table(spark, scratch, [])
    assert jobs.group_near_vectors(spark, table).count() == 0
    assert jobs.whiten_vectors(spark, table).count() == 0


def test_whitened_vectors_match_eigenvectors(spark, scratch):
    random = np.random.default_rng(3)
    rows = (random.normal(size=(400, 40)) * np.linspace(3, 0.5, 40)).astype(np.float32)
    vectors = list(enumerate(rows.tolist()))
    found = jobs.whiten_vectors(spark, _table(spark, scratch, [*vectors, *((900 + k, v) for k, v in enumerate(ODD))])).collect()
    whole = np.floor(rows.astype(float) * 1024).astype(int) + 100_000
    n, total = len(whole), whole.sum(0)
    centred = whole - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    assert len(found) == 8 * n
    got = np.zeros((n, 8))
    for row in found:
        got[row.vec_id, row.component - 1] = row.whitened
        assert row.n == n and row.deviation == int(((n * whole[row.vec_id] - total) ** 2).sum())
        assert row.explained == pytest.approx(values[row.component - 1] / values.sum(), rel=1e-9)
        assert row.identity_error < 1e-9
    want = centred @ axes[:, :8] / np.sqrt(values[:8])
    assert np.abs(got - want * np.sign((got * want).sum(0))).max() < 1e-9


def test_only_components_that_vary_are_found(spark):
    line = spark.createDataFrame([([float(k), 2.0 * k, 5.0],) for k in range(9)], "v array<double>")
    found = whitening.find_components(line, 3, "v")
    assert found.variances == pytest.approx([5 * np.var(np.arange(9))]) and found.explained == pytest.approx([1])
    assert abs(found.axes[:, 0] @ [1, 2, 0]) == pytest.approx(np.sqrt(5))
    assert whitening.find_components(spark.createDataFrame([([1.0, 2.0],)] * 3, "v array<double>"), 2, "v") is None
