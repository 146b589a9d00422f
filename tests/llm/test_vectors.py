"""Whitening and links of embeddings against numpy and all pairs."""

import numpy as np
import pytest

from zonelens.llm import queries, similar_vectors
from zonelens.llm.eigen import eigenvalues_below, leading_eigenpairs, tridiagonalise
from zonelens.llm.similar_vectors import link_similar
from zonelens.llm.whitening import fit, identity_error, whiten

SCHEMA = "vec_id long, embedding array<float>, total string"


def made_up_vectors(n, size, seed=3):
    r = np.random.default_rng(seed)
    return r.standard_normal((n, size)) * r.uniform(0.5, 3, size) + r.uniform(-2, 2, size)


@pytest.mark.parametrize("size", [1, 2, 5, 40])
def test_eigenpairs_match_numpy(size):
    made = made_up_vectors(90, size)
    for matrix in (made.T @ made, np.eye(size), np.zeros((size, size)), np.ones((size, size))):
        values, vectors = leading_eigenpairs(matrix, 6)
        expected = np.linalg.eigvalsh(matrix)[::-1][:6]
        scale = max(1.0, abs(expected).max())
        assert np.allclose(values, expected, atol=1e-12 * scale)
        assert np.allclose(vectors @ vectors.T, np.eye(len(vectors)), atol=1e-12)
        assert np.allclose(vectors @ matrix, values[:, None] * vectors, atol=1e-11 * scale)


def test_sturm_count():
    diagonal, beside, _ = tridiagonalise(np.diag([4.0, 1.0, 3.0, 2.0]) + 0.1)
    assert eigenvalues_below(np.array([0.0, 2.6, 9.0]), diagonal, beside).tolist() == [0, 2, 4]


def test_whitened_vectors_match_numpy(spark):
    made = np.floor(made_up_vectors(300, 12) * 100)
    odd = [(900, None), (901, [1.0] * 11 + [None]), (902, [1.0] * 11 + [float("nan")]), (903, [1.0, 2.0]), (904, []),
           (905, [float("inf")] * 12)]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(made)] + [(i, v, "x") for i, v in odd]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    model = fit(table, components=4)
    found = {r.vec_id: r for r in whiten(table, model).collect()}
    assert sorted(found) == list(range(300)) and model.n == 300
    values, axes = np.linalg.eigh(np.cov(made.T, bias=True))
    expected = (made - made.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    whitened = np.array([found[i].whitened for i in range(300)])
    assert np.allclose(np.abs(whitened), np.abs(expected), atol=1e-9)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum())
    whole = made.astype(object)
    apart = ((300 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert [found[i].deviation for i in range(300)] == apart.tolist()
    assert identity_error(whiten(table, model), 4) < 1e-9


def test_vectors_without_variance(spark):
    table = spark.createDataFrame([(1, [2.0, 5.0], ""), (1, [2.0, 5.0], ""), (None, [2.0, 5.0], "")], SCHEMA)
    model = fit(table)
    assert [(r.whitened, r.deviation) for r in whiten(table, model).collect()] == [([None, None], 0)] * 3
    assert model.explained == [0.0, 0.0] and identity_error(whiten(table, model), 2) == 0
    assert fit(table.limit(0)) is None and fit(table.where("embedding is null")) is None


def test_whitened_table(spark, tmp_path):
    made = made_up_vectors(60, 9, 8) / 5
    spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(made)] + [(99, None, "")], SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet"))
    rows = queries.whiten_embeddings(spark, str(tmp_path)).collect()
    assert sorted((r.vec_id, r.component) for r in rows) == [(i, c) for i in range(60) for c in range(1, 9)]
    grid = np.floor(1024 * made.astype(np.float32).astype(float)).astype(np.int64) + 100_000
    apart = ((60 * grid - grid.sum(axis=0)) ** 2).sum(axis=1)
    assert all(r.deviation == apart[r.vec_id] and r.n == 60 and r.identity_error < 1e-4 for r in rows)


def by_all_pairs(vectors, similarity=0.9):
    """Number of links and smallest reachable id of each vector."""
    usable = {i for i, v in vectors.items() if v is not None and len(v) == 16 and None not in v
              and np.isfinite(v).all() and any(v)}
    ids = sorted(usable)
    matrix = np.array([vectors[i] for i in ids], np.float32).astype(float)
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    linked = matrix @ matrix.T >= similarity
    label = np.array(ids)
    for _ in ids:
        label = np.where(linked, label, max(ids)).min(axis=1)
    found = {i: (int(n) - 1, int(c)) for i, n, c in zip(ids, linked.sum(axis=1), label)}
    return {i: found.get(i, (0, i)) for i in vectors}


@pytest.mark.parametrize("block", [2_000, 50])
def test_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(similar_vectors, "BLOCK", block)
    r = np.random.default_rng(4)
    vectors = {}
    for copies, noise in ((300, 0.08), (60, 0.2), (40, 0.33), (2, 0.1), (1, 0)) + ((1, 0),) * 300:
        centre = r.standard_normal(16)
        for _ in range(copies):
            vectors[len(vectors) * 3 - 500] = (centre + noise * r.standard_normal(16)).tolist()
    copied = vectors[-500]
    vectors |= {9_000 + i: copied for i in range(30)}
    vectors |= {1: None, 2: [0.0] * 16, 4: [float("nan")] + copied[1:], 5: [None] + copied[1:], 7: [], 8: copied[:3]}
    vectors[10] = [1e30 * x for x in copied]
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], SCHEMA).repartition(6)
    found = {r.vec_id: r for r in link_similar(table).collect()}
    expected = by_all_pairs(vectors)
    assert {i: (r.n_links, r.component_id) for i, r in found.items()} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_links_of_odd_tables(spark):
    table = spark.createDataFrame([(None, [1.0, 2.0], ""), (None, [1.0, 2.0], ""), (3, [2.0, 1.0], ""), (3, [-2.0, 1.0], "")], SCHEMA)
    rows = sorted((str(r.vec_id), r.n_links, str(r.component_id), r.kept) for r in link_similar(table).collect())
    assert rows == [("3", 0, "3", True), ("3", 0, "3", True), ("None", 1, "None", True), ("None", 1, "None", True)]
    assert link_similar(table.limit(0)).count() == 0
    assert [r.n_links for r in link_similar(spark.createDataFrame([(1, None, "")], SCHEMA)).collect()] == [0]
