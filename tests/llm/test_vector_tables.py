"""Near-duplicate vectors and whitening, against plain versions in numpy."""

from __future__ import annotations

import numpy as np
import pytest

from signalmart.llm import grid_join
from signalmart.llm.grid_join import near_vectors
from signalmart.llm.spectral import eigenvectors
from signalmart.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, partners long, root long, weight long"


def _table(spark, rows):
    """Vectors with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, v, 1, 2, 3) for i, v in rows], SCHEMA)


def _links(rows, least=0.9):
    """Links and smallest reachable id of every vector, by comparing all pairs."""
    ids = [i for i, _ in rows]
    ok = [v is not None and len(v) == 8 and all(x is not None and np.isfinite(x) for x in v) and any(v) for _, v in rows]
    unit = np.array([np.array(v, float) / np.linalg.norm(v) if k else np.zeros(8) for (_, v), k in zip(rows, ok)])
    near = unit @ unit.T >= least
    np.fill_diagonal(near, False)
    label = np.array(ids)
    for _ in ids:
        label = np.array([min(label[i], *label[near[i]]) if near[i].any() else label[i] for i in range(len(ids))])
    return {i: (int(n), int(c), i == c) for i, n, c in zip(ids, near.sum(axis=1), label)}


@pytest.mark.parametrize("block", [4096, 7])
def test_links_and_components_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(grid_join, "SMALLEST_BLOCK", block)
    monkeypatch.setattr(grid_join, "LEAF", 3)
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((6, 8))
    vectors = [(centres[i % 6] + 0.25 * rng.standard_normal(8)).astype(np.float32).tolist() for i in range(90)]
    vectors += [vectors[0]] * 20 + [[3 * x for x in vectors[1]]]
    odd = [None, [], [0.0] * 8, [1.0] * 7 + [None], [1.0] * 7 + [float("nan")], [1.0] * 7 + [float("inf")], [1.0, 2.0]]
    rows = [(500 - 3 * i, v) for i, v in enumerate(vectors + odd)]
    found = {r[0]: tuple(r)[1:] for r in near_vectors(_table(spark, rows)).collect()}
    assert found == _links(rows)
    assert max(n for n, _, _ in found.values()) > 20


def test_rows_that_repeat_an_id_are_one_vector(spark):
    near, far = [1.0] * 8, [1.0] * 4 + [-1.0] * 4
    rows = [(1, near), (1, near), (2, near), (3, far), (None, near)]
    assert sorted(tuple(r) for r in near_vectors(_table(spark, rows)).collect()) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]


def test_no_vectors_have_no_links(spark):
    assert near_vectors(_table(spark, [])).collect() == []
    assert [tuple(r) for r in near_vectors(_table(spark, [(1, None)])).collect()] == [(1, 0, 1, True)]


@pytest.mark.parametrize("values", [[5, 3, 1, 0.5], [2, 2, 2, 1], [0, 0, 0, 7], [1, 1, 1, 1], [3, 2, 1, 2], [1e8, 1, 1e-4, 0]])
def test_eigenvectors_of_known_matrices(values):
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((4, 4)))[0]
    a = turn @ np.diag(values) @ turn.T
    a = (a + a.T) / 2
    found, vectors = eigenvectors(a)
    assert np.allclose(found, sorted(values, reverse=True), rtol=0, atol=1e-13 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(4), rtol=0, atol=1e-13)
    assert np.allclose(a @ vectors, vectors * found, rtol=0, atol=1e-13 * max(values))


def test_whitening_equals_a_local_one_and_weighs_repeated_vectors_once(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((60, 5)) * [5, 4, 3, 2, 1] + 100).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(100 + i, vectors[0].tolist()) for i in range(40)]
    rows += [(7, vectors[7].tolist()), (900, None), (901, [1.0] * 4 + [None]), (902, [float("inf")] * 5), (903, []), (904, [1.0])]
    found = whiten(_table(spark, rows), components=4).toPandas()

    x = np.floor(64 * vectors.astype(float)).astype(np.int64)
    variance, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    variance, directions = variance[::-1], directions[:, ::-1]
    white = (x - x.mean(axis=0)) @ directions[:, :4] / np.sqrt(variance[:4])
    assert len(found) == 4 * 101 and set(found["n"]) == {60}
    for component in range(4):
        own = found[found["component"] == component + 1].drop_duplicates("vec_id").set_index("vec_id")["whitened"]
        sign = np.sign(own[0] * white[0, component])
        assert np.allclose(own.loc[list(range(60))], sign * white[:, component], rtol=0, atol=1e-9)
        assert own[100] == own[0]
    deviation = found.drop_duplicates("vec_id").set_index("vec_id")["deviation"]
    assert deviation.loc[list(range(60))].tolist() == ((60 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert np.allclose(found["explained"][:4], variance[:4] / variance.sum())
    assert found["identity_error"].max() < 1e-12


def test_tables_without_variance_have_no_components(spark):
    assert whiten(_table(spark, [])).collect() == []
    assert whiten(_table(spark, [(1, None)])).collect() == []
    assert whiten(_table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect() == []
