"""Whitening, against numpy's eigenvectors."""

import numpy as np
import pytest

from callgauge.llm.whitening import eigenvectors, fit, identity_error, whiten


@pytest.mark.parametrize("values", [[3.0], [1.0, 1.0], [5, 5, 3, 1, 1], [1, 0, 0, 0], [3, 2, 1], list(np.geomspace(1e-6, 1e3, 40))])
def test_eigenvectors_of_known_values(values):
    q, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values), len(values))))
    a = q * values @ q.T
    found, basis = eigenvectors((a + a.T) / 2)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-12 * max(values))
    assert np.allclose(basis.T @ basis, np.eye(len(values)), atol=1e-12)
    assert np.allclose(a @ basis, basis * found, atol=1e-12 * max(values))


@pytest.fixture()
def make_vectors(spark):
    return lambda rows: spark.createDataFrame(rows, "id long, v array<long>, deviation string").repartition(3)


def test_whitens_against_numpy(make_vectors):
    rng = np.random.default_rng(1)
    x = np.floor(rng.standard_normal((200, 6)) @ rng.standard_normal((6, 6)) * 50).astype(int)
    odd = [(900, None, "x"), (901, [], "x"), (902, [1, None, 3, 4, 5, 6], "x"), (903, [1, 2], "x")]
    vectors = make_vectors([(k, v, "x") for k, v in enumerate(x.tolist())] + odd)
    fitted = fit(vectors, "v", 4)
    values, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    assert fitted.n == 200 and np.allclose(fitted.variances, values[::-1][:4])
    out = whiten(vectors, "v", fitted)
    rows = {r.id: r for r in out.collect()}
    assert len(rows) == 204 and all(rows[k].whitened is None and rows[k]._deviation is None for k in range(900, 904))
    want = (x - x.mean(axis=0)) @ basis[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs([rows[k].whitened for k in range(200)]), np.abs(want))
    assert [int(rows[k]._deviation) for k in range(200)] == ((200 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert identity_error(out, "whitened") < 1e-9


def test_vectors_without_variance(make_vectors):
    for rows in ([], [(1, None, "x")], [(1, [3, 4], "x"), (2, [3, 4], "x")]):
        vectors = make_vectors(rows)
        fitted = fit(vectors, "v")
        assert len(fitted.variances) == 0
        out = whiten(vectors, "v", fitted)
        assert sum(len(r.whitened or []) for r in out.collect()) == 0 and identity_error(out, "whitened") == 0


def test_large_numbers_stay_exact(make_vectors):
    rows = [(1, [10**11, 0], "x"), (2, [-(10**11), 1], "x"), (3, [0, 5], "x")]
    out = whiten(make_vectors(rows), "v", fit(make_vectors(rows), "v"))
    assert {r.id: int(r._deviation) for r in out.collect()} == {1: 9 * 10**22 + 36, 2: 9 * 10**22 + 9, 3: 81}
