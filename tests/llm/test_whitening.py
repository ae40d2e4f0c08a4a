import numpy as np
import pytest

from isoforge.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, size long, cells string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "x") for i, v in enumerate(vectors)], SCHEMA)


def whiten(vectors, components=8):
    usable = whitening.usable_vectors(vectors)
    model = whitening.fit(usable, components)
    return model, {r[0]: r[1] for r in usable.select("vec_id", whitening.whitened(model)).collect()}


def test_axes_match_a_dense_decomposition(spark):
    rng = np.random.default_rng(3)
    x = np.round(rng.standard_normal((900, 40)) * np.linspace(30, 50, 40)) + 100_000
    odd = [None, [], [float("nan")] * 40, [float("inf")] * 40, [None] * 40, [1.0, 2.0]]
    model, got = whiten(table(spark, [*x.tolist(), *odd]), 4)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    have = np.array([got[i] for i in range(900)])
    assert len(got) == 900 and model.count == 900 and (model.sums == x.sum(axis=0)).all()
    np.testing.assert_allclose(have * np.sign((have * want).sum(axis=0)), want, atol=1e-9)
    np.testing.assert_allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-12)
    np.testing.assert_allclose(have.T @ have / 900, np.eye(4), atol=1e-9)
    assert model.identity_error < 1e-9


@pytest.mark.parametrize("spectrum", [np.linspace(1, 1.5, 200), np.r_[np.zeros(150), np.linspace(1, 2, 50)], np.r_[np.ones(199), 1e6], np.geomspace(1e-9, 1, 200)])
def test_axes_of_given_spectra(spectrum):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((200, 200)))[0]
    matrix = turn * spectrum @ turn.T
    values, axes, _ = whitening.leading_axes(lambda block: matrix @ block, 200, 8, 1e-13)
    np.testing.assert_allclose(values, spectrum[::-1][:8], rtol=1e-10)
    np.testing.assert_allclose(axes.T @ axes, np.eye(8), atol=1e-12)


def test_vectors_without_variance(spark):
    model, got = whiten(table(spark, [[1.0, 2.0, 5.0], [3.0, 2.0, 5.0], [3.0, 2.0, 5.0]]))
    assert model.variances[1:].tolist() == [0, 0] and [v[1:] for v in got.values()] == [[None, None]] * 3
    np.testing.assert_allclose(sorted(abs(v[0]) for v in got.values()), [0.5**0.5, 0.5**0.5, 2**0.5])
    model, got = whiten(table(spark, [[4.0, 4.0]] * 2))
    assert list(got.values()) == [[None, None]] * 2 and model.explained.tolist() == [0, 0]


def test_empty_tables(spark):
    assert whiten(table(spark, [None]))[1] == {}
    assert whiten(spark.createDataFrame([], SCHEMA))[1] == {}
