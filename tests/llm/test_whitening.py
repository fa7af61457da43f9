"""Whitening against numpy's own eigenvalues. All vectors are made up."""

import numpy as np
import pytest

from lextally.llm.whitening import eigenvalues_above, leading_components, whiten

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, steps STRING, n INT"


def vectors_of(spark, rows):
    """Vectors with extra columns whose names the operator uses inside."""
    return spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA)


@pytest.mark.parametrize("spectrum", [[5, 3, 2, 1, 0.5], [5, 5, 5, 0.2, 0], [1, 1 - 1e-9, 0.5], [3, 0, 0], [2]])
def test_components_of_a_known_spectrum(spectrum):
    axes, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(spectrum),) * 2))
    matrix = axes @ np.diag(spectrum) @ axes.T
    matrix = (matrix + matrix.T) / 2
    for shift in (0.1, 0.7, 4, 6):
        assert eigenvalues_above(matrix, shift) == sum(e > shift for e in spectrum)
    values, vectors = leading_components(matrix, 4)
    assert np.allclose(values, [e for e in spectrum if e][:4], rtol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(4)
    sound = (rng.standard_normal((60, 6)) * [3, 2, 1, 1, 0.5, 0.1] + 7).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 5 + [None], [float("nan")] * 6, [float("inf")] + [1.0] * 5, [1.0] * 4]
    rows = [*enumerate(sound), (3, sound[3]), (None, sound[5]), *((100 + i, v) for i, v in enumerate(odd))]
    found = whiten(vectors_of(spark, rows)).toPandas()
    steps = np.floor(np.array(sound) * 256).astype(int)
    values, axes = np.linalg.eigh(np.cov(steps.T, bias=True))
    assert len(found) == 4 * 62 and (found.n == 60).all() and found.identity_error.max() < 1e-9
    for k in range(4):
        part = found[(found.component == k + 1) & found.vec_id.notna()].sort_values("vec_id")
        ids = part.vec_id.astype(int).to_numpy()
        expected = (steps - steps.mean(axis=0)) @ axes[:, -1 - k] / np.sqrt(values[-1 - k])
        assert np.allclose(np.abs(part.whitened), np.abs(expected[ids]), atol=1e-9)
        assert np.allclose(part.explained, values[-1 - k] / values.sum())
        assert part.deviation.tolist() == ((60 * steps - steps.sum(axis=0)) ** 2).sum(axis=1)[ids].tolist()


def test_nothing_to_whiten(spark):
    assert whiten(vectors_of(spark, [])).count() == 0
    assert whiten(vectors_of(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0


def test_fewer_components_than_asked_for(spark):
    found = whiten(vectors_of(spark, [(1, [1.0, 2.0]), (2, [2.0, 4.0]), (3, [5.0, 10.0])])).collect()
    assert {r.component for r in found} == {1} and len(found) == 3
