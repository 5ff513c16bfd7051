import numpy as np
import pytest

from genrelab.llm import whitening


def fitted(spark, rows, most=16):
    table = spark.createDataFrame([(r.tolist(),) for r in rows], "steps array<long>").repartition(3)
    return whitening.fit_whitening(table, most), table


@pytest.mark.parametrize("scale", [1, 1000])
def test_components_equal_an_eigendecomposition(spark, scale):
    rng = np.random.default_rng(1)
    rows = 10 ** 6 + (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * np.array([1, 2, 4, 8, 16, 64]) * scale).astype(np.int64)
    model, table = fitted(spark, rows)
    exact = [[int(v) for v in column] for column in (len(rows) * rows - rows.sum(axis=0)).T]  # Python integers don't overflow
    covariance = np.array([[sum(a * b for a, b in zip(x, y)) / len(rows) ** 3 for y in exact] for x in exact])
    values, vectors = np.linalg.eigh(covariance)
    assert np.allclose(model.variances, values[::-1], rtol=1e-9)
    assert np.allclose(np.abs((model.components * vectors.T[::-1]).sum(axis=1)), 1, atol=1e-12)
    assert np.isclose(model.total_variance, np.trace(covariance)) and model.identity_error < 1e-10
    found = np.array([r.white for r in whitening.whitened(table, "steps", model).collect()])
    assert np.allclose(found.T @ found / len(rows), np.eye(6), atol=1e-10)


def test_directions_without_variance_are_no_components(spark):
    rng = np.random.default_rng(2)
    rows = rng.integers(-50, 50, size=(40, 5)) + 10 ** 6
    rows[:, 1], rows[:, 3] = 7, rows[:, 0] + rows[:, 2]
    model, _ = fitted(spark, rows)
    assert len(model.variances) == 3 and model.identity_error < 1e-10
    few, _ = fitted(spark, rows[:3])
    assert len(few.variances) == 2 and few.identity_error < 1e-10
    same, table = fitted(spark, rows[:1])
    assert len(same.variances) == 0 and [r.white for r in whitening.whitened(table, "steps", same).collect()] == [[]]


def test_odd_rows(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, 1.0]), (2, [0.5, 1.0]), (2, [0.0, 0.0]), (3, [-0.25, 3.0]), (4, None), (5, []), (6, [nan, 1.0]), (7, [inf, 1.0]),
            (8, [None, 1.0]), (None, [9.0, -4.0]), (9, [1.0, 2.0, 3.0])]
    for name, some in (("some", rows), ("none", rows[4:6])):
        spark.createDataFrame([(*r, "x") for r in some], "vec_id long, embedding array<float>, white string").write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
    found = whitening.whitened_embeddings(spark, f"{tmp_path}/some").collect()
    assert sorted((r.vec_id or 0, r.component) for r in found) == sorted((i, c) for i in (0, 1, 2, 2, 3) for c in (1, 2))
    assert {r.n for r in found} == {4}
    steps = {1: (32, 64), 3: (-16, 192), 0: (576, -256)}
    sums = np.array([32 + 0 - 16 + 576, 64 + 0 + 192 - 256])
    for r in found:
        if r.vec_id != 2:
            assert r.deviation == int(((4 * np.array(steps[r.vec_id or 0]) - sums) ** 2).sum())
    assert whitening.whitened_embeddings(spark, f"{tmp_path}/none").count() == 0
