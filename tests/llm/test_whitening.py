"""Whitened embeddings, compared with a full eigendecomposition in numpy."""

from __future__ import annotations

import numpy as np
import pytest

from creditmart.llm.whitening import principal_components, usable_vectors, whitened_components


def rows_of(result):
    got = result.collect()
    ids = sorted({r.vec_id for r in got})
    place = {i: at for at, i in enumerate(ids)}
    white = np.full((len(ids), max(r.component for r in got)), np.nan)
    for r in got:
        white[place[r.vec_id], r.component - 1] = r.whitened
    return got, ids, white


@pytest.mark.parametrize("width", [5, 64])
def test_whole_numbers_far_from_zero(spark, width):
    rng = np.random.default_rng(width)
    x = np.floor(rng.standard_normal((700, width)) * np.linspace(150, 200, width)).astype(int) + 100_000
    vectors = spark.createDataFrame([(i, row) for i, row in enumerate(x.tolist())], "vec_id long, v array<long>").repartition(3)
    got, ids, white = rows_of(whitened_components(vectors, "vec_id", "v"))
    values, turns = np.linalg.eigh(np.cov(x.T, bias=True))
    values, turns = values[::-1][:8], turns[:, ::-1][:, :8]
    want = (x - x.mean(axis=0)) @ turns / np.sqrt(values)
    assert ids == list(range(700)) and white.shape == want.shape
    assert np.allclose(np.abs(white), np.abs(want), atol=1e-8)
    assert np.allclose(np.cov(white.T, bias=True), np.eye(len(values)), atol=1e-9)
    sums = x.sum(axis=0).tolist()
    for r in got[:50]:
        assert r.deviation == sum((700 * int(c) - s) ** 2 for c, s in zip(x[r.vec_id], sums))
        assert r.n == 700 and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[r.component - 1] / np.cov(x.T, bias=True).trace(), rel=1e-9)


def test_rows_that_are_left_out(spark):
    rng = np.random.default_rng(1)
    sound = [(i, row) for i, row in enumerate(rng.standard_normal((30, 3)).tolist())]
    odd = [(90, None), (91, []), (92, [1.0, None, 2.0]), (93, [1.0, float("nan"), 2.0]), (94, [float("-inf"), 0.0, 0.0]), (95, [1.0, 2.0])]
    vectors = spark.createDataFrame(sound + odd + sound[:2], "vec_id long, v array<float>")
    got = whitened_components(vectors, "vec_id", "v").collect()
    assert {r.vec_id for r in got} == set(range(30)) and len(got) == 32 * 3 and got[0].n == 32


def test_tables_without_variance(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0])] * 3, "vec_id long, v array<double>")
    columns = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    for table in (one, one.limit(1), one.limit(0)):
        result = whitened_components(table, "vec_id", "v")
        assert result.columns == columns and result.count() == 0


def test_fewer_directions_than_dimensions(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((200, 2)) @ rng.standard_normal((2, 40))
    vectors = spark.createDataFrame([(i, row) for i, row in enumerate(x.tolist())], "vec_id long, v array<double>")
    assert len(principal_components(usable_vectors(vectors, "v"), "v", 8).variances) == 2
