"""Whitening against plain sums of whole numbers and numpy's own covariance."""

import math
import random

import numpy as np
import pytest

from tickfold.llm.whitening import cross_products, learn_whitening, whitened_components, whitened_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, n string"


def made_up(spark, rows):
    return spark.createDataFrame([(i, v, 0, "x") for i, v in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("largest", [1, 3, 5000, 2**45])
def test_cross_products_are_exact(largest):
    rng = random.Random(largest)
    rows = [[rng.randint(-largest, largest) for _ in range(5)] for _ in range(131)]
    got = cross_products(np.array(rows))
    for a in range(5):
        for b in range(a, 5):
            assert got[a, b] == sum(r[a] * r[b] for r in rows)


def test_components_match_plain_computation(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 10)) * np.linspace(0.05, 0.5, 10) @ rng.normal(size=(10, 10))).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(7, rows[7][1]), (None, rows[8][1]), (1000, None), (1001, [None] * 10), (1002, [math.nan] * 10), (1003, [math.inf] * 10), (1004, [])]
    used = np.array([v for _, v in rows[:302]], np.float64)
    x = np.floor(1024 * used).astype(np.int64) + 100_000
    n, total = len(x), x.sum(axis=0)
    centred = (x - x.mean(axis=0)).astype(float)
    covariance = centred.T @ centred / n
    values, axes = np.linalg.eigh(covariance)
    got = whitened_components(made_up(spark, rows)).toPandas()
    assert len(got) == 302 * 8 and set(got.n) == {302} and got.identity_error.iloc[0] < 1e-9
    deviation = {rows[i][0]: int(((n * x[i] - total) ** 2).sum()) for i in range(302)}
    assert all(deviation[None if math.isnan(i) else i] == d for i, d in zip(got.vec_id, got.deviation))
    for component in range(1, 9):
        part = got[got.component == component]
        assert np.allclose(part.explained, values[-component] / values.sum())
        plain = centred @ axes[:, -component] / math.sqrt(values[-component])
        ours = part.dropna(subset="vec_id").drop_duplicates("vec_id").sort_values("vec_id").whitened.to_numpy()
        assert np.allclose(np.abs(ours @ plain[:300]), np.linalg.norm(ours) * np.linalg.norm(plain[:300]))
        assert np.allclose(np.abs(ours), np.abs(plain[:300]), atol=1e-8)


def test_tables_without_vectors_or_without_spread(spark):
    assert whitened_components(made_up(spark, [(1, None)])).count() == 0
    assert whitened_components(made_up(spark, []).limit(0)).count() == 0
    same = whitened_components(made_up(spark, [(1, [0.5, 0.25]), (2, [0.5, 0.25])])).collect()
    assert len(same) == 4 and {(r.deviation, r.whitened, r.explained, r.identity_error) for r in same} == {(0, None, None, None)}
    line = whitened_components(made_up(spark, [(1, [0.5, 1.0]), (2, [0.25, 1.0])])).collect()
    assert sorted((r.component, r.explained, r.whitened and abs(round(r.whitened, 9))) for r in line) == [(1, 1.0, 1.0)] * 2 + [(2, 0.0, None)] * 2


def test_large_components_and_other_columns(spark):
    rows = [(i, [float(i * 2**30), 1.0]) for i in range(5)]
    table = made_up(spark, rows)
    out = whitened_vectors(table, learn_whitening(table)).collect()
    x = [[1024 * i * 2**30, 1024] for i in range(5)]
    total = [sum(c) for c in zip(*x)]
    assert {r.vec_id: int(r.deviation) for r in out} == {i: sum((5 * a - s) ** 2 for a, s in zip(x[i], total)) for i in range(5)}
    assert out[0].n == "x" and out[0].label == 0
