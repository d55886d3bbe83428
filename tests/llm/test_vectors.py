"""Hard negatives and whitening against plain versions."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.hard_negatives import hard_negatives
from starmart.llm.whitening import top_eigenpairs, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, row string, score string, a int"


def table(spark, rows):
    """Rows with extra columns named like the operator's own."""
    return spark.createDataFrame([(i, v, label, "own", "own", 1) for i, v, label in rows], SCHEMA)


def plain_negatives(rows, asked, lower=80, upper=100):
    """Every score of every anchor, sorted."""
    usable = [(k, i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), label) for k, (i, v, label) in enumerate(rows) if i is not None and label is not None and v and all(c is not None and np.isfinite(c) for c in v)]
    out = []
    for k, i, q, label in usable:
        if not asked(i):
            continue
        scored = sorted((-int(q @ v), other, same == label) for j, other, v, same in usable if j != k and len(v) == len(q))
        for minus, positive, _ in [s for s in scored if s[2]][:5]:
            fit = [s for s in scored if not s[2] and lower * -minus <= 100 * -s[0] <= upper * -minus][:5]
            out += [(i, positive, rank, s[1], -minus, -s[0]) for rank, s in enumerate(fit, 1)]
    return sorted(out)


def made_rows(count, dims, seed, labels=3):
    chance = np.random.default_rng(seed)
    centres = chance.standard_normal((labels, dims))
    label = chance.integers(0, labels, count)
    vectors = centres[label] * 0.2 + chance.standard_normal((count, dims)) * 0.3 + 0.2
    return [(i, v.astype(np.float32).tolist(), int(k)) for i, (v, k) in enumerate(zip(vectors, label, strict=True))]


@pytest.mark.parametrize("block_values", [200, 1 << 22])
def test_hard_negatives(spark, monkeypatch, block_values):
    monkeypatch.setattr("starmart.llm.hard_negatives.BLOCK_VALUES", block_values)
    rows = made_rows(240, 12, 1)
    rows += [rows[0], rows[1], (0, rows[5][1], 1), (300, None, 1), (305, [None] * 12, 1), (310, [float("nan")] * 12, 1), (315, rows[3][1], None), (None, rows[3][1], 1), (320, [0.0] * 12, 1), (330, [1.0, 2.0], 1), (331, [1.0, 1.5], 2), (332, [1.0, 2.1], 1), (340, [], 0)]
    got = sorted(map(tuple, hard_negatives(table(spark, rows), F.col("vec_id") % 10 == 0).collect()))
    assert got == plain_negatives(rows, lambda i: i % 10 == 0)
    assert len(got) > 100


def test_hard_negatives_without_rows(spark):
    assert hard_negatives(table(spark, []), F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives(table(spark, [(0, [1.0], 1)]), F.col("vec_id") % 10 == 0).count() == 0


@pytest.mark.parametrize("size,count", [(1, 1), (7, 3), (40, 32), (200, 12), (60, 60)])
def test_eigenpairs(size, count):
    chance = np.random.default_rng(size)
    q = np.linalg.qr(chance.standard_normal((size, size)))[0]
    values = np.sort(chance.random(size) ** 3)[::-1] * 1000
    matrix = (q * values) @ q.T
    found, vectors = top_eigenpairs(lambda block: matrix @ block, size, count)
    assert found == pytest.approx(values[:count], rel=1e-9, abs=1e-9)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-9
    assert np.abs(vectors.T @ vectors - np.eye(count)).max() < 1e-12


def whole(spark, rows):
    return spark.createDataFrame([(i, v, "own", 1) for i, v in rows], "vec_id long, x array<long>, n string, component int")


def test_whitening(spark):
    chance = np.random.default_rng(3)
    x = np.floor(chance.standard_normal((300, 9)) @ chance.standard_normal((9, 9)) * 20).astype(int) + 1_000_000
    rows = [*enumerate(x.tolist()), (0, x[0].tolist()), (400, None), (401, [None] * 9), (402, [1, 2]), (403, [])]
    got = whiten(whole(spark, rows), 4).collect()
    used = np.vstack([x, x[:1]])
    n, total = len(used), used.sum(axis=0)
    assert len(got) == 4 * n and {r.n for r in got} == {n}
    values, vectors = np.linalg.eigh(np.cov((used - 1_000_000).T, bias=True))
    assert {r.component: r.explained for r in got} == pytest.approx({k: values[-k] / values.sum() for k in range(1, 5)}, rel=1e-9)
    exact = ((n * used - total) ** 2).sum(axis=1)
    assert all(int(r.deviation) == exact[r.vec_id] for r in got)
    expected = (used - total / n) @ (vectors[:, ::-1] / np.sqrt(values[::-1]))
    by_component = defaultdict(set)
    for r in got:
        other = expected[r.vec_id, r.component - 1]
        assert abs(r.whitened) == pytest.approx(abs(other), abs=1e-8)
        if abs(other) > 1e-6:
            by_component[r.component].add(np.sign(r.whitened * other))
    assert all(len(signs) == 1 for signs in by_component.values())
    assert max(r.identity_error for r in got) < 1e-9


def test_whitening_of_flat_tables(spark):
    assert whiten(whole(spark, [])).count() == 0
    assert whiten(whole(spark, [(1, [5, 6]), (2, [5, 6])])).count() == 0
    line = whiten(whole(spark, [(i, [i, 2 * i, 10**12 * i]) for i in range(5)])).collect()
    assert {r.component for r in line} == {1} and len(line) == 5
    assert {r.vec_id: int(r.deviation) for r in line} == {i: sum((5 * i * s - 10 * s) ** 2 for s in (1, 2, 10**12)) for i in range(5)}
