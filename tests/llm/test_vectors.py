"""Whitening and hard negatives against plain computations over all rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starledger.llm import hard_negatives
from starledger.llm.hard_negatives import mine_negatives, moduli, scores, split
from starledger.llm.whitening import fixed_point, whiten


def test_scores_from_remainders_are_exact():
    rng = np.random.default_rng(1)
    for size, most in ((3, 10), (64, 300), (768, 1 << 20), (5, 1 << 29)):
        a, b = rng.integers(-most, most + 1, (7, size)), rng.integers(-most, most + 1, (9, size))
        a[0], b[0], b[1] = most, most, -most
        primes = moduli(size, size * most * most)
        found = scores(split(a.astype(float), primes), split(b.astype(float), primes), primes)
        assert found.tolist() == [[sum(int(x) * int(y) for x, y in zip(p, q)) for q in b] for p in a]
    with pytest.raises(ArithmeticError):
        moduli(64, 1 << 62)


def expected_negatives(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    good = [(k, [int(np.floor(256 * x)) for x in v], label) for k, v, label in rows
            if label is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for key, vector, label in good:
        if key not in anchors:
            continue
        near = sorted((-sum(x * y for x, y in zip(vector, v)), k, other) for k, v, other in good if k != key and len(v) == len(vector))
        for score, positive, _ in [r for r in near if r[2] == label][:5]:
            fit = [r for r in near if r[2] != label and 80 * -score <= 100 * -r[0] <= 100 * -score]
            out |= {(key, positive, i + 1, k, -score, -s) for i, (s, k, _) in enumerate(fit[:5])}
    return out


@pytest.mark.parametrize("part_bytes", [2000, 1 << 20])
def test_negatives_equal_a_full_sort(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(hard_negatives, "PART_BYTES", part_bytes)
    rng = random.Random(5)
    common = [0.5, 0.25, 0.1]
    rows = [(k, common if k % 3 == 0 else [rng.choice([-1.0, 0.1, 0.3, 0.31, 0.9]) for _ in range(3)], rng.randrange(3)) for k in range(300)]
    rows += [(1000, None, 1), (1010, [None, 1.0, 1.0], 1), (1020, [float("nan"), 1.0, 1.0], 1), (1030, common, None), (1040, [], 1),
             (1050, [1.0, 0.5], 1), (1051, [1.0, 0.25], 1), (1052, [1.0, 0.2], 2), (1060, [-1.0, -1.0, -1.0], 7)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").repartition(4).withColumn("key", F.lit("x"))
    found = mine_negatives(df, F.col("vec_id") % 10 == 0).collect()
    expected = expected_negatives(rows, {k for k, *_ in rows if k % 10 == 0})
    assert len(found) == len(expected) > 100
    assert {tuple(r) for r in found} == expected


def test_no_rows_no_negatives(spark):
    df = spark.createDataFrame([], "vec_id bigint, embedding array<double>, label int")
    assert mine_negatives(df, F.lit(True)).count() == 0


@pytest.mark.parametrize("weigh_copies", [True, False])
def test_whitening_equals_a_plain_computation(spark, weigh_copies):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-40, 40, (60, 5)) @ rng.integers(-3, 4, (5, 5)) + 10**6
    rows = [(i, (vectors[7] if i % 3 == 0 else vectors[i % 60]).tolist()) for i in range(200)]
    odd = [(900, None), (901, [1, None, 2, 3, 4]), (902, [])]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, vector array<bigint>").repartition(4).withColumn("group", F.lit(1))
    found = whiten(df, components=4, weigh_copies=weigh_copies).collect()
    every = np.array([v for _, v in rows])
    fit = every if weigh_copies else np.unique(every, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(found) == 4 * len(rows)
    for r in found:
        x = every[r.vec_id]
        axis, value = axes[:, -r.component], values[-r.component]
        assert r.n == n and r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums))
        assert abs(r.whitened) == pytest.approx(abs((x - sums / n) @ axis) / value**0.5, abs=1e-6)
        assert r.explained == pytest.approx(value / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9


def test_vectors_without_variance_and_empty_tables(spark):
    df = spark.createDataFrame([(1, [5, 5]), (2, [5, 5]), (3, [1]), (4, [3])], "vec_id bigint, vector array<bigint>")
    assert {(r.vec_id, r.component, round(abs(r.whitened), 9)) for r in whiten(df).collect()} == {(3, 1, 1.0), (4, 1, 1.0)}
    assert whiten(df.where("false")).count() == 0


def test_fixed_point_leaves_out_what_is_not_finite(spark):
    rows = [([0.5, -0.01],), ([float("inf"), 1.0],), ([None, 1.0],), (None,)]
    df = spark.createDataFrame(rows, "v array<float>").select(fixed_point("v", 64))
    assert [r[0] for r in df.collect()] == [[32, -1], None, None, None]
