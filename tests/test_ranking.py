"""Distributed ranks and running sums agree with a brute-force computation,
including a large group of tied values split across partitions."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from starledger.operators.ranking import dense_rank_desc, running_share, share_at_least


@pytest.fixture(scope="module")
def members(spark):
    rng = random.Random(7)
    rows = [(f"M{i:05d}", Decimal(rng.randint(1, 50))) for i in range(600)]
    rows += [(f"T{i:05d}", Decimal(25)) for i in range(400)]  # one value held by 40% of members
    rows += [("N00000", None)]
    return rows, spark.createDataFrame(rows, "key string, sales decimal(38,4)").repartition(7)


def test_dense_rank_matches_brute_force(spark, members):
    rows, df = members
    distinct = sorted({v for _, v in rows if v is not None}, reverse=True)
    expected = {k: (distinct.index(v) + 1 if v is not None else len(distinct) + 1) for k, v in rows}
    got = {r.key: r.rank for r in dense_rank_desc(df, "sales", "rank").collect()}
    assert got == expected


def test_running_share_matches_brute_force(spark, members):
    rows, df = members
    present = [(k, v) for k, v in rows if v is not None]
    ordered = sorted(present, key=lambda kv: (-kv[1], kv[0]))
    total = sum(v for _, v in present)
    expected, cum = {}, Decimal(0)
    for pos, (k, v) in enumerate(ordered, start=1):
        cum += v
        expected[k] = (pos, float(cum / total))
    got = {r.key: (r.position, r.cum_share) for r in running_share(df.where("sales IS NOT NULL"), "sales", "key")
           .collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][0] == expected[k][0] and got[k][1] == pytest.approx(expected[k][1]) for k in expected)


def test_share_at_least_matches_brute_force(spark, members):
    rows, df = members
    present = [(k, v) for k, v in rows if v is not None]
    total = sum(v for _, v in present)
    expected = {k: float(sum(w for _, w in present if w >= v) / total) for k, v in present}
    got = {r.key: r.cum_share for r in share_at_least(df.where("sales IS NOT NULL"), "sales").collect()}
    assert all(got[k] == pytest.approx(expected[k]) for k in expected)
