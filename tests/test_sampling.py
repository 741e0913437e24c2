"""Splits and class balancing: sizes, disjointness, completeness and repeatability."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from statframe.operators import sampling


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, i % 7, 1 if i % 5 == 0 else 0) for i in range(400)]
    rows += [(999, 3, 1)] * 40  # a heap of identical rows
    rows += [(1000, None, None)] * 3
    return spark.createDataFrame(rows, "id long, x int, y int")


def _rows(df, drop=()):
    return Counter(tuple(r) for r in df.drop(*drop).collect())


def test_exact_split(labelled):
    out = sampling.train_test_split(labelled, 0.2, 42)
    n = labelled.count()
    sides = Counter(r["side"] for r in out.select("side").collect())
    assert sides["test"] == math.ceil(0.2 * n) and sides["train"] + sides["test"] == n
    assert _rows(out, ["side"]) == _rows(labelled)
    again = sampling.train_test_split(labelled.repartition(7), 0.2, 42)
    assert _rows(out) == _rows(again)


def test_fast_split_is_content_based(labelled):
    out = sampling.split_fast(labelled, 0.2, 42)
    n = labelled.count()
    t = out.where(F.col("side") == "test").count()
    assert abs(t - 0.2 * n) <= 3 * math.sqrt(0.16 * n) + 1 + 40
    sides = {(r["id"], r["x"], r["y"]): r["side"] for r in out.collect()}
    assert len({sides[k] for k in sides if k[0] == 999}) == 1


def test_stratified_quotas():
    q = sampling.stratified_quotas({0: 1976, 1: 24}, 0.25)
    assert q == {0: 494, 1: 6} and sum(q.values()) == math.ceil(0.25 * 2000)
    q = sampling.stratified_quotas({0: 3, 1: 3, None: 1}, 0.5)
    assert sum(q.values()) == 4


def test_stratified_split_keeps_shares(labelled):
    out = sampling.stratified_split(labelled, "y", 0.25, 42)
    counts = Counter((r["y"], r["side"]) for r in out.collect())
    totals = Counter(r["y"] for r in labelled.collect())
    quotas = sampling.stratified_quotas(totals, 0.25)
    for k, q in quotas.items():
        assert counts[(k, "test")] == q


def test_undersample(labelled):
    out = sampling.undersample(labelled, "y", 42)
    c = Counter(r["y"] for r in out.collect())
    assert c[0] == c[1] == min(Counter(r["y"] for r in labelled.where("y is not null").collect()).values())
    assert not (_rows(out) - _rows(labelled))


def test_oversample(labelled):
    out = sampling.oversample(labelled, "y", 42)
    c = Counter(r["y"] for r in out.collect())
    assert c[0] == c[1]
    extra = _rows(out) - _rows(labelled.where("y is not null"))
    assert all(k[2] == 1 for k in extra)
    assert _rows(out) == _rows(sampling.oversample(labelled.repartition(5), "y", 42))


def test_auto_balance_and_weights(labelled):
    _, method = sampling.auto_balance(labelled, "y", 42)
    assert method == "undersample"
    w = {r["y"]: r for r in sampling.class_weights(labelled, "y").collect()}
    n0, n1 = w[0]["rows"], w[1]["rows"]
    assert w[1]["balanced_weight"] == pytest.approx((n0 + n1) / (2 * n1))
    assert w[1]["pos_weight"] == pytest.approx(n0 / n1) and w[0]["pos_weight"] == 1.0


def test_null_marks_in_texts_do_not_tie(spark):
    """Rows that differ only in where a null or a text that looks like one stands."""
    rows = [("\\N", None), (None, "\\N"), (None, None), ("", None), (None, "")] * 8
    for order in (rows, rows[::-1]):
        out = sampling.train_test_split(spark.createDataFrame(order, "a string, b string").repartition(3), 0.3, 5)
        found = _rows(out)
        assert sum(n for row, n in found.items() if row[2] == "test") == 12
        assert found == (first := found if order is rows else first)


@pytest.mark.parametrize("share", [0.0, 0.001, 0.5, 0.999, 1.0])
def test_split_of_copies_is_exact(spark, share):
    df = spark.range(1000).selectExpr("if(id < 700, 0, id) as x")
    out = sampling.train_test_split(df, share, 9)
    assert out.where("side = 'test'").count() == math.ceil(share * 1000) and _rows(out, ["side"]) == _rows(df)
