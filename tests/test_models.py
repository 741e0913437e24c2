"""Model fits meet their optimality conditions; tree SHAP matches brute-force Shapley values."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler

from statframe.operators import  models


@pytest.fixture(scope="module")
def synthetic(spark):
    rnd = random.Random(3)
    rows = []
    for _ in range(600):
        a, b, c = rnd.gauss(0, 1), rnd.gauss(0, 2), rnd.random()
        y = 1 if (1.5 * a - 0.7 * b + rnd.gauss(0, 1)) > 0.3 else 0
        rows.append((a, b, c, y, 3.0 + 2.0 * a - b + rnd.gauss(0, 0.1)))
    df = spark.createDataFrame(rows, "a double, b double, c double, y int, t double")
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df)


def test_logistic_stationary_point(synthetic):
    fit = models.fit_logistic(synthetic, "y", C=1.0)
    pdf = synthetic.select("a", "b", "c", "y").toPandas()
    x = np.hstack([np.ones((len(pdf), 1)), pdf[["a", "b", "c"]].to_numpy()])
    beta = np.concatenate([[fit.intercept], fit.coefficients])
    p = 1 / (1 + np.exp(-x @ beta))
    grad = x.T @ (p - pdf["y"].to_numpy()) + np.concatenate([[0.0], fit.coefficients])
    assert np.max(np.abs(grad)) < 1e-8


def test_logistic_fit_spreads_a_large_table_over_more_tasks(synthetic, monkeypatch):
    expected = models.fit_logistic(synthetic, "y")
    parts, terms = [], models._newton_terms

    def counted(df, *rest):
        parts.append(df.rdd.getNumPartitions())
        return terms(df, *rest)

    n = synthetic.where("y is not null").count()
    monkeypatch.setattr(models, "TASK_ROWS", -(-n // 10))
    monkeypatch.setattr(models, "_newton_terms", counted)
    fit = models.fit_logistic(synthetic.coalesce(1), "y")
    assert set(parts) == {10}
    assert np.allclose(fit.coefficients, expected.coefficients, atol=1e-10)


def test_lasso_kkt(synthetic):
    fit = models.fit_lasso_cv(synthetic, "t", ["a", "b", "c"], folds=5, seed=42)
    pdf = synthetic.select("a", "b", "c", "t").toPandas()
    x = pdf[["a", "b", "c"]].to_numpy()
    r = pdf["t"].to_numpy() - fit.intercept - x @ fit.coefficients
    corr = x.T @ r / len(pdf)
    for j, w in enumerate(fit.coefficients):
        if w == 0:
            assert abs(corr[j]) <= fit.alpha + 1e-9
        else:
            assert corr[j] == pytest.approx(fit.alpha * np.sign(w), abs=1e-8)
    assert fit.alpha in fit.alphas and len(fit.alphas) == 100


def test_ols_matches_numpy(synthetic):
    m = models.fit_ols(synthetic, "t", ["a", "b", "c"])
    pdf = synthetic.select("a", "b", "c", "t").toPandas()
    x = np.hstack([np.ones((len(pdf), 1)), pdf[["a", "b", "c"]].to_numpy()])
    beta = np.linalg.lstsq(x, pdf["t"].to_numpy(), rcond=None)[0]
    assert [m.intercept, *m.coefficients] == pytest.approx(list(beta), abs=1e-8)


def _brute_shapley(tree_nodes, weights, x, scale, n_features):
    """Exact path-dependent Shapley values by enumerating feature subsets."""
    by_tree = {}
    for r in tree_nodes.itertuples():
        by_tree.setdefault(int(r.treeID), {})[int(r.id)] = r

    def expect(nodes, nid, subset):
        r = nodes[nid]
        if r.left < 0:
            return float(r.prediction)
        if int(r.feature) in subset:
            nxt = int(r.left) if x[int(r.feature)] <= r.threshold else int(r.right)
            return expect(nodes, nxt, subset)
        lc, rc = nodes[int(r.left)], nodes[int(r.right)]
        return (lc.cover * expect(nodes, int(r.left), subset) + rc.cover * expect(nodes, int(r.right), subset)) / r.cover

    def f(subset):
        return sum(scale * weights[t] * expect(nodes, 0, subset) for t, nodes in by_tree.items())

    phi = np.zeros(n_features)
    feats = list(range(n_features))
    for j in feats:
        others = [k for k in feats if k != j]
        for size in range(len(others) + 1):
            for s in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(n_features - size - 1) / math.factorial(n_features)
                phi[j] += w * (f(set(s) | {j}) - f(set(s)))
    return phi, f(set())


@pytest.fixture(scope="module")
def guesses(spark):
    """Labels that no feature explains, so trees must grow until they know every row."""
    rnd = random.Random(8)
    rows = [(i, *(round(rnd.gauss(0, 1), 2) for _ in range(4)), int(rnd.random() < 0.3)) for i in range(1500)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, d double, y int")
    return VectorAssembler(inputCols=["a", "b", "c", "d"], outputCol="features").transform(df)


def test_deeper_forests_take_no_more_passes(spark, guesses):
    jobs = []
    for rows in (guesses.where("id < 60"), guesses):
        spark.sparkContext.setJobGroup(f"forest-{len(jobs)}", "fit a forest")
        models.fit_random_forest(rows, "y", num_trees=5)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"forest-{len(jobs)}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[1] <= jobs[0] + 2
