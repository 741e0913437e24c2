"""Small hand-made inputs with values worked out independently (NumPy, pandas, commons-math)."""

import math

import pytest

from statframe.operators import models, profile, stats

GROUPS = [("A", 1.0), ("A", 2.0), ("A", 2.0), ("A", 3.0), ("B", 2.0), ("B", 4.0), ("B", 6.0), ("B", 8.0),
          ("C", 5.0), ("C", 7.0), ("C", 9.0), ("C", 19.0)]


@pytest.fixture(scope="module")
def groups(spark):
    return spark.createDataFrame(GROUPS, "g string, y double")


@pytest.fixture(scope="module")
def linear(spark):
    rows = list(zip([1.0, 2.0, 3.0, 4.0, 5.0, 6.0], [2.0, 1.0, 4.0, 3.0, 7.0, 5.0], [1.0, 0.0, 1.0, 0.0, 1.0, 1.0]))
    return spark.createDataFrame(rows, "x1 double, x2 double, x3 double")


def test_describe(groups):
    r = profile.describe(groups, ["y"]).first()
    assert r["count"] == 12
    assert r["mean"] == pytest.approx(5.666667, abs=1e-6)
    assert r["std"] == pytest.approx(4.942089, abs=1e-6)
    assert (r["min"], r["q25"], r["q50"], r["q75"], r["max"]) == pytest.approx((1, 2, 4.5, 7.25, 19))


def test_anova(groups):
    r = stats.anova_oneway(groups, ["y"], "g").first()
    assert r["ss_between"] == pytest.approx(130.666667, abs=1e-6)
    assert r["ss_within"] == pytest.approx(138.0)
    assert (r["df_between"], r["df_within"]) == (2, 9)
    assert r["f"] == pytest.approx(4.260870, abs=1e-6)
    assert r["p"] == pytest.approx(0.049888, abs=1e-6)
    assert r["label"] == "significant"


def test_ks_on_residuals(groups):
    r = stats.ks_normality(groups, ["y"], "g").first()
    assert r["d"] == pytest.approx(0.217375, abs=1e-6)
    assert 0 <= r["p"] <= 1


def test_breusch_pagan(groups):
    r = stats.breusch_pagan(groups, ["y"], "g").first()
    assert r["f"] == pytest.approx(2.129252, abs=1e-6)
    assert r["p_f"] == pytest.approx(0.174931, abs=1e-6)
    assert r["lm"] == pytest.approx(3.854284, abs=1e-6)


def test_kruskal_wallis(groups):
    r = stats.kruskal_wallis(groups, ["y"], "g").first()
    assert r["tie_factor"] == pytest.approx(0.986014, abs=1e-6)
    assert r["h"] == pytest.approx(7.138298, abs=1e-6)
    assert r["p"] == pytest.approx(0.028180, abs=1e-6)


def test_vif_uncentred_and_centred(linear):
    u = {r["feature"]: r["vif"] for r in stats.vif(linear, ["x1", "x2", "x3"]).collect()}
    assert [u["x1"], u["x2"], u["x3"]] == pytest.approx([14.046980, 24.255034, 5.469799], abs=1e-5)
    c = {r["feature"]: r["vif"] for r in stats.vif(linear, ["x1", "x2", "x3"], centered=True).collect()}
    assert [c["x1"], c["x2"], c["x3"]] == pytest.approx([3.804348, 5.664251, 2.207729], abs=1e-5)


def test_vif_exact_collinearity_is_infinite(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 1.0), (3.0, 6.0, 2.0)], "a double, b double, c double")
    v = {r["feature"]: r for r in stats.vif(df, ["a", "b", "c"]).collect()}
    assert math.isinf(v["a"]["vif"]) and math.isinf(v["b"]["vif"]) and v["a"]["high"]


def test_lasso_path_values(linear):
    moms = models.fold_moments(linear, "x2", ["x1"], 1, 42)
    total = moms[0]
    n = total["n"]
    xb, yb = total["sx"] / n, total["sy"] / n
    a_max = abs(total["sxy"][0] - n * xb[0] * yb) / n
    assert a_max == pytest.approx(2.666667, abs=1e-6)
    w, b = models._lasso_gram(total, 1.0)
    assert w[0] == pytest.approx(0.571429, abs=1e-6)
