"""Group tests built on value counts, against row-by-row NumPy; the normal distribution against the standard library."""

import math
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F
from statframe.operators import stats
from statframe.operators.common import attach_group_values

ROWS = [("hot", float(v % 7)) for v in range(200)] + [("b", 1.0), ("b", 4.0), ("b", 4.5), ("one", 0.1), ("one", 0.1),
                                                      ("one", 0.1), (None, 3.0), ("b", None)]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, "g string, y double")


def _residuals():
    kept = [(g, y) for g, y in ROWS if g is not None and y is not None]
    means = {g: np.mean([y for h, y in kept if h == g]) for g, _ in kept}
    return kept, np.array([y - means[g] for g, y in kept])


def test_qq_of_residuals(rows):
    _, res = _residuals()
    got = sorted(stats.qq_residuals(rows, "y", "g").collect(), key=lambda r: r["i"])
    assert [r["i"] for r in got] == list(range(1, len(res) + 1))
    assert [r["ordered"] for r in got] == pytest.approx(sorted(res), abs=1e-12)
    q = [NormalDist().inv_cdf(i / (len(res) + 1)) for i in range(1, len(res) + 1)]
    assert [r["theoretical"] for r in got] == pytest.approx(q, abs=1e-12)
    assert [r["line"] for r in got] == pytest.approx([res.mean() + res.std() * x for x in q], abs=1e-9)


def test_assumptions_agree_with_single_tests(rows):
    a = stats.anova_assumptions(rows, ["y"], "g").first()
    assert a["ks_p"] == pytest.approx(stats.ks_normality(rows, ["y"], "g").first()["p"])
    bp = stats.breusch_pagan(rows, ["y"], "g").first()
    kept, res = _residuals()
    e = res ** 2
    by = {g: e[[h == g for h, _ in kept]] for g, _ in kept}
    between = sum(len(v) * (v.mean() - e.mean()) ** 2 for v in by.values())
    within = sum(((v - v.mean()) ** 2).sum() for v in by.values())
    f = between / (len(by) - 1) / (within / (len(e) - len(by)))
    assert bp["f"] == pytest.approx(f, rel=1e-9)
    assert a["bp_p"] == pytest.approx(bp["p_f"])
    normal, equal = a["ks_p"] >= 0.05, a["bp_p"] >= 0.05
    assert (a["normal_ok"], a["equal_var_ok"]) == (normal, equal)
    assert a["recommendation"] == ("anova" if normal and equal else "kruskal_wallis")


def test_group_values_reach_rows_broadcast_or_salted(rows):
    sizes = rows.groupBy("g").agg(F.count(F.lit(1)).alias("size"))
    small = attach_group_values(rows, sizes, ["g"])
    salted = attach_group_values(rows, sizes, ["g"], broadcast_groups=0)
    assert sorted(map(str, small.collect())) == sorted(map(str, salted.collect()))
    assert small.count() == len(ROWS)
    assert small.where("g is null").first()["size"] == 1
