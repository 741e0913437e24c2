"""Distributed ranks, quantiles and profile tables against pandas/NumPy on odd inputs."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from statframe.operators import profile
from statframe.operators.ranks import exact_quantiles, expand_ranks, global_rank


@pytest.fixture(scope="module")
def tied(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(500):
        g = rnd.choice(["a", "b", None])
        v = None if rnd.random() < 0.05 else float(rnd.choice([0, 1, 1, 2, 3, 5, 8, 13, 21]) + (i % 3 == 0) * 0.5)
        rows.append((g, v))
    rows += [("hot", 4.0)] * 300  # one value holding a large share of the rows
    return spark.createDataFrame(rows, "g string, v double")


def test_global_rank_matches_pandas(tied):
    got = {r["v"]: r for r in global_rank(tied, "v", buckets=4).collect()}
    s = pd.Series([r["v"] for r in tied.collect() if r["v"] is not None])
    mid = s.rank(method="average")
    for v, r in got.items():
        assert r["midrank"] == pytest.approx(mid[s == v].iloc[0])
        assert r["first_rank"] == s.rank(method="min")[s == v].iloc[0]
        assert r["last_rank"] == s.rank(method="max")[s == v].iloc[0]
        assert r["ecdf"] == pytest.approx(r["last_rank"] / len(s))
    assert sum(r["n"] for r in got.values()) == len(s)


def test_grouped_quantiles_match_numpy(tied):
    q = {r["g"]: r for r in exact_quantiles(tied, "v", [0.0, 0.25, 0.5, 0.9, 1.0],
                                            ["q0", "q25", "q50", "q90", "q100"], by=["g"]).collect()}
    pdf = tied.toPandas()
    for g, grp in pdf.groupby(pdf["g"].fillna("<null>")):
        vals = grp["v"].dropna().to_numpy()
        key = None if g == "<null>" else g
        r = q[key]
        assert r["n"] == len(vals)
        expected = np.percentile(vals, [0, 25, 50, 90, 100])
        assert [r["q0"], r["q25"], r["q50"], r["q90"], r["q100"]] == pytest.approx(list(expected))


def test_ranks_survive_repartition(tied):
    a = sorted(tuple(r) for r in global_rank(tied, "v").collect())
    b = sorted(tuple(r) for r in global_rank(tied.repartition(13), "v", buckets=7).collect())
    assert a == b


def test_missing_profile_counts_tokens(spark):
    # Made-up text values, including spellings that mean "missing".
    df = spark.createDataFrame([("NA", 1), ("ok", None), ("", 2), (None, 3), ("n/a ", 4)], "t string, x int")
    r = {x["column"]: x for x in profile.missing_profile(df).collect()}
    assert r["t"]["missing"] == 3 and r["x"]["missing"] == 1
    assert r["t"]["missing_pct"] == 60.0 and r["t"]["rank"] == 1


def test_correlation_pairwise_and_constant(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, None, 5.0), (3.0, 7.0, 5.0), (4.0, 8.0, 5.0), (None, 1.0, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    r = {(x["col_a"], x["col_b"]): x["corr"] for x in profile.correlation_matrix(df).collect()}
    pdf = pd.DataFrame(rows, columns=["a", "b", "c"])
    assert r[("a", "b")] == pytest.approx(pdf["a"].corr(pdf["b"]))
    assert r[("a", "b")] == r[("b", "a")]
    assert r[("a", "a")] == 1.0 and r[("a", "c")] is None and r[("c", "c")] is None


def test_nice_histogram(spark):
    df = spark.createDataFrame([(float(v),) for v in [75000, 120000, 450000, 540000, 7700000]], "p double")
    h = profile.histogram_nice(df, "p", 40).collect()
    widths = {r["bin_end"] - r["bin_start"] for r in h}
    assert widths == {200000.0}  # 100000 would need 78 bins, 200000 needs 39
    assert sum(r["count"] for r in h) == 5 and len(h) <= 40


def test_equal_width_histogram_edges(spark):
    vals = [0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 10.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    h = {r["bin"]: r["count"] for r in profile.histogram(df, "x", 20).collect()}
    counts, _ = np.histogram(vals, bins=20)
    assert [h[b] for b in range(1, 21)] == list(counts)


def test_kde_matches_brute_force(spark):
    vals = [1.0, 2.0, 2.0, 3.5, 7.0, 7.5]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    out = {r["point"]: r for r in profile.kde(df, "x", 200).collect()}
    n, sd = len(vals), float(np.std(vals, ddof=1))
    h = sd * n ** -0.2
    for j in (0, 57, 199):
        x = out[j]["x"]
        dens = sum(math.exp(-0.5 * ((x - v) / h) ** 2) for v in vals) / (n * h * math.sqrt(2 * math.pi))
        assert out[j]["density"] == pytest.approx(dens, rel=1e-9)


def test_box_tukey(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 5.0, 100.0, None]
    df = spark.createDataFrame([("g", v) for v in vals], "k string, v double")
    r = profile.box_tukey(df, "v", "k").first()
    q1, med, q3 = np.percentile([v for v in vals if v is not None], [25, 50, 75])
    assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q1, med, q3))
    assert r["upper_whisker"] == 5.0 and r["outliers"] == 1 and r["n"] == 6


def test_qq_normal_filliben(spark):
    df = spark.createDataFrame([(float(v),) for v in [3, 1, 2, 2, 9]], "x double")
    pts = sorted(profile.qq_normal(df, "x").collect(), key=lambda r: r["i"])
    assert [r["ordered"] for r in pts] == [1.0, 2.0, 2.0, 3.0, 9.0]
    from statistics import NormalDist

    n = 5
    last = 0.5 ** (1 / n)
    m = [1 - last] + [(i - 0.3175) / (n + 0.365) for i in range(2, n)] + [last]
    assert [r["theoretical"] for r in pts] == pytest.approx([NormalDist().inv_cdf(p) for p in m], abs=1e-9)
    slope = np.polyfit([r["theoretical"] for r in pts], [r["ordered"] for r in pts], 1)[0]
    assert pts[0]["slope"] == pytest.approx(slope)


def test_value_counts_and_totals(spark):
    df = spark.createDataFrame([("x", 1), ("y", None), ("x", 2), (None, 3)], "c string, n int")
    vc = {r["c"]: r for r in profile.value_counts(df, "c", 2).collect()}
    assert vc["x"]["count"] == 2 and vc["x"]["pct"] == pytest.approx(66.67) and vc["x"]["rank"] == 1
    t = {r["column"]: r["total"] for r in profile.column_totals(df, ["n"]).collect()}
    assert t == {"n": 6}
    assert profile.count_where(df, {"big": F.col("n") > 1}).first()["big"] == 2


def test_expanded_ranks_are_spread_over_tasks(spark):
    ranks = global_rank(spark.range(2000).select((F.col("id") % 50).cast("double").alias("v")), "v")
    points = expand_ranks(ranks, "v").select("i", F.spark_partition_id().alias("task")).collect()
    assert sorted(p.i for p in points) == list(range(1, 2001))
    assert len({p.task for p in points}) > 1
