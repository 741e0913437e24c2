"""Pairwise rank comparisons and regression checks against plain NumPy versions."""

import itertools
import math

import numpy as np
import pytest

from statframe.operators import stats


def dunn(groups):
    """z, p and Holm's p per pair of levels, from lists of values."""
    values = np.sort(np.concatenate([np.asarray(v, float) for v in groups.values()]))
    n = len(values)
    ties = np.unique(values, return_counts=True)[1].astype(float)
    spread = n * (n + 1) / 12 - (ties**3 - ties).sum() / (12 * (n - 1))
    rank = {v: (np.searchsorted(values, v) + 1 + np.searchsorted(values, v, "right")) / 2 for v in set(values)}
    mean = {g: np.mean([rank[x] for x in v]) for g, v in groups.items()}
    out = {}
    for a, b in itertools.combinations(sorted(groups), 2):
        z = (mean[a] - mean[b]) / math.sqrt(spread * (1 / len(groups[a]) + 1 / len(groups[b])))
        out[a, b] = (z, math.erfc(abs(z) / math.sqrt(2)))
    holm, largest = {}, 0.0
    for i, (pair, (_, p)) in enumerate(sorted(out.items(), key=lambda x: x[1][1])):
        largest = max(largest, min(1.0, (len(out) - i) * p))
        holm[pair] = largest
    return {pair: (z, p, holm[pair]) for pair, (z, p) in out.items()}


def test_pairs_equal_a_plain_version_with_ties(spark):
    draw = np.random.default_rng(3)
    groups = {g: [float(x) for x in draw.integers(0, 12, size) + shift] for g, size, shift in (("a", 40, 0), ("B", 25, 4), ("ü", 60, 1), ("d", 1, 9))}
    rows = [(g, x, 5.0) for g, values in groups.items() for x in values] + [(None, 3.0, 5.0), ("a", None, 5.0)]
    found = stats.dunn_pairs(spark.createDataFrame(rows, "g string, x double, same double"), ["x", "same"], "g").collect()
    got = {(r.a, r.b): r for r in found if r.response == "x"}
    want = dunn(groups)
    assert set(got) == set(want) and len(found) == 12
    for pair, (z, p, holm) in want.items():
        r = got[pair]
        assert (r.z, r.p, r.p_holm) == pytest.approx((z, p, holm), rel=1e-11, abs=1e-13) and r.differs == (holm < 0.05)
    assert all(r.z is r.p is r.p_holm is r.differs is None for r in found if r.response == "same")


def checks(x, y, measured):
    """KS distance, Breusch-Pagan F and the largest variance inflation, from whole matrices."""
    n = len(y)
    full = np.column_stack([np.ones(n), x])
    r = y - full @ np.linalg.lstsq(full, y, rcond=None)[0]
    z = np.sort(r / r.std())
    cdf = np.array([0.5 * math.erfc(-v / math.sqrt(2)) for v in z])
    ks = max((np.arange(1, n + 1) / n - cdf).max(), (cdf - np.arange(n) / n).max())

    def fit(target, terms):
        left = target - terms @ np.linalg.lstsq(terms, target, rcond=None)[0]
        return 1 - (left @ left) / ((target - target.mean()) @ (target - target.mean()))

    k = np.linalg.matrix_rank(full) - 1
    r2 = fit(r * r, full)
    vifs = [1 - fit(x[:, j], np.delete(full, j + 1, 1)) for j in measured]
    return ks, r2 / k / ((1 - r2) / (n - k - 1)), math.inf if min(vifs) < 1e-10 else 1 / min(vifs)
