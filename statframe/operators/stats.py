"""Hypothesis tests and diagnostics for one grouping factor.

All tests work on a long table (response, group, value), so several
responses share one scan and one shuffle.  Group moments are combined with
numerically stable aggregates; ranks come from the distributed rank helper.
p-values are JVM-side special functions evaluated on the result rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statframe.functions.distributions import (
    chi2_upper_tail,
    f_upper_tail,
    kolmogorov_tail,
    ks_statistic_scale,
    normal_cdf,
    normal_ppf,
)
from statframe.functions.scalar import significance_label
from statframe.operators.common import attach_group_values
from statframe.operators.ranks import expand_ranks, global_rank
from statframe.sources.scratch import written


def responses_long(df: DataFrame, responses: Sequence[str], factor: str, keep: Sequence[str] = ()) -> DataFrame:
    """(response, factor, value, *keep) rows with non-null value and factor, from a single scan."""
    pairs = F.array(*[F.struct(F.lit(r).alias("response"), F.col(r).cast("double").alias("value"))
                      for r in responses])
    d = df.where(F.col(factor).isNotNull()).select(*keep, F.col(factor), F.inline(pairs))
    return d.select("response", factor, "value", *keep).where(F.col("value").isNotNull())


def value_counts(df: DataFrame, responses: Sequence[str], factor: str) -> DataFrame:
    """How often (``times``) each value of each response occurs per level of the factor.

    Written once: means, residuals, variances and ranks all follow from this
    table, so a level that holds most of the rows is read and shuffled only once,
    as partial counts.
    """
    long = responses_long(df, responses, factor)
    return written(long.groupBy("response", factor, "value").agg(F.count(F.lit(1)).alias("times")), "value-counts")


def _less_group_mean(counts: DataFrame, factor: str, value: str, name: str) -> DataFrame:
    """Add ``group_mean`` of ``value`` and, as ``name``, the distance from it."""
    v, low = F.col(value), F.min(value)
    # A level with a single value has exactly that mean; rounding must not give it a variance.
    mean = F.when(low == F.max(value), low).otherwise(F.sum(F.col("times") * v) / F.sum("times"))
    means = counts.groupBy("response", factor).agg(mean.alias("group_mean"))
    return attach_group_values(counts, means, ["response", factor]).withColumn(name, v - F.col("group_mean"))


def residual_counts(df: DataFrame, responses: Sequence[str], factor: str) -> DataFrame:
    """(response, factor, value, residual, times): one-way residuals with their number of rows."""
    counts = _less_group_mean(value_counts(df, responses, factor), factor, "value", "residual")
    return counts.select("response", factor, "value", "residual", "times")


def _between_within(groups: DataFrame) -> DataFrame:
    """Sums of squares per response from each group's size ``n_g``, mean ``m_g`` and variance ``v_g``."""
    whole = groups.groupBy("response").agg(
        F.sum("n_g").alias("n"), F.count(F.lit(1)).alias("k"),
        (F.sum(F.col("n_g") * F.col("m_g")) / F.sum("n_g")).alias("m"))
    # One row per response: a proven bound.
    return groups.join(F.broadcast(whole), "response").groupBy("response").agg(
        F.first("n").alias("n"), F.first("k").alias("k"),
        F.sum(F.col("n_g") * F.pow(F.col("m_g") - F.col("m"), 2)).alias("ss_between"),
        F.sum(F.col("n_g") * F.col("v_g")).alias("ss_within"),
    )


def _f_columns(t: DataFrame) -> DataFrame:
    ok = (F.col("k") >= 2) & (F.col("n") > F.col("k")) & (F.col("ss_within") > 0)
    f = F.when(ok, (F.col("ss_between") / (F.col("k") - 1)) / (F.col("ss_within") / (F.col("n") - F.col("k"))))
    return t.withColumn("f", f).withColumn("p", f_upper_tail(F.col("f"), F.col("k") - 1, F.col("n") - F.col("k")))


def anova_oneway(df: DataFrame, responses: Sequence[str], factor: str) -> DataFrame:
    """One-way ANOVA per response: sums of squares, degrees of freedom, F, p and a label."""
    groups = responses_long(df, responses, factor).groupBy("response", factor).agg(
        F.count(F.lit(1)).alias("n_g"), F.avg("value").alias("m_g"), F.var_pop("value").alias("v_g"))
    t = _f_columns(_between_within(groups))
    return t.select(
        "response", "ss_between", "ss_within",
        (F.col("k") - 1).cast("long").alias("df_between"),
        (F.col("n") - F.col("k")).cast("long").alias("df_within"),
        "f", "p", significance_label(F.col("p")).alias("label"),
    )


def group_residuals(df: DataFrame, response: str, factor: str, keep: Sequence[str] = ()) -> DataFrame:
    """Fitted value (the group mean) and residual per row; rows missing response or factor are left out."""
    d = df.where(F.col(response).isNotNull() & F.col(factor).isNotNull())
    means = d.groupBy(factor).agg(F.avg(F.col(response).cast("double")).alias("fitted"))
    j = attach_group_values(d.select(*dict.fromkeys([*keep, factor, response])), means, [factor])
    return j.select(*keep, factor, response, "fitted",
                    (F.col(response).cast("double") - F.col("fitted")).alias("residual"))


def zscore(df: DataFrame, col: str, name: str = "z") -> DataFrame:
    """Standardise with the mean and population std; NULL when std is 0 or the value is NULL."""
    st = df.agg(F.avg(F.col(col).cast("double")).alias("m"), F.stddev_pop(F.col(col).cast("double")).alias("s"))
    m, s = st.select("m").scalar(), st.select("s").scalar()
    return df.withColumn(name, F.when(s > 0, (F.col(col).cast("double") - m) / s))


def _center_and_spread(residuals: DataFrame) -> DataFrame:
    """Number, mean and population std of the residuals per response (their mean is 0 up to rounding)."""
    times, r = F.col("times"), F.col("residual")
    t = residuals.groupBy("response").agg(F.sum("times").alias("n"), (F.sum(times * r) / F.sum("times")).alias("mean"),
                                          (F.sum(times * r * r) / F.sum("times")).alias("_square"))
    std = F.sqrt(F.greatest(F.col("_square") - F.col("mean") * F.col("mean"), F.lit(0.0)))
    return t.select("response", "n", "mean", std.alias("std"))


def ks_of_residuals(residuals: DataFrame) -> DataFrame:
    """KS test of standardised residuals (from ``residual_counts``) against N(0, 1), per response."""
    st = _center_and_spread(residuals)
    # One row per response: a proven bound.
    z = residuals.join(F.broadcast(st), "response").where(F.col("std") > 0).select(
        "response", "times", ((F.col("residual") - F.col("mean")) / F.col("std")).alias("z"))
    ranks = global_rank(z, "z", by=["response"], weight="times").withColumn("_cdf", normal_cdf(F.col("z")))
    cdf = F.col("_cdf")
    gap = F.greatest(F.col("last_rank") / F.col("group_n") - cdf,
                     cdf - (F.col("first_rank") - 1) / F.col("group_n"))
    d = ranks.groupBy("response").agg(F.max(gap).alias("d"))
    out = st.join(d, "response", "left")
    p = kolmogorov_tail(ks_statistic_scale(F.col("n")) * F.col("d"))
    return out.select("response", F.col("n").cast("long").alias("n"), "d", p.alias("p"))


def ks_normality(df: DataFrame, responses: Sequence[str], factor: str) -> DataFrame:
    """KS test of standardised one-way residuals against N(0, 1), per response."""
    k = ks_of_residuals(residual_counts(df, responses, factor))
    return k.select("response", "n", "d", "p", (F.col("p") < 0.05).alias("violated"))


def qq_residuals(df: DataFrame, response: str, factor: str) -> DataFrame:
    """Q-Q table of one-way residuals at positions i/(n+1) with the line mean + std * q."""
    res = residual_counts(df, [response], factor)
    pts = expand_ranks(global_rank(res, "residual", weight="times"), "residual")
    st = _center_and_spread(res)
    n, mean, std = (st.select(c).scalar() for c in ("n", "mean", "std"))
    pts = pts.withColumn("_p", F.col("i") / (n + 1)).select(
        "i", normal_ppf(F.col("_p")).alias("theoretical"), F.col("residual").alias("ordered"))
    return pts.withColumn("line", mean + std * F.col("theoretical"))


def breusch_pagan_of_residuals(residuals: DataFrame, factor: str) -> DataFrame:
    """Koenker's Breusch-Pagan test on residuals from ``residual_counts``: F and LM forms."""
    squares = residuals.select("response", factor, "times", F.pow("residual", F.lit(2)).alias("square"))
    spread = _less_group_mean(squares, factor, "square", "gap")
    groups = spread.groupBy("response", factor).agg(
        F.sum("times").alias("n_g"), F.first("group_mean").alias("m_g"),
        (F.sum(F.col("times") * F.col("gap") * F.col("gap")) / F.sum("times")).alias("v_g"))
    t = _f_columns(_between_within(groups))
    tot = F.col("ss_between") + F.col("ss_within")
    lm = F.when((F.col("k") >= 2) & (tot > 0), F.col("n") * F.col("ss_between") / tot)
    return t.select(
        "response", F.col("n").cast("long").alias("n"), F.col("k").cast("long").alias("k"),
        F.col("f"), F.col("p").alias("p_f"), lm.alias("lm"),
        chi2_upper_tail(lm, F.col("k") - 1).alias("p_lm"),
    )


def breusch_pagan(df: DataFrame, responses: Sequence[str], factor: str) -> DataFrame:
    """Koenker's Breusch-Pagan test against the group dummies: F and LM forms."""
    return breusch_pagan_of_residuals(residual_counts(df, responses, factor), factor)


def anova_assumptions(df: DataFrame, responses: Sequence[str], factor: str, alpha: float = 0.05) -> DataFrame:
    """Normality (KS) and equal variance (Breusch-Pagan F) per response, with the
    recommended test: Kruskal-Wallis when either check fails, else ANOVA."""
    res = residual_counts(df, responses, factor)
    ks = ks_of_residuals(res).select("response", F.col("p").alias("ks_p"))
    bp = breusch_pagan_of_residuals(res, factor).select("response", F.col("p_f").alias("bp_p"))
    j = ks.join(bp, "response", "full")
    normal_ok = F.col("ks_p") >= alpha
    equal_ok = F.col("bp_p") >= alpha
    return j.select(
        "response", "ks_p", "bp_p", normal_ok.alias("normal_ok"), equal_ok.alias("equal_var_ok"),
        F.when(~normal_ok | ~equal_ok, F.lit("kruskal_wallis")).when(normal_ok & equal_ok, F.lit("anova"))
        .alias("recommendation"),
    )


def kruskal_wallis(df: DataFrame, responses: Sequence[str], factor: str) -> DataFrame:
    """Tie-corrected Kruskal-Wallis H on midranks with its chi-square p-value, per response."""
    counts = value_counts(df, responses, factor)
    ranks = global_rank(counts, "value", by=["response"], weight="times")
    j = counts.join(ranks.select("response", "value", "midrank"), ["response", "value"])
    grp = j.groupBy("response", factor).agg(F.sum("times").alias("n_g"),
                                            F.sum(F.col("times") * F.col("midrank")).alias("r_g"))
    g = grp.groupBy("response").agg(
        F.sum("n_g").cast("double").alias("n"), F.count(F.lit(1)).alias("k"),
        F.sum(F.pow(F.col("r_g"), 2) / F.col("n_g")).alias("sr"))
    ties = ranks.groupBy("response").agg(F.sum(F.pow(F.col("n").cast("double"), 3) - F.col("n")).alias("tt"))
    t = g.join(ties, "response")
    n = F.col("n")
    tie = F.when(n > 1, 1.0 - F.col("tt") / (F.pow(n, 3) - n))
    h_raw = 12.0 / (n * (n + 1)) * F.col("sr") - 3.0 * (n + 1)
    h = F.when((F.col("k") >= 2) & (tie > 0), h_raw / tie)
    return t.select("response", n.cast("long").alias("n"), F.col("k").cast("long").alias("k"),
                    tie.alias("tie_factor"), h.alias("h"), chi2_upper_tail(h, F.col("k") - 1).alias("p"))


def dunn_pairs(df: DataFrame, responses: Sequence[str], factor: str, alpha: float = 0.05) -> DataFrame:
    """Dunn's comparison of every two levels of the factor on shared midranks, with Holm's correction per response.

    One row per response and pair of levels (``a`` before ``b``): z, its
    two-sided p, the corrected p and whether the two differ.  All are NULL
    where every value of the response ties.
    """
    counts = value_counts(df, responses, factor)
    ranks = written(global_rank(counts, "value", by=["response"], weight="times"), "ranks")
    ranked = counts.join(ranks.select("response", "value", "midrank"), ["response", "value"])
    levels = written(ranked.groupBy("response", factor).agg(
        F.sum("times").alias("n"), (F.sum(F.col("times") * F.col("midrank")) / F.sum("times")).alias("m")), "levels")
    t = F.col("n").cast("double")
    whole = ranks.groupBy("response").agg(F.max("group_n").cast("double").alias("all"), F.count(F.lit(1)).alias("values"),
                                          F.sum(t * t * t - t).alias("ties"))
    spread = F.col("all") * (F.col("all") + 1) / 12 - F.col("ties") / (12 * (F.col("all") - 1))
    # One row per response and one per level: the result itself has a row for every two levels.
    a = levels.join(F.broadcast(whole.select("response", F.when(F.col("values") > 1, spread).alias("v"))), "response")
    b = F.broadcast(levels.select("response", F.col(factor).alias("b"), F.col("n").alias("n_b"), F.col("m").alias("m_b")))
    pairs = a.withColumnRenamed(factor, "a").join(b, "response").where("a < b")
    z = (F.col("m") - F.col("m_b")) / F.sqrt(F.col("v") * (1 / F.col("n") + 1 / F.col("n_b")))
    pairs = pairs.select("response", "a", "b", z.alias("z")).withColumn("p", 2 * normal_cdf(-F.abs("z")))
    order = Window.partitionBy("response").orderBy("p")
    left = F.count(F.lit(1)).over(Window.partitionBy("response")) - F.row_number().over(order) + 1
    holm = pairs.withColumn("step", F.when(F.col("p").isNotNull(), F.least(left * F.col("p"), F.lit(1.0)))).withColumn(
        "p_holm", F.max("step").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return holm.select("response", "a", "b", "z", "p", "p_holm", (F.col("p_holm") < alpha).alias("differs"))


def vif(df: DataFrame, cols: Sequence[str], threshold: float = 10.0, centered: bool = False) -> DataFrame:
    """Variance inflation factor per column after mean imputation.

    Without ``centered`` no intercept is added, so VIF_i = G_ii (G^-1)_ii for
    G = X'X (uncentred R^2).  One aggregate builds G; only the p x p matrix
    reaches the driver.  Columns caught in an exact linear dependence get
    infinity.
    """
    cols = list(cols)
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    x = [F.coalesce(F.col(c).cast("double"), F.lit(means[c] if means[c] is not None else 0.0)) for c in cols]
    if centered:
        x = [xi - F.lit(means[c] if means[c] is not None else 0.0) for xi, c in zip(x, cols)]
    p = len(cols)
    sums = [F.sum(x[i] * x[j]).alias(f"g_{i}_{j}") for i in range(p) for j in range(i, p)]
    row = df.agg(*sums).first()
    g = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            g[i, j] = g[j, i] = row[f"g_{i}_{j}"] or 0.0
    vals = _vif_from_gram(g)
    spark = df.sparkSession
    rows = [(c, float(v), bool(v > threshold)) for c, v in zip(cols, vals)]
    return spark.createDataFrame(rows, "feature string, vif double, high boolean")


def _vif_from_gram(g: np.ndarray) -> np.ndarray:
    p = g.shape[0]
    size = np.sqrt(np.where(np.diag(g) > 0, np.diag(g), 1.0))
    g = g / np.outer(size, size)  # units do not matter for dependence, but they do for the tolerance
    w, v = np.linalg.eigh(g)
    tol = max(w.max(), 0.0) * p * 1e-12 if p else 0.0
    null = v[:, w <= tol]
    out = np.empty(p)
    involved = (np.abs(null) > 1e-8).any(axis=1) if null.size else np.zeros(p, dtype=bool)
    pinv = np.linalg.pinv(g, rcond=1e-12, hermitian=True)
    for i in range(p):
        out[i] = np.inf if (involved[i] or g[i, i] == 0) else g[i, i] * pinv[i, i]
    return out
