"""Linear models and tree ensembles on MLlib, plus cross-validated lasso.

Design matrices never leave the cluster.  OLS uses MLlib's normal-equation
solver (one pass for X'X); the lasso grid is scored from per-fold sufficient
statistics gathered in one grouped aggregate, so 500 fits cost one scan.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.operators import forest


def assemble(df: DataFrame, features: Sequence[str], out: str = "features", keep: Sequence[str] = ()) -> DataFrame:
    """Rows complete in ``features`` (and ``keep``) with a dense vector column."""
    d = df.na.drop("any", subset=list(dict.fromkeys([*features, *keep])))
    d = d.select(*keep, *[F.col(c).cast("double").alias(c) for c in features if c not in keep])
    return VectorAssembler(inputCols=list(features), outputCol=out).transform(d)


def coefficient_table(spark, names: Sequence[str], coefs, intercept: float | None) -> DataFrame:
    rows = ([("intercept", float(intercept))] if intercept is not None else [])
    rows += [(n, float(c)) for n, c in zip(names, coefs)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def fit_ols(train: DataFrame, target: str, features: Sequence[str]):
    """Least squares with an unpenalised intercept (MLlib normal equations)."""
    d = assemble(train, features, keep=[target])
    lr = LinearRegression(featuresCol="features", labelCol=target, solver="normal", regParam=0.0,
                          elasticNetParam=0.0, fitIntercept=True, standardization=False)
    return lr.fit(d)


def ols_coefficients(model, features: Sequence[str]) -> DataFrame:
    spark = _spark()
    return coefficient_table(spark, features, model.coefficients.toArray(), model.intercept)


def _spark():
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession()


def predict_linear(df: DataFrame, names: Sequence[str], coefs, intercept: float, out: str = "prediction"):
    """Linear prediction as a literal column expression (NULL when a feature is NULL)."""
    e = F.lit(float(intercept))
    for n, c in zip(names, coefs):
        e = e + F.col(n).cast("double") * F.lit(float(c))
    return df.withColumn(out, e)


# ---------------------------------------------------------------- lasso


def fold_moments(df: DataFrame, target: str, features: Sequence[str], folds: int, seed: int,
                 fold_cols: Sequence[str] | None = None) -> dict[int, dict]:
    """Per fold: n, sums of x and y, X'X, X'y and y'y, from one grouped aggregate.

    Folds come from a seeded hash of the row content, so they are repeatable
    for any partitioning.  Only p x p numbers per fold reach the driver.
    """
    p = len(features)
    cols = list(fold_cols) if fold_cols is not None else [target, *features]
    fold = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(folds)).alias("_fold")
    d = df.select(fold, F.col(target).cast("double").alias("_y"),
                  *[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(features)])
    x = [F.col(f"_x{i}") for i in range(p)]
    y = F.col("_y")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    aggs += [F.sum(x[i]).alias(f"sx{i}") for i in range(p)]
    aggs += [F.sum(x[i] * y).alias(f"sxy{i}") for i in range(p)]
    aggs += [F.sum(x[i] * x[j]).alias(f"sxx{i}_{j}") for i in range(p) for j in range(i, p)]
    out = {}
    for r in d.groupBy("_fold").agg(*aggs).collect():
        sxx = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                sxx[i, j] = sxx[j, i] = r[f"sxx{i}_{j}"]
        out[int(r["_fold"])] = dict(
            n=float(r["n"]), sy=float(r["sy"]), syy=float(r["syy"]),
            sx=np.array([r[f"sx{i}"] for i in range(p)], dtype=float),
            sxy=np.array([r[f"sxy{i}"] for i in range(p)], dtype=float), sxx=sxx)
    return out


def _add(moms: Sequence[dict]) -> dict:
    out = {k: 0.0 for k in ("n", "sy", "syy")}
    for k in ("sx", "sxy", "sxx"):
        out[k] = 0.0
    for m in moms:
        for k in out:
            out[k] = out[k] + m[k]
    return out


def _lasso_gram(m: dict, alpha: float, w0=None, tol: float = 1e-12, max_sweeps: int = 100000):
    """Coordinate descent for RSS/(2n) + alpha |w|_1 on centred sufficient statistics."""
    n = m["n"]
    xb, yb = m["sx"] / n, m["sy"] / n
    c = m["sxx"] - n * np.outer(xb, xb)
    r = m["sxy"] - n * xb * yb
    p = len(xb)
    w = np.zeros(p) if w0 is None else w0.copy()
    diag = np.diag(c).copy()
    thr = n * alpha
    for _ in range(max_sweeps):
        delta = 0.0
        for j in range(p):
            if diag[j] <= 0:
                w[j] = 0.0
                continue
            rho = r[j] - c[j] @ w + diag[j] * w[j]
            new = np.sign(rho) * max(abs(rho) - thr, 0.0) / diag[j]
            delta = max(delta, abs(new - w[j]) * np.sqrt(diag[j]))
            w[j] = new
        if delta <= tol * max(1.0, np.sqrt(max(m["syy"] - n * yb * yb, 0.0))):
            break
    else:
        warnings.warn(f"lasso at alpha {alpha} had not settled after {max_sweeps} sweeps", RuntimeWarning, stacklevel=2)
    b = yb - xb @ w
    return w, b


def _sse(m: dict, w, b) -> float:
    return float(m["syy"] - 2 * b * m["sy"] - 2 * w @ m["sxy"] + m["n"] * b * b + 2 * b * (w @ m["sx"])
                 + w @ m["sxx"] @ w)


@dataclass
class LassoFit:
    alpha: float
    coefficients: np.ndarray
    intercept: float
    alphas: np.ndarray
    cv_mse: np.ndarray
    features: list


def fit_lasso_cv(train: DataFrame, target: str, features: Sequence[str], folds: int = 5, seed: int = 42,
                 n_alphas: int = 100, eps: float = 1e-3) -> LassoFit:
    """Lasso with alpha chosen by k-fold CV over a log-spaced grid, refit on all rows.

    Grid: n_alphas values from alpha_max = max |x_j'(y - ybar)|/N (centred x)
    down to eps * alpha_max.  The alpha with the lowest mean fold MSE wins.
    """
    features = list(features)
    d = train.select(target, *features).na.drop("any")
    moms = fold_moments(d, target, features, folds, seed)
    total = _add(list(moms.values()))
    n = total["n"]
    xb, yb = total["sx"] / n, total["sy"] / n
    cxy = total["sxy"] - n * xb * yb
    a_max = float(np.max(np.abs(cxy)) / n) if len(features) else 0.0
    alphas = np.logspace(np.log10(a_max), np.log10(a_max * eps), n_alphas) if a_max > 0 else np.array([0.0])
    mse = np.zeros(len(alphas))
    for f, held in moms.items():
        tr = _add([m for k, m in moms.items() if k != f])
        w = None
        for i, a in enumerate(alphas):
            w, b = _lasso_gram(tr, a, w)
            mse[i] += _sse(held, w, b) / held["n"] / len(moms)
    best = int(np.argmin(mse))
    w, b = _lasso_gram(total, alphas[best])
    return LassoFit(float(alphas[best]), w, float(b), alphas, mse, features)


def lasso_nonzero(fit: LassoFit) -> DataFrame:
    """Non-zero coefficients, rank 1 = largest, with the chosen alpha on each row."""
    rows = [(n, float(c)) for n, c in zip(fit.features, fit.coefficients) if c != 0.0]
    rows.sort(key=lambda t: (-t[1], t[0]))
    out = [(n, c, i + 1, fit.alpha) for i, (n, c) in enumerate(rows)]
    return _spark().createDataFrame(out, "term string, coefficient double, rank int, alpha double")


# ---------------------------------------------------------------- classification


#: A task of a logistic fit holds about so many training rows.
TASK_ROWS = 200_000


@dataclass
class LogisticFit:
    coefficients: np.ndarray
    intercept: float
    iterations: int
    gradient_norm: float


def _newton_terms(df: DataFrame, label: str, features_col: str, beta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and Hessian of the summed log loss at ``beta`` (intercept first).

    Each Arrow batch contributes X'(p - y) and X' diag(p(1 - p)) X computed with
    NumPy inside its task; Spark adds the partial sums by matrix position, so
    only the (p+1)^2 totals reach the driver.
    """
    from pyspark.ml.functions import vector_to_array

    k = len(beta)
    b = [float(v) for v in beta]

    def partial(batches):
        import numpy as _np
        import pandas as _pd

        beta_ = _np.array(b)
        g = _np.zeros(k)
        h = _np.zeros((k, k))
        seen = False
        for pdf in batches:
            if len(pdf) == 0:
                continue
            seen = True
            x = _np.vstack(pdf["_x"].to_numpy()).astype(float)
            x1 = _np.hstack([_np.ones((x.shape[0], 1)), x])
            m = x1 @ beta_
            p = 1.0 / (1.0 + _np.exp(-m))
            y = pdf["_y"].to_numpy().astype(float)
            g += x1.T @ (p - y)
            h += (x1 * (p * (1.0 - p))[:, None]).T @ x1
        if seen:
            yield _pd.DataFrame({"pos": _np.arange(k + k * k), "v": _np.concatenate([g, h.reshape(-1)])})

    rows = df.select(vector_to_array(F.col(features_col)).alias("_x"), F.col(label).cast("double").alias("_y"))
    sums = rows.mapInPandas(partial, "pos long, v double").groupBy("pos").agg(F.sum("v").alias("v")).collect()
    vec = np.zeros(k + k * k)
    for r in sums:
        vec[int(r["pos"])] = r["v"]
    return vec[:k], vec[k:].reshape(k, k)


def fit_logistic(train: DataFrame, label: str, features_col: str = "features", C: float = 1.0,
                 max_iter: int = 10, newton_steps: int = 20) -> LogisticFit:
    """Binary logistic regression minimising C * sum log loss + ||w||^2 / 2 (intercept free).

    MLlib's L-BFGS (mean log loss + regParam ||w||^2 / 2 with regParam = 1/(C n)
    and ``standardization=False`` has the same optimum) gets close in at most
    ``max_iter`` iterations; Newton steps on exact gradient and Hessian sums,
    which converge quadratically from there, then settle the unique optimum to
    machine precision.

    ``train`` is counted first, so it should be a table and not a long
    computation.  Every step reads all of it again; more rows give more tasks, not larger ones.
    """
    d = train.where(F.col(label).isNotNull()).select(F.col(label).cast("double").alias(label), features_col)
    n = d.count()
    if n > TASK_ROWS * d.sparkSession.sparkContext.defaultParallelism:
        d = d.repartition(-(-n // TASK_ROWS))
    d = d.cache()
    lr = LogisticRegression(featuresCol=features_col, labelCol=label, regParam=1.0 / (C * n), elasticNetParam=0.0,
                            standardization=False, maxIter=max_iter, tol=1e-6, fitIntercept=True, family="binomial")
    m = lr.fit(d)
    beta = np.concatenate([[m.intercept], m.coefficients.toArray()])
    lam = np.ones(len(beta)) / C
    lam[0] = 0.0
    gnorm = float("inf")
    for _ in range(newton_steps):
        g, h = _newton_terms(d, label, features_col, beta)
        g = g + lam * beta
        gnorm = float(np.max(np.abs(g)))
        step = np.linalg.solve(h + np.diag(lam), g)
        beta = beta - step
        if np.max(np.abs(step)) <= 1e-12 * max(1.0, float(np.max(np.abs(beta)))):
            break
    else:
        warnings.warn(f"logistic regression still moved after {newton_steps} Newton steps; largest gradient {gnorm:g}",
                      RuntimeWarning, stacklevel=2)
    d.unpersist()
    return LogisticFit(beta[1:], float(beta[0]), m.summary.totalIterations, gnorm)


def predict_logistic(df: DataFrame, fit: LogisticFit, features_col: str = "features") -> DataFrame:
    """Adds ``probability`` of class 1 and ``prediction`` (1 when probability > 0.5)."""
    from pyspark.ml.functions import vector_to_array

    coef = "array(" + ", ".join(f"{float(c)!r}D" for c in fit.coefficients) + ")"
    margin = F.expr(f"{fit.intercept!r}D + aggregate(zip_with(_lx, {coef}, (a, b) -> a * b), 0D, (s, t) -> s + t)")
    out = df.withColumn("_lx", vector_to_array(F.col(features_col))).withColumn("probability",
                                                                                 1.0 / (1.0 + F.exp(-margin)))
    return out.withColumn("prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0)).drop("_lx")


def fit_decision_tree(train: DataFrame, label: str, features_col: str = "features", weight: str | None = None,
                      seed: int = 42, max_depth: int = 30, max_bins: int = 256):
    """Gini tree grown as deep as MLlib allows (depth 30)."""
    dt = DecisionTreeClassifier(featuresCol=features_col, labelCol=label, impurity="gini", maxDepth=max_depth,
                                maxBins=max_bins, minInstancesPerNode=1, minInfoGain=0.0, seed=seed)
    if weight:
        dt = dt.setWeightCol(weight)
    return dt.fit(train.withColumn(label, F.col(label).cast("double")))


def fit_random_forest(train: DataFrame, label: str, features_col: str = "features", weight: str | None = None,
                      seed: int = 42, num_trees: int = 100, max_depth: int = 30, max_bins: int = 256) -> forest.Forest:
    """Bootstrapped forest of a 0/1 label with sqrt(p) features tried per split.

    The trees grow with the rows, so small nodes are finished inside single tasks.
    """
    return forest.fit_forest(train, label, features_col, weight, seed, num_trees, max_depth, max_bins)


def fit_boosted_trees(train: DataFrame, label: str, features_col: str = "features", weight: str | None = None,
                      seed: int = 42, rounds: int = 100, max_depth: int = 6, rate: float = 0.3,
                      max_bins: int = 256):
    """Gradient-boosted trees with log loss."""
    gbt = GBTClassifier(featuresCol=features_col, labelCol=label, lossType="logistic", maxIter=rounds,
                        maxDepth=max_depth, stepSize=rate, maxBins=max_bins, seed=seed,
                        featureSubsetStrategy="all", subsamplingRate=1.0)
    if weight:
        gbt = gbt.setWeightCol(weight)
    return gbt.fit(train.withColumn(label, F.col(label).cast("double")))


def fit_regression_trees(train: DataFrame, target: str, features_col: str = "features", seed: int = 42, max_depth: int = 12,
                         num_trees: int = 100, rounds: int = 100, rate: float = 0.3) -> dict:
    """A single tree, a bootstrapped forest and boosted trees of a numeric target, all with squared error.

    The boosted trees have depth 6; ``max_depth`` bounds the other two.
    """
    shared = {"featuresCol": features_col, "labelCol": target, "seed": seed, "maxBins": 256}
    return {
        "decision_tree": DecisionTreeRegressor(maxDepth=max_depth, **shared).fit(train),
        "random_forest": RandomForestRegressor(maxDepth=max_depth, numTrees=num_trees, featureSubsetStrategy="all", **shared).fit(train),
        "boosted_trees": GBTRegressor(maxDepth=6, maxIter=rounds, stepSize=rate, lossType="squared", **shared).fit(train),
    }


def score(model, df: DataFrame, keep: Sequence[str], boosted: bool = False) -> DataFrame:
    """Positive-class probability and 0/1 prediction (1 exactly when probability > 0.5).

    For boosted trees ``margin`` is the log-odds: MLlib's raw score is half of it.
    """
    if isinstance(model, forest.Forest):
        t = model.transform(df.select(*keep, model.features_col))
        prob = F.col("probability")
    else:
        t = model.transform(df)
        prob = vector_to_array(F.col("probability"))[1]
    cols = [*keep]
    if boosted:
        margin = 2.0 * vector_to_array(F.col("rawPrediction"))[1]
        cols.append(margin.alias("margin"))
    return t.select(*cols, prob.alias("probability"),
                    F.when(prob > 0.5, F.lit(1)).otherwise(F.lit(0)).alias("prediction"))
