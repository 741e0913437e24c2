"""House sales: what drives the sale price?

Table ``house_sales``: one row per recorded sale (a house resold later
appears again).  The study profiles the table and compares plain least
squares, least squares on log price with rating indicators, and
cross-validated lasso on one held-out split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.functions.scalar import month_bucket, parse_basic_timestamp
from statframe.operators import clean, features, linear_checks, metrics, models, profile, sampling
from statframe.operators.common import rank_rows
from statframe.operators.ranks import exact_quantiles
from statframe.plans.sqltext import correlation_sql, describe_sql
from statframe.sources.scratch import write_tables, written
from statframe.sources.tables import read_table

TARGET = "price"
NUMERIC = ["sqft_living", "bathrooms"]
RATINGS = ["waterfront", "view", "condition", "grade"]
FEATURES = NUMERIC + RATINGS
PROFILE_COLUMNS = [
    "price", "bedrooms", "bathrooms", "sqft_living", "sqft_lot", "floors", "waterfront", "view", "condition",
    "grade", "sqft_above", "sqft_basement", "yr_built", "yr_renovated", "zipcode", "lat", "long",
    "sqft_living15", "sqft_lot15",
]


def sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "house_sales")


def house_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of every numeric column except id."""
    return profile.describe(sales(spark, folder), PROFILE_COLUMNS)


def house_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of the numeric columns, long form."""
    return profile.correlation_matrix(sales(spark, folder), PROFILE_COLUMNS)


def house_iqr_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose price and living area lie within 1.5 IQR of the quartiles."""
    return clean.remove_outliers_iqr(sales(spark, folder), ["price", "sqft_living"], 1.5)


def house_model_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric columns without identifiers, complete rows with positive price, plus log price."""
    return model_frame(sales(spark, folder))


def model_frame(df: DataFrame) -> DataFrame:
    keep = [c for c in profile.numeric_columns(df) if c not in ("id", "zipcode")]
    d = clean.drop_missing(df.select(*keep), keep)
    return clean.log_transform(d, TARGET, "log_price")


def house_price_box_by_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Five-number summary of price per grade."""
    return profile.box_minmax(sales(spark, folder), TARGET, "grade")


def house_price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per round-number price bin (at most 40 bins)."""
    return profile.histogram_nice(sales(spark, folder), TARGET, 40)


def house_sale_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Sale date text parsed to a timestamp and its month."""
    d = sales(spark, folder).select("id", "date")
    d = d.withColumn("sale_ts", parse_basic_timestamp(F.col("date")))
    return d.withColumn("sale_month", month_bucket("sale_ts"))


def house_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Exact seeded 80/20 split of all rows."""
    return sampling.train_test_split(sales(spark, folder), 0.2, 42)


def house_split_fast(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate seeded 80/20 split with no shuffle."""
    return sampling.split_fast(sales(spark, folder), 0.2, 42)


def _complete(df: DataFrame) -> DataFrame:
    return df.where(F.col(TARGET).isNotNull()).na.drop("any", subset=FEATURES)


def fit_price_ols(df: DataFrame):
    """Price on the six features as numbers, with an intercept."""
    return models.fit_ols(_complete(df), TARGET, FEATURES)


def house_ols(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares coefficients of price on living area, bathrooms and ratings."""
    m = fit_price_ols(sales(spark, folder))
    return models.ols_coefficients(m, FEATURES)


def house_ols_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale scored by the least-squares model fitted on all complete rows."""
    df = sales(spark, folder)
    m = fit_price_ols(df)
    out = models.predict_linear(df, FEATURES, m.coefficients.toArray(), m.intercept)
    return out.select("id", "date", "price", "prediction")


def log_design(df: DataFrame, level_source: DataFrame | None = None):
    """ln(price) with numeric features and rating indicators (smallest level dropped).

    Returns (frame with ``log_price`` and feature columns, feature names).
    """
    d = _complete(df).where(F.col(TARGET) > 0)
    lv = features.levels(level_source if level_source is not None else d, RATINGS)
    ind = features.indicator_columns(lv, drop_first=True)
    names = NUMERIC + [n for n, _ in ind]
    out = d.withColumns({n: e for n, e in ind}).withColumn("log_price", F.log(F.col(TARGET)))
    return out, names


def house_log_ols(spark: SparkSession, folder: str) -> DataFrame:
    """Least squares of log price on numeric features and rating indicators."""
    d, names = log_design(sales(spark, folder))
    m = models.fit_ols(d, "log_price", names)
    return models.ols_coefficients(m, names)


def house_lasso_cv(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold cross-validated lasso on log price; non-zero coefficients, largest first."""
    d, names = log_design(sales(spark, folder))
    fit = models.fit_lasso_cv(d, "log_price", names, folds=5, seed=42)
    return models.lasso_nonzero(fit)


def run_price_study(df: DataFrame, seed: int = 42, test_size: float = 0.2) -> dict[str, DataFrame]:
    """All tables of the price study: profiles, per-model residuals, lasso terms and the summary."""
    spark = df.sparkSession
    out = {
        "describe": profile.describe(df, PROFILE_COLUMNS),
        "correlation_matrix": profile.correlation_matrix(df, PROFILE_COLUMNS),
        "price_histogram": profile.histogram_nice(df, TARGET, 40),
        "price_boxes": profile.box_minmax(df, TARGET, "grade"),
    }
    used = _complete(df.select(TARGET, *FEATURES))
    split = written(sampling.train_test_split(used, test_size, seed), "price-split")
    n_all = split.count()
    train, test = split.where(F.col("side") == "train"), split.where(F.col("side") == "test")
    rows = []

    ols = models.fit_ols(train, TARGET, FEATURES)
    ols_pred = models.predict_linear(test, FEATURES, ols.coefficients.toArray(), ols.intercept)
    rows.append(("ols", "price", train, ols_pred, TARGET))

    log_all, names = log_design(split)
    log_train, log_test = log_all.where(F.col("side") == "train"), log_all.where(F.col("side") == "test")
    lols = models.fit_ols(log_train, "log_price", names)
    lols_pred = models.predict_linear(log_test, names, lols.coefficients.toArray(), lols.intercept)
    rows.append(("log_ols", "log price", log_train, lols_pred, "log_price"))

    lasso = models.fit_lasso_cv(log_train, "log_price", names, folds=5, seed=seed)
    lasso_pred = models.predict_linear(log_test, names, lasso.coefficients, lasso.intercept)
    out["lasso_coefficients"] = models.lasso_nonzero(lasso)
    rows.append(("lasso", "log price", log_train, lasso_pred, "log_price"))

    summary = residuals = None
    for name, units, tr, pred, label in rows:
        own = metrics.residuals(pred.withColumn("actual", F.col(label).cast("double")), "actual", "prediction").select(F.lit(name).alias("model"), "*")
        residuals = own if residuals is None else residuals.unionByName(own)
        m = metrics.regression_metrics(pred, label, "prediction")
        n_train = tr.count()
        part = m.select(F.lit(name).alias("model"), F.lit(units).alias("units"),
                        F.lit(n_train).cast("long").alias("n_train"), F.col("n").alias("n_test"),
                        "r2", "mae", "rmse")
        summary = part if summary is None else summary.unionByName(part)
    out["residuals"], out["summary"] = residuals, summary
    out["n_used"] = spark.createDataFrame([(n_all,)], "n bigint")
    return out


def house_price_study(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out R^2, MAE and RMSE of OLS, log OLS and lasso on one seeded split."""
    return write_tables(run_price_study(sales(spark, folder)), "price-study")["summary"]


def house_regression_assumptions(spark: SparkSession, folder: str) -> DataFrame:
    """Normality, equal variance and collinearity of the price and log-price regressions."""
    rows = _complete(sales(spark, folder))
    log_rows, terms = log_design(rows)
    ols = linear_checks.regression_assumptions(rows, TARGET, FEATURES, FEATURES)
    log_ols = linear_checks.regression_assumptions(log_rows, "log_price", terms, NUMERIC)
    return ols.select(F.lit("ols").alias("model"), "*").unionByName(log_ols.select(F.lit("log_ols").alias("model"), "*"))


def run_nonlinear_study(df: DataFrame, seed: int = 42, test_size: float = 0.2) -> dict[str, DataFrame]:
    """Linear and tree models of price on one split: held-out ``residuals`` per model, and their ``summary``."""
    split = written(sampling.train_test_split(_complete(df).select(TARGET, *FEATURES), test_size, seed), "price-split")
    train, test = (models.assemble(split.where(F.col("side") == side), FEATURES, keep=[TARGET]).withColumn(TARGET, F.col(TARGET).cast("double"))
                   for side in ("train", "test"))
    train = written(train.select(TARGET, "features"), "price-train")
    fitted = {"linear": models.fit_ols(split.where(F.col("side") == "train"), TARGET, FEATURES)} | models.fit_regression_trees(train, TARGET, seed=seed)
    residuals = None
    for name, model in fitted.items():
        own = metrics.residuals(model.transform(test), TARGET, "prediction", keep=FEATURES).select(F.lit(name).alias("model"), "*")
        residuals = own if residuals is None else residuals.unionByName(own)
    residuals = written(residuals, "price-residuals")
    summary = None
    for name in fitted:
        own = metrics.regression_metrics(residuals.where(F.col("model") == name), TARGET, "prediction").select(
            F.lit(name).alias("model"), F.lit(train.count()).cast("long").alias("n_train"), F.col("n").alias("n_test"), "r2", "mae", "rmse")
        summary = own if summary is None else summary.unionByName(own)
    ranked = rank_rows(summary.withColumn("_worst", -F.col("rmse")), [("_worst", True), ("model", False)], small=True)
    return {"residuals": residuals, "summary": ranked.select("model", "rank", "n_train", "n_test", "r2", "mae", "rmse")}


def house_nonlinear_study(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out errors of the linear model, a tree, a forest and boosted trees of house prices, best first."""
    return run_nonlinear_study(sales(spark, folder))["summary"]


def house_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Sales whose price lies far outside what the log-price model expects."""
    rows, terms = log_design(sales(spark, folder))
    model = models.fit_ols(rows, "log_price", terms)
    priced = models.predict_linear(rows, terms, model.coefficients.toArray(), model.intercept).select(
        "id", "date", TARGET, F.exp("prediction").alias("expected_price"), (F.col("log_price") - F.col("prediction")).alias("residual"))
    priced = written(priced, "priced-sales")
    low, high = exact_quantiles(priced, "residual", [0.25, 0.75], ["q1", "q3"]).select("q1", "q3").first() or (None, None)
    reach = F.lit(1.5) * (F.lit(high) - F.lit(low))
    side = F.when(F.col("residual") < low - reach, "below").when(F.col("residual") > high + reach, "above") if low is not None else F.lit(None).cast("string")
    marked = priced.withColumn("side", side).where("side is not null")
    return marked.select("id", "date", TARGET, "expected_price", "residual", "side")


def regression_report(predictions: DataFrame) -> DataFrame:
    """R^2, MAE and RMSE of a (price, prediction) table."""
    return metrics.regression_metrics(predictions, TARGET, "prediction")


def residual_table(predictions: DataFrame) -> DataFrame:
    """Per-sale prediction and residual of a (price, prediction) table."""
    return metrics.residuals(predictions, TARGET, "prediction", keep=["id", "date"]).select(
        "id", "date", "price", "prediction", "residual")



def load_sales_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """First step of the price study on a CSV export: header, missing-value tokens
    to NULL, types inferred (or cast to ``schema``)."""
    from statframe.sources.csv import read_csv

    return read_csv(spark, path, schema)


# ---------------------------------------------------------------- reference SQL (DuckDB), one per job it can state

HOUSE_DESCRIBE_SQL = describe_sql("house_sales", PROFILE_COLUMNS)

HOUSE_CORRELATION_MATRIX_SQL = correlation_sql("house_sales", PROFILE_COLUMNS)

HOUSE_IQR_FILTER_SQL = """
WITH f AS (
  SELECT quantile_cont(price, 0.25) AS p1, quantile_cont(price, 0.75) AS p3,
         quantile_cont(sqft_living, 0.25) AS s1, quantile_cont(sqft_living, 0.75) AS s3
  FROM house_sales)
SELECT h.* FROM house_sales h, f
WHERE h.price BETWEEN f.p1 - 1.5 * (f.p3 - f.p1) AND f.p3 + 1.5 * (f.p3 - f.p1)
  AND h.sqft_living BETWEEN f.s1 - 1.5 * (f.s3 - f.s1) AND f.s3 + 1.5 * (f.s3 - f.s1)
"""

HOUSE_MODEL_FRAME_SQL = """
SELECT price, bedrooms, bathrooms, sqft_living, sqft_lot, floors, waterfront, view, condition, grade,
       sqft_above, sqft_basement, yr_built, yr_renovated, lat, long, sqft_living15, sqft_lot15, ln(price) AS log_price
FROM house_sales
WHERE COLUMNS(* EXCLUDE (id, date, zipcode)) IS NOT NULL AND price > 0
"""

HOUSE_PRICE_BOX_BY_GRADE_SQL = """
SELECT grade, count(price)::BIGINT AS n, min(price) AS min, quantile_cont(price, 0.25) AS q1,
       quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS q3, max(price) AS max
FROM house_sales WHERE price IS NOT NULL GROUP BY grade
"""

HOUSE_SALE_DATES_SQL = """
SELECT id, date, try_strptime(date, '%Y%m%dT%H%M%S') AS sale_ts,
       strftime(try_strptime(date, '%Y%m%dT%H%M%S'), '%Y-%m') AS sale_month
FROM house_sales
"""

HOUSE_PRICE_HISTOGRAM_SQL = """
WITH v AS (SELECT price FROM house_sales WHERE price IS NOT NULL),
s AS (SELECT min(price) AS lo, max(price) AS hi FROM v),
w AS (SELECT min(m * pow(10, k)) AS width
      FROM s, range(-6, 16) AS r(k), (VALUES (1), (2), (5)) AS f(m)
      WHERE floor(hi / (m * pow(10, k))) - floor(lo / (m * pow(10, k))) + 1 <= 40),
b AS (SELECT floor(price / width)::BIGINT AS idx, count(*) AS c FROM v, w GROUP BY idx),
g AS (SELECT range AS idx FROM s, w, range(floor(lo / width)::BIGINT, floor(hi / width)::BIGINT + 1))
SELECT g.idx * w.width AS bin_start, (g.idx + 1) * w.width AS bin_end, coalesce(b.c, 0)::BIGINT AS count
FROM g CROSS JOIN w LEFT JOIN b ON g.idx = b.idx
"""
