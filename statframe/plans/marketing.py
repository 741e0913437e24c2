"""Marketing customers: predict rare complaints, explain them, and segment customers.

Table ``marketing_customers``: one row per customer of a campaign file.  The
study derives age, household and spend features, fits three class-weighted
tree models on one stratified split, explains the boosted model with tree
SHAP, and segments customers with k-means and DBSCAN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.functions.scalar import parse_date, row_sum
from statframe.operators import cluster, explain, features, metrics, models, profile, sampling
from statframe.plans.sqltext import correlation_sql, totals_sql
from statframe.sources.scratch import write_tables
from statframe.sources.tables import read_table

KEY = "ID"
LABEL = "Complain"
REFERENCE_YEAR = 2025
SPEND = ["MntWines", "MntFruits", "MntMeatProducts", "MntFishProducts", "MntSweetProducts", "MntGoldProds"]
CLUSTER_COLUMNS = [
    "Income", "Kidhome", "Teenhome", "MntWines", "MntFruits", "MntMeatProducts", "MntFishProducts",
    "MntSweetProducts", "MntGoldProds", "NumDealsPurchases", "NumWebPurchases", "NumCatalogPurchases",
    "NumStorePurchases", "NumWebVisitsMonth",
]
CATEGORIES = ["Education", "Marital_Status"]
DROPPED = ["ID", "Year_Birth", "Dt_Customer", "Z_CostContact", "Z_Revenue"]
ACCEPTANCES = ["AcceptedCmp1", "AcceptedCmp2", "AcceptedCmp3", "AcceptedCmp4", "AcceptedCmp5", "Response",
               "NumDealsPurchases"]
MODEL_NAMES = ["decision_tree", "random_forest", "boosted_trees"]


def customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "marketing_customers")


def derive(df: DataFrame, year: int = REFERENCE_YEAR) -> DataFrame:
    """Age, TotalChildren, TotalSpent (NULL-skipping sum of the six spend columns) and enrolment date."""
    return df.withColumns({
        "Age": (F.lit(year) - F.col("Year_Birth")).cast("int"),
        "TotalChildren": (F.col("Kidhome") + F.col("Teenhome")).cast("int"),
        "TotalSpent": row_sum(SPEND).cast("long"),
        "enrolled": parse_date(F.col("Dt_Customer"), "dd-MM-yyyy"),
    })


def marketing_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The n customers with the smallest ID."""
    return customers(spark, folder).orderBy(KEY).limit(n)


def marketing_derived_features(spark: SparkSession, folder: str) -> DataFrame:
    """Age, total children, total spend and enrolment date per customer."""
    return derive(customers(spark, folder)).select(KEY, "Age", "TotalChildren", "TotalSpent", "enrolled")


def marketing_income_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Income with NULLs replaced by the median income."""
    return features.impute_median(customers(spark, folder), ["Income"]).select(KEY, "Income")


def marketing_dummies(spark: SparkSession, folder: str) -> DataFrame:
    """Education and marital-status indicators (first sorted level dropped), long form."""
    return features.dummies_long(customers(spark, folder), KEY, CATEGORIES, drop_first=True)


def marketing_acceptance_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total campaign acceptances and deal purchases."""
    return profile.column_totals(customers(spark, folder), ACCEPTANCES)


def marketing_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced weights and the boosting positive weight of the complaint label."""
    return sampling.class_weights(customers(spark, folder), LABEL)


def model_frame(df: DataFrame, source: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    """Median-filled income, derived columns and category indicators; returns (frame, feature names).

    The median and the levels are those of ``source``, by default of ``df`` itself.
    """
    source = df if source is None else source
    d = features.impute_median(df, ["Income"], source)
    d = derive(d).drop("enrolled")
    lv = features.levels(source, CATEGORIES)
    ind = features.indicator_columns(lv, drop_first=True)
    d = d.withColumns({n: e for n, e in ind})
    names = [c for c in d.columns if c not in DROPPED and c != LABEL and c not in CATEGORIES
             and c not in [n for n, _ in ind]] + [n for n, _ in ind]
    return d, names


def marketing_complaint_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of every feature (derived and indicators included) with Complain."""
    d, names = model_frame(customers(spark, folder))
    d = d.withColumn("enrolled", F.unix_date(parse_date(F.col("Dt_Customer"), "dd-MM-yyyy")))
    # Every numeric column except the key, the label and the two constants is a feature here, birth year included.
    feats = ["Year_Birth"] + names + ["enrolled"]
    return profile.target_correlation(d, LABEL, feats).select("feature", "corr", "rank")


def marketing_income_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Income counts in 20 equal-width bins."""
    return profile.histogram(customers(spark, folder), "Income", 20)


def marketing_income_density(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian KDE of income on a 200-point grid."""
    return profile.kde(customers(spark, folder), "Income", 200, 20)


def marketing_spend_scatter_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Income against total spend by complaint class, as 50 x 50 bin counts."""
    d = derive(customers(spark, folder)).where(F.col("Income").isNotNull())
    return profile.scatter_bins(d, "Income", "TotalSpent", LABEL, 50)


def marketing_standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """The fourteen clustering columns standardised by mean and population std."""
    d = customers(spark, folder)
    return features.standard_scale(d, d, CLUSTER_COLUMNS).select(KEY, *CLUSTER_COLUMNS)


def marketing_stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded stratified split with a quarter of each complaint class held out."""
    d = customers(spark, folder)
    return sampling.stratified_split(d, LABEL, 0.25, 42).select(KEY, LABEL, "side")


def marketing_kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Three k-means segments on the scaled clustering columns (best of ten starts)."""
    out, _ = cluster.kmeans_segments(customers(spark, folder), CLUSTER_COLUMNS, KEY, 3, 10, 42)
    return out


def marketing_kmeans_elbow(spark: SparkSession, folder: str) -> DataFrame:
    """Within-cluster sum of squares for k = 1..9."""
    return cluster.kmeans_elbow(customers(spark, folder), CLUSTER_COLUMNS, range(1, 10), 10, 42)


def segment_profile(labelled: DataFrame) -> DataFrame:
    """Size and unscaled mean of the clustering columns per segment (2 places)."""
    return cluster.cluster_profile(labelled, "cluster", CLUSTER_COLUMNS)


def marketing_dbscan(spark: SparkSession, folder: str) -> DataFrame:
    """DBSCAN labels (eps 1.6, min_samples 5) on the scaled clustering columns; noise is -1."""
    return cluster.dbscan(customers(spark, folder), CLUSTER_COLUMNS, KEY, eps=1.6, min_samples=5)


def marketing_dbscan_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per DBSCAN label with the total and noise count."""
    return cluster.dbscan_summary(marketing_dbscan(spark, folder))


# ---------------------------------------------------------------- complaint models


def complaint_split(df: DataFrame, seed: int = 42, test_size: float = 0.25):
    """Prepared, split and scaled complaint data, checkpointed to the shared folder.

    Returns (train, test, feature names) with a ``features`` vector on both sides.
    """
    from pyspark.ml.feature import VectorAssembler

    d, names = model_frame(df)
    d = d.select(KEY, LABEL, *names)
    split = sampling.stratified_split(d, LABEL, test_size, seed).checkpoint(eager=True)
    train = split.where(F.col("side") == "train").drop("side")
    test = split.where(F.col("side") == "test").drop("side")
    st = features.scale_stats(train, names)
    va = VectorAssembler(inputCols=names, outputCol="features")
    train = va.transform(features.standard_scale(train, train, names, st))
    test = va.transform(features.standard_scale(test, test, names, st))
    return train, test, names


def fit_complaint_model(name: str, train: DataFrame):
    """One of ``MODEL_NAMES``, with weights that make up for how rare complaints are."""
    if name == "boosted_trees":
        w = sampling.weight_column(train, LABEL, "pos_weight")
        return models.fit_boosted_trees(w, LABEL, weight="weight", seed=42)
    w = sampling.weight_column(train, LABEL, "balanced")
    if name == "decision_tree":
        return models.fit_decision_tree(w, LABEL, weight="weight", seed=42)
    return models.fit_random_forest(w, LABEL, weight="weight", seed=42, num_trees=100)


def complaint_scores(df: DataFrame, name: str) -> DataFrame:
    train, test, _ = complaint_split(df)
    m = fit_complaint_model(name, train)
    return models.score(m, test, [KEY, LABEL], boosted=(name == "boosted_trees"))


def complaint_decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out predictions of the class-balanced decision tree."""
    return complaint_scores(customers(spark, folder), "decision_tree").select(KEY, LABEL, "prediction",
                                                                               "probability")


def complaint_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out predictions of the class-balanced random forest (100 trees)."""
    return complaint_scores(customers(spark, folder), "random_forest").select(KEY, LABEL, "prediction",
                                                                               "probability")


def complaint_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out margin, probability and prediction of the boosted trees."""
    return complaint_scores(customers(spark, folder), "boosted_trees").select(KEY, LABEL, "margin", "probability",
                                                                               "prediction")


def leaderboard(scored: dict[str, DataFrame]) -> DataFrame:
    """Accuracy, precision, recall, F1 and AUC per model, rank 1 = best F1 (ties by name)."""
    return metrics.compare_models(scored, LABEL)


def run_complaint_models(df: DataFrame) -> dict:
    train, test, names = complaint_split(df)
    fitted = {n: fit_complaint_model(n, train) for n in MODEL_NAMES}
    scored = {n: models.score(m, test, [KEY, LABEL], boosted=(n == "boosted_trees")).checkpoint(eager=True)
              for n, m in fitted.items()}
    return {"train": train, "test": test, "names": names, "models": fitted, "scores": scored}


def complaint_model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """The three complaint models ranked by held-out F1."""
    r = run_complaint_models(customers(spark, folder))
    return leaderboard(r["scores"]).select("model", "accuracy", "precision", "recall", "f1", "auc", "rank")


def complaint_shap(df: DataFrame) -> DataFrame:
    train, test, names = complaint_split(df)
    m = fit_complaint_model("boosted_trees", train)
    return explain.shap_values(m, test, KEY, "features", names)


def complaint_shap_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per held-out customer and feature: scaled value, SHAP of the margin, and the base margin."""
    return complaint_shap(customers(spark, folder))


def complaint_shap_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute SHAP per feature of the boosted complaint model."""
    return explain.shap_importance(complaint_shap(customers(spark, folder))).select("feature", "importance", "rank")


def complaint_shap_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """SHAP quartiles per feature-value bin of the boosted complaint model."""
    return explain.shap_distribution(complaint_shap(customers(spark, folder)))


def run_customer_study(df: DataFrame) -> dict[str, DataFrame]:
    """Models, explanations and segments of the customer study; ``summary`` is the model table."""
    r = run_complaint_models(df)
    out = {}
    board = leaderboard(r["scores"])
    out["summary"] = board.select("model", "rank", "n_test", "accuracy", "precision", "recall", "f1", "auc")
    shap = explain.shap_values(r["models"]["boosted_trees"], r["test"], KEY, "features", r["names"])
    out["shap_values"] = shap
    out["shap_importance"] = explain.shap_importance(shap)
    out["kmeans_elbow"] = cluster.kmeans_elbow(df, CLUSTER_COLUMNS, range(1, 10), 10, 42)
    seg, _ = cluster.kmeans_segments(df, CLUSTER_COLUMNS, KEY, 3, 10, 42)
    out["kmeans_segments"] = seg
    out["cluster_profile"] = segment_profile(df.join(seg, KEY))
    labels = cluster.dbscan(df, CLUSTER_COLUMNS, KEY, eps=1.6, min_samples=5)
    out["dbscan"] = labels
    out["dbscan_summary"] = cluster.dbscan_summary(labels)
    return out


def customer_complaint_study(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out metrics of the three complaint models, best F1 first."""
    return write_tables(run_customer_study(customers(spark, folder)), "customer-study")["summary"]


def load_customers_tsv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """First step of the customer study on the tab-separated campaign file."""
    from statframe.sources.csv import read_tsv

    return read_tsv(spark, path, schema)


# ---------------------------------------------------------------- reference SQL (DuckDB), one per job it can state

MARKETING_PREVIEW_SQL = "SELECT * FROM marketing_customers ORDER BY ID LIMIT 5"

MARKETING_DERIVED_FEATURES_SQL = """
SELECT ID, (2025 - Year_Birth)::INT AS Age, (Kidhome + Teenhome)::INT AS TotalChildren,
       (coalesce(MntWines, 0) + coalesce(MntFruits, 0) + coalesce(MntMeatProducts, 0) + coalesce(MntFishProducts, 0)
        + coalesce(MntSweetProducts, 0) + coalesce(MntGoldProds, 0))::BIGINT AS TotalSpent,
       try_strptime(Dt_Customer, '%d-%m-%Y')::DATE AS enrolled
FROM marketing_customers
"""

MARKETING_INCOME_FILL_SQL = """
WITH m AS (SELECT quantile_cont(Income, 0.5) AS med FROM marketing_customers)
SELECT ID, coalesce(Income, m.med) AS Income FROM marketing_customers, m
"""

MARKETING_DUMMIES_SQL = """
WITH lv AS (
  SELECT 'Education' AS col, Education AS level FROM marketing_customers WHERE Education IS NOT NULL
  UNION SELECT 'Marital_Status', Marital_Status FROM marketing_customers WHERE Marital_Status IS NOT NULL),
keep AS (SELECT col, level FROM (SELECT col, level, row_number() OVER (PARTITION BY col ORDER BY level)
                                   AS r FROM lv) WHERE r > 1)
SELECT m.ID, k.col || '_' || k.level AS indicator,
       (CASE WHEN (k.col = 'Education' AND m.Education = k.level)
               OR (k.col = 'Marital_Status' AND m.Marital_Status = k.level) THEN 1 ELSE 0 END)::INT AS value
FROM marketing_customers m, keep k
"""

MARKETING_ACCEPTANCE_TOTALS_SQL = totals_sql("marketing_customers", ACCEPTANCES)

MARKETING_CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT Complain, count(*) AS rows FROM marketing_customers WHERE Complain IS NOT NULL GROUP BY Complain),
t AS (SELECT sum(rows) AS n, count(*) AS k, max(rows) FILTER (WHERE Complain = 0) AS neg,
             max(rows) FILTER (WHERE Complain = 1) AS pos FROM c)
SELECT Complain, rows::BIGINT AS rows, n / (k * rows::DOUBLE) AS balanced_weight,
       CASE WHEN Complain = 1 THEN coalesce(neg, 0) / pos::DOUBLE WHEN Complain = 0 AND pos > 0 THEN 1.0 END
         AS pos_weight
FROM c, t
"""

MARKETING_INCOME_HISTOGRAM_SQL = """
WITH v AS (SELECT Income AS x FROM marketing_customers WHERE Income IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
b AS (SELECT CASE WHEN s.hi = s.lo THEN 1 ELSE least(greatest(floor((x - s.lo) / ((s.hi - s.lo) / 20)), 0), 19) + 1
             END::INT AS bin FROM v, s),
g AS (SELECT range::INT AS bin FROM range(1, 21))
SELECT g.bin, CASE WHEN s.hi = s.lo THEN s.lo ELSE (g.bin - 1) * ((s.hi - s.lo) / 20) + s.lo END AS lower,
       CASE WHEN s.hi = s.lo THEN s.lo WHEN g.bin = 20 THEN s.hi ELSE g.bin * ((s.hi - s.lo) / 20) + s.lo END AS upper,
       (SELECT count(*) FROM b WHERE b.bin = g.bin)::BIGINT AS count
FROM g, s
"""

MARKETING_STANDARD_SCALE_SQL = "WITH s AS (SELECT " + ", ".join(
    f"avg({c}::DOUBLE) AS m_{c}, CASE WHEN stddev_pop({c}::DOUBLE) > 0 THEN stddev_pop({c}::DOUBLE) ELSE 1 END AS s_{c}"
    for c in CLUSTER_COLUMNS) + " FROM marketing_customers) SELECT ID, " + ", ".join(
    f"({c} - m_{c}) / s_{c} AS {c}" for c in CLUSTER_COLUMNS) + " FROM marketing_customers, s"

MARKETING_INCOME_DENSITY_SQL = """
WITH v AS (SELECT Income AS x FROM marketing_customers WHERE Income IS NOT NULL),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) * pow(count(*), -0.2) AS h FROM v),
g AS (SELECT range::INT AS point, s.lo + range * (s.hi - s.lo) / 199 AS gx FROM s, range(0, 200))
SELECT g.point, g.gx AS x,
       CASE WHEN s.n >= 2 AND s.h > 0 THEN sum(exp(-0.5 * pow((g.gx - v.x) / s.h, 2))) / (s.n * s.h * sqrt(2 * pi()))
       END AS density,
       CASE WHEN s.n >= 2 AND s.h > 0 THEN sum(exp(-0.5 * pow((g.gx - v.x) / s.h, 2))) / (s.n * s.h * sqrt(2 * pi()))
            * s.n * (s.hi - s.lo) / 20 END AS count_scale
FROM g, s, v GROUP BY g.point, g.gx, s.n, s.h, s.lo, s.hi
"""

MARKETING_SPEND_SCATTER_BINS_SQL = """
WITH d AS (SELECT Income AS x, coalesce(MntWines, 0) + coalesce(MntFruits, 0) + coalesce(MntMeatProducts, 0)
                  + coalesce(MntFishProducts, 0) + coalesce(MntSweetProducts, 0) + coalesce(MntGoldProds, 0) AS y,
                  Complain
           FROM marketing_customers WHERE Income IS NOT NULL),
s AS (SELECT min(x)::DOUBLE AS xlo, max(x)::DOUBLE AS xhi, min(y)::DOUBLE AS ylo, max(y)::DOUBLE AS yhi FROM d),
r AS (SELECT d.*, s.*, (s.xhi - s.xlo) / 50 AS xw, (s.yhi - s.ylo) / 50 AS yw,
             least(greatest(floor((x - s.xlo) / ((s.xhi - s.xlo) / 50)), 0), 49)::INT AS xi0,
             least(greatest(floor((y - s.ylo) / ((s.yhi - s.ylo) / 50)), 0), 49)::INT AS yi0
      FROM d, s),
a AS (SELECT *, CASE WHEN x < xi0 * xw + xlo THEN xi0 - 1 ELSE xi0 END AS xi1,
                CASE WHEN y < yi0 * yw + ylo THEN yi0 - 1 ELSE yi0 END AS yi1 FROM r),
b AS (SELECT CASE WHEN xhi = xlo THEN 1
                  WHEN x >= (xi1 + 1) * xw + xlo AND xi1 <> 49 THEN xi1 + 2 ELSE xi1 + 1 END AS x_bin,
             CASE WHEN yhi = ylo THEN 1
                  WHEN y >= (yi1 + 1) * yw + ylo AND yi1 <> 49 THEN yi1 + 2 ELSE yi1 + 1 END AS y_bin,
             Complain FROM a)
SELECT x_bin::INT AS x_bin, y_bin::INT AS y_bin, Complain, count(*)::BIGINT AS count FROM b GROUP BY ALL
"""


# ---------------------------------------------------------------- distribution tables of the profile step

PRODUCT_COLUMNS = SPEND + ["TotalSpent"]
CHANNEL_COLUMNS = ["NumWebPurchases", "NumCatalogPurchases", "NumStorePurchases", "NumWebVisitsMonth"]
COMPLAINT_BOX_COLUMNS = ["Income", "Age", "TotalSpent", "TotalChildren", "Recency", "NumWebVisitsMonth"]


def marketing_spend_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Tukey box statistics of each product spend column and of total spend, side by side."""
    from statframe.operators.common import long_values

    long = long_values(derive(customers(spark, folder)), PRODUCT_COLUMNS)
    return profile.box_tukey(long, "value", "column")


def marketing_channel_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation between the purchase-channel columns, long form."""
    return profile.correlation_matrix(customers(spark, folder), CHANNEL_COLUMNS)


def marketing_complaint_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Tukey boxes of income (median-filled), age, spend, children, recency and web visits
    for complaining and other customers."""
    d = derive(features.impute_median(customers(spark, folder), ["Income"]))
    return profile.box_tukey(_long_with(d, COMPLAINT_BOX_COLUMNS, [LABEL]), "value", ["column", LABEL])


def marketing_age_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Customer counts in 20 equal-width age bins (age = 2025 - birth year)."""
    return profile.histogram(derive(customers(spark, folder)), "Age", 20)


def _long_with(df: DataFrame, cols, keep) -> DataFrame:
    d = df.select(*keep, *[F.col(c).cast("double").alias(c) for c in cols])
    return d.unpivot(list(keep), list(cols), "column", "value")


def _tukey_sql(long_sql: str, keys: str) -> str:
    """Tukey box statistics over a (keys..., v) relation."""
    join = " AND ".join(f"q.{k.strip()} IS NOT DISTINCT FROM l.{k.strip()}" for k in keys.split(","))
    qk = ", ".join(f"q.{k.strip()}" for k in keys.split(","))
    return (f"WITH l AS ({long_sql}), q AS (SELECT {keys}, count(*) AS n, quantile_cont(v, 0.25) AS q1, "
            f"quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM l WHERE v IS NOT NULL GROUP BY {keys}) "
            f"SELECT {qk}, q.n::BIGINT AS n, q.q1, q.median, q.q3, "
            "min(l.v) FILTER (WHERE l.v >= q.q1 - 1.5 * (q.q3 - q.q1) AND l.v <= q.q3 + 1.5 * (q.q3 - q.q1)) "
            "AS lower_whisker, "
            "max(l.v) FILTER (WHERE l.v >= q.q1 - 1.5 * (q.q3 - q.q1) AND l.v <= q.q3 + 1.5 * (q.q3 - q.q1)) "
            "AS upper_whisker, "
            "(count(*) FILTER (WHERE l.v < q.q1 - 1.5 * (q.q3 - q.q1) OR l.v > q.q3 + 1.5 * (q.q3 - q.q1)))::BIGINT "
            f"AS outliers FROM q JOIN l ON {join} WHERE l.v IS NOT NULL GROUP BY {qk}, q.n, q.q1, q.median, q.q3")


_TOTAL_SPENT = ("(coalesce(MntWines, 0) + coalesce(MntFruits, 0) + coalesce(MntMeatProducts, 0) "
                "+ coalesce(MntFishProducts, 0) + coalesce(MntSweetProducts, 0) + coalesce(MntGoldProds, 0))")

MARKETING_SPEND_BOXES_SQL = _tukey_sql(" UNION ALL ".join(
    [f"SELECT '{c}' AS \"column\", {c}::DOUBLE AS v FROM marketing_customers" for c in SPEND]
    + [f"SELECT 'TotalSpent', {_TOTAL_SPENT}::DOUBLE FROM marketing_customers"]), '"column"')

MARKETING_COMPLAINT_BOXES_SQL = _tukey_sql(
    "WITH m AS (SELECT quantile_cont(Income, 0.5) AS med FROM marketing_customers), "
    "d AS (SELECT Complain, coalesce(Income, m.med) AS Income, 2025 - Year_Birth AS Age, "
    f"{_TOTAL_SPENT} AS TotalSpent, Kidhome + Teenhome AS TotalChildren, Recency, NumWebVisitsMonth "
    "FROM marketing_customers, m) "
    + " UNION ALL ".join(f"SELECT '{c}' AS \"column\", Complain, {c}::DOUBLE AS v FROM d"
                         for c in COMPLAINT_BOX_COLUMNS), '"column", Complain')

MARKETING_CHANNEL_CORRELATION_SQL = correlation_sql("marketing_customers", CHANNEL_COLUMNS)

MARKETING_AGE_HISTOGRAM_SQL = MARKETING_INCOME_HISTOGRAM_SQL.replace(
    "SELECT Income AS x FROM marketing_customers WHERE Income IS NOT NULL",
    "SELECT (2025 - Year_Birth)::DOUBLE AS x FROM marketing_customers WHERE Year_Birth IS NOT NULL")
