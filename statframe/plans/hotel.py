"""Hotel bookings: what explains a cancellation?

Table ``hotel_bookings``: one row per booking of two hotels, with no key
column; whole-row duplicates are removed before any study step.  The study
profiles the bookings, balances the classes, checks collinearity, fits an
L2-penalised logistic regression on prepared features and reports held-out
metrics and odds ratios.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.functions.scalar import booking_dates, month_number, recode
from statframe.operators import clean, features, metrics, models, profile, sampling, stats
from statframe.operators.common import rank_rows
from statframe.plans.sqltext import missing_profile_sql
from statframe.sources.scratch import write_tables, written
from statframe.sources.tables import read_table

LABEL = "is_canceled"
NUMERIC = [
    "lead_time", "stays_in_weekend_nights", "stays_in_week_nights", "adults", "children", "babies",
    "previous_cancellations", "previous_bookings_not_canceled", "booking_changes", "days_in_waiting_list",
    "adr", "required_car_parking_spaces", "total_of_special_requests",
]
CATEGORICAL = [
    "hotel", "meal", "market_segment", "distribution_channel", "is_repeated_guest", "deposit_type", "customer_type",
]
# Status labels shown for is_canceled 0 and 1.
STATUS_LABELS = {0: "Não Cancelada", 1: "Cancelada"}


def bookings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hotel_bookings")


def distinct_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return clean.drop_duplicates(bookings(spark, folder))


def hotel_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct booking (NULLs compare equal)."""
    return distinct_bookings(spark, folder)


def hotel_missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Columns with missing values (NULL or a missing-value token), most affected first."""
    return profile.missing_profile(bookings(spark, folder))


def hotel_cancellation_share(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct bookings per cancellation status in words, with percentage share and rank."""
    return _status_shares(distinct_bookings(spark, folder))


def _status_shares(d: DataFrame) -> DataFrame:
    v = profile.value_counts(d.select(recode(LABEL, STATUS_LABELS).alias("status")), "status", digits=2)
    return v.select("status", F.col("count").cast("long").alias("bookings"), "pct", "rank")


def hotel_cancel_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct bookings per arrival month and status, with the calendar position of the month."""
    c = profile.cross_counts(distinct_bookings(spark, folder), "arrival_date_month", LABEL, "bookings")
    return c.select("arrival_date_month", LABEL, month_number("arrival_date_month").alias("month_order"),
                    F.col("bookings").cast("long"))


def hotel_cancel_by_hotel(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct bookings per hotel and status."""
    c = profile.cross_counts(distinct_bookings(spark, folder), "hotel", LABEL, "bookings")
    return c.select("hotel", LABEL, F.col("bookings").cast("long"))


def hotel_top_countries(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k guest countries with the most distinct bookings."""
    d = distinct_bookings(spark, folder).where(F.col("country").isNotNull() & (F.col("country") != "NULL"))
    c = d.groupBy("country").agg(F.count(F.lit(1)).cast("long").alias("bookings"))
    return rank_rows(c, [("bookings", True), ("country", False)]).where(F.col("rank") <= k)


def hotel_lead_time_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Tukey box statistics of lead time for cancelled and kept bookings."""
    return profile.box_tukey(distinct_bookings(spark, folder), "lead_time", LABEL)


def hotel_lead_time_auc(spark: SparkSession, folder: str) -> DataFrame:
    """ROC area of lead time as a cancellation score."""
    return metrics.roc_auc(bookings(spark, folder), LABEL, "lead_time")


def hotel_fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    """children filled with its mean (as double), country with its most frequent code."""
    d = bookings(spark, folder)
    d = features.impute_mean(d, ["children"])
    return features.impute_mode(d, ["country"])


def hotel_arrival_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival month number, arrival date and booking date per booking."""
    d = bookings(spark, folder).select("hotel", "arrival_date_year", "arrival_date_month",
                                       "arrival_date_day_of_month", "lead_time")
    return booking_dates(d, "arrival_date_year", "arrival_date_month", "arrival_date_day_of_month", "lead_time")


def hotel_vif(spark: SparkSession, folder: str) -> DataFrame:
    """Uncentred variance inflation factor of each numeric feature, flagged above 10."""
    return stats.vif(distinct_bookings(spark, folder), NUMERIC, 10.0, centered=False)


def hotel_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Levels learned on arrivals up to 2016, applied to arrivals from 2017."""
    d = bookings(spark, folder).withColumn("is_repeated_guest", F.col("is_repeated_guest").cast("string"))
    train = d.where(F.col("arrival_date_year") <= 2016)
    applied = d.where(F.col("arrival_date_year") >= 2017)
    return features.one_hot_coverage(train, applied, CATEGORICAL)


def hotel_preprocessor(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted feature preparation, one row per resulting feature."""
    pre = features.fit_preprocessor(distinct_bookings(spark, folder), NUMERIC, CATEGORICAL)
    return pre.table(spark)


class CancellationModel(NamedTuple):
    """Feature preparation and penalised logistic model, both learned from the same bookings."""

    preparation: features.Preprocessor
    fit: models.LogisticFit

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """(feature, coefficient), the intercept first."""
        rows = [("intercept", float(self.fit.intercept))]
        rows += [(n, float(c)) for n, c in zip(self.preparation.feature_names(), self.fit.coefficients)]
        return spark.createDataFrame(rows, "feature string, coefficient double")

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the ``probability`` of a cancellation and the ``prediction``."""
        scored = models.predict_logistic(self.preparation.transform(rows, keep=rows.columns), self.fit)
        return scored.select(*rows.columns, "probability", "prediction")


def fit_cancellations(train: DataFrame, C: float = 1.0) -> CancellationModel:
    """Learn the features' fills, scales and levels and then the logistic model from ``train``."""
    preparation = features.fit_preprocessor(train, NUMERIC, CATEGORICAL)
    x = preparation.transform(train.where(F.col(LABEL).isNotNull()), keep=[LABEL])
    return CancellationModel(preparation, models.fit_logistic(x, LABEL, C=C))


def hotel_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the L2 logistic model (C = 1) on all distinct bookings."""
    return fit_cancellations(written(distinct_bookings(spark, folder), "bookings")).coefficients(spark)


def hotel_odds_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Odds ratio and direction of each feature of the logistic model."""
    return metrics.odds_ratios(hotel_logistic(spark, folder))


def hotel_coefficient_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Features ranked by signed coefficient."""
    return metrics.coefficient_importance(hotel_logistic(spark, folder))


def hotel_undersample(spark: SparkSession, folder: str) -> DataFrame:
    """Classes cut to the smaller class size without replacement."""
    return sampling.undersample(written(distinct_bookings(spark, folder), "bookings"), LABEL, 42)


def hotel_oversample(spark: SparkSession, folder: str) -> DataFrame:
    """Smaller class redrawn with replacement up to the larger class size."""
    return sampling.oversample(written(distinct_bookings(spark, folder), "bookings"), LABEL, 42)


def balance_summary(before: DataFrame, after: DataFrame, method: str) -> DataFrame:
    b = before.where(F.col(LABEL).isNotNull()).groupBy(LABEL).agg(F.count(F.lit(1)).cast("long").alias("rows_before"))
    a = after.where(F.col(LABEL).isNotNull()).groupBy(LABEL).agg(F.count(F.lit(1)).cast("long").alias("rows_after"))
    return b.join(a, LABEL, "full").select(LABEL, "rows_before", "rows_after", F.lit(method).alias("method"))


def hotel_auto_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per class before and after automatic balancing, with the method used."""
    d = written(distinct_bookings(spark, folder), "bookings")
    balanced, method = sampling.auto_balance(d, LABEL, 42)
    return balance_summary(d, balanced, method)


def prediction_reports(predictions: DataFrame) -> dict[str, DataFrame]:
    """Binary metrics, confusion matrix and classification report of (is_canceled, prediction) rows."""
    return {
        "binary_metrics": metrics.binary_metrics(predictions, LABEL, "prediction"),
        "confusion_matrix": metrics.confusion_matrix(predictions, LABEL, "prediction"),
        "classification_report": metrics.classification_report(predictions, LABEL, "prediction"),
    }


def run_cancellation_study(raw: DataFrame, seed: int = 42, test_size: float = 0.2, C: float = 1.0,
                           balance_before_split: bool = True) -> dict[str, DataFrame]:
    """Every table of the cancellation study, ending with the one-row ``summary``.

    By default classes are balanced by the automatic rule before the split, so
    the held-out rows are balanced too; ``balance_before_split=False``
    balances the training rows only, which keeps resampled copies out of the
    test set.
    """
    spark = raw.sparkSession
    d = written(clean.drop_duplicates(raw), "bookings")
    out = {
        "missing_profile": profile.missing_profile(d),
        "cancellation_share": _status_shares(d),
        "describe": profile.describe(d, NUMERIC),
        "vif": stats.vif(d, NUMERIC, 10.0),
    }
    labelled = d.where(F.col(LABEL).isNotNull())
    if balance_before_split:
        labelled, method = sampling.auto_balance(labelled, LABEL, seed)
    # The split is written to the shared checkpoint folder: later passes reread it
    # instead of recomputing dedup, balancing and ranking, and it survives lost executors.
    split = sampling.stratified_split(labelled, LABEL, test_size, seed).checkpoint(eager=True)
    train = split.where(F.col("side") == "train").drop("side")
    test = split.where(F.col("side") == "test").drop("side")
    if not balance_before_split:
        train, method = sampling.auto_balance(train, LABEL, seed)
        train = train.checkpoint(eager=True)
    out["balance"] = spark.createDataFrame([(method,)], "method string")
    model = fit_cancellations(train, C)
    coefs = model.coefficients(spark)
    out["coefficients"] = coefs
    out["odds_ratios"] = metrics.odds_ratios(coefs)
    out["importance"] = metrics.coefficient_importance(coefs)
    pred = out["scores"] = model.score(test)
    out.update(prediction_reports(pred))
    rows_raw = raw.agg(F.count(F.lit(1))).scalar()
    dist = d.agg(F.count(F.lit(1)).alias("n"), F.avg((F.col(LABEL) == 1).cast("double")).alias("r"))
    out["summary"] = out["binary_metrics"].select(
        rows_raw.cast("long").alias("rows_raw"), dist.select("n").scalar().cast("long").alias("rows_distinct"),
        dist.select("r").scalar().alias("cancel_rate"), "accuracy", "precision", "recall", "f1")
    return out


def hotel_cancellation_study(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts, cancellation rate and held-out metrics of the cancellation model."""
    return write_tables(run_cancellation_study(bookings(spark, folder)), "cancellation-study")["summary"]


def hotel_logistic_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out bookings of the cancellation study with their probability and prediction."""
    return run_cancellation_study(bookings(spark, folder))["scores"]


def load_bookings_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """First step of the cancellation study on a CSV export: missing-value tokens
    (including the text NULL in agent and company) become NULL, then whole-row
    duplicates are removed."""
    from statframe.sources.csv import read_csv

    return clean.drop_duplicates(read_csv(spark, path, schema))


# ---------------------------------------------------------------- reference SQL (DuckDB), one per job it can state

_TEXT = ["hotel", "arrival_date_month", "meal", "country", "market_segment", "distribution_channel",
         "reserved_room_type", "assigned_room_type", "deposit_type", "agent", "company", "customer_type",
         "reservation_status"]
_OTHER = ["is_canceled", "lead_time", "arrival_date_year", "arrival_date_week_number", "arrival_date_day_of_month",
          "stays_in_weekend_nights", "stays_in_week_nights", "adults", "children", "babies", "is_repeated_guest",
          "previous_cancellations", "previous_bookings_not_canceled", "booking_changes", "days_in_waiting_list",
          "adr", "required_car_parking_spaces", "total_of_special_requests", "reservation_status_date"]

HOTEL_DEDUP_SQL = "SELECT DISTINCT * FROM hotel_bookings"

HOTEL_MISSING_PROFILE_SQL = missing_profile_sql("hotel_bookings", _TEXT, _OTHER)

HOTEL_CANCELLATION_SHARE_SQL = """
WITH d AS (SELECT DISTINCT * FROM hotel_bookings),
s AS (SELECT CASE is_canceled WHEN 0 THEN 'Não Cancelada' WHEN 1 THEN 'Cancelada' END AS status FROM d),
c AS (SELECT status, count(*) AS bookings FROM s WHERE status IS NOT NULL GROUP BY status)
SELECT status, bookings::BIGINT AS bookings, round_even(100.0 * bookings / sum(bookings) OVER (), 2) AS pct,
       (row_number() OVER (ORDER BY bookings DESC, status))::INT AS rank
FROM c
"""

HOTEL_CANCEL_BY_MONTH_SQL = """
WITH d AS (SELECT DISTINCT * FROM hotel_bookings)
SELECT arrival_date_month, is_canceled,
       (list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September',
                       'October', 'November', 'December'], arrival_date_month))::INT AS month_order,
       count(*)::BIGINT AS bookings
FROM d GROUP BY arrival_date_month, is_canceled
"""

HOTEL_CANCEL_BY_HOTEL_SQL = """
WITH d AS (SELECT DISTINCT * FROM hotel_bookings)
SELECT hotel, is_canceled, count(*)::BIGINT AS bookings FROM d GROUP BY hotel, is_canceled
"""

HOTEL_TOP_COUNTRIES_SQL = """
WITH d AS (SELECT DISTINCT * FROM hotel_bookings),
c AS (SELECT country, count(*) AS bookings FROM d WHERE country IS NOT NULL AND country <> 'NULL' GROUP BY country),
r AS (SELECT country, bookings::BIGINT AS bookings, (row_number() OVER (ORDER BY bookings DESC, country))::INT AS rank
      FROM c)
SELECT * FROM r WHERE rank <= 5
"""

HOTEL_LEAD_TIME_BOXES_SQL = """
WITH d AS (SELECT DISTINCT * FROM hotel_bookings),
v AS (SELECT is_canceled, lead_time::DOUBLE AS v FROM d WHERE lead_time IS NOT NULL),
q AS (SELECT is_canceled, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY is_canceled)
SELECT q.is_canceled, q.n::BIGINT AS n, q.q1, q.median, q.q3,
       min(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1) AND v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1) AND v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       (count(*) FILTER (WHERE v.v < q.q1 - 1.5 * (q.q3 - q.q1) OR v.v > q.q3 + 1.5 * (q.q3 - q.q1)))::BIGINT
         AS outliers
FROM q JOIN v ON q.is_canceled IS NOT DISTINCT FROM v.is_canceled
GROUP BY q.is_canceled, q.n, q.q1, q.median, q.q3
"""

HOTEL_LEAD_TIME_AUC_SQL = """
WITH d AS (SELECT is_canceled AS y, lead_time::DOUBLE AS s FROM hotel_bookings
           WHERE is_canceled IS NOT NULL AND lead_time IS NOT NULL),
r AS (SELECT y, (rank() OVER (ORDER BY s) + (count(*) OVER (PARTITION BY s) - 1) / 2.0) AS mr FROM d),
a AS (SELECT count(*) FILTER (WHERE y = 1) AS n1, count(*) FILTER (WHERE y <> 1) AS n0,
             sum(mr) FILTER (WHERE y = 1) AS r1 FROM r)
SELECT n1::BIGINT AS n1, n0::BIGINT AS n0,
       CASE WHEN n1 > 0 AND n0 > 0 THEN (r1 - n1 * (n1 + 1) / 2.0) / (n1 * n0::DOUBLE) END AS auc
FROM a
"""

HOTEL_ARRIVAL_DATES_SQL = """
WITH m AS (
  SELECT hotel, arrival_date_year, arrival_date_month, arrival_date_day_of_month, lead_time,
         CASE WHEN list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August',
                                  'September', 'October', 'November', 'December'], arrival_date_month) > 0
              THEN list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August',
                                  'September', 'October', 'November', 'December'], arrival_date_month)::INT
         END AS arrival_month_num
  FROM hotel_bookings),
a AS (SELECT *, try_strptime(printf('%04d-%02d-%02d', arrival_date_year, arrival_month_num,
                                    arrival_date_day_of_month), '%Y-%m-%d')::DATE AS arrival_date FROM m)
SELECT *, (arrival_date - lead_time::INT) AS booking_date FROM a
"""

HOTEL_ONE_HOT_SQL = """
WITH d AS (SELECT hotel, meal, market_segment, distribution_channel, is_repeated_guest::VARCHAR AS is_repeated_guest,
                  deposit_type, customer_type, arrival_date_year FROM hotel_bookings),
l AS (UNPIVOT (SELECT * FROM d) ON hotel, meal, market_segment, distribution_channel, is_repeated_guest,
      deposit_type, customer_type INTO NAME "column" VALUE level),
nl AS (SELECT arrival_date_year, 'hotel' AS "column", hotel AS level FROM d WHERE hotel IS NULL
       UNION ALL SELECT arrival_date_year, 'meal', meal FROM d WHERE meal IS NULL
       UNION ALL SELECT arrival_date_year, 'market_segment', market_segment FROM d WHERE market_segment IS NULL
       UNION ALL SELECT arrival_date_year, 'distribution_channel', distribution_channel FROM d
                 WHERE distribution_channel IS NULL
       UNION ALL SELECT arrival_date_year, 'is_repeated_guest', is_repeated_guest FROM d WHERE is_repeated_guest IS NULL
       UNION ALL SELECT arrival_date_year, 'deposit_type', deposit_type FROM d WHERE deposit_type IS NULL
       UNION ALL SELECT arrival_date_year, 'customer_type', customer_type FROM d WHERE customer_type IS NULL),
allv AS (SELECT arrival_date_year, "column", level FROM l UNION ALL SELECT * FROM nl),
seen AS (SELECT DISTINCT "column", level FROM allv WHERE arrival_date_year <= 2016 AND level IS NOT NULL),
app AS (SELECT "column", level, count(*)::BIGINT AS rows FROM allv WHERE arrival_date_year >= 2017
        GROUP BY "column", level)
SELECT a."column", a.level, CASE WHEN s.level IS NOT NULL THEN a."column" || '_' || a.level END AS slot, a.rows
FROM app a LEFT JOIN seen s ON a."column" = s."column" AND a.level = s.level
"""

HOTEL_FILL_MISSING_SQL = """
WITH m AS (SELECT avg(children) AS mc FROM hotel_bookings),
c AS (SELECT country FROM hotel_bookings WHERE country IS NOT NULL GROUP BY country
      ORDER BY count(*) DESC, country LIMIT 1)
SELECT h.* REPLACE (coalesce(h.children::DOUBLE, m.mc) AS children, coalesce(h.country, c.country) AS country)
FROM hotel_bookings h, m, c
"""
