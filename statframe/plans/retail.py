"""Retail invoice lines: do quantity and price differ by country?

Table ``retail_lines``: one row per invoice line, stacked from workbook
sheets.  The study profiles the lines, runs a one-way ANOVA by country,
checks its assumptions (KS normality of residuals, Breusch-Pagan equal
variance) and runs the Kruskal-Wallis rank test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.operators import profile, stats
from statframe.operators.common import rank_rows
from statframe.operators.ranks import global_rank
from statframe.plans.sqltext import missing_profile_sql
from statframe.sources.scratch import write_tables
from statframe.sources.tables import read_table

RESPONSES = ["Quantity", "Price"]
FACTOR = "Country"
LINE_KEY = ["workbook", "sheet", "sheet_row"]
SOURCE_COLUMNS = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer_ID", "Country"]


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "retail_lines")


def retail_anova_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """One-way ANOVA of Quantity and of Price by Country with a significance label."""
    return stats.anova_oneway(lines(spark, folder), RESPONSES, FACTOR)


def retail_group_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Country-mean fitted value and residual of each line's Quantity."""
    r = stats.group_residuals(lines(spark, folder), "Quantity", FACTOR, keep=LINE_KEY)
    return r.select(*LINE_KEY, FACTOR, "Quantity", "fitted", "residual")


def retail_quantity_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity standardised by its mean and population standard deviation."""
    d = lines(spark, folder).select(*LINE_KEY, "Quantity")
    return stats.zscore(d, "Quantity").select(*LINE_KEY, "Quantity", "z")


def retail_ks_normality(spark: SparkSession, folder: str) -> DataFrame:
    """KS normality test of the ANOVA residuals by country."""
    return stats.ks_normality(lines(spark, folder), RESPONSES, FACTOR)


def retail_qq_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Normal Q-Q table of Quantity residuals by country."""
    return stats.qq_residuals(lines(spark, folder), "Quantity", FACTOR)


def retail_breusch_pagan(spark: SparkSession, folder: str) -> DataFrame:
    """Breusch-Pagan equal-variance test across countries."""
    return stats.breusch_pagan(lines(spark, folder), RESPONSES, FACTOR)


def retail_anova_assumptions(spark: SparkSession, folder: str) -> DataFrame:
    """ANOVA assumption checks with the recommended test."""
    return stats.anova_assumptions(lines(spark, folder), RESPONSES, FACTOR)


def retail_kruskal_wallis(spark: SparkSession, folder: str) -> DataFrame:
    """Kruskal-Wallis rank test of Quantity and Price by Country."""
    return stats.kruskal_wallis(lines(spark, folder), RESPONSES, FACTOR)


def retail_country_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Which pairs of countries differ in Quantity and in Price, after Holm's correction."""
    pairs = stats.dunn_pairs(lines(spark, folder), RESPONSES, FACTOR)
    return pairs.withColumnsRenamed({"a": "country_a", "b": "country_b"})


def retail_price_qq(spark: SparkSession, folder: str) -> DataFrame:
    """Normal Q-Q table of unit prices with the least-squares line."""
    return profile.qq_normal(lines(spark, folder), "Price")


def retail_price_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Global ranks of each distinct Price."""
    r = global_rank(lines(spark, folder).select("Price"), "Price")
    return r.select("Price", "n", "first_rank", "last_rank", "midrank", "ecdf")


def retail_monthly_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Units per calendar month of invoice date, all lines counted raw."""
    return profile.monthly_sum(lines(spark, folder), "InvoiceDate", "Quantity", "total_quantity")


def retail_products_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct StockCodes per country, rank 1 = most varied."""
    return _products_per_country(lines(spark, folder))


def _products_per_country(df: DataFrame) -> DataFrame:
    d = profile.distinct_by_group(df, FACTOR, "StockCode", name="products")
    return rank_rows(d, [("products", True), (FACTOR, False)]).select(FACTOR, "products", "rank")


def retail_products_per_country_approx(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct StockCodes per country (1% relative error)."""
    d = profile.distinct_by_group(lines(spark, folder), FACTOR, "StockCode", approx=True, rsd=0.01,
                                  name="products")
    return rank_rows(d, [("products", True), (FACTOR, False)]).select(FACTOR, "products", "rank")


def retail_price_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Exact count, mean, min, max and approximate quartiles of Quantity and Price."""
    return profile.approx_describe(lines(spark, folder), RESPONSES)


def retail_missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per source column, most affected first."""
    return profile.missing_profile(lines(spark, folder).select(*SOURCE_COLUMNS))


def retail_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of suspicious lines: cancellations, negatives, missing customers, zero prices,
    missing descriptions and repeated lines."""
    d = lines(spark, folder).select(*SOURCE_COLUMNS)
    counts = profile.count_where(d, {
        "cancelled": F.col("Invoice").startswith("C"),
        "negative_quantity": F.col("Quantity") < 0,
        "missing_customer": F.col("Customer_ID").isNull(),
        "zero_price": F.col("Price") == 0,
        "missing_description": F.col("Description").isNull(),
    })
    distinct_rows = d.dropDuplicates().agg(F.count(F.lit(1)).alias("d")).scalar()
    return counts.select(
        F.col("rows").cast("long"), *[F.col(c).cast("long") for c in
                                      ["cancelled", "negative_quantity", "missing_customer", "zero_price",
                                       "missing_description"]],
        (F.col("rows") - distinct_rows).cast("long").alias("repeated"),
    )


def source_schema(spark: SparkSession, folder: str):
    """Schema of the eight source columns (Invoice to Country)."""
    return lines(spark, folder).select(*SOURCE_COLUMNS).schema


SOURCE_SCHEMA_DDL = ("Invoice string, StockCode string, Description string, Quantity int, "
                     "InvoiceDate timestamp_ntz, Price double, Customer_ID double, Country string")


def load_lines_csv(spark: SparkSession, path: str) -> DataFrame:
    """The combined lines CSV: tokens to NULL, lenient numeric and timestamp casts."""
    from pyspark.sql.types import StructType

    from statframe.sources.csv import read_csv

    return read_csv(spark, path, StructType.fromDDL(SOURCE_SCHEMA_DDL))


def retail_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the source columns as a CSV folder (header per file, no index) and read them back losslessly."""
    from statframe.sources.csv import read_delimited, write_csv
    from statframe.sources.scratch import new_folder

    d = lines(spark, folder).select(*SOURCE_COLUMNS)
    out = new_folder(spark, "retail_export")
    write_csv(d, out)
    return read_delimited(spark, out, ",", d.schema, tokens=None)


def run_country_study(df: DataFrame) -> dict[str, DataFrame]:
    """All tables of the country comparison; ``summary`` holds one row per response."""
    from statframe.functions.distributions import f_upper_tail, kolmogorov_tail, ks_statistic_scale

    d = df
    out = {
        "missing_profile": profile.missing_profile(d.select(*SOURCE_COLUMNS)),
        "describe": profile.describe(d, RESPONSES),
        "monthly_quantity": profile.monthly_sum(d, "InvoiceDate", "Quantity", "total_quantity"),
        "products_per_country": _products_per_country(d),
        "price_qq": profile.qq_normal(d, "Price"),
    }
    anova = stats.anova_oneway(d, RESPONSES, FACTOR)
    res = stats.residual_counts(d, RESPONSES, FACTOR)
    ks = stats.ks_of_residuals(res)
    bp = stats.breusch_pagan_of_residuals(res, FACTOR)
    kw = stats.kruskal_wallis(d, RESPONSES, FACTOR)
    out.update(anova=anova, ks=ks, breusch_pagan=bp, kruskal_wallis=kw)
    j = (anova.select("response", F.col("f").alias("anova_f"), F.col("p").alias("anova_p"))
         .join(ks.select("response", F.col("d").alias("ks_d"), F.col("p").alias("ks_p")), "response", "full")
         .join(bp.select("response", "n", "k", F.col("f").alias("bp_f")), "response", "full")
         .join(kw.select("response", F.col("h").alias("kw_h"), F.col("p").alias("kw_p")), "response", "full"))
    ks_p = kolmogorov_tail(ks_statistic_scale(F.col("n")) * F.col("ks_d"))
    bp_p = f_upper_tail(F.col("bp_f"), F.col("k") - 1, F.col("n") - F.col("k"))
    use_rank = (F.coalesce(ks_p < 0.05, F.lit(False)) | F.coalesce(bp_p < 0.05, F.lit(False)))
    out["summary"] = j.select("response", F.col("n").cast("long"), F.col("k").cast("long"), "anova_f", "anova_p",
                              "ks_d", "bp_f", use_rank.alias("use_rank_test"), "kw_h", "kw_p")
    return out


def retail_country_study(spark: SparkSession, folder: str) -> DataFrame:
    """ANOVA, its assumption checks and the Kruskal-Wallis test, one row per response."""
    return write_tables(run_country_study(lines(spark, folder)), "country-study")["summary"]


# ---------------------------------------------------------------- reference SQL (DuckDB), one per job it can state

RETAIL_MONTHLY_QUANTITY_SQL = """
SELECT strftime(InvoiceDate, '%Y-%m') AS month, sum(Quantity)::BIGINT AS total_quantity
FROM retail_lines GROUP BY month
"""

RETAIL_PRODUCTS_PER_COUNTRY_SQL = """
WITH c AS (SELECT Country, count(DISTINCT StockCode) AS products FROM retail_lines GROUP BY Country)
SELECT Country, products::BIGINT AS products,
       (row_number() OVER (ORDER BY products DESC, Country NULLS FIRST))::INT AS rank
FROM c
"""

RETAIL_MISSING_PROFILE_SQL = missing_profile_sql(
    "retail_lines", ["Invoice", "StockCode", "Description", "Country"],
    ["Quantity", "InvoiceDate", "Price", "Customer_ID"])

RETAIL_QUALITY_COUNTS_SQL = """
WITH s AS (SELECT Invoice, StockCode, Description, Quantity, InvoiceDate, Price, Customer_ID, Country
           FROM retail_lines)
SELECT count(*)::BIGINT AS rows,
       (count(*) FILTER (WHERE starts_with(Invoice, 'C')))::BIGINT AS cancelled,
       (count(*) FILTER (WHERE Quantity < 0))::BIGINT AS negative_quantity,
       (count(*) FILTER (WHERE Customer_ID IS NULL))::BIGINT AS missing_customer,
       (count(*) FILTER (WHERE Price = 0))::BIGINT AS zero_price,
       (count(*) FILTER (WHERE Description IS NULL))::BIGINT AS missing_description,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM s)))::BIGINT AS repeated
FROM s
"""

RETAIL_PRICE_RANKS_SQL = """
WITH c AS (SELECT Price, count(*) AS n FROM retail_lines WHERE Price IS NOT NULL GROUP BY Price),
r AS (SELECT Price, n, sum(n) OVER (ORDER BY Price ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_rank,
             sum(n) OVER () AS total FROM c)
SELECT Price, n::BIGINT AS n, (last_rank - n + 1)::BIGINT AS first_rank, last_rank::BIGINT AS last_rank,
       (2 * last_rank - n + 1) / 2.0 AS midrank, last_rank / total::DOUBLE AS ecdf
FROM r
"""

RETAIL_GROUP_RESIDUALS_SQL = """
WITH d AS (SELECT * FROM retail_lines WHERE Quantity IS NOT NULL AND Country IS NOT NULL),
m AS (SELECT Country, avg(Quantity::DOUBLE) AS fitted FROM d GROUP BY Country)
SELECT workbook, sheet, sheet_row, d.Country, Quantity, fitted, Quantity - fitted AS residual
FROM d JOIN m USING (Country)
"""

RETAIL_QUANTITY_ZSCORE_SQL = """
WITH s AS (SELECT avg(Quantity::DOUBLE) AS m, stddev_pop(Quantity::DOUBLE) AS sd FROM retail_lines)
SELECT workbook, sheet, sheet_row, Quantity, CASE WHEN sd > 0 THEN (Quantity - m) / sd END AS z
FROM retail_lines, s
"""

RETAIL_CSV_EXPORT_SQL = """
SELECT Invoice, StockCode, Description, Quantity, InvoiceDate, Price, Customer_ID, Country FROM retail_lines
"""


def retail_country_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per response and country: line count, mean, sample std, min, exact quartiles and max.

    The table behind per-country box plots; quantiles come from distributed
    ranks, so a country holding most of the lines is never gathered in one task.
    """
    from statframe.operators.ranks import exact_quantiles

    long = stats.responses_long(lines(spark, folder), RESPONSES, FACTOR)
    moments = long.groupBy("response", FACTOR).agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"))
    q = exact_quantiles(long, "value", [0.0, 0.25, 0.5, 0.75, 1.0], ["min", "q25", "q50", "q75", "max"],
                        by=["response", FACTOR])
    out = q.join(moments, ["response", FACTOR])
    return out.select("response", FACTOR, F.col("n").cast("long").alias("n"), "mean", "std", "min", "q25", "q50",
                      "q75", "max")


RETAIL_COUNTRY_QUANTILES_SQL = """
WITH l AS (SELECT 'Quantity' AS response, Country, Quantity::DOUBLE AS v FROM retail_lines
           WHERE Quantity IS NOT NULL AND Country IS NOT NULL
           UNION ALL
           SELECT 'Price', Country, Price FROM retail_lines WHERE Price IS NOT NULL AND Country IS NOT NULL)
SELECT response, Country, count(*)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM l GROUP BY response, Country
"""
