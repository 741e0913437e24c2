"""Jobs against their reference SQL, run by DuckDB over the same Parquet tables (sf0.001 and the odd copy)."""

import os

import duckdb
import pytest

from statframe.plans import hotel, house, marketing, retail
from tests.compare import same_rows

CASES = {
    "hotel_arrival_dates": (hotel.hotel_arrival_dates, hotel.HOTEL_ARRIVAL_DATES_SQL),
    "hotel_cancel_by_hotel": (hotel.hotel_cancel_by_hotel, hotel.HOTEL_CANCEL_BY_HOTEL_SQL),
    "hotel_cancel_by_month": (hotel.hotel_cancel_by_month, hotel.HOTEL_CANCEL_BY_MONTH_SQL),
    "hotel_cancellation_share": (hotel.hotel_cancellation_share, hotel.HOTEL_CANCELLATION_SHARE_SQL),
    "hotel_dedup": (hotel.hotel_dedup, hotel.HOTEL_DEDUP_SQL),
    "hotel_fill_missing": (hotel.hotel_fill_missing, hotel.HOTEL_FILL_MISSING_SQL),
    "hotel_lead_time_auc": (hotel.hotel_lead_time_auc, hotel.HOTEL_LEAD_TIME_AUC_SQL),
    "hotel_lead_time_boxes": (hotel.hotel_lead_time_boxes, hotel.HOTEL_LEAD_TIME_BOXES_SQL),
    "hotel_missing_profile": (hotel.hotel_missing_profile, hotel.HOTEL_MISSING_PROFILE_SQL),
    "hotel_one_hot": (hotel.hotel_one_hot, hotel.HOTEL_ONE_HOT_SQL),
    "hotel_top_countries": (hotel.hotel_top_countries, hotel.HOTEL_TOP_COUNTRIES_SQL),
    "house_correlation_matrix": (house.house_correlation_matrix, house.HOUSE_CORRELATION_MATRIX_SQL),
    "house_describe": (house.house_describe, house.HOUSE_DESCRIBE_SQL),
    "house_iqr_filter": (house.house_iqr_filter, house.HOUSE_IQR_FILTER_SQL),
    "house_model_frame": (house.house_model_frame, house.HOUSE_MODEL_FRAME_SQL),
    "house_price_box_by_grade": (house.house_price_box_by_grade, house.HOUSE_PRICE_BOX_BY_GRADE_SQL),
    "house_price_histogram": (house.house_price_histogram, house.HOUSE_PRICE_HISTOGRAM_SQL),
    "house_sale_dates": (house.house_sale_dates, house.HOUSE_SALE_DATES_SQL),
    "marketing_acceptance_totals": (marketing.marketing_acceptance_totals, marketing.MARKETING_ACCEPTANCE_TOTALS_SQL),
    "marketing_age_histogram": (marketing.marketing_age_histogram, marketing.MARKETING_AGE_HISTOGRAM_SQL),
    "marketing_channel_correlation": (marketing.marketing_channel_correlation,
                                      marketing.MARKETING_CHANNEL_CORRELATION_SQL),
    "marketing_complaint_boxes": (marketing.marketing_complaint_boxes, marketing.MARKETING_COMPLAINT_BOXES_SQL),
    "marketing_class_weights": (marketing.marketing_class_weights, marketing.MARKETING_CLASS_WEIGHTS_SQL),
    "marketing_derived_features": (marketing.marketing_derived_features, marketing.MARKETING_DERIVED_FEATURES_SQL),
    "marketing_dummies": (marketing.marketing_dummies, marketing.MARKETING_DUMMIES_SQL),
    "marketing_income_density": (marketing.marketing_income_density, marketing.MARKETING_INCOME_DENSITY_SQL),
    "marketing_income_fill": (marketing.marketing_income_fill, marketing.MARKETING_INCOME_FILL_SQL),
    "marketing_income_histogram": (marketing.marketing_income_histogram, marketing.MARKETING_INCOME_HISTOGRAM_SQL),
    "marketing_preview": (marketing.marketing_preview, marketing.MARKETING_PREVIEW_SQL),
    "marketing_spend_boxes": (marketing.marketing_spend_boxes, marketing.MARKETING_SPEND_BOXES_SQL),
    "marketing_spend_scatter_bins": (marketing.marketing_spend_scatter_bins,
                                     marketing.MARKETING_SPEND_SCATTER_BINS_SQL),
    "marketing_standard_scale": (marketing.marketing_standard_scale, marketing.MARKETING_STANDARD_SCALE_SQL),
    "retail_country_quantiles": (retail.retail_country_quantiles, retail.RETAIL_COUNTRY_QUANTILES_SQL),
    "retail_csv_export": (retail.retail_csv_export, retail.RETAIL_CSV_EXPORT_SQL),
    "retail_group_residuals": (retail.retail_group_residuals, retail.RETAIL_GROUP_RESIDUALS_SQL),
    "retail_missing_profile": (retail.retail_missing_profile, retail.RETAIL_MISSING_PROFILE_SQL),
    "retail_monthly_quantity": (retail.retail_monthly_quantity, retail.RETAIL_MONTHLY_QUANTITY_SQL),
    "retail_price_ranks": (retail.retail_price_ranks, retail.RETAIL_PRICE_RANKS_SQL),
    "retail_products_per_country": (retail.retail_products_per_country, retail.RETAIL_PRODUCTS_PER_COUNTRY_SQL),
    "retail_quality_counts": (retail.retail_quality_counts, retail.RETAIL_QUALITY_COUNTS_SQL),
    "retail_quantity_zscore": (retail.retail_quantity_zscore, retail.RETAIL_QUANTITY_ZSCORE_SQL),
}

TABLES = ["house_sales", "hotel_bookings", "retail_lines", "marketing_customers"]


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder_name", ["sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, folder_name, name):
    folder = os.path.join(data_dir, folder_name)
    job, sql = CASES[name]
    got = [tuple(r) for r in job(spark, folder).collect()]
    ok, msg = same_rows(got, _duck(folder).execute(sql).fetchall())
    assert ok, msg


@pytest.mark.parametrize("name", ["hotel_missing_profile", "hotel_lead_time_boxes", "house_describe",
                                  "retail_quality_counts", "retail_price_ranks", "marketing_income_fill",
                                  "retail_country_quantiles", "house_price_histogram"])
def test_odd_tables(spark, data_dir, name):
    """The odd copy has nulls, repeated rows and repeated keys."""
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    job, sql = CASES[name]
    ok, msg = same_rows([tuple(r) for r in job(spark, folder).collect()], _duck(folder).execute(sql).fetchall())
    assert ok, msg
