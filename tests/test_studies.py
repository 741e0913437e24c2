"""End-to-end studies on the smallest tables: shapes and the laws their results must obey."""

import os

import pytest
from pyspark.sql import functions as F

from statframe.plans import hotel, house, retail


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_house_price_study(spark, folder):
    out = house.run_price_study(house.sales(spark, folder))
    rows = {r["model"]: r for r in out["summary"].collect()}
    assert set(rows) == {"ols", "log_ols", "lasso"}
    n = out["n_used"].first()["n"]
    for r in rows.values():
        assert r["r2"] <= 1 and r["mae"] <= r["rmse"] + 1e-12
    assert rows["ols"]["n_train"] + rows["ols"]["n_test"] == n
    assert rows["ols"]["n_test"] == -(-2 * n // 10)
    assert out["lasso_coefficients"].count() >= 1


def test_hotel_cancellation_study(spark, folder):
    out = hotel.run_cancellation_study(hotel.bookings(spark, folder))
    s = out["summary"].first()
    assert s["rows_raw"] >= s["rows_distinct"]
    for k in ("cancel_rate", "accuracy", "precision", "recall", "f1"):
        assert 0 <= s[k] <= 1
    assert out["odds_ratios"].where(F.col("odds_ratio") <= 0).count() == 0


def test_retail_country_study(spark, folder):
    out = retail.run_country_study(retail.lines(spark, folder))
    rows = {r["response"]: r for r in out["summary"].collect()}
    assert set(rows) == {"Quantity", "Price"}
    anova = {r["response"]: r for r in out["anova"].collect()}
    for k, r in rows.items():
        assert r["anova_f"] == pytest.approx(anova[k]["f"])
        assert 0 <= r["ks_d"] <= 1 and r["kw_h"] >= 0
