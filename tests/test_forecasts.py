"""Forecasts learned from earlier arrivals, and the cancellation study row by row."""

import datetime
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from statframe.plans import forecasts, hotel, house


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_later_arrivals_change_no_forecast(spark, folder, tmp_path):
    found = {tuple(r[:3]): r for r in forecasts.hotel_cancellation_forecast(spark, folder).collect()}
    bookings = hotel.distinct_bookings(spark, folder).where("arrival_date_year >= 2017").collect()
    counts = Counter((r.hotel, r.arrival_date_year, r.arrival_date_month) for r in bookings)
    assert {k: r.bookings for k, r in found.items()} == counts
    assert all(0 < r.expected_cancellations < r.bookings for r in found.values())
    assert sum(r.actual_cancellations for r in found.values()) == sum(r.is_canceled for r in bookings)

    turned = hotel.bookings(spark, folder).withColumn("is_canceled", F.expr("if(arrival_date_year >= 2017, 0, is_canceled)"))
    turned.write.parquet(str(tmp_path / "hotel_bookings.parquet"))
    again = {tuple(r[:3]): r for r in forecasts.hotel_cancellation_forecast(spark, str(tmp_path)).collect()}
    for k, r in again.items():
        assert r.actual_cancellations == 0 and (r.bookings != counts[k] or r.expected_cancellations == pytest.approx(found[k].expected_cancellations))


def test_occupied_nights_follow_from_the_bookings(spark, folder):
    nights = defaultdict(lambda: [0, 0, 0.0])
    for r in hotel.distinct_bookings(spark, folder).collect():
        month = datetime.datetime.strptime(r.arrival_date_month, "%B").month
        arrival = datetime.date(r.arrival_date_year, month, r.arrival_date_day_of_month)
        for k in range(r.stays_in_weekend_nights + r.stays_in_week_nights):
            night = arrival + datetime.timedelta(k)
            if night.year >= 2017:
                own = nights[r.hotel, night]
                own[0] += 1
                own[1] += r.is_canceled == 0
                own[2] += r.adr if r.is_canceled == 0 else 0.0
    found = forecasts.hotel_occupancy_forecast(spark, folder).collect()
    assert {(r.hotel, r.night): (r.booked_rooms, r.actual_rooms) for r in found} == {k: tuple(v[:2]) for k, v in nights.items()}
    assert all(r.actual_revenue == pytest.approx(nights[r.hotel, r.night][2]) and 0 <= r.expected_rooms <= r.booked_rooms for r in found)


def test_held_out_scores_give_the_metrics_of_the_study(spark, folder):
    out = hotel.run_cancellation_study(hotel.bookings(spark, folder))
    rows, summary = out["scores"].collect(), out["summary"].first()
    hits = sum(r.is_canceled == r.prediction for r in rows)
    assert summary.accuracy == pytest.approx(hits / len(rows)) and all(r.prediction == (r.probability > 0.5) for r in rows)
    assert abs(sum(2 * r.is_canceled - 1 for r in rows)) <= 1
    assert {tuple(r)[:32] for r in rows} <= {tuple(r) for r in hotel.bookings(spark, folder).collect()}


def test_nonlinear_models_share_one_split(spark, folder, monkeypatch):
    fit = house.models.fit_regression_trees
    monkeypatch.setattr(house.models, "fit_regression_trees", lambda *a, **o: fit(*a, **o | {"rounds": 3, "num_trees": 5}))
    out = house.run_nonlinear_study(house.sales(spark, folder))
    errors, features = defaultdict(list), defaultdict(Counter)
    for r in out["residuals"].collect():
        errors[r.model].append((r.price, r.residual))
        features[r.model][tuple(r)[1:-2]] += 1
        assert r.residual == pytest.approx(r.price - r.prediction)
    board = sorted(out["summary"].collect(), key=lambda r: r["rank"])
    assert {r.model for r in board} == {"linear", "decision_tree", "random_forest", "boosted_trees"} and len(set(map(str, features.values()))) == 1
    assert [r.rmse for r in board] == sorted(r.rmse for r in board) and [r["rank"] for r in board] == [1, 2, 3, 4]
    for r in board:
        own = errors[r.model]
        mean = sum(p for p, _ in own) / len(own)
        assert r.n_test == len(own) == -(-(r.n_train + r.n_test) // 5)
        assert r.r2 == pytest.approx(1 - sum(e * e for _, e in own) / sum((p - mean) ** 2 for p, _ in own))
        assert r.mae == pytest.approx(sum(abs(e) for _, e in own) / len(own))
