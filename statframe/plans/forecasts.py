"""Cancellations, rooms and revenue to expect, learned from earlier arrivals only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.functions.scalar import booking_dates
from statframe.plans.hotel import LABEL, distinct_bookings, fit_cancellations
from statframe.sources.scratch import written

FIRST_YEAR = 2017
YEAR = "arrival_date_year"


def cancellation_risk(bookings: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """Bookings that arrive from ``first_year`` on with their ``probability`` of being cancelled.

    The model and all it needs (fills, means, deviations, levels) come from earlier arrivals.
    """
    model = fit_cancellations(bookings.where(F.col(YEAR) < first_year))
    return model.score(bookings.where(F.col(YEAR) >= first_year)).drop("prediction")


def hotel_cancellation_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected against actual cancellations of 2017 per hotel and arrival month."""
    risk = cancellation_risk(written(distinct_bookings(spark, folder), "bookings"))
    return risk.groupBy("hotel", YEAR, "arrival_date_month").agg(
        F.count("*").alias("bookings"), F.sum("probability").alias("expected_cancellations"),
        F.count_if(F.col(LABEL) == 1).alias("actual_cancellations"))


def hotel_occupancy_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected and actual rooms and revenue per hotel and night of 2017.

    A stay that began in 2016 is known to be kept or cancelled; a later one is
    kept with the chance that the forecast gives it.
    """
    bookings = written(distinct_bookings(spark, folder), "bookings")
    known = bookings.where(F.col(YEAR) < FIRST_YEAR).withColumn("probability", F.col(LABEL).cast("double"))
    stays = booking_dates(known.unionByName(cancellation_risk(bookings)), YEAR, "arrival_date_month", "arrival_date_day_of_month", "lead_time")
    stays = stays.withColumn("nights", F.col("stays_in_weekend_nights") + F.col("stays_in_week_nights")).where("arrival_date is not null and nights > 0")
    first, last = F.greatest("arrival_date", F.make_date(F.lit(FIRST_YEAR), F.lit(1), F.lit(1))), F.expr("date_add(arrival_date, nights - 1)")
    nights = stays.where(last >= first).select("hotel", LABEL, "adr", (1 - F.col("probability")).alias("kept"), F.explode(F.sequence(first, last)).alias("night"))
    came = F.col(LABEL) == 0
    return nights.groupBy("hotel", "night").agg(
        F.count("*").alias("booked_rooms"), F.sum("kept").alias("expected_rooms"), F.sum(F.col("kept") * F.col("adr")).alias("expected_revenue"),
        F.count_if(came).alias("actual_rooms"), F.sum(F.when(came, F.col("adr")).otherwise(0.0)).alias("actual_revenue"))
