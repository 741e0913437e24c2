"""Inputs whose values must survive loading, streaming, splitting and reporting unchanged."""

import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from statframe.functions.scalar import month_bucket
from statframe.operators import sampling, stats
from statframe.plans import marketing
from statframe.streaming import ingest


def test_late_export_with_an_old_file_time_is_read(spark, tmp_path):
    land, target, checkpoint = (str(tmp_path / x) for x in ("land", "target", "checkpoint"))
    rows = spark.createDataFrame([("2011-05-01 10:00:00", 3)], "InvoiceDate string, Quantity int").withColumn(
        "InvoiceDate", F.col("InvoiceDate").cast("timestamp"))
    rows.coalesce(1).write.parquet(f"{land}/first")
    ingest.ingest_exports(spark, f"{land}/*", target, checkpoint, rows.schema)
    rows.withColumn("Quantity", F.lit(4)).coalesce(1).write.parquet(f"{land}/late")
    old = time.time() - 10 * 86400
    for name in os.listdir(f"{land}/late"):
        os.utime(f"{land}/late/{name}", (old, old))
    ingest.ingest_exports(spark, f"{land}/*", target, checkpoint, rows.schema)
    assert sorted(r.Quantity for r in ingest.read_ingested(spark, target).collect()) == [3, 4]
    ingest.monthly_totals_stream(spark, f"{land}/*", str(tmp_path / "totals"), str(tmp_path / "c2"), rows.schema)
    assert [r.total_quantity for r in ingest.read_monthly_totals(spark, str(tmp_path / "totals")).collect()] == [7]
    assert month_bucket("InvoiceDate") is not None


def test_split_with_nulls_does_not_depend_on_row_order(spark):
    rows = [(None, i) for i in range(20)] + [(i, None) for i in range(20)]
    def test_side(order):
        df = spark.createDataFrame([rows[i] for i in order], "a int, b int").repartition(3)
        return {tuple(r)[:2] for r in sampling.train_test_split(df, 0.5).where("side = 'test'").collect()}
    one, other = test_side(range(40)), test_side(np.random.default_rng(1).permutation(40).tolist())
    assert one == other and len(one) == 20


def test_unrelated_columns_of_different_scale_have_low_inflation(spark):
    x = np.random.default_rng(0).normal(size=(200, 2)) * [1e7, 1e-2]
    rows = stats.vif(spark.createDataFrame(x.tolist(), "a double, b double"), ["a", "b"]).collect()
    assert all(r.vif < 1.1 for r in rows)


def test_customer_study_writes_all_its_tables(spark, data_dir):
    summary = marketing.customer_complaint_study(spark, f"{data_dir}/sf0.001")
    assert summary.count() == 3
