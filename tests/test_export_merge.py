"""Merging text exports of invoice lines; all lines are made up here."""

import datetime

import pytest
from pyspark.sql import functions as F

from statframe.plans import exports
from statframe.streaming import ingest

SCHEMA = ("line_id long, export string, exported_at timestamp_ntz, Invoice string, InvoiceLine string, StockCode string, "
          "Description string, Quantity string, InvoiceDate string, Price string, Customer_ID string, Country string")


def line(line_id, day, quantity="1", invoice="500", number="1", stock="A1", price="2.5", when="2012-01-02 10:00:00", customer="7", country="Chile"):
    return (line_id, f"day{day}", datetime.datetime(2012, 1, day), invoice, number, stock, None, quantity, when, price, customer, country)


EXPORTS = {
    1: [line(1, 1, "5"), line(2, 1, "6", number="2"), line(3, 1, "oops", number="3")],
    2: [line(4, 2, "7"), line(5, 2, "8"), line(6, 2, "12d", number="2"), line(7, 2, " +9 ", number="3", customer="x")],
    3: [line(8, 3, "1", invoice="501"), line(9, 3, "", invoice="501")],
}
NOW = {("500", 1): (8, 5), ("500", 2): (6, 2), ("500", 3): (9, 7), ("501", 1): (1, 8)}


@pytest.mark.parametrize("order", [[1, 2, 3], [3, 1, 2]])
def test_late_and_corrected_lines_give_the_same_table_in_any_order(spark, tmp_path, order):
    landing, target, checkpoint = (str(tmp_path / x) for x in ("landing", "target", "checkpoint"))
    for stop, day in enumerate(order):
        spark.createDataFrame(EXPORTS[day], SCHEMA).write.parquet(f"{landing}/export{stop}")
        if stop != 1:  # the job stops after the first export and goes on with the other two
            exports.merge_invoice_exports(ingest.export_stream(spark, f"{landing}/*", spark.createDataFrame([], SCHEMA).schema), target, checkpoint)
    found = exports.invoice_lines(spark, target).collect()
    assert {(r.Invoice, r.InvoiceLine): (r.Quantity, r.line_id) for r in found} == NOW and len(found) == len(NOW)
    assert sorted((r.line_id, r.problems) for r in ingest.read_rejected(spark, target).collect()) == [(3, "Quantity"), (6, "Quantity"), (9, "Quantity")]


def test_a_repeated_micro_batch_changes_nothing(spark, tmp_path):
    """A job that lost its record of progress takes every export again."""
    landing, target = str(tmp_path / "landing"), str(tmp_path / "target")
    for day, rows in EXPORTS.items():
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{landing}/export{day}")
    for attempt in "ab":
        stream = ingest.export_stream(spark, f"{landing}/*", spark.createDataFrame([], SCHEMA).schema)
        exports.merge_invoice_exports(stream, target, str(tmp_path / attempt))
    assert {(r.Invoice, r.InvoiceLine): (r.Quantity, r.line_id) for r in exports.invoice_lines(spark, target).collect()} == NOW


def test_all_tasks_read_the_fields_of_one_file(spark, tmp_path):
    landing, target = str(tmp_path / "landing"), str(tmp_path / "target")
    spark.createDataFrame([line(n, 1, number=str(n)) for n in range(40)], SCHEMA).coalesce(1).write.parquet(landing)

    def judge(raw):
        return exports.read_fields(raw).withColumn("task", F.spark_partition_id())

    stream = ingest.export_stream(spark, landing, spark.createDataFrame([], SCHEMA).schema)
    ingest.merge_exports(stream, target, str(tmp_path / "checkpoint"), judge, exports.KEY, exports.NEWEST_BY)
    found = ingest.read_merged(spark, target, exports.KEY, exports.NEWEST_BY).collect()
    assert len(found) == 40 and len({r.task for r in found}) > 1


def test_fields_are_read_by_their_rules(spark):
    good = [line(1, 1, "-3"), line(2, 1, "007", price="1e3"), line(3, 1, price=" .5"), line(4, 1, price="5.", customer="NULL"), line(5, 1, country=" ")]
    bad = {
        10: (line(10, 1, "12d", price=None), "Quantity,Price"), 11: (line(11, 1, "2147483648"), "Quantity"), 12: (line(12, 1, "1.0"), "Quantity"),
        13: (line(13, 1, "1\n"), "Quantity"), 14: (line(14, 1, price="2,55"), "Price"), 15: (line(15, 1, price="7F"), "Price"),
        16: (line(16, 1, price="1e999"), "Price"), 17: (line(17, 1, when="2012-02-30 10:00:00"), "InvoiceDate"),
        18: (line(18, 1, when="2012-02-03"), "InvoiceDate"), 19: (line(19, 1, when="2012-02-03 24:00:00"), "InvoiceDate"),
        20: (line(20, 1, invoice="", number="n/a", stock="null", country="#N/A"), "Invoice,InvoiceLine,StockCode,Country"),
        21: (line(21, 1, price="NaN"), "Price"), 22: (line(22, 1, price="Infinity"), "Price"),
    }
    rows = exports.read_fields(spark.createDataFrame(good + [row for row, _ in bad.values()], SCHEMA)).collect()
    assert {r.line_id: r.problems for r in rows} == {r[0]: None for r in good} | {k: problems for k, (_, problems) in bad.items()}
    read = {r.line_id: r for r in rows}
    assert (read[1].Quantity, read[2].Quantity, read[2].Price, read[3].Price, read[4].Customer_ID, read[5].Country) == (-3, 7, 1000.0, 0.5, None, " ")
