"""CSV round trips, missing-value tokens, type inference, workbooks and streaming ingest."""

import io
import os
import zipfile

import pandas as pd
import pytest
from pyspark.sql.types import StructType
from statframe.sources.scratch import new_folder
from statframe.streaming import ingest

SCHEMA_DDL = "name string, qty int, price double, ts timestamp_ntz"


@pytest.fixture(scope="module")
def schema(spark):
    return StructType.fromDDL(SCHEMA_DDL)


@pytest.fixture(scope="module")
def odd_rows(spark, schema):
    import datetime as dt

    # Made-up product lines with awkward text.
    rows = [
        ('say "hi", then', 1, 1.5, dt.datetime(2010, 1, 2, 3, 4, 5, 123456)),
        ("  padded  ", -2, 0.0, dt.datetime(2011, 12, 9, 12, 50)),
        ("Ünïcödé ça", None, None, None),
        ("", 3, 2.25, dt.datetime(2009, 12, 1, 7, 45)),
        ("x" * 500, 72880, -53050.21, dt.datetime(2010, 6, 1)),
        (None, 0, 1e-7, dt.datetime(2010, 6, 1)),
    ]
    return spark.createDataFrame(rows, schema)


def _tiny_xlsx(sheets):
    ns = "http://schemas.openxmlformats.org"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}/spreadsheetml/2006/main" xmlns:r="{ns}/'
                   'officeDocument/2006/relationships"><sheets>' + "".join(
                       f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets))
                   + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{ns}/package/2006/relationships">' + "".join(
            f'<Relationship Id="rId{i + 1}" Target="worksheets/s{i + 1}.xml"/>' for i in range(len(sheets)))
                   + "</Relationships>")
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}/spreadsheetml/2006/main"><si><t>name</t></si>'
                   '<si><t>shared text</t></si></sst>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{ns}/spreadsheetml/2006/main"><cellXfs><xf numFmtId="0"/>'
                   '<xf numFmtId="14"/></cellXfs></styleSheet>')
        for i, (_, xml) in enumerate(sheets):
            z.writestr(f"xl/worksheets/s{i + 1}.xml", f'<worksheet xmlns="{ns}/spreadsheetml/2006/main"><sheetData>'
                       + xml + "</sheetData></worksheet>")
    return buf.getvalue()


def test_ingest_resumes_without_gaps_or_repeats(spark):
    schema = StructType.fromDDL("k long, month string, q long")
    landing, target, ckpt = (new_folder(spark, n) for n in ("t_land", "t_target", "t_ckpt"))
    def mk(i, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{landing}/e{i}")

    mk(0, [(1, "2010-01", 5), (2, "2010-02", 1)])
    mk(1, [(3, "2010-01", 2)])
    ingest.ingest_exports(spark, f"{landing}/*", target, ckpt, schema)
    mk(2, [(4, "2009-12", 7), (4, "2009-12", 7)])  # a late export with a repeated line
    ingest.ingest_exports(spark, f"{landing}/*", target, ckpt, schema)
    ingest.ingest_exports(spark, f"{landing}/*", target, ckpt, schema)
    got = sorted(map(tuple, ingest.read_ingested(spark, target).collect()))
    assert got == [(1, "2010-01", 5), (2, "2010-02", 1), (3, "2010-01", 2), (4, "2009-12", 7), (4, "2009-12", 7)]


def test_monthly_totals_stream_updates_late_months(spark):
    schema = StructType.fromDDL("InvoiceDate timestamp_ntz, Quantity int")
    import datetime as dt

    landing, target, ckpt = (new_folder(spark, n) for n in ("m_land", "m_target", "m_ckpt"))
    spark.createDataFrame([(dt.datetime(2010, 2, 1), 5), (dt.datetime(2010, 3, 1), 1)], schema).coalesce(1) \
        .write.parquet(f"{landing}/e0")
    ingest.monthly_totals_stream(spark, f"{landing}/*", target, ckpt, schema)
    spark.createDataFrame([(dt.datetime(2010, 2, 9), -2), (dt.datetime(2010, 1, 5), 4)], schema).coalesce(1) \
        .write.parquet(f"{landing}/e1")
    ingest.monthly_totals_stream(spark, f"{landing}/*", target, ckpt, schema)
    got = dict(map(tuple, ingest.read_monthly_totals(spark, target).collect()))
    assert got == {"2010-01": 4, "2010-02": 3, "2010-03": 1}
