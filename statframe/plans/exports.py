"""Text exports of invoice lines: one current row per invoice line, and a list of lines to correct.

Table ``retail_exports``: the lines of daily text exports with their fields as
raw text.  Exports arrive late, send lines again with corrections and hold
fields that cannot be read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.functions.scalar import MISSING_TOKENS, decimal_number, exact_timestamp, whole_number
from statframe.sources.tables import read_table
from statframe.streaming import ingest

KEY = ["Invoice", "InvoiceLine"]
#: The version exported last counts; of one export, the line sent last.
NEWEST_BY = ["exported_at", "line_id"]
REQUIRED = ["Invoice", "InvoiceLine", "StockCode", "Quantity", "InvoiceDate", "Price", "Country"]
READERS = {"InvoiceLine": whole_number, "Quantity": whole_number, "Price": decimal_number, "Customer_ID": decimal_number,
           "InvoiceDate": exact_timestamp}
COLUMNS = ["Invoice", "InvoiceLine", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer_ID", "Country", "line_id"]


def read_fields(raw: DataFrame) -> DataFrame:
    """Typed fields of raw export lines, and ``problems``: the required fields that are missing or unreadable.

    ``problems`` is null for a line that can be loaded.  An unreadable
    description or customer number is no problem; it becomes null.
    """
    typed, missing = {}, F.lit(MISSING_TOKENS)
    for c in REQUIRED + ["Description", "Customer_ID"]:
        present = F.when(~F.array_contains(missing, F.col(c)), F.col(c))
        typed[c] = READERS[c](present) if c in READERS else present
    read = raw.withColumns(typed)
    faults = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED])
    return read.withColumn("problems", F.nullif(faults, F.lit("")))


def merge_invoice_exports(exports: DataFrame, target: str, checkpoint: str) -> None:
    """Merge a stream of exports into the table of invoice lines under ``target``; see ``ingest.merge_exports``."""
    ingest.merge_exports(exports, target, checkpoint, read_fields, KEY, NEWEST_BY)


def invoice_lines(spark: SparkSession, target: str) -> DataFrame:
    """The current version of every invoice line merged into ``target``."""
    return ingest.read_merged(spark, target, KEY, NEWEST_BY).select(*COLUMNS)


def retail_export_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the exports that cannot be loaded, with the fields at fault."""
    return read_fields(read_table(spark, folder, "retail_exports")).where("problems is not null").select("line_id", "export", "problems")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_TOKENS = ", ".join(f"'{t}'" for t in MISSING_TOKENS)


def _text(column: str) -> str:
    return f"CASE WHEN {column} NOT IN ({_TOKENS}) THEN {column} END"


def _read(column: str, pattern: str, kind: str) -> str:
    text = f"trim({_text(column)})"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS {kind}) END"


READ_EXPORTS_SQL = f"""
SELECT line_id, export, exported_at, {_text("Invoice")} AS Invoice, {_read("InvoiceLine", "[+-]?[0-9]+", "INT")} AS InvoiceLine,
       {_text("StockCode")} AS StockCode, {_text("Description")} AS Description, {_read("Quantity", "[+-]?[0-9]+", "INT")} AS Quantity,
       {_read("InvoiceDate", _TIME, "TIMESTAMP")} AS InvoiceDate, {_read("Price", _NUMBER, "DOUBLE")} AS Price,
       {_read("Customer_ID", _NUMBER, "DOUBLE")} AS Customer_ID, {_text("Country")} AS Country
FROM retail_exports
"""

RETAIL_EXPORT_REJECTS_SQL = f"""
WITH r AS ({READ_EXPORTS_SQL})
SELECT * FROM (SELECT line_id, export, concat_ws(',', {", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in REQUIRED)}) AS problems FROM r)
WHERE problems <> ''
"""

RETAIL_EXPORT_MERGE_SQL = f"""
WITH r AS ({READ_EXPORTS_SQL})
SELECT {", ".join(COLUMNS)} FROM r WHERE {" AND ".join(f"{c} IS NOT NULL" for c in REQUIRED)}
QUALIFY row_number() OVER (PARTITION BY Invoice, InvoiceLine ORDER BY exported_at DESC, line_id DESC) = 1
"""
