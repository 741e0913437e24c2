"""Scalar column functions used by the cleaning and feature steps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English month names in calendar order; their position is the month number.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


# Text values that count as missing: the empty field and the usual NA spellings.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode(c, mapping: Mapping) -> Column:
    """Dictionary lookup; keys absent from ``mapping`` (and NULL) give NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def month_number(c) -> Column:
    """Exact, case-sensitive English month name to 1..12; anything else NULL."""
    pos = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), _col(c))
    return F.when(pos > 0, pos.cast("int"))


def make_date_lenient(year, month, day) -> Column:
    """Calendar date from parts; NULL for missing parts or impossible dates."""
    y, m, d = _col(year), _col(month), _col(day)
    ok = y.isNotNull() & m.isNotNull() & d.isNotNull()
    return F.when(ok, F.try_to_date(F.format_string("%04d-%02d-%02d", y, m, d), "yyyy-MM-dd"))


def booking_dates(df: DataFrame, year: str, month_name: str, day: str, lead_days: str) -> DataFrame:
    """Arrival month number, arrival date and booking date (arrival minus lead time)."""
    out = df.withColumn("arrival_month_num", month_number(month_name))
    out = out.withColumn("arrival_date", make_date_lenient(year, "arrival_month_num", day))
    return out.withColumn(
        "booking_date",
        F.when(F.col(lead_days).isNotNull(), F.date_sub(F.col("arrival_date"), F.col(lead_days))),
    )


def parse_basic_timestamp(c) -> Column:
    """ISO basic date-time text ``yyyyMMddTHHmmss`` to a timestamp without time zone.

    Built from its fields, so no session time zone is involved; text that does
    not match or names an impossible instant gives NULL.
    """
    pattern = r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})$"
    parts = [F.regexp_extract(_col(c), pattern, i).try_cast("int") for i in range(1, 7)]
    ok = _col(c).rlike(pattern)
    return F.when(ok, F.try_make_timestamp_ntz(*parts[:5], parts[5].cast("decimal(16,6)")))


def parse_date(c, fmt: str = "dd-MM-yyyy") -> Column:
    """Text to a date in the given pattern; unparseable text gives NULL."""
    return F.try_to_date(_col(c), fmt)


def month_bucket(c) -> Column:
    """Timestamp or date to its calendar month as ``yyyy-MM``."""
    return F.date_format(_col(c), "yyyy-MM")


def whole_number(c) -> Column:
    """Text of digits with an optional sign, between spaces or not, to an int; all else NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def decimal_number(c) -> Column:
    """Text of a finite decimal number (exponent allowed), between spaces or not, to a double; all else NULL."""
    text = F.trim(_col(c))
    value = F.when(text.rlike(r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), text.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def exact_timestamp(c) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss``, between spaces or not, to a timestamp without time zone; all else NULL."""
    text = F.trim(_col(c))
    shape = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
    return F.when(text.rlike(shape), text.try_cast("timestamp_ntz"))


def row_sum(cols: Sequence[str]) -> Column:
    """Sum across columns skipping NULLs (0 when all are NULL)."""
    total = None
    for c in cols:
        term = F.coalesce(F.col(c).cast("long"), F.lit(0))
        total = term if total is None else total + term
    return total


def round_half_even(c, digits: int) -> Column:
    """Round half to even on the scaled double, as NumPy's ``round`` does."""
    scale = float(10 ** digits)
    return F.rint(_col(c) * scale) / scale


def significance_label(p, cuts: tuple[float, float] = (0.001, 0.05)) -> Column:
    """'highly significant' below cuts[0], 'significant' below cuts[1], else 'not significant'."""
    p = _col(p)
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p < cuts[0], F.lit("highly significant"))
        .when(p < cuts[1], F.lit("significant"))
        .otherwise(F.lit("not significant"))
    )
