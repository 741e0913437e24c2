"""Projection, filtering and cleaning steps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.operators.common import long_values, numeric_columns
from statframe.operators.ranks import exact_quantiles


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
            rename: Mapping[str, str] | None = None) -> DataFrame:
    """Select ``keep`` (default all), drop ``drop`` (absent names ignored), then rename."""
    out = df.select(*keep) if keep is not None else df
    out = out.drop(*[c for c in drop if c in out.columns])
    return out.withColumnsRenamed(dict(rename)) if rename else out


def drop_missing(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop a row when any listed column (default: all) is NULL."""
    return df.na.drop("any", subset=list(cols) if cols is not None else None)


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Whole-row dedup; NULLs compare equal.  One copy of each distinct row is kept."""
    return df.dropDuplicates()


def iqr_fences(df: DataFrame, cols: Sequence[str], threshold: float = 1.5) -> dict[str, tuple[float, float]]:
    """(lower, upper) fence per column from exact quartiles of the unfiltered table."""
    q = exact_quantiles(long_values(df, cols), "value", [0.25, 0.75], ["q1", "q3"], by=["column"]).collect()
    out = {}
    for r in q:
        iqr = r["q3"] - r["q1"]
        out[r["column"]] = (r["q1"] - threshold * iqr, r["q3"] + threshold * iqr)
    return out


def remove_outliers_iqr(df: DataFrame, cols: Sequence[str] | None = None, threshold: float = 1.5) -> DataFrame:
    """Keep rows within threshold x IQR of the quartiles in every column, fences included.

    Fences come from the whole table before filtering; a NULL fails the test.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    fences = iqr_fences(df, cols, threshold)
    cond = F.lit(True)
    for c in cols:
        lo, hi = fences.get(c, (None, None))
        if lo is None:
            return df.limit(0)
        cond = cond & F.col(c).isNotNull() & (F.col(c) >= F.lit(lo)) & (F.col(c) <= F.lit(hi))
    return df.where(cond)


def log_transform(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Keep rows with a positive value and add its natural log."""
    return df.where(F.col(col) > 0).withColumn(out or col, F.log(F.col(col)))
