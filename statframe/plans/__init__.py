"""Named jobs over the four study tables, and the end-to-end studies.

Each job is a function ``(spark, folder) -> DataFrame`` reading the study's
Parquet table from ``folder``.
"""
