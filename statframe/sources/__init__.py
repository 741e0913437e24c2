"""Scans and sinks: Parquet tables, delimited text, workbook exports."""
