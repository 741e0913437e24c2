"""Structured Streaming jobs over arriving workbook exports."""
