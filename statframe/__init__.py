"""statframe: statistics and tabular machine learning on Spark DataFrames.

Operators take and return DataFrames; fitted state lives in ``pyspark.ml``
models or in small tables sized by columns, levels or buckets.  Sub-packages:

* ``sources``   -- CSV/TSV scans and sinks, workbook ingest, table loading
* ``functions`` -- column expressions (recoding, dates, rounding, distribution tails)
* ``operators`` -- cleaning, profiling, ranks, tests, features, sampling, models,
                   clustering, metrics and explanations
* ``plans``     -- the end-to-end studies and the named jobs over the four tables
* ``streaming`` -- incremental ingest and continuously updated totals
"""

__version__ = "0.1.0"
