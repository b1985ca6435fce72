"""closingbell: incremental end-of-day market reporting on Apache Spark.

The library turns delivered one-minute price bars into a daily report per
instrument (open, close, low, high, volume and percent change of the open),
keeps a ledger of processed source dates so that every run only reads the
days still pending, and publishes the report to files or a warehouse table.

Every step is a plain function from DataFrame to DataFrame built on Spark's
built-in functions, so Catalyst can prune columns, push filters into the
scans and plan partial aggregation before each shuffle.
"""

__version__ = "0.1.0"
