"""Analytics for stock forum activity and retail order flow on Apache Spark.

`functions` provides column expressions, `operators` and `models` transform DataFrames, `sources`
handles I/O, `streaming` updates tables incrementally, and `plans` composes them into jobs.
"""

__version__ = "0.1.0"
