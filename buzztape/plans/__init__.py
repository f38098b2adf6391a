"""Jobs: functions that take `(spark, data_dir, ...)`, read the input tables and return a result.

Each `<area>_sql.py` contains DuckDB reference implementations of that area's jobs, written for
clarity rather than scale. The tests compare job output against these queries.
"""
