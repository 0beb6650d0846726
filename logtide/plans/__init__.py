"""Runnable jobs.  Each public function takes ``(spark, base)`` where ``base``
is a folder of Parquet tables (``access_topic``, ``log_lines``,
``trend_topic``, ``endpoint_categories``, ``serving_cells``) and returns the
job's result as a DataFrame."""
