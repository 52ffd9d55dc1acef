"""Runnable jobs: each takes (spark, base_dir) and returns the job's result DataFrame.

``base_dir`` is the folder holding the service's stored tables
(``reading_lines.parquet``, ``sensor_topic.parquet``, ...).
"""
