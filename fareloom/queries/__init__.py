"""Named queries: functions that take ``(spark, data_dir)`` and read a folder of ``<table>.parquet`` tables.

Queries that run a job write its output to a new folder under ``spark.checkpoint.dir``; call the job in
:mod:`fareloom.plans` or :mod:`fareloom.streaming` directly to choose the output path. Queries expressible in SQL
have a matching ``*_SQL`` constant with a DuckDB reference implementation, and the tests compare the two results.
"""
