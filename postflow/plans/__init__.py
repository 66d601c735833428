"""Entry points that run each job and report against a directory of input tables.

Each function takes ``(spark, data_dir)`` and returns its result. Unless a path is given, output is
written to a new directory under ``spark.checkpoint.dir``; the inputs are read-only. Where a result
can be expressed in SQL, ``sql/<name>.sql`` provides an independent reference query for DuckDB.
"""
