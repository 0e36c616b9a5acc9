"""End-to-end queries and jobs over a folder of named tables.

Each public function takes ``(spark, tables_dir)``, reads the raw tables it
needs from ``tables_dir/<name>.parquet`` and returns the result DataFrame.
Functions ending in ``_job`` also write their output files below the session's
shared work folder (``spark.checkpoint.dir``), into a fresh folder per run.
"""
