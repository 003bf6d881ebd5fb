"""Queries over the placement log.  Each module holds the DataFrame functions,
their reference SQL (DuckDB dialect, used by the tests) and ``run_*``
entry points taking ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet``."""
