"""Jobs and reports, each exposed as a function of a SparkSession and a data folder.

A data folder contains the raw inputs as ``<name>.parquet`` and the eight tables. Queries never
modify it: jobs write to a temporary copy under ``spark.checkpoint.dir``, which is kept for the
lifetime of the application. The ``sql`` folder specifies the query results in plain SQL.
"""
