"""tidemark: windowed incremental ingestion on Spark.

Sources and extraction objects are registered in small control tables; time
is cut into half-open windows per object; due windows are read from the
source and written to date-partitioned lake tables; a batch ledger records
what was loaded so reruns, retries, backfills and look-backs stay safe.

Every step is a DataFrame operator.  Sub-packages:

* ``functions``  -- Column expressions (JSON, time zones, paths, draws)
* ``operators``  -- ledger, registry, window and profiling operators
* ``sources``    -- table, JDBC, file and synthetic readers
* ``sinks``      -- lake writers, catalog tables, delimited export
* ``plans``      -- end-to-end pipelines (refresh, load, backfill, capture)
* ``streaming``  -- Structured Streaming variants of the loaders
* ``jobs``       -- runnable jobs ``(spark, tables_dir) -> DataFrame``
"""

__version__ = "0.1.0"
