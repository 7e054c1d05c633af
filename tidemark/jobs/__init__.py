"""Runnable jobs.  Each takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` (one ``<name>.parquet`` per table) and returns its result DataFrame.
Jobs that write (lake folders, ledger versions, catalog tables) write under a
fresh folder in the session's shared checkpoint directory and return what
they wrote, read back."""
