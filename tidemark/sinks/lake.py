"""Lake folders: partitioned appends in the formats that objects ask for.

A lake folder holds one object's rows as compressed files under
``<partition>=<value>`` directories.  Plain appends keep every copy; what
replaces rows goes through :mod:`tidemark.sinks.tables`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.files import FORMAT_OPTIONS

# gzip for the row formats; ORC has no gzip codec and uses zlib (the same deflate algorithm).
COMPRESSION = {"parquet": "gzip", "json": "gzip", "csv": "gzip", "text": "gzip", "orc": "zlib", "xml": "gzip"}


def writer_format(fmt: str | None) -> str:
    return (fmt or "parquet").strip().lower()


def partitioned_append(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Append ``df`` under ``path``, one directory per partition value, in few files each; existing files stay."""
    f = writer_format(fmt)
    df.hint("rebalance", *partition_by).write.format(f).options(**format_options(f)).partitionBy(*partition_by).mode("append").save(path)


def format_options(fmt: str) -> dict[str, str]:
    f = writer_format(fmt)
    return {"compression": COMPRESSION.get(f, "gzip"), **FORMAT_OPTIONS.get(f, {})}


def read_lake(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """Read a lake folder with a declared schema (partition columns included)."""
    f = writer_format(fmt)
    opts = {k: v for k, v in format_options(f).items() if k != "compression"}
    return spark.read.format(f).schema(schema).options(**opts).load(path)
