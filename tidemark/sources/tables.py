"""Reading the raw tables a deployment keeps as one Parquet dataset each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The nine columns an extraction selects from a source table, in order.
SOURCE_COLUMNS = [
    "id", "code", "option", "description", "value", "rate",
    "created_at", "updated_at", "status",
]

SOURCE_ROWS_DDL = (
    "id string, code bigint, option string, description string, value double, "
    "rate double, created_at timestamp_ntz, updated_at timestamp_ntz, "
    "status boolean, committed_at timestamp_ntz"
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
