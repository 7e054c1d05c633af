"""Catalog tables over lake folders: declare, register partitions, list and describe.

A lake folder written by a loader becomes queryable through SQL by declaring
an external, partitioned table over it; no data is copied.  Partitions are
registered from what storage holds (all of them, or named ones).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column types of the published source-rows table, as the lake DDL declares them.
SOURCE_LAKE_COLUMNS = [
    ("id", "varchar(36)"), ("code", "bigint"), ("option", "char(8)"), ("description", "string"),
    ("value", "double"), ("rate", "double"), ("created_at", "timestamp_ntz"), ("updated_at", "timestamp_ntz"),
    ("status", "boolean"),
]


def create_database(spark: SparkSession, location: str, prefix: str = "lake") -> str:
    """A fresh database stored under ``location``; returns its name."""
    name = f"{prefix}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


def external_table(spark: SparkSession, name: str, columns: list[tuple[str, str]], partition_by: list[tuple[str, str]],
                   path: str, fmt: str = "parquet") -> None:
    """Declare a partitioned table over files already under ``path`` (no partitions registered yet)."""
    cols = ", ".join(f"`{c}` {t}" for c, t in columns + partition_by)
    parts = ", ".join(f"`{c}`" for c, _ in partition_by)
    spark.sql(f"CREATE TABLE {name} ({cols}) USING {fmt} PARTITIONED BY ({parts}) LOCATION '{path}'")


def recover_partitions(spark: SparkSession, name: str) -> None:
    """Register every partition found in storage."""
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def add_partitions(spark: SparkSession, name: str, specs: list[dict[str, str]]) -> None:
    """Register only the named partitions; registering an existing one is not an error."""
    for spec in specs:
        cond = ", ".join(f"`{k}` = '{v}'" for k, v in spec.items())
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({cond})")


def list_partitions(spark: SparkSession, name: str) -> DataFrame:
    """Registered partitions as ``key=value`` text."""
    return spark.sql(f"SHOW PARTITIONS {name}")


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """Every column of every table in ``database``: SQL type name in lower case and whether it partitions.

    Uses ``DESCRIBE TABLE``, which keeps declared ``char(n)`` and ``varchar(n)`` types.
    """
    rows = []
    for t in spark.catalog.listTables(database):
        if t.isTemporary:
            continue
        desc = spark.sql(f"DESCRIBE TABLE {database}.{t.name}").collect()
        columns, partitions, in_parts = [], set(), False
        for r in desc:
            name = (r["col_name"] or "").strip()
            if name.startswith("#"):
                in_parts = in_parts or name == "# Partition Information"
                continue
            if not name:
                continue
            if in_parts:
                partitions.add(name)
            else:
                columns.append((name, (r["data_type"] or "").lower()))
        rows.extend((t.name, c, ty, c in partitions) for c, ty in columns)
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, is_partition boolean")


def rows_per_partition(spark: SparkSession, name: str, key: str) -> DataFrame:
    """Rows the table returns per registered partition value, through SQL."""
    return spark.table(name).groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
