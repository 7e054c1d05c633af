"""Jobs over submitted configuration and the registries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import registry as R
from tidemark.sources.tables import read_table


def flatten_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.flatten_config(read_table(spark, tables_dir, "config_documents"))


def resolve_source_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.resolve_source_ids(read_table(spark, tables_dir, "config_documents"),
                                read_table(spark, tables_dir, "data_sources"))


def config_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.config_diff(read_table(spark, tables_dir, "config_documents"),
                         read_table(spark, tables_dir, "extraction_objects"))
