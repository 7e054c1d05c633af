"""Jobs profiling the source table of row versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import changes as C
from tidemark.operators import windows as W
from tidemark.sources.tables import SOURCE_COLUMNS, read_table


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "source_rows")


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.late_rows(_rows(spark, tables_dir))


def lookback_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.lookback_coverage(_rows(spark, tables_dir))


def repeated_source_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.repeated_rows(_rows(spark, tables_dir))


def hot_records_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.hot_records(_rows(spark, tables_dir), 10)


def version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.version_history(_rows(spark, tables_dir))


def approx_distinct_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.approx_distinct_ids(_rows(spark, tables_dir))


def unloadable_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.unloadable_rows(_rows(spark, tables_dir))


def partition_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.partition_profile(_rows(spark, tables_dir))


def option_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.option_daily_stats(_rows(spark, tables_dir))


def window_filter(spark: SparkSession, tables_dir: str, start: str = "2023-11-05 00:00:00",
                  end: str = "2023-11-06 00:00:00") -> DataFrame:
    return W.window_filter(_rows(spark, tables_dir), "updated_at", start, end)


def project_with_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.project_with_date(_rows(spark, tables_dir), SOURCE_COLUMNS, "updated_at")


def extracted_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per daily window from 2023-10-01, 61 windows, empty windows counted as zero."""
    return W.rows_per_grid_window(_rows(spark, tables_dir), "updated_at", "2023-10-01 00:00:00", 86400, 61).select(
        "window_start", "window_end", "rows"
    ).withColumnRenamed("rows", "extracted_rows")


def sliding_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-hour windows starting every hour, as a period-3 hourly object reads them."""
    return W.rows_per_grid_window(
        _rows(spark, tables_dir), "updated_at", "2023-10-01 00:00:00", 3600, 1462, 3 * 3600, distinct_col="id"
    ).select("window_start", "window_end", "rows", "records")
