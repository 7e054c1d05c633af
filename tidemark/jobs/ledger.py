"""Jobs over the batch ledger and the registries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import ledger as L
from tidemark.operators import monitoring as M
from tidemark.operators import windows as W
from tidemark.sources.tables import read_table

DEFAULT_AS_OF = "2023-12-01 00:00:00"


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def _context(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger, objects, sources = _tables(spark, tables_dir, "batch_ledger", "extraction_objects", "data_sources")
    return L.batch_context(ledger, objects, sources)


def typed_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    (ledger,) = _tables(spark, tables_dir, "batch_ledger")
    return L.typed_ledger(ledger)


def high_water_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    (ledger,) = _tables(spark, tables_dir, "batch_ledger")
    return L.high_water_marks(ledger)


def object_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger, objects = _tables(spark, tables_dir, "batch_ledger", "extraction_objects")
    return L.object_progress(objects, ledger)


def batch_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _context(spark, tables_dir).select(
        "batch_id", "object_id", "object_name", "source_id", "source_name", "source_type",
        "tick", "status", "attempts", "attempt_limit", "interval_seconds",
    )


def retryable_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.retryable_batches(_context(spark, tables_dir))


def due_batches(spark: SparkSession, tables_dir: str, as_of: str = "2023-11-20 00:00:00") -> DataFrame:
    return L.due_batches(_context(spark, tables_dir), as_of)


def ordered_backlog(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return L.ordered_backlog(_context(spark, tables_dir), as_of)


def pending_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    (ledger,) = _tables(spark, tables_dir, "batch_ledger")
    return L.pending_duplicates(ledger)


def prestart_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger, objects = _tables(spark, tables_dir, "batch_ledger", "extraction_objects")
    return L.prestart_batches(ledger, objects)


def obsolete_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger, objects = _tables(spark, tables_dir, "batch_ledger", "extraction_objects")
    return L.obsolete_batches(ledger, objects)


def exhausted_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger, objects = _tables(spark, tables_dir, "batch_ledger", "extraction_objects")
    return L.exhausted_batches(ledger, objects)


def planned_windows(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    ledger, objects = _tables(spark, tables_dir, "batch_ledger", "extraction_objects")
    return W.planned_windows(objects, ledger, as_of)


def zone_window_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger, objects = _tables(spark, tables_dir, "batch_ledger", "extraction_objects")
    return W.zone_window_bounds(objects, ledger)


def storage_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    (objects,) = _tables(spark, tables_dir, "extraction_objects")
    return W.storage_paths(objects)


def ledger_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger, objects = _tables(spark, tables_dir, "batch_ledger", "extraction_objects")
    return M.ledger_status_report(objects, ledger)


def load_freshness(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    ledger, objects = _tables(spark, tables_dir, "batch_ledger", "extraction_objects")
    return M.load_freshness(objects, ledger, as_of)


def missing_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger, objects = _tables(spark, tables_dir, "batch_ledger", "extraction_objects")
    return M.missing_windows(objects, ledger)


def dst_window_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    (ledger,) = _tables(spark, tables_dir, "batch_ledger")
    return M.dst_window_audit(ledger)


def volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    (ledger,) = _tables(spark, tables_dir, "batch_ledger")
    return M.volume_anomalies(ledger)


def load_time_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    (ledger,) = _tables(spark, tables_dir, "batch_ledger")
    return M.load_time_model(ledger)


def approx_load_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    (ledger,) = _tables(spark, tables_dir, "batch_ledger")
    return M.approx_load_time_quantiles(ledger)


def load_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    (outcomes,) = _tables(spark, tables_dir, "load_outcomes")
    return M.load_durations(outcomes)


def failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    (outcomes,) = _tables(spark, tables_dir, "load_outcomes")
    return M.failure_summary(outcomes)


def batch_descriptors(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The loader's JSON descriptor for every batch of the ordered backlog at ``as_of``."""
    ledger, objects, sources = _tables(spark, tables_dir, "batch_ledger", "extraction_objects", "data_sources")
    work = L.backlog(L.batch_context(ledger, objects, sources), as_of)
    return L.batch_descriptors(work, ledger, objects, sources)


def backlog_depth(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Queue depth per object: waiting batches, oldest and newest waiting tick, longest wait."""
    (objects,) = _tables(spark, tables_dir, "extraction_objects")
    return M.backlog_depth(objects, _context(spark, tables_dir), as_of)


def object_window_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    (ledger,) = _tables(spark, tables_dir, "batch_ledger")
    return M.object_window_skew(ledger)
