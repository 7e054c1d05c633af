"""Streaming queries over landed files.

Each function starts its query with ``trigger(availableNow=True)``: it
processes every file landed so far in micro-batches, records progress in the
checkpoint and stops.  Run again with the same checkpoint, it resumes after
the last committed micro-batch (a scheduled or continuous deployment would
use a processing-time trigger instead).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import hour_start
from tidemark.operators import changes as C
from tidemark.operators import delimited as D
from tidemark.operators import logs as G
from tidemark.sources.tables import SOURCE_ROWS_DDL
from tidemark.streaming.epochs import EpochTable

LAKE_SCHEMA = SOURCE_ROWS_DDL + ", date date"
LINES_SCHEMA = "file_path string, line_no bigint, line string, arrived_at timestamp_ntz"
LOG_LINES_SCHEMA = "file_path string, line_no bigint, line string"


def _landed(spark: SparkSession, landing: str, schema: str, files_per_batch: int) -> DataFrame:
    """Landed Parquet files as a stream, oldest first, a few files per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(landing))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def continuous_extract(spark: SparkSession, landing: str, lake: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Land every row version, late or not, exactly once in a date-partitioned lake (file sink)."""
    rows = _landed(spark, landing, SOURCE_ROWS_DDL, files_per_batch).withColumn("date", F.to_date("updated_at"))
    q = (rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .partitionBy("date").trigger(availableNow=True).start(lake))
    _run(q)


def read_extracted(spark: SparkSession, lake: str) -> DataFrame:
    """The lake written by :func:`continuous_extract` (only committed files, via the sink's log)."""
    return spark.read.schema(LAKE_SCHEMA).parquet(lake)


def stream_window_counts(spark: SparkSession, landing: str, state: str, checkpoint: str,
                         files_per_batch: int = 1) -> None:
    """Per micro-batch, hourly row counts and distinct (hour, id) pairs, stored under the epoch id."""
    counts, pairs = EpochTable(spark, f"{state}/counts"), EpochTable(spark, f"{state}/pairs")

    def per_batch(batch: DataFrame, epoch: int) -> None:
        hourly = batch.where(F.col("updated_at").isNotNull()).withColumn(
            "window_start", hour_start("updated_at"))
        counts.write(epoch, hourly.groupBy("window_start").agg(F.count(F.lit(1)).alias("rows")))
        pairs.write(epoch, hourly.where(F.col("id").isNotNull()).select("window_start", "id").distinct())

    q = (_landed(spark, landing, SOURCE_ROWS_DDL, files_per_batch).writeStream
         .option("checkpointLocation", checkpoint).foreachBatch(per_batch).trigger(availableNow=True).start())
    _run(q)


def window_counts(spark: SparkSession, state: str) -> DataFrame:
    """Current hourly counts from everything the stream has processed."""
    counts = EpochTable(spark, f"{state}/counts").read_all("window_start timestamp_ntz, rows bigint")
    pairs = EpochTable(spark, f"{state}/pairs").read_all("window_start timestamp_ntz, id string")
    rows = counts.groupBy("window_start").agg(F.sum("rows").cast("bigint").alias("rows"))
    records = pairs.groupBy("window_start").agg(F.count_distinct("id").alias("records"))
    return rows.join(records, "window_start", "left").select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "rows",
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
    )


def stream_current_state(spark: SparkSession, landing: str, state: str, checkpoint: str,
                         files_per_batch: int = 1) -> None:
    """Merge each micro-batch of row versions into the current-state table by id."""
    table = EpochTable(spark, state)

    def per_batch(batch: DataFrame, epoch: int) -> None:
        if table.done(epoch):
            return
        prev = table.latest(before=epoch)
        current = None if prev is None else spark.read.schema(SOURCE_ROWS_DDL).parquet(table.path(prev))
        table.write(epoch, C.merge_current_state(current, batch))

    q = (_landed(spark, landing, SOURCE_ROWS_DDL, files_per_batch).writeStream
         .option("checkpointLocation", checkpoint).foreachBatch(per_batch).trigger(availableNow=True).start())
    _run(q)


def current_state(spark: SparkSession, state: str) -> DataFrame:
    table = EpochTable(spark, state)
    last = table.latest()
    if last is None:
        return spark.createDataFrame([], SOURCE_ROWS_DDL)
    return spark.read.schema(SOURCE_ROWS_DDL).parquet(table.path(last))


def stream_log_errors(spark: SparkSession, landing: str, state: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Running counts of ERROR and CRITICAL entries per day, level and logger (stateful aggregation)."""
    lines = _landed(spark, landing, LOG_LINES_SCHEMA, files_per_batch)
    errors = G.parse_entry_starts(lines).where(F.col("level").isin("ERROR", "CRITICAL"))
    counts = errors.groupBy(F.to_date("logged_at").alias("day"), "level", "logger").agg(
        F.count(F.lit(1)).alias("entries"))
    table = EpochTable(spark, state)
    q = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, epoch: table.write(epoch, df)).trigger(availableNow=True).start())
    _run(q)


def log_error_counts(spark: SparkSession, state: str) -> DataFrame:
    table = EpochTable(spark, state)
    last = table.latest()
    schema = "day date, level string, logger string, entries bigint"
    if last is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table.path(last))


def new_file_ingest(spark: SparkSession, landing: str, target: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Ingest each landed file path once (its earliest delivery) into a typed table; invalid lines quarantined."""
    seen = EpochTable(spark, f"{target}/_seen_paths")
    rows = EpochTable(spark, f"{target}/rows")
    quarantine = EpochTable(spark, f"{target}/quarantine")

    def per_batch(batch: DataFrame, epoch: int) -> None:
        # The seen-paths entry is written last: it marks the epoch as fully applied.
        if seen.done(epoch):
            return
        taken = seen.read_all("file_path string", before=epoch)
        first = D.earliest_deliveries(batch).join(taken, "file_path", "left_anti")
        parsed = D.parse_lines(first)
        rows.write(epoch, D.valid_rows(parsed))
        quarantine.write(epoch, D.invalid_rows(parsed))
        seen.write(epoch, first.select("file_path").distinct())

    q = (_landed(spark, landing, LINES_SCHEMA, files_per_batch).writeStream
         .option("checkpointLocation", checkpoint).foreachBatch(per_batch).trigger(availableNow=True).start())
    _run(q)


def ingested_rows(spark: SparkSession, target: str) -> DataFrame:
    return EpochTable(spark, f"{target}/rows").read_all("file_path string, line_no bigint, code int, description string")
