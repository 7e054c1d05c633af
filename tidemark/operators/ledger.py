"""Batch-ledger operators.

The raw ledger has one row per planned window: ``id``, ``object_id``, the
tick ``extraction_datetime``, JSON ``metadata`` with the window bounds and
storage paths, ``extraction_status`` (0 pending, 1 loaded), an attempt counter
and JSON load metrics.  :func:`typed_ledger` parses it once; the other
operators work on typed columns.

The ledger grows with objects x ticks x look-back, so nothing here collects it
or numbers it in a single task.  Registries (sources, objects) are joined with
a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.json import LEDGER_METADATA_SCHEMA, LOAD_METRICS_SCHEMA
from tidemark.functions.time import parse_bound_text, shift_seconds
from tidemark.operators.numbering import number_rows
from tidemark.session import broadcast_if_small

PENDING = 0
LOADED = 1

TYPED_LEDGER_COLUMNS = [
    "batch_id", "object_id", "tick", "window_start", "window_end", "prefix_path",
    "storage_path", "status", "attempts", "extracted_rows", "extraction_time", "load_time",
]


def typed_ledger(ledger: DataFrame) -> DataFrame:
    """One typed row per raw ledger row: window bounds, paths and load metrics as columns."""
    meta = F.from_json("metadata", LEDGER_METADATA_SCHEMA)
    metrics = F.from_json("extraction_metrics", LOAD_METRICS_SCHEMA)
    return ledger.select(
        F.col("id").alias("batch_id"),
        "object_id",
        F.col("extraction_datetime").alias("tick"),
        parse_bound_text(meta["parameters"]["datetime"]["start"]).alias("window_start"),
        parse_bound_text(meta["parameters"]["datetime"]["end"]).alias("window_end"),
        meta["parameters"]["prefix_path"].alias("prefix_path"),
        meta["parameters"]["storage_path"].alias("storage_path"),
        F.col("extraction_status").alias("status"),
        F.col("number_of_extraction_attempts").alias("attempts"),
        metrics["extracted_rows"].alias("extracted_rows"),
        metrics["extraction_time"].alias("extraction_time"),
        metrics["load_time"].alias("load_time"),
    )


def is_typed(df: DataFrame) -> bool:
    return "batch_id" in df.columns


def as_typed(ledger: DataFrame) -> DataFrame:
    return ledger if is_typed(ledger) else typed_ledger(ledger)


def high_water_marks(ledger: DataFrame) -> DataFrame:
    """Latest planned tick per object, whatever the status, and its number of batches."""
    t = as_typed(ledger)
    return t.groupBy("object_id").agg(F.max("tick").alias("last_tick"), F.count(F.lit(1)).alias("batches"))


def object_progress(objects: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per registered object: latest planned tick and the tick where planning resumes.

    Resumes at ``last_tick + interval``, or at ``extraction_start`` for an object
    never planned (even if the start has since moved earlier).
    """
    marks = high_water_marks(ledger).select("object_id", "last_tick")
    o = objects.select(F.col("id").alias("object_id"), "name", "extraction_start", "extraction_interval")
    return o.join(marks, "object_id", "left").select(
        "object_id",
        "name",
        "last_tick",
        F.when(F.col("last_tick").isNotNull(), shift_seconds("last_tick", "extraction_interval"))
        .otherwise(F.col("extraction_start"))
        .alias("next_tick"),
    )


def batch_context(ledger: DataFrame, objects: DataFrame, sources: DataFrame) -> DataFrame:
    """Each batch with its object and source; batches of unregistered objects or sources drop out."""
    t = as_typed(ledger)
    o = objects.select(
        F.col("id").alias("object_id"),
        F.col("name").alias("object_name"),
        F.col("data_source_id").alias("source_id"),
        F.col("number_of_extraction_attempts").alias("attempt_limit"),
        F.col("extraction_interval").alias("interval_seconds"),
    )
    s = sources.select(
        F.col("id").alias("source_id"), F.col("name").alias("source_name"), F.col("type").alias("source_type")
    )
    os_ = o.join(broadcast_if_small(s), "source_id")
    extra = [c for c in ("window_start", "window_end", "storage_path", "prefix_path") if c in t.columns]
    return t.join(broadcast_if_small(os_), "object_id").select(
        "batch_id", "object_id", "object_name", "source_id", "source_name", "source_type",
        "tick", "status", "attempts", "attempt_limit", "interval_seconds", *extra,
    )


def retryable(context: DataFrame) -> Column:
    """Pending batch of a 'database' source (exactly) with attempts left."""
    return (
        (F.col("source_type") == F.lit("database"))
        & (F.col("status") == PENDING)
        & (F.col("attempts") < F.col("attempt_limit"))
    )


def due(as_of: str) -> Column:
    """Tick closed by ``as_of``: a whole interval has passed since the tick."""
    return F.col("tick") <= shift_seconds(F.lit(as_of).cast("timestamp_ntz"), -F.col("interval_seconds"))


def retryable_batches(context: DataFrame) -> DataFrame:
    return context.where(retryable(context)).select("batch_id", "object_id", "attempts", "attempt_limit")


def due_batches(context: DataFrame, as_of: str) -> DataFrame:
    return context.where(due(as_of)).select("batch_id", "object_id", "tick")


def backlog(context: DataFrame, as_of: str) -> DataFrame:
    """Batches both retryable and due at ``as_of`` (unordered)."""
    return context.where(retryable(context) & due(as_of))


def ordered_backlog(context: DataFrame, as_of: str) -> DataFrame:
    """The work queue, numbered from 1 by tick, then object id, then batch id."""
    work = backlog(context, as_of).select("batch_id", "object_id", "tick", "window_start", "window_end")
    numbered = number_rows(work, ["tick", "object_id", "batch_id"], "position")
    return numbered.select("position", "batch_id", "object_id", "tick", "window_start", "window_end")


def pending_duplicates(ledger: DataFrame) -> DataFrame:
    """Pending batches repeating an earlier pending batch's object and window start.

    Ranked by tick, then id, inside each (object, window start); all but the first
    are returned.  Window end is not part of the match.
    """
    t = as_typed(ledger).where(F.col("status") == PENDING)
    w = Window.partitionBy("object_id", "window_start").orderBy("tick", "batch_id")
    return (
        t.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") > 1)
        .select("batch_id", "object_id", "window_start", "tick")
    )


def prestart_batches(ledger: DataFrame, objects: DataFrame) -> DataFrame:
    """Pending batches of registered objects whose window starts before the object's start."""
    t = as_typed(ledger).where(F.col("status") == PENDING)
    o = objects.select(F.col("id").alias("object_id"), "extraction_start")
    return (
        t.join(broadcast_if_small(o), "object_id")
        .where(F.col("window_start") < F.col("extraction_start"))
        .select("batch_id", "object_id", "window_start", "extraction_start")
    )


def obsolete_batches(ledger: DataFrame, objects: DataFrame) -> DataFrame:
    """Every batch the planner deletes, with its reason; an id may appear with both reasons."""
    t = as_typed(ledger)
    return pending_duplicates(t).select("batch_id", F.lit("duplicate").alias("reason")).unionByName(
        prestart_batches(t, objects).select("batch_id", F.lit("before_start").alias("reason"))
    )


def prune_batches(ledger: DataFrame, objects: DataFrame) -> DataFrame:
    """The ledger without its obsolete pending batches; everything else unchanged."""
    t = as_typed(ledger)
    gone = obsolete_batches(t, objects).select("batch_id")
    return t.join(gone, "batch_id", "left_anti")


def exhausted_batches(ledger: DataFrame, objects: DataFrame) -> DataFrame:
    """Pending batches of registered objects that used all their attempts."""
    t = as_typed(ledger).where(F.col("status") == PENDING)
    o = objects.select(F.col("id").alias("object_id"), F.col("number_of_extraction_attempts").alias("attempt_limit"))
    return (
        t.join(broadcast_if_small(o), "object_id")
        .where(F.col("attempts") >= F.col("attempt_limit"))
        .select("batch_id", "object_id", "window_start", "attempts", "attempt_limit")
    )


def append_batches(ledger: DataFrame | None, windows: DataFrame) -> DataFrame:
    """Add planned windows as pending batches with fresh ids, attempts 0 and no metrics.

    New ids continue after the largest existing id, numbered by object, tick and
    window index, so the same inputs always give the same ids.  A missing
    ledger counts as empty.
    """
    if ledger is None:
        base = 0
        t = None
    else:
        t = as_typed(ledger)
        base = t.agg(F.max("batch_id")).first()[0] or 0
    order = ["object_id", "tick"] + (["window_index"] if "window_index" in windows.columns else ["window_start"])
    fresh = number_rows(windows, order, "batch_id", start=base + 1)
    new_rows = fresh.select(
        "batch_id",
        F.col("object_id").cast("bigint"),
        "tick",
        "window_start",
        "window_end",
        (F.col("prefix_path") if "prefix_path" in fresh.columns else F.lit(None).cast("string")).alias("prefix_path"),
        (F.col("storage_path") if "storage_path" in fresh.columns else F.lit(None).cast("string")).alias("storage_path"),
        F.lit(PENDING).cast("smallint").alias("status"),
        F.lit(0).cast("smallint").alias("attempts"),
        F.lit(None).cast("bigint").alias("extracted_rows"),
        F.lit(None).cast("double").alias("extraction_time"),
        F.lit(None).cast("double").alias("load_time"),
    )
    if t is None:
        return new_rows
    return t.select(*TYPED_LEDGER_COLUMNS).unionByName(new_rows)


def distinct_reports(outcomes: DataFrame) -> DataFrame:
    """Load reports with deliveries of the same ``outcome_id`` counted once."""
    return outcomes.dropDuplicates(["outcome_id"])


def unapplied_reports(outcomes: DataFrame, applied: DataFrame | None) -> DataFrame:
    """Reports whose ``outcome_id`` has not been applied yet (so re-applying is a no-op)."""
    if applied is None:
        return outcomes
    return outcomes.join(applied.select("outcome_id").distinct(), "outcome_id", "left_anti")


def record_outcomes(ledger: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Apply load reports to the ledger.

    Every counted report (distinct ``outcome_id``, ``succeeded`` not null, batch in
    the ledger) adds one attempt.  A batch with any success becomes loaded and
    takes its metrics from the latest success by ``read_started_at``, then
    ``outcome_id``; otherwise status and stored metrics stay.
    """
    from tidemark.functions.time import elapsed_seconds

    t = as_typed(ledger)
    reports = distinct_reports(outcomes).where(F.col("succeeded").isNotNull())
    success_key = F.when(
        F.col("succeeded"),
        F.struct(
            F.col("read_started_at"),
            F.col("outcome_id"),
            F.col("extracted_rows"),
            elapsed_seconds("read_started_at", "read_finished_at").alias("extraction_time"),
            elapsed_seconds("read_finished_at", "write_finished_at").alias("load_time"),
        ),
    )
    per_batch = reports.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("_reports"),
        F.max(success_key).alias("_win"),
    )
    j = t.join(per_batch, "batch_id", "left")
    won = F.col("_win").isNotNull()
    return j.select(
        *[c for c in TYPED_LEDGER_COLUMNS if c not in ("status", "attempts", "extracted_rows", "extraction_time", "load_time")],
        F.when(won, F.lit(LOADED)).otherwise(F.col("status")).cast("smallint").alias("status"),
        (F.col("attempts") + F.coalesce(F.col("_reports"), F.lit(0))).cast("int").alias("attempts"),
        F.when(won, F.col("_win.extracted_rows")).otherwise(F.col("extracted_rows")).alias("extracted_rows"),
        F.when(won, F.col("_win.extraction_time")).otherwise(F.col("extraction_time")).alias("extraction_time"),
        F.when(won, F.col("_win.load_time")).otherwise(F.col("load_time")).alias("load_time"),
    )


def batch_descriptors(work: DataFrame, ledger: DataFrame, objects: DataFrame, sources: DataFrame) -> DataFrame:
    """The JSON document a loader receives for each batch of ``work`` (a backlog with ``batch_id``).

    Keys: dsn, query, parameters (the stored window bound texts), array_size,
    data_file_format, partition_by, storage_path, object_name and batch_id; a
    missing value is written as null, never omitted.
    """
    from tidemark.functions.json import OBJECT_METADATA_SCHEMA, SOURCE_METADATA_SCHEMA, json_build

    meta = F.from_json("metadata", LEDGER_METADATA_SCHEMA)
    raw = ledger.select(
        F.col("id").alias("batch_id"),
        meta["parameters"]["datetime"].alias("parameters"),
        meta["parameters"]["storage_path"].alias("storage_path"),
    )
    omd = F.from_json("metadata", OBJECT_METADATA_SCHEMA)
    o = objects.select(
        F.col("id").alias("object_id"), F.col("name").alias("object_name"), "data_file_format",
        omd["query"].alias("query"), omd["array_size"].alias("array_size"), omd["partition_by"].alias("partition_by"),
    )
    s = sources.select(F.col("id").alias("source_id"), F.from_json("metadata", SOURCE_METADATA_SCHEMA)["dsn"].alias("dsn"))
    j = (
        work.select("batch_id", "object_id", "source_id")
        .join(raw, "batch_id")
        .join(broadcast_if_small(o), "object_id")
        .join(broadcast_if_small(s), "source_id")
    )
    doc = json_build(
        dsn=F.col("dsn"), query=F.col("query"), parameters=F.col("parameters"), array_size=F.col("array_size"),
        data_file_format=F.col("data_file_format"), partition_by=F.col("partition_by"),
        storage_path=F.col("storage_path"), object_name=F.col("object_name"), batch_id=F.col("batch_id"),
    )
    return j.select("batch_id", doc.alias("descriptor"))
