"""Monitoring the ledger and load reports: status, freshness, gaps, anomalies and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import elapsed_seconds, seconds_between, wall_clock
from tidemark.operators.ledger import LOADED, PENDING, as_typed, distinct_reports
from tidemark.session import broadcast_if_small


def _objects(objects: DataFrame) -> DataFrame:
    return objects.select(
        F.col("id").alias("object_id"), "name", "extraction_start", "extraction_interval",
        "extraction_timezone", F.col("number_of_extraction_attempts").alias("attempt_limit"),
    )


def ledger_status_report(objects: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per registered object: loaded, pending and exhausted batches, rows loaded, span of loaded windows."""
    t = as_typed(ledger)
    o = _objects(objects)
    limits = o.select("object_id", "attempt_limit")
    j = t.join(broadcast_if_small(limits), "object_id")
    loaded = F.col("status") == LOADED
    pending = F.col("status") == PENDING
    per = j.groupBy("object_id").agg(
        F.count(F.when(loaded, 1)).alias("loaded"),
        F.count(F.when(pending, 1)).alias("pending"),
        F.count(F.when(pending & (F.col("attempts") >= F.col("attempt_limit")), 1)).alias("exhausted"),
        F.sum(F.when(loaded, F.col("extracted_rows"))).alias("loaded_rows"),
        F.min(F.when(loaded, F.col("window_start"))).alias("first_loaded"),
        F.max(F.when(loaded, F.col("window_start"))).alias("last_loaded"),
    )
    return o.select("object_id", "name").join(per, "object_id", "left").select(
        "object_id", "name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("loaded", "pending", "exhausted", "loaded_rows")],
        "first_loaded", "last_loaded",
    )


def load_freshness(objects: DataFrame, ledger: DataFrame, as_of: str) -> DataFrame:
    """End of each object's latest loaded window and how far it lags behind ``as_of``."""
    t = as_typed(ledger).where(F.col("status") == LOADED)
    until = t.groupBy("object_id").agg(F.max("window_end").alias("loaded_until"))
    o = _objects(objects).select("object_id", "name")
    return o.join(until, "object_id", "left").select(
        "object_id", "name", "loaded_until",
        seconds_between(F.col("loaded_until"), F.lit(as_of).cast("timestamp_ntz")).alias("lag_seconds"),
    )


def missing_windows(objects: DataFrame, ledger: DataFrame) -> DataFrame:
    """Scheduled windows up to each object's latest loaded tick that no loaded batch covers."""
    t = as_typed(ledger).where(F.col("status") == LOADED)
    last = t.groupBy("object_id").agg(F.max("tick").alias("last_loaded_tick"))
    o = _objects(objects).join(last, "object_id")
    step = F.make_dt_interval(secs=F.col("extraction_interval").cast("decimal(18,6)"))
    ticks = (
        o.where((F.col("extraction_interval") > 0) & (F.col("extraction_start") <= F.col("last_loaded_tick")))
        .repartition("object_id")
        .select("object_id", "extraction_timezone",
                F.explode(F.sequence("extraction_start", "last_loaded_tick", step)).alias("tick"))
    )
    expected = ticks.select("object_id", wall_clock("tick", "extraction_timezone").alias("window_start")).distinct()
    have = t.select("object_id", "window_start").where(F.col("window_start").isNotNull())
    return expected.join(have, ["object_id", "window_start"], "left_anti")


def dst_window_audit(ledger: DataFrame) -> DataFrame:
    """Gaps and overlaps between consecutive distinct planned windows of each object."""
    t = as_typed(ledger)
    pairs = t.select("object_id", "window_start", "window_end").where(
        F.col("window_start").isNotNull() & F.col("window_end").isNotNull()
    ).distinct()
    w = Window.partitionBy("object_id").orderBy("window_start", "window_end")
    n = pairs.withColumn("next_start", F.lead("window_start").over(w))
    diff = seconds_between(F.col("window_end"), F.col("next_start"))
    return n.where(F.col("next_start").isNotNull() & (F.col("next_start") != F.col("window_end"))).select(
        "object_id", "window_end", "next_start",
        F.when(F.col("next_start") > F.col("window_end"), F.lit("gap")).otherwise(F.lit("overlap")).alias("kind"),
        F.abs(diff).cast("bigint").alias("seconds"),
    )


def volume_anomalies(ledger: DataFrame, history: int = 24, sigmas: float = 3.0) -> DataFrame:
    """Loaded batches whose row count departs from the previous ``history`` loads by > ``sigmas`` sd."""
    t = as_typed(ledger).where((F.col("status") == LOADED) & F.col("extracted_rows").isNotNull())
    w = Window.partitionBy("object_id").orderBy("window_start", "batch_id").rowsBetween(-history, -1)
    x = F.col("extracted_rows")
    s = t.select(
        "batch_id", "object_id", "window_start", "extracted_rows",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg(x).over(w).alias("mean"),
        F.stddev_pop(x).over(w).alias("sd"),
    )
    flagged = ((F.col("sd") > 0) & (F.abs(x - F.col("mean")) > sigmas * F.col("sd"))) | (
        (F.col("sd") == 0) & (x != F.col("mean"))
    )
    return s.where((F.col("_n") == history) & flagged).select(
        "batch_id", "object_id", "window_start", "extracted_rows", "mean", "sd"
    )


def load_time_model(ledger: DataFrame) -> DataFrame:
    """Per object, least-squares line ``load_time = intercept + slope * extracted_rows``."""
    t = as_typed(ledger).where(
        (F.col("status") == LOADED) & F.col("extracted_rows").isNotNull() & F.col("load_time").isNotNull()
    )
    x, y = F.col("extracted_rows").cast("double"), F.col("load_time")
    fit = t.groupBy("object_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("extracted_rows").alias("_xs"),
        F.avg(x).alias("_mx"), F.avg(y).alias("_my"),
        F.covar_pop(x, y).alias("_cxy"), F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy"),
    ).where(F.col("_xs") >= 2)
    slope = F.col("_cxy") / F.col("_vx")
    return fit.select(
        "object_id", "n",
        (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        slope.alias("slope"),
        F.when(F.col("_vy") > 0, F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy"))).alias("r2"),
    )


def approx_load_time_quantiles(ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of load seconds per object (mergeable sketches)."""
    t = as_typed(ledger).where((F.col("status") == LOADED) & F.col("load_time").isNotNull())
    q = t.groupBy("object_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("load_time", [0.5, 0.95], accuracy).alias("_q"),
    )
    return q.select("object_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def load_durations(outcomes: DataFrame) -> DataFrame:
    """Read and write seconds of each reported attempt, rounded to 3 places half to even."""
    r = distinct_reports(outcomes)
    return r.select(
        "outcome_id", "batch_id",
        elapsed_seconds("read_started_at", "read_finished_at").alias("extraction_time"),
        elapsed_seconds("read_finished_at", "write_finished_at").alias("load_time"),
    )


def failure_summary(outcomes: DataFrame) -> DataFrame:
    """Failed attempts per day and error message, and how many distinct batches each hit."""
    r = distinct_reports(outcomes).where(F.col("succeeded") == F.lit(False))
    return r.groupBy(F.to_date("read_started_at").alias("day"), "error_message").agg(
        F.count(F.lit(1)).alias("failures"), F.count_distinct("batch_id").alias("batches")
    )


def backlog_depth(objects: DataFrame, context: DataFrame, as_of: str) -> DataFrame:
    """Per registered object, the batches waiting in the work queue at ``as_of`` and how long the oldest waited."""
    from tidemark.operators.ledger import backlog

    queued = backlog(context, as_of).groupBy("object_id").agg(
        F.count(F.lit(1)).alias("queued"), F.min("tick").alias("oldest_tick"), F.max("tick").alias("newest_tick")
    )
    o = _objects(objects).select("object_id", "name")
    return o.join(queued, "object_id", "left").select(
        "object_id", "name", F.coalesce(F.col("queued"), F.lit(0)).cast("bigint").alias("queued"),
        "oldest_tick", "newest_tick",
        seconds_between(F.col("oldest_tick"), F.lit(as_of).cast("timestamp_ntz")).alias("max_wait_seconds"),
    )


def object_window_skew(ledger: DataFrame, times: float = 5.0) -> DataFrame:
    """Rows of each loaded window against the median window of its object; ``skewed`` beyond ``times`` the median.

    Of several loads of a window, the one with the latest tick counts, then the one with the greatest id.
    """
    loaded = as_typed(ledger).where(F.col("status") == LOADED).where("extracted_rows IS NOT NULL AND window_start IS NOT NULL")
    last = loaded.groupBy("object_id", "window_start").agg(F.max(F.struct("tick", "batch_id", "extracted_rows")).alias("load"))
    medians = last.groupBy("object_id").agg(F.median("load.extracted_rows").alias("median_rows"))
    rows = F.col("load.extracted_rows")
    return last.join(medians, "object_id").select(
        "object_id", "window_start", F.col("load.batch_id").alias("batch_id"), rows.alias("rows_loaded"), "median_rows",
        F.when(F.col("median_rows") != 0, rows / F.col("median_rows")).alias("ratio"), (rows > times * F.col("median_rows")).alias("skewed"))
