"""Operators over source row versions: current state, history, lateness and profiles.

A source table is read by update time, so the lake holds row versions: an
update keeps ``id`` and writes a new row with a later ``updated_at``.  One
record may hold a large share of all rows, so per-record work is either a
partially aggregated ``groupBy`` (combined map-side before the shuffle) or
the range-partitioned scans of :mod:`tidemark.operators.ordered`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import hour_start, seconds_between, shift_seconds
from tidemark.operators.ordered import number_versions
from tidemark.sources.tables import SOURCE_COLUMNS

ALL_COLUMNS = SOURCE_COLUMNS + ["committed_at"]


def _hour_end(t: str = "updated_at"):
    return shift_seconds(hour_start(t), 3600)


def latest_version_key():
    """Ordering of versions: later update time wins (a null time loses), then later commit.

    Remaining ties (rows equal in both) are broken by the row values so the
    winner never depends on how the input was split.
    """
    return F.struct(F.col("updated_at"), F.col("committed_at"), *[F.col(c) for c in SOURCE_COLUMNS if c != "updated_at"])


def current_state(rows: DataFrame) -> DataFrame:
    """One row per non-null id with its latest version (partial aggregation, skew-safe)."""
    latest = (
        rows.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max_by(F.struct(*ALL_COLUMNS), latest_version_key()).alias("r"))
    )
    return latest.select(*[F.col(f"r.{c}").alias(c) for c in ALL_COLUMNS])


def merge_current_state(current: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into a current-state table by id; merging twice changes nothing."""
    both = changes.select(*ALL_COLUMNS) if current is None else current.select(*ALL_COLUMNS).unionByName(
        changes.select(*ALL_COLUMNS)
    )
    return current_state(both)


def version_history(rows: DataFrame) -> DataFrame:
    """Validity intervals per record: ``[updated_at, next version's updated_at)``.

    Versions are numbered by the range-partitioned scan on ``(id, updated_at)``
    only; the version values are joined back on that unique key, so a record
    with millions of versions is still spread over many tasks.
    """
    values = ["code", "option", "value", "status"]
    versions = (
        rows.where(F.col("id").isNotNull() & F.col("updated_at").isNotNull())
        .groupBy("id", "updated_at")
        .agg(F.max_by(F.struct(*values), F.struct("committed_at", *values)).alias("v"))
        .select("id", "updated_at", *[F.col(f"v.{c}").alias(c) for c in values])
    )
    numbered = number_versions(versions.select("id", "updated_at"), "id", "updated_at", "version", "valid_to")
    return numbered.join(versions, ["id", "updated_at"]).select(
        "id",
        F.col("updated_at").alias("valid_from"),
        "valid_to",
        "version",
        F.col("valid_to").isNull().alias("is_current"),
        *values,
    )


def repeated_rows(rows: DataFrame) -> DataFrame:
    """Groups of identical rows (nulls equal, NaN equal) with two or more copies."""
    return (
        rows.groupBy(*ALL_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    )


def hot_records(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` ids with the most rows, ranked, with their share of rows with an id."""
    counts = rows.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
    total = rows.where(F.col("id").isNotNull()).count()
    top = counts.orderBy(F.col("rows").desc(), F.col("id").asc()).limit(k)
    ranked = top.select(
        # ``top`` holds at most k rows, so this window is tiny.
        F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("id").asc())).cast("int").alias("rank"),
        "id", "rows",
    )
    return ranked.select("rank", "id", "rows", (F.col("rows") / F.lit(float(total) if total else None)).alias("share"))


def late_rows(rows: DataFrame) -> DataFrame:
    """Per day of update: rows, rows visible only after their hourly window closed, worst lateness."""
    end = _hour_end()
    r = rows.where(F.col("updated_at").isNotNull()).select(
        F.to_date("updated_at").alias("day"),
        (F.col("committed_at") >= end).alias("late"),
        seconds_between(end, F.col("committed_at")).alias("lateness"),
    )
    return r.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("late"), 1)).alias("late_rows"),
        F.max(F.when(F.col("late"), F.col("lateness"))).alias("max_lateness_seconds"),
    )


def lookback_coverage(rows: DataFrame, max_period: int = 4) -> DataFrame:
    """Rows an hourly object with look-back ``P`` would capture, for P = 1..max_period (one pass)."""
    end = _hour_end()
    r = rows.where(F.col("updated_at").isNotNull())
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count(F.when(F.col("committed_at") < shift_seconds(end, (p - 1) * 3600), 1)).alias(f"c{p}")
        for p in range(1, max_period + 1)
    ]
    totals = r.agg(*aggs)
    stacked = totals.select(
        "rows",
        F.explode(F.array(*[F.struct(F.lit(p).alias("p"), F.col(f"c{p}").alias("captured"))
                            for p in range(1, max_period + 1)])).alias("s"),
    )
    return stacked.select(
        F.col("s.p").cast("int").alias("lookback_windows"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("s.captured").cast("bigint").alias("captured"),
        (F.col("rows") - F.col("s.captured")).cast("bigint").alias("missed"),
        F.try_divide(F.col("s.captured"), F.col("rows")).alias("captured_share"),
    )


def unloadable_rows(rows: DataFrame) -> DataFrame:
    """Per commit day: rows no update-time window loads, or with impossible times."""
    null_update = F.col("updated_at").isNull()
    before_create = F.coalesce(F.col("updated_at") < F.col("created_at"), F.lit(False))
    before_update = F.coalesce(F.col("committed_at") < F.col("updated_at"), F.lit(False))
    return (
        rows.where(null_update | before_create | before_update)
        .groupBy(F.to_date("committed_at").alias("commit_day"))
        .agg(
            F.count(F.when(null_update, 1)).alias("null_update"),
            F.count(F.when(before_create, 1)).alias("update_before_create"),
            F.count(F.when(before_update, 1)).alias("committed_before_update"),
        )
    )


def _bad_value():
    v = F.col("value")
    return v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf")))


def partition_profile(rows: DataFrame) -> DataFrame:
    """Per daily partition (day of update; null for null times): size, records, null counts, range."""
    return rows.groupBy(F.to_date("updated_at").alias("date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("records"),
        F.count(F.when(F.col("id").isNull(), 1)).alias("null_ids"),
        F.count(F.when(F.col("option").isNull(), 1)).alias("null_options"),
        F.count(F.when(_bad_value(), 1)).alias("bad_values"),
        F.min("updated_at").alias("first_update"),
        F.max("updated_at").alias("last_update"),
    )


def option_daily_stats(rows: DataFrame) -> DataFrame:
    """Per day and normalized option: rows, mean finite value, share of true status."""
    finite = F.when(~_bad_value(), F.col("value"))
    return (
        rows.where(F.col("updated_at").isNotNull())
        .groupBy(F.to_date("updated_at").alias("day"), F.lower(F.trim("option")).alias("option_key"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(finite).alias("mean_value"),
            F.try_divide(F.count(F.when(F.col("status"), 1)), F.count("status")).alias("true_share"),
        )
        .select("day", "option_key", "rows", "mean_value",
                F.when(F.col("true_share").isNotNull(), F.col("true_share")).alias("true_share"))
    )


def approx_distinct_ids(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ids changed per day (HyperLogLog++, mergeable partial sketches)."""
    return (
        rows.where(F.col("updated_at").isNotNull())
        .groupBy(F.to_date("updated_at").alias("day"))
        .agg(F.approx_count_distinct("id", rsd).alias("distinct_ids"))
    )
