"""Time-window operators: planning ticks and look-back windows, filters and counts.

An object with interval ``I`` and period ``P`` is planned on a grid of ticks
``t0, t0 + I, ...``; each tick yields ``P`` windows.  Window ``i`` starts at
the tick's wall clock in the object's zone minus ``i * I`` and lasts ``I``
wall-clock seconds.  Counting rows per window uses an equi-join on a time
bucket rather than a range join, so it never degrades into a nested loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.paths import path_segments, prefix_path, storage_path
from tidemark.functions.time import format_time, ntz_micros, shift_seconds, wall_clock
from tidemark.operators.ledger import object_progress


def ts(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def storage_paths(objects: DataFrame) -> DataFrame:
    """Each object's storage path and bucket-relative prefix from its storage settings."""
    segs = path_segments("storage")
    pre = prefix_path(segs, "name")
    return objects.select(
        F.col("id").alias("object_id"),
        storage_path(F.get_json_object("storage", "$.uri_scheme"), F.get_json_object("storage", "$.bucket"), pre).alias(
            "storage_path"
        ),
        pre.alias("prefix_path"),
    )


def planned_ticks(objects: DataFrame, ledger: DataFrame, as_of: str) -> DataFrame:
    """Closed ticks not yet planned, per object, up to ``as_of`` (never a partial window)."""
    progress = object_progress(objects, ledger).select("object_id", "next_tick")
    o = objects.select(
        F.col("id").alias("object_id"),
        "extraction_end",
        F.col("extraction_interval").alias("interval"),
        F.col("extraction_period").alias("period"),
        F.col("extraction_timezone").alias("zone"),
    ).join(progress, "object_id")
    step = F.make_dt_interval(secs=F.col("interval").cast("decimal(18,6)"))
    last = F.least(ts(as_of) - step, F.col("extraction_end") - step)
    usable = (F.col("interval") > 0) & (F.col("period") > 0) & (F.col("next_tick") <= last)
    # Spread the generation over tasks: one object can own many ticks.
    return (
        o.where(usable)
        .repartition("object_id")
        .select(
            "object_id", "interval", "period", "zone",
            F.explode(F.sequence(F.col("next_tick"), last, step)).alias("tick"),
        )
    )


def lookback_windows(ticks: DataFrame) -> DataFrame:
    """``P`` windows per tick: start = wall clock of the tick minus ``i * I``, length ``I``."""
    local = wall_clock("tick", "zone")
    return ticks.select(
        "object_id",
        "tick",
        F.explode(F.sequence(F.lit(0), F.col("period") - 1)).alias("window_index"),
        local.alias("_local"),
        "interval",
    ).select(
        "object_id",
        "tick",
        "window_index",
        shift_seconds("_local", -F.col("window_index") * F.col("interval")).alias("window_start"),
        shift_seconds("_local", (1 - F.col("window_index")) * F.col("interval")).alias("window_end"),
    )


def planned_windows(objects: DataFrame, ledger: DataFrame, as_of: str) -> DataFrame:
    """Per registered object, closed ticks not yet planned and their look-back windows."""
    return lookback_windows(planned_ticks(objects, ledger, as_of))


def zone_window_bounds(objects: DataFrame, ledger: DataFrame) -> DataFrame:
    """For each planned tick: wall clock in the object's zone and the stored bound texts."""
    ticks = ledger.select("object_id", F.col("extraction_datetime").alias("tick")).distinct()
    o = objects.select(F.col("id").alias("object_id"), F.col("extraction_timezone").alias("zone"),
                       F.col("extraction_interval").alias("interval"))
    j = ticks.join(o, "object_id").withColumn("local_tick", wall_clock("tick", "zone"))
    return j.select(
        "object_id",
        "tick",
        "local_tick",
        format_time("local_tick").alias("start_text"),
        format_time(shift_seconds("local_tick", "interval")).alias("end_text"),
        format_time("local_tick", "yyyy-MM-dd").alias("day_text"),
    )


def window_filter(df: DataFrame, time_col: str, start: str, end: str) -> DataFrame:
    """Rows with ``start <= t < end``; a null time is in no window.  Pushed to the scan."""
    t = F.col(time_col)
    return df.where((t >= ts(start)) & (t < ts(end)))


def project_with_date(df: DataFrame, columns: list[str], time_col: str) -> DataFrame:
    """Select ``columns`` and add ``date``, the calendar day of ``time_col``."""
    return df.select(*columns, F.to_date(F.col(time_col)).alias("date"))


def rows_per_grid_window(
    df: DataFrame, time_col: str, start: str, step_seconds: int, count: int, length_seconds: int | None = None,
    distinct_col: str | None = None,
) -> DataFrame:
    """Rows per window of a regular grid (empty windows give 0), without a range join.

    Rows are first counted per grid cell of ``step_seconds`` (a partial
    aggregate that shrinks the data to one row per cell); a window of length
    ``m * step`` then sums ``m`` consecutive cells.  With ``distinct_col`` the
    distinct values are counted exactly: distinct (cell, value) pairs are
    combined per window before counting.
    """
    spark = df.sparkSession
    length = length_seconds or step_seconds
    if length % step_seconds:
        raise ValueError("window length must be a multiple of the step")
    span = length // step_seconds
    t = F.col(time_col)
    lo = ts(start)
    hi = shift_seconds(lo, (count - 1) * step_seconds + length)
    cell = F.floor((ntz_micros(t) - ntz_micros(lo)) / F.lit(step_seconds * 1_000_000)).cast("bigint")
    rows = df.where((t >= lo) & (t < hi)).withColumn("_cell", cell)
    windows = spark.range(count).select(F.col("id").alias("k")).select(
        "k",
        shift_seconds(lo, F.col("k") * step_seconds).alias("window_start"),
        shift_seconds(lo, F.col("k") * step_seconds + length).alias("window_end"),
    )
    # a cell c feeds windows k = c - span + 1 .. c
    fan = F.explode(F.sequence(F.col("_cell") - span + 1, F.col("_cell"))).alias("k")
    per_cell = rows.groupBy("_cell").agg(F.count(F.lit(1)).alias("_n"))
    counts = (
        per_cell.select(fan, "_n").where((F.col("k") >= 0) & (F.col("k") < count))
        .groupBy("k").agg(F.sum("_n").alias("rows"))
    )
    out = windows.join(counts, "k", "left").withColumn("rows", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint"))
    if distinct_col is not None:
        pairs = rows.where(F.col(distinct_col).isNotNull()).select("_cell", distinct_col).distinct()
        distinct = (
            pairs.select(fan, distinct_col).where((F.col("k") >= 0) & (F.col("k") < count))
            .groupBy("k").agg(F.count_distinct(distinct_col).alias("records"))
        )
        out = out.join(distinct, "k", "left").withColumn(
            "records", F.coalesce(F.col("records"), F.lit(0)).cast("bigint")
        )
    return out.drop("k")
