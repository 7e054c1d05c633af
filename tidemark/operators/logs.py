"""Loader log files: typed entries with their continuation lines folded in.

An entry starts with ``yy/MM/dd HH:mm:ss LEVEL logger: message``; every other
line (traceback frames, bare batch ids) continues the nearest earlier entry
of the same file.  Finding that entry is a forward fill over line numbers,
done with the range-partitioned scan so one huge file is still split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordered import carry_forward

LEVELS = ["INFO", "WARN", "ERROR", "CRITICAL"]
ENTRY_PATTERN = (
    r"(?s)^(\d{2})/(\d{2})/(\d{2})[ \t]+(\d{2}):(\d{2}):(\d{2})[ \t]+(INFO|WARN|ERROR|CRITICAL)"
    r"[ \t]+([^\s:]+): (.*)\z"
)


def parse_entry_starts(lines: DataFrame) -> DataFrame:
    """Lines with ``logged_at``, ``level``, ``logger``, ``message``; all null for non-entry lines."""
    def g(i: int):
        return F.regexp_extract("line", ENTRY_PATTERN, i)

    matches = F.col("line").rlike(ENTRY_PATTERN)
    stamp = F.concat(F.lit("20"), g(1), F.lit("-"), g(2), F.lit("-"), g(3), F.lit(" "), g(4), F.lit(":"), g(5),
                     F.lit(":"), g(6))
    logged_at = F.when(matches, stamp.try_cast("timestamp_ntz"))
    parsed = lines.select("file_path", "line_no", logged_at.alias("logged_at"),
                          F.when(matches, g(7)).alias("level"), F.when(matches, g(8)).alias("logger"),
                          F.when(matches, g(9)).alias("message"))
    is_start = F.col("logged_at").isNotNull()
    return parsed.select(
        "file_path", "line_no",
        *[F.when(is_start, F.col(c)).alias(c) for c in ("logged_at", "level", "logger", "message")],
    )


def log_entries(lines: DataFrame) -> DataFrame:
    """One row per entry start with ``extra_lines``, its number of continuation lines."""
    lines = lines.dropDuplicates(["file_path", "line_no"])
    parsed = parse_entry_starts(lines).withColumn(
        "_start", F.when(F.col("logged_at").isNotNull(), F.col("line_no"))
    )
    owned = carry_forward(parsed.select("file_path", "line_no", "_start"), "file_path", ["line_no"], "_start", "_owner")
    extra = (
        owned.where(F.col("_start").isNull() & F.col("_owner").isNotNull())
        .groupBy("file_path", F.col("_owner").alias("line_no"))
        .agg(F.count(F.lit(1)).alias("extra_lines"))
    )
    starts = parsed.where(F.col("_start").isNotNull()).drop("_start")
    return starts.join(extra, ["file_path", "line_no"], "left").select(
        "file_path", "line_no", "logged_at", "level", "logger", "message",
        F.coalesce(F.col("extra_lines"), F.lit(0)).cast("int").alias("extra_lines"),
    )


def error_summary(entries: DataFrame) -> DataFrame:
    """ERROR and CRITICAL entries per day, level and logger, and how many had continuation lines."""
    return (
        entries.where(F.col("level").isin("ERROR", "CRITICAL"))
        .groupBy(F.to_date("logged_at").alias("day"), "level", "logger")
        .agg(F.count(F.lit(1)).alias("entries"),
             F.count(F.when(F.col("extra_lines") > 0, 1)).alias("with_continuation"))
    )
