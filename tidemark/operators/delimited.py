"""Landed ';'-separated files with header ``code;description``: parsing and validation.

Files land as lines (path, line number, text, arrival time).  A delivery is
the lines sharing a path and an arrival time.  Lines are parsed with column
expressions only: strip one trailing CR and a byte-order mark on line 1, skip
empty lines and repeated headers, split on ``;`` outside double quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import broadcast_if_small

HEADER = "code;description"
# Marks a separator outside quotes while a line is divided; where the text holds it itself, it is marked as text.
_MARK = "\uffff"
_BREAK, _TEXT = _MARK + ";", _MARK + "t"
_INT_TEXT = r"^-?[0-9]+\z"


def deliveries(lines: DataFrame) -> DataFrame:
    """Distinct (file_path, arrived_at) deliveries with their line counts."""
    return lines.dropDuplicates(["arrived_at", "file_path", "line_no"]).groupBy("file_path", "arrived_at").agg(
        F.count(F.lit(1)).alias("lines")
    )


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of the latest delivery of each path (copies of a line counted once)."""
    lines = lines.dropDuplicates(["arrived_at", "file_path", "line_no"])
    latest = lines.groupBy("file_path").agg(F.max("arrived_at").alias("arrived_at"))
    return lines.join(broadcast_if_small(latest), ["file_path", "arrived_at"], "left_semi")


def earliest_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of the first delivery of each path (copies of a line counted once)."""
    lines = lines.dropDuplicates(["arrived_at", "file_path", "line_no"])
    first = lines.groupBy("file_path").agg(F.min("arrived_at").alias("arrived_at"))
    return lines.join(broadcast_if_small(first), ["file_path", "arrived_at"], "left_semi")


def split_fields(line: Column) -> Column:
    """The fields of a line, divided at each ``;`` that has no open double quote before it."""
    # Between quotes, every other stretch of the line is outside them.
    stretches = F.transform(F.split(F.replace(line, F.lit(_MARK), F.lit(_TEXT)), '"', -1), lambda s, i: F.when(i % 2 == 0, F.replace(s, F.lit(";"), F.lit(_BREAK))).otherwise(s))
    return F.transform(F.split(F.array_join(stretches, '"'), _BREAK, -1), lambda field: F.replace(field, F.lit(_TEXT), F.lit(_MARK)))


def _unquote(field: Column) -> Column:
    """A field wholly inside double quotes loses them."""
    return F.when(
        (F.length(field) >= 2) & field.startswith('"') & field.endswith('"'),
        F.substring(field, F.lit(2), F.length(field) - 2),
    ).otherwise(field)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed rows and rejects: ``code``, ``description``, ``valid`` and ``reason`` per data line."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, r"^\uFEFF", "")).otherwise(text)
    cleaned = lines.withColumn("_text", text).where((F.col("_text") != "") & (F.col("_text") != HEADER))
    fields = split_fields(F.col("_text"))
    code_text = F.regexp_replace(_unquote(fields[0]), r"^[ \t]+|[ \t]+$", "")
    two = F.size(fields) == 2
    code = F.when(two & code_text.rlike(_INT_TEXT), code_text.try_cast("int"))
    desc = _unquote(fields[1])
    reason = (
        F.when(~two, F.lit("field_count"))
        .when(code.isNull(), F.lit("bad_code"))
    )
    return cleaned.select(
        "file_path", "line_no",
        F.when(two, code).alias("code"),
        F.when(two, F.when(desc != "", desc)).alias("description"),
        reason.alias("reason"),
        F.col("line"),
    )


def valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select("file_path", "line_no", "code", "description")


def invalid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_path", "line_no", "reason", "line")


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Paths delivered more than once, arrival span, and whether every delivery has the same lines.

    Exact and distributed: deliveries are identical iff each has as many lines
    as there are distinct (line_no, line) pairs over all deliveries of the path.
    """
    lines = lines.dropDuplicates(["arrived_at", "file_path", "line_no"])
    per_delivery = lines.groupBy("file_path", "arrived_at").agg(F.count(F.lit(1)).alias("n"))
    per_path = per_delivery.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        F.min("n").alias("min_n"),
        F.max("n").alias("max_n"),
    ).where(F.col("deliveries") >= 2)
    distinct_pairs = (
        lines.join(per_path.select("file_path"), "file_path", "left_semi")
        .select("file_path", "line_no", "line").distinct()
        .groupBy("file_path").agg(F.count(F.lit(1)).alias("u"))
    )
    return per_path.join(distinct_pairs, "file_path").select(
        "file_path", "deliveries", "first_arrival", "last_arrival",
        ((F.col("min_n") == F.col("u")) & (F.col("max_n") == F.col("u"))).alias("same_content"),
    )
