"""Rewriting a capture replaces its earlier rows, and long or broken lines parse."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidemark.functions.time import wall_clock
from tidemark.operators.delimited import split_fields
from tidemark.plans.capture import capture_write, retroactive_tiers, snapshot_write


def test_empty_snapshot_replaces_its_date_only(spark, tmp_path):
    rows, path = spark.range(3), str(tmp_path / "snapshots")
    for df, date in ((rows, "2023-11-01"), (rows, "2023-11-02"), (rows.limit(0), "2023-11-02")):
        snapshot_write(df, path, date)
    assert {str(r[0]) for r in spark.read.parquet(path).select("extraction_date").collect()} == {"2023-11-01"}


def test_tier_that_became_empty_loses_its_capture(spark, tmp_path):
    path = str(tmp_path / "capture")
    rows = spark.sql("SELECT 1 AS id, timestamp_ntz'2023-11-15 08:00:00' AS created_at")
    for as_of in ("2023-11-15 12:00:00", "2023-11-17 12:00:00"):
        capture_write(retroactive_tiers(rows, as_of), path)
    assert [r.tier for r in spark.read.parquet(path).collect()] == ["week"]


def test_separators_outside_quotes(spark):
    lines = {'5;"abc': ["5", '"abc'], '1;"a;b"': ["1", '"a;b"'], "a;;b;": ["a", "", "b", ""], '1;' + '"x;"' * 100_000: ["1", '"x;"' * 100_000]}
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert [r[0] for r in df.select(split_fields(F.col("line"))).collect()] == list(lines.values())


def test_zones_that_java_names_otherwise(spark):
    df = spark.createDataFrame([("ROC",), ("GMT+0",), ("GMT-0",)], "zone string")
    hours = df.select(F.hour(wall_clock(F.lit("2023-11-01 00:00:00").cast("timestamp_ntz"), "zone"))).collect()
    assert [r[0] for r in hours] == [8, 0, 0]


QUERY = "SELECT id, code, option, description, value, rate, created_at, updated_at, status, to_char(updated_at, 'YYYY-MM-DD') AS date FROM t WHERE updated_at >= '%(start)s' AND updated_at < '%(end)s'"


def source_rows(spark, *hours):
    """One row made up for the test per hour of 1 November."""
    return spark.createDataFrame([(str(h), f" a\n{h} ", dt.datetime(2023, 11, 1, h)) for h in hours], "id string, option string, updated_at timestamp_ntz").selectExpr(
        "id", "1L AS code", "option", "'' AS description", "1D AS value", "2D AS rate", "updated_at AS created_at", "updated_at", "true AS status")


def windows(spark, *batches):
    return spark.createDataFrame([(b, 1, dt.datetime(2023, 11, 1, lo), dt.datetime(2023, 11, 1, hi)) for b, lo, hi in batches],
                                 "batch_id bigint, object_id bigint, window_start timestamp_ntz, window_end timestamp_ntz")
