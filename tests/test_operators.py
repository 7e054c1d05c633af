"""Operators checked against brute force on small frames the tests build, odd rows included."""

import datetime as dt
import math
import os

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.frames import assert_same_rows
from tidemark.operators import changes as C
from tidemark.operators import delimited as D
from tidemark.operators import logs as G
from tidemark.operators import numbering, ordered
from tidemark.sources.tables import read_table


def _hot_frame(spark, n=3000):
    # Made up for the test: one key holds most rows, so it spans several range partitions.
    rows = [("hot" if i % 4 else f"k{i % 37:02d}", i, None if i % 7 == 0 else i * 10) for i in range(n)]
    return spark.createDataFrame(rows, "key string, pos bigint, val bigint")


def test_number_rows_matches_row_number(spark):
    df = _hot_frame(spark)
    got = numbering.number_rows(df, ["key", "pos"], "n").select("key", "pos", "n").collect()
    expected = df.select("key", "pos", F.row_number().over(Window.orderBy("key", "pos")).alias("n")).collect()
    assert_same_rows(got, expected, "number_rows")


def test_number_versions_matches_pandas_with_hot_key(spark):
    df = _hot_frame(spark).select("key", "pos")
    got = ordered.number_versions(df, "key", "pos", "version", "next").collect()
    pdf = df.toPandas().sort_values(["key", "pos"])
    pdf["version"] = pdf.groupby("key").cumcount() + 1
    pdf["next"] = pdf.groupby("key")["pos"].shift(-1)
    expected = [(r.key, r.pos, r.version, None if pd.isna(r.next) else int(r.next)) for r in pdf.itertuples()]
    assert_same_rows([(r["key"], r["pos"], r["version"], r["next"]) for r in got], expected, "number_versions")


def test_carry_forward_matches_pandas_with_hot_key(spark):
    df = _hot_frame(spark)
    got = ordered.carry_forward(df, "key", ["pos"], "val", "filled").collect()
    pdf = df.toPandas().sort_values(["key", "pos"])
    pdf["filled"] = pdf.groupby("key")["val"].ffill()
    expected = [(r.key, r.pos, None if pd.isna(r.val) else int(r.val), None if pd.isna(r.filled) else int(r.filled))
                for r in pdf.itertuples()]
    assert_same_rows([(r["key"], r["pos"], r["val"], r["filled"]) for r in got], expected, "carry_forward")


def _parse_python(line_no, line):
    """Plain Python statement of the delimited line rules."""
    text = line[:-1] if line.endswith("\r") else line
    if line_no == 1 and text.startswith("\ufeff"):
        text = text[1:]
    if text == "" or text == "code;description":
        return None
    fields, cur, quoted = [], "", False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        if ch == ";" and not quoted:
            fields.append(cur)
            cur = ""
        else:
            cur += ch
    fields.append(cur)
    unq = [f[1:-1] if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f for f in fields]
    if len(unq) != 2:
        return ("invalid",)
    code = unq[0].strip(" \t")
    import re

    if not re.fullmatch(r"-?[0-9]+", code) or not (-(2**31) <= int(code) < 2**31):
        return ("invalid",)
    return (int(code), unq[1] if unq[1] != "" else None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delimited_parsing_matches_python(spark, scale):
    lines = D.latest_deliveries(read_table(spark, os.path.join(data_root(), scale), "delimited_lines"))
    got = D.valid_rows(D.parse_lines(lines)).collect()
    expected = []
    for r in lines.collect():
        p = _parse_python(r["line_no"], r["line"])
        if p is not None and p != ("invalid",):
            expected.append((r["file_path"], r["line_no"], *p))
    assert_same_rows(got, expected, f"delimited@{scale}")


def test_delimited_odd_lines(spark):
    # Made up for the test: every kind of line the landing zone delivers.
    t = dt.datetime(2023, 10, 1)
    lines = [
        ("f", 1, "\ufeffcode;description", t), ("f", 2, "1;one\r", t), ("f", 3, "", t), ("f", 4, "code;description", t),
        ("f", 5, ' 7 ;"a;b"', t), ("f", 6, "8;", t), ("f", 7, "9", t), ("f", 8, "1.5;x", t), ("f", 9, "99999999999;x", t),
        ("f", 10, "-3;x;y", t), ("f", 11, '"12";"q"', t), ("f", 12, "-2147483648;min", t),
    ]
    df = spark.createDataFrame(lines, "file_path string, line_no bigint, line string, arrived_at timestamp_ntz")
    parsed = D.parse_lines(df)
    assert sorted(tuple(r)[1:] for r in D.valid_rows(parsed).collect()) == [
        (2, 1, "one"), (5, 7, "a;b"), (6, 8, None), (11, 12, "q"), (12, -2147483648, "min")]
    assert sorted(r["line_no"] for r in D.invalid_rows(parsed).collect()) == [7, 8, 9, 10]


def test_log_entries_fold_continuations(spark):
    # Made up for the test: entries, a traceback, a bare batch id, an impossible date and doubled blanks.
    lines = [
        ("a", 1, "orphan line before any entry"),
        ("a", 2, "23/10/29 04:46:38 ERROR pgsql_db_creation: boom"),
        ("a", 3, "Traceback (most recent call last):"),
        ("a", 4, "  File x"),
        ("a", 5, "23/02/30 04:46:38 INFO x: not a real date"),
        ("a", 6, "23/10/29  04:46:40 INFO DAGScheduler: ok"),
        ("a", 7, "12345"),
        ("b", 1, "23/10/30 01:00:00 CRITICAL root:  spaced message"),
    ]
    df = spark.createDataFrame(lines, "file_path string, line_no bigint, line string")
    got = sorted((r["file_path"], r["line_no"], r["level"], r["logger"], r["message"], r["extra_lines"])
                 for r in G.log_entries(df).collect())
    assert got == [
        ("a", 2, "ERROR", "pgsql_db_creation", "boom", 3),
        ("a", 6, "INFO", "DAGScheduler", "ok", 1),
        ("b", 1, "CRITICAL", "root", " spaced message", 0),
    ]


def test_current_state_does_not_depend_on_batches(spark, sf001):
    rows = read_table(spark, sf001, "source_rows")
    whole = C.current_state(rows)
    state = None
    for lo, hi in [("1900-01-01", "2023-10-15"), ("2023-10-15", "2023-11-15"), ("2023-11-15", "2100-01-01")]:
        batch = rows.where((F.col("committed_at") >= lo) & (F.col("committed_at") < hi))
        state = C.merge_current_state(state, batch)
    again = C.merge_current_state(state, rows)
    assert_same_rows(state.collect(), whole.collect(), "split")
    assert_same_rows(again.collect(), whole.collect(), "replay")


def test_approx_distinct_ids_within_three_percent(spark, sf001):
    rows = read_table(spark, sf001, "source_rows")
    approx = {r["day"]: r["distinct_ids"] for r in C.approx_distinct_ids(rows).collect()}
    exact = {r["day"]: r["n"] for r in rows.where("updated_at IS NOT NULL").groupBy(F.to_date("updated_at").alias("day"))
             .agg(F.count_distinct("id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.03 * n and (n == 0 or approx[day] >= 1)


def test_approx_quantiles_rank_bound(spark, sf001):
    from tidemark.operators import ledger as L
    from tidemark.operators import monitoring as M

    ledger = read_table(spark, sf001, "batch_ledger")
    got = {r["object_id"]: r for r in M.approx_load_time_quantiles(ledger).collect()}
    values = {}
    for r in L.typed_ledger(ledger).where("status = 1 AND load_time IS NOT NULL").collect():
        values.setdefault(r["object_id"], []).append(r["load_time"])
    assert got.keys() == values.keys()
    for oid, vs in values.items():
        vs = sorted(vs)
        n = len(vs)
        assert got[oid]["n"] == n
        for q, key in [(0.5, "p50"), (0.95, "p95")]:
            v = got[oid][key]
            assert v in vs
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            target = math.ceil(q * n)
            assert min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


def test_synthetic_table_distributions_and_partitioning(spark):
    from tidemark.sources.synthetic import synthetic_source

    n = 100_000
    df = synthetic_source(spark, n, seed=0)
    s = df.agg(F.count("*").alias("n"), F.count_distinct("id").alias("ids"), F.avg("value").alias("mv"),
               F.stddev_pop("value").alias("sv"), F.avg("rate").alias("mr"), F.avg(F.col("status").cast("double")).alias("ms"),
               F.min("code").alias("c0"), F.max("code").alias("c1")).first()
    assert s["n"] == n and s["ids"] == n and s["c0"] == 0 and s["c1"] == n - 1
    assert abs(s["mv"] - 400) <= 1 and abs(s["sv"] - 50) <= 1
    assert abs(s["mr"] - 0.5) <= 0.01 and abs(s["ms"] - 0.5) <= 0.01
    for r in df.groupBy("option").count().collect():
        assert abs(r["count"] / n - 0.2) <= 0.01
    for r in df.groupBy(F.year("created_at").alias("y")).count().collect():
        assert r["y"] in (2022, 2023, 2024) and abs(r["count"] / n - 1 / 3) <= 0.01
    assert df.where(~F.col("id").rlike("^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")).count() == 0
    again = synthetic_source(spark, n, seed=0).repartition(3)
    assert df.exceptAll(again).count() == 0


def test_apply_schema_from_json(spark):
    from tidemark.sources.files import apply_schema

    # Made up for the test: a JSON-declared schema and a value that does not fit it.
    schema = ('{"type": "struct", "fields": [{"name": "code", "type": "integer", "nullable": true, "metadata": {}},'
              ' {"name": "id", "type": "string", "nullable": true, "metadata": {}}]}')
    df = spark.createDataFrame([("a", "7"), ("b", None), ("c", "x")], "id string, code string")
    assert [tuple(r) for r in apply_schema(df.where("id < 'c'"), schema).orderBy("id").collect()] == [(7, "a"), (None, "b")]
    with pytest.raises(Exception, match="code can't be int: x"):
        apply_schema(df, schema).collect()
    with pytest.raises(Exception, match="code can't be int: 1.5"):
        apply_schema(df.selectExpr("id", "1.5D AS code"), schema).collect()


def test_year_bounds_and_labels(spark):
    from tidemark.functions.text import format_label
    from tidemark.functions.time import year_bounds

    lo, hi = year_bounds(F.lit("2023-06-15 10:00:00").cast("timestamp_ntz"), 1, 1)
    r = spark.range(1).select(lo.alias("lo"), hi.alias("hi"), format_label("description %d", F.lit(42)).alias("d")).first()
    assert (r["lo"], r["hi"], r["d"]) == (dt.datetime(2022, 1, 1), dt.datetime(2025, 1, 1), "description 42")
