"""Text and times that break plain patterns: line ends within lines, marks, repeated hours, cut answers."""

import json

from tidemark.functions.time import hour_start
from tidemark.operators.delimited import parse_lines, valid_rows
from tidemark.operators.endpoints import endpoint_records, latest_answers
from tidemark.operators.logs import log_entries


def test_messages_are_kept_as_written(spark):
    # Made up for the test: endings and separators that patterns treat as line ends.
    for message in ("cut\r", "next\u0085line", "a\u2028b", "x\r\r"):
        line = f"23/11/01 10:00:00 ERROR job.loader: {message}"
        df = spark.createDataFrame([("f", 1, line)], "file_path string, line_no bigint, line string")
        assert [r.message for r in log_entries(df).collect()] == [message]


def test_delimited_lines_lose_one_carriage_return(spark):
    # Made up for the test.
    lines = {"1;a\r": (1, "a"), "2;b\r\r": (2, "b\r"), "3\r;c": None, "4;d\uffff;": None, "5;e\uffff": (5, "e\uffff")}
    df = spark.createDataFrame([("f", i + 2, x) for i, x in enumerate(lines)], "file_path string, line_no bigint, line string")
    got = {r.line_no: (r.code, r.description) for r in valid_rows(parse_lines(df)).collect()}
    assert got == {i + 2: want for i, want in enumerate(lines.values()) if want}


def test_hours_that_a_time_zone_repeats(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT timestamp_ntz'2023-11-05 01:50:00.5' AS a, timestamp_ntz'2023-03-12 02:10:00' AS b")
        got = df.select(hour_start("a").cast("string"), hour_start("b").cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(got) == ("2023-11-05 01:00:00", "2023-03-12 02:00:00")


def test_latest_complete_answer_of_each_window_counts(spark):
    # Made up for the test: answers of an endpoint that fails, is cut off and is read again.
    def body(*records):
        return json.dumps({"records": [dict(zip(("id", "name", "rate", "updated_at"), r)) for r in records]})

    first, later = body((1, "a", 1.5, "2023-11-01T00:00:01")), body((1, "a", "2.5", "2023-11-01 00:00:01"), (2, None, "x", "2023-02-30"), (2, None, "x", "2023-02-30"), (None, "n", 1, None))
    answers = [(1, 7, "r", 0, 200, first), (2, 7, "r", 1, 200, later), (2, 7, "r", 1, 200, later), (3, 7, "r", 2, 200, later[:40]), (4, 7, "r", 3, 500, "<html>"),
               (5, 7, "r", 4, 200, '{"error": "busy"}'), (6, 7, "s", 0, 200, first), (7, 7, "s", 1, 200, body()), (8, 8, "r", 0, 200, first), (9, 9, "r", 0, None, None)]
    responses = spark.createDataFrame(answers, "response_id bigint, data_source_id bigint, resource string, m int, status_code int, body string").selectExpr(
        "*", "timestamp_ntz'2023-11-01' AS window_start", "timestamp_ntz'2023-11-02' AS window_end", "timestamp_ntz'2023-11-02' + make_dt_interval(0, 0, m) AS requested_at")
    sources = spark.createDataFrame([(7, "endpoint"), (8, "file")], "id bigint, type string")
    got = endpoint_records(latest_answers(responses, sources)).collect()
    assert sorted((r.resource, str(r.id), r.rate, r.problem) for r in got) == [("r", "1", 2.5, None), ("r", "2", None, "unreadable rate"), ("r", "None", 1.0, "no id")]


def test_differing_rows_are_counted_without_shuffling_them(spark):
    from tidemark.sources.files import multiset_difference

    nan, schema = float("nan"), "x string, y string, z double"
    a = [("a", None, 1.0), (None, "a", 1.0), ("b", "b", nan), ("c", "c", 0.0), ("d", "", None), ("d", "", None), ("long " * 200, "e", 1.0)]
    b = [("a", None, 1.0), ("a", None, 1.0), ("b", "b", nan), ("c", "c", -0.0), ("d", "", None), ("d", None, None)]
    left, right = spark.createDataFrame(a, schema), spark.createDataFrame(b, schema)
    assert multiset_difference(left, right) == left.exceptAll(right).count() + right.exceptAll(left).count() == 5
    assert multiset_difference(left, left) == multiset_difference(left.limit(0), right.limit(0)) == 0
