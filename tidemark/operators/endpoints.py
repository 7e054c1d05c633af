"""Records in the recorded answers of HTTP endpoint sources.

A source is asked for a resource and a time window.  Requests fail and are
repeated, and a window may be read again later with more records, so the
latest complete answer for a window counts and replaces all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REQUEST = ["data_source_id", "resource", "window_start", "window_end"]
BODY_SCHEMA = "records array<struct<id: string, name: string, rate: string, updated_at: string>>"


def latest_answers(responses: DataFrame, sources: DataFrame) -> DataFrame:
    """The latest complete answer of each endpoint source per resource and window, its ``records`` parsed.

    An answer is complete if its status is 200 and its body is whole JSON with a list of records, also an empty one.
    """
    endpoints = sources.where("type = 'endpoint'").select(F.col("id").alias("data_source_id"))
    parsed = responses.where("status_code = 200").join(endpoints, "data_source_id", "left_semi").withColumn(
        "records", F.from_json("body", BODY_SCHEMA)["records"]).where("records IS NOT NULL")
    return parsed.groupBy(*REQUEST).agg(F.max_by("records", F.struct("requested_at", "response_id")).alias("records"))


def endpoint_records(answers: DataFrame) -> DataFrame:
    """One typed row per distinct record of ``answers``: the request, id, name, rate and updated_at.

    A rate or time that can't be read is null.  ``problem`` says what is wrong with a record, null if nothing is;
    one without an id can't be loaded.
    """
    r = F.col("r")
    typed = answers.select(*REQUEST, F.explode(F.array_distinct("records")).alias("r")).select(
        *REQUEST, r["id"].alias("id"), r["name"].alias("name"), r["rate"].try_cast("double").alias("rate"),
        r["updated_at"].try_cast("timestamp_ntz").alias("updated_at"),
        F.when(r["id"].isNull(), "no id").when(r["rate"].isNotNull() & r["rate"].try_cast("double").isNull(), "unreadable rate")
        .when(r["updated_at"].isNotNull() & r["updated_at"].try_cast("timestamp_ntz").isNull(), "unreadable time").alias("problem"))
    return typed.distinct()
