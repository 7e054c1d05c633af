"""Registry upserts against a sequential Python model that applies documents one by one."""

import datetime as dt
import json
import os
import re

import pytest

from tests.conftest import data_root
from tidemark.operators import registry as R
from tidemark.sources.tables import read_table

_TIME = re.compile(r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?$")


def _read_time(text):
    if text is None:
        return None, True
    if not _TIME.match(text):
        return None, False
    try:
        return dt.datetime.fromisoformat(text.replace("T", " ") if " " in text or "T" in text else text + " 00:00:00"), True
    except ValueError:
        return None, False


def _docs(spark, tables):
    docs = read_table(spark, tables, "config_documents").collect()
    return sorted(docs, key=lambda d: (d["submitted_at"], d["submission_id"]))


def model_sources(spark, tables):
    reg = {r["name"]: dict(id=r["id"], type=r["type"], meta=json.loads(r["metadata"])) for r in
           read_table(spark, tables, "data_sources").collect()}
    for d in _docs(spark, tables):
        meta = d["metadata"].asDict(recursive=True) if d["metadata"] is not None else {}
        if d["name"] in reg:
            reg[d["name"]]["meta"] = meta
        elif d["type"] is not None:
            reg[d["name"]] = dict(id=None, type=d["type"], meta=meta)
    return reg


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upsert_sources_matches_sequential_model(spark, scale):
    tables = os.path.join(data_root(), scale)
    got = R.source_registry_view(R.upsert_sources(read_table(spark, tables, "data_sources"),
                                                  read_table(spark, tables, "config_documents"))).collect()
    model = model_sources(spark, tables)
    assert sorted(r["name"] for r in got) == sorted(model)
    assert len({r["id"] for r in got}) == len(got)
    for r in got:
        m = model[r["name"]]
        if m["id"] is not None:
            assert r["id"] == m["id"]
        dsn = (m["meta"] or {}).get("dsn") or {}
        assert (r["type"], r["dbms"], r["host"], r["port"], r["dbname"], r["max_connections"]) == (
            m["type"], m["meta"].get("dbms"), dsn.get("host"), dsn.get("port"), dsn.get("dbname"),
            m["meta"].get("maximum_number_of_parallel_connections"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upsert_objects_matches_sequential_model(spark, scale):
    tables = os.path.join(data_root(), scale)
    sources = R.upsert_sources(read_table(spark, tables, "data_sources"), read_table(spark, tables, "config_documents"))
    objects = R.upsert_objects(read_table(spark, tables, "extraction_objects"), sources,
                               read_table(spark, tables, "config_documents"))
    got = {r["name"]: r for r in R.object_registry_view(objects, sources).collect()}
    source_ids = {r["name"]: r["id"] for r in sources.collect()}
    reg = {r["name"]: dict(id=r["id"], src=r["data_source_id"], start=r["extraction_start"], end=r["extraction_end"],
                           interval=r["extraction_interval"], query=json.loads(r["metadata"])["query"])
           for r in read_table(spark, tables, "extraction_objects").collect()}
    for d in _docs(spark, tables):
        if d["name"] not in source_ids:
            continue
        for o in d["objects"] or []:
            start, ok1 = _read_time(o["extraction_start"])
            end, ok2 = _read_time(o["extraction_end"])
            if not (ok1 and ok2):
                continue
            entry = reg.setdefault(o["name"], dict(id=None, src=source_ids[d["name"]]))
            entry.update(start=start, end=end, interval=o["extraction_interval"],
                         query=o["metadata"]["query"] if o["metadata"] else None)
    assert sorted(got) == sorted(reg)
    assert len({r["id"] for r in got.values()}) == len(got)
    by_id = {v: k for k, v in source_ids.items()}
    for name, m in reg.items():
        r = got[name]
        if m["id"] is not None:
            assert r["id"] == m["id"]
        assert r["source_name"] == by_id.get(m["src"], r["source_name"])
        assert (r["extraction_start"], r["extraction_end"], r["extraction_interval"], r["query"]) == (
            m["start"], m["end"], m["interval"], m["query"])


def test_upserts_are_idempotent(spark, sf001):
    config = read_table(spark, sf001, "config_documents")
    s1 = R.upsert_sources(read_table(spark, sf001, "data_sources"), config)
    s2 = R.upsert_sources(s1, config)
    assert sorted(map(tuple, s1.collect())) == sorted(map(tuple, s2.collect()))
    o1 = R.upsert_objects(read_table(spark, sf001, "extraction_objects"), s1, config)
    o2 = R.upsert_objects(o1, s2, config)
    assert sorted(map(tuple, o1.collect())) == sorted(map(tuple, o2.collect()))


def test_config_validation_reasons(spark):
    # Made up for the test: one document with one good and several bad object elements.
    schema = read_table(spark, os.path.join(data_root(), "sf0.01"), "config_documents").schema
    good = dict(name="ok", extraction_start="2023-10-01", extraction_end="2023-10-02T00:00:00", extraction_interval=60,
                extraction_period=0, extraction_timezone="America/New_York", number_of_extraction_attempts=0,
                data_file_format="parquet", data_file_schema="", storage=None, metadata=None)
    bad = dict(good, name="", extraction_start="2023-13-01", extraction_end=None, extraction_interval=0,
               extraction_period=-1, extraction_timezone="utc", number_of_extraction_attempts=None)
    later = dict(good, name="x", extraction_start="2023-10-05 00:00:00", extraction_end="2023-10-01 00:00:00")
    doc = (1, dt.datetime(2023, 9, 1), "src", "Database", None, [good, bad, later])
    got = {r["object_index"]: r["reasons"] for r in R.config_validation(spark.createDataFrame([doc, doc], schema)).collect()}
    assert got[0] == ["bad_type"]
    assert got[1] == sorted(["bad_type", "bad_name", "bad_start", "bad_end", "bad_interval", "bad_period",
                             "bad_attempts", "bad_zone"])
    assert got[2] == ["bad_type", "end_before_start"]
