"""Jobs without a SQL statement, checked against brute force or exact round trips."""

import json
import os

import pytest
from tidemark.jobs import registry, sql
from tidemark.sources.tables import read_table


def test_config_diff_matches_python(spark, sf001):
    from tests.test_registry import _read_time

    got = {r["name"]: (r["status"], r["changed"]) for r in registry.config_diff(spark, sf001).collect()}
    reg = {r["name"]: r for r in read_table(spark, sf001, "extraction_objects").collect()}
    latest = {}
    for d in read_table(spark, sf001, "config_documents").collect():
        for i, o in enumerate(d["objects"] or []):
            key = (d["submitted_at"], d["submission_id"], i)
            if o["name"] is not None and (o["name"] not in latest or key > latest[o["name"]][0]):
                latest[o["name"]] = (key, o)
    assert set(got) == set(latest)
    for name, (_, o) in latest.items():
        start, ok1 = _read_time(o["extraction_start"])
        end, ok2 = _read_time(o["extraction_end"])
        if name not in reg:
            assert got[name] == ("new", [])
            continue
        if not (ok1 and ok2):
            assert got[name] == ("invalid", [])
            continue
        r = reg[name]
        st = o["storage"]
        sub_storage = None if st is None else (st["uri_scheme"], st["bucket"], sorted((kv["key"], kv["value"]) for kv in st["object_path"] or []))
        rs = json.loads(r["storage"])
        reg_storage = (rs.get("uri_scheme"), rs.get("bucket"), sorted((rs.get("object_path") or {}).items()))
        md = o["metadata"].asDict(recursive=True) if o["metadata"] is not None else None
        rm = json.loads(r["metadata"])
        changed = sorted(k for k, a, b in [
            ("extraction_start", start, r["extraction_start"]), ("extraction_end", end, r["extraction_end"]),
            ("extraction_interval", o["extraction_interval"], r["extraction_interval"]),
            ("extraction_period", o["extraction_period"], r["extraction_period"]),
            ("extraction_timezone", o["extraction_timezone"], r["extraction_timezone"]),
            ("number_of_extraction_attempts", o["number_of_extraction_attempts"], r["number_of_extraction_attempts"]),
            ("data_file_format", o["data_file_format"], r["data_file_format"]),
            ("data_file_schema", o["data_file_schema"] or None, r["data_file_schema"] or None),
            ("storage", sub_storage, reg_storage),
            ("metadata", None if md is None else (md["array_size"], md["query"], md["partition_by"]),
             (rm.get("array_size"), rm.get("query"), rm.get("partition_by"))),
        ] if a != b)
        assert got[name] == (("changed", changed) if changed else ("unchanged", [])), name
