"""Source and object registries: flattening submitted configuration, validation and upserts.

Configuration arrives as documents, one per source, each with an array of
extraction objects.  Registries are plain tables keyed by ``name``; an upsert
is a pure function from the old registry and the submitted documents to the
new registry.  Submissions apply in order of ``submitted_at``, then
``submission_id``, then array position, so "last one wins" is an aggregate
(``max_by``) rather than a loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.json import OBJECT_METADATA_SCHEMA, SOURCE_METADATA_SCHEMA
from tidemark.functions.time import is_iana_zone, parse_config_time
from tidemark.operators.numbering import number_rows
from tidemark.session import broadcast_if_small

OBJECT_SETTINGS = [
    "extraction_start", "extraction_end", "extraction_interval", "extraction_period",
    "extraction_timezone", "number_of_extraction_attempts", "data_file_format",
    "data_file_schema", "storage", "metadata",
]
SOURCE_TYPES = ["database", "file", "endpoint"]


def _blank_to_null(c: Column) -> Column:
    return F.when(c.isNull() | (c == F.lit("")), F.lit(None).cast("string")).otherwise(c)


def submitted_objects(config: DataFrame) -> DataFrame:
    """One row per object element with its document context (raw nested settings kept)."""
    return config.select(
        "submission_id", "submitted_at",
        F.col("name").alias("source_name"), F.col("type").alias("source_type"),
        F.posexplode("objects").alias("object_index", "o"),
    )


def flatten_config(config: DataFrame) -> DataFrame:
    """One row per submitted object with its settings as columns, times still as text."""
    e = submitted_objects(config)
    o = F.col("o")
    return e.select(
        "submission_id",
        F.col("object_index").cast("int").alias("object_index"),
        "source_name", "source_type",
        o["name"].alias("object_name"),
        o["extraction_start"].alias("extraction_start"),
        o["extraction_end"].alias("extraction_end"),
        o["extraction_interval"].alias("extraction_interval"),
        o["extraction_period"].alias("extraction_period"),
        o["extraction_timezone"].alias("extraction_timezone"),
        o["number_of_extraction_attempts"].alias("number_of_extraction_attempts"),
        o["data_file_format"].alias("data_file_format"),
        _blank_to_null(o["data_file_schema"]).alias("data_file_schema"),
        o["storage"]["uri_scheme"].alias("uri_scheme"),
        o["storage"]["bucket"].alias("bucket"),
        F.transform(o["storage"]["object_path"], lambda kv: kv["key"]).alias("object_path"),
        o["metadata"]["query"].alias("query"),
        o["metadata"]["array_size"].alias("array_size"),
        o["metadata"]["partition_by"].alias("partition_by"),
    )


def resolve_source_ids(config: DataFrame, sources: DataFrame) -> DataFrame:
    """Registry id of each submitted object's source, matched by exact name; unknown sources drop."""
    e = submitted_objects(config)
    s = sources.select(F.col("name").alias("source_name"), F.col("id").alias("data_source_id"))
    return e.join(broadcast_if_small(s), "source_name").select(
        "submission_id", F.col("object_index").cast("int").alias("object_index"),
        F.col("o.name").alias("object_name"), "data_source_id",
    )


def _order_key() -> Column:
    return F.struct("submitted_at", "submission_id")


def upsert_sources(sources: DataFrame, config: DataFrame) -> DataFrame:
    """Merge submitted sources into the registry by exact name.

    A new name is added (new id) with the type of its first submission that has
    a type; a registered name keeps id and type.  Either way the metadata is the
    latest submission's, a null metadata clearing every field.  Nothing is deleted.
    Output keeps the raw registry shape: ``id, name, type, metadata`` (JSON text).
    """
    subs = config.select("name", "type", "metadata", "submitted_at", "submission_id")
    per_name = subs.groupBy("name").agg(
        F.max_by(F.struct(F.col("metadata").alias("m")), _order_key()).alias("_last"),
        F.min(F.when(F.col("type").isNotNull(), F.struct("submitted_at", "submission_id", "type"))).alias("_first"),
    )
    cur = sources.select("id", "name", "type", "metadata")
    j = cur.join(per_name, "name", "full_outer")
    submitted_meta = F.to_json(F.col("_last.m"))
    existing = j.where(F.col("id").isNotNull()).select(
        "id", "name", "type",
        F.when(F.col("_last").isNull(), F.col("metadata"))
        .otherwise(F.coalesce(submitted_meta, F.lit("{}")))
        .alias("metadata"),
    )
    fresh = j.where(F.col("id").isNull() & F.col("_first").isNotNull()).select(
        "name", F.col("_first.type").alias("type"), F.coalesce(submitted_meta, F.lit("{}")).alias("metadata"),
        F.col("_first.submitted_at").alias("_at"), F.col("_first.submission_id").alias("_sid"),
    )
    base = sources.agg(F.max("id")).first()[0] or 0
    fresh = number_rows(fresh, ["_at", "_sid", "name"], "id", start=base + 1).select("id", "name", "type", "metadata")
    return existing.unionByName(fresh)


def source_registry_view(sources: DataFrame) -> DataFrame:
    """Registry rows with the connection metadata fields as columns."""
    m = F.from_json("metadata", SOURCE_METADATA_SCHEMA)
    return sources.select(
        "id", "name", "type",
        m["dbms"].alias("dbms"), m["dsn"]["host"].alias("host"), m["dsn"]["port"].alias("port"),
        m["dsn"]["dbname"].alias("dbname"), m["maximum_number_of_parallel_connections"].alias("max_connections"),
    )


def _submitted_storage_json(o: Column) -> Column:
    st = o["storage"]
    return F.when(
        st.isNotNull(),
        F.to_json(
            F.struct(
                st["uri_scheme"].alias("uri_scheme"),
                st["bucket"].alias("bucket"),
                F.map_from_entries(st["object_path"]).alias("object_path"),
            ),
            {"ignoreNullFields": "false"},
        ),
    )


def _submitted_metadata_json(o: Column) -> Column:
    return F.when(o["metadata"].isNotNull(), F.to_json(o["metadata"], {"ignoreNullFields": "false"}))


def valid_object_elements(config: DataFrame, sources: DataFrame, skip: DataFrame | None = None) -> DataFrame:
    """Submitted object elements that can be applied: readable times and a registered source.

    Returns the settings in the raw registry shape (times typed, storage and
    metadata as JSON text) with the ordering columns.  Elements listed in
    ``skip`` (``submission_id``, ``object_index``) are left out.
    """
    e = submitted_objects(config)
    if skip is not None:
        e = e.join(skip.select("submission_id", "object_index").distinct(), ["submission_id", "object_index"], "left_anti")
    o = F.col("o")
    start, end = parse_config_time(o["extraction_start"]), parse_config_time(o["extraction_end"])
    readable = (o["extraction_start"].isNull() | start.isNotNull()) & (o["extraction_end"].isNull() | end.isNotNull())
    s = sources.select(F.col("name").alias("source_name"), F.col("id").alias("data_source_id"))
    return (
        e.where(readable)
        .join(broadcast_if_small(s), "source_name")
        .select(
            "submitted_at", "submission_id", "object_index", "data_source_id",
            o["name"].alias("name"),
            start.alias("extraction_start"), end.alias("extraction_end"),
            o["extraction_interval"].alias("extraction_interval"),
            o["extraction_period"].alias("extraction_period"),
            o["extraction_timezone"].alias("extraction_timezone"),
            o["number_of_extraction_attempts"].alias("number_of_extraction_attempts"),
            o["data_file_format"].alias("data_file_format"),
            _blank_to_null(o["data_file_schema"]).alias("data_file_schema"),
            _submitted_storage_json(o).alias("storage"),
            _submitted_metadata_json(o).alias("metadata"),
        )
    )


def upsert_objects(objects: DataFrame, sources: DataFrame, config: DataFrame, skip: DataFrame | None = None) -> DataFrame:
    """Merge submitted objects into the registry by exact name (raw registry shape).

    ``sources`` must already include the merged submitted sources.  The last
    applicable element per name supplies all ten settings (nulls included); a
    new name gets a new id under the source of its first applicable element.
    """
    el = valid_object_elements(config, sources, skip)
    key = F.struct("submitted_at", "submission_id", "object_index")
    settings = F.struct(*OBJECT_SETTINGS)
    per_name = el.groupBy("name").agg(
        F.max_by(settings, key).alias("_last"),
        F.min_by(F.struct("data_source_id", "submitted_at", "submission_id", "object_index"), key).alias("_first"),
    )
    cur = objects.select("id", "data_source_id", "name", *OBJECT_SETTINGS)
    j = cur.join(per_name, "name", "full_outer")
    cols_from_last = [F.col(f"_last.{c}").alias(c) for c in OBJECT_SETTINGS]
    existing = j.where(F.col("id").isNotNull()).select(
        "id", "data_source_id", "name",
        *[F.when(F.col("_last").isNotNull(), F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c) for c in OBJECT_SETTINGS],
    )
    fresh = j.where(F.col("id").isNull()).select(
        F.col("_first.data_source_id").alias("data_source_id"), "name", *cols_from_last,
        F.col("_first.submitted_at").alias("_at"), F.col("_first.submission_id").alias("_sid"),
        F.col("_first.object_index").alias("_idx"),
    )
    base = objects.agg(F.max("id")).first()[0] or 0
    fresh = number_rows(fresh, ["_at", "_sid", "_idx", "name"], "id", start=base + 1).drop("_at", "_sid", "_idx")
    return existing.unionByName(fresh.select(*existing.columns))


def object_registry_view(objects: DataFrame, sources: DataFrame) -> DataFrame:
    """Registry rows with storage and query settings as typed columns and the source's name."""
    st = F.col("storage")
    md = F.from_json("metadata", OBJECT_METADATA_SCHEMA)
    s = sources.select(F.col("id").alias("data_source_id"), F.col("name").alias("source_name"))
    return objects.join(broadcast_if_small(s), "data_source_id", "left").select(
        "id", "source_name", "name", "extraction_start", "extraction_end", "extraction_interval",
        "extraction_period", "extraction_timezone", "number_of_extraction_attempts", "data_file_format",
        "data_file_schema",
        F.get_json_object(st, "$.uri_scheme").alias("uri_scheme"),
        F.get_json_object(st, "$.bucket").alias("bucket"),
        F.json_object_keys(F.get_json_object(st, "$.object_path")).alias("object_path"),
        md["query"].alias("query"), md["array_size"].alias("array_size"), md["partition_by"].alias("partition_by"),
    )


def config_validation(config: DataFrame) -> DataFrame:
    """Why each invalid submitted object element would be rejected (one row per element)."""
    e = submitted_objects(config)
    o = F.col("o")

    def bad_time(text: Column) -> Column:
        return text.isNull() | parse_config_time(text).isNull()

    start, end = parse_config_time(o["extraction_start"]), parse_config_time(o["extraction_end"])
    checks = [
        ("bad_type", ~F.coalesce(F.col("source_type").isin(SOURCE_TYPES), F.lit(False))),
        ("bad_zone", ~is_iana_zone(o["extraction_timezone"])),
        ("bad_interval", F.coalesce(o["extraction_interval"] <= 0, F.lit(True))),
        ("bad_period", F.coalesce(o["extraction_period"] < 0, F.lit(True))),
        ("bad_attempts", F.coalesce(o["number_of_extraction_attempts"] < 0, F.lit(True))),
        ("bad_start", bad_time(o["extraction_start"])),
        ("bad_end", bad_time(o["extraction_end"])),
        ("end_before_start", F.coalesce(end < start, F.lit(False))),
        ("bad_name", F.coalesce(o["name"] == F.lit(""), F.lit(True))),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    return (
        e.select(
            "submission_id", F.col("object_index").cast("int").alias("object_index"),
            o["name"].alias("object_name"), F.array_sort(F.array_distinct(reasons)).alias("reasons"),
        )
        .where(F.size("reasons") > 0)
        .dropDuplicates(["submission_id", "object_index"])
    )


def _storage_value(storage_json: Column) -> Column:
    s = F.from_json(storage_json, "uri_scheme string, bucket string, object_path map<string,string>")
    return F.struct(
        s["uri_scheme"].alias("uri_scheme"), s["bucket"].alias("bucket"),
        F.array_sort(F.map_entries(s["object_path"])).alias("object_path"),
    )


def _metadata_value(metadata_json: Column) -> Column:
    return F.from_json(metadata_json, OBJECT_METADATA_SCHEMA)


def config_diff(config: DataFrame, objects: DataFrame) -> DataFrame:
    """Latest submitted definition per object name against the registry: new, invalid, changed or unchanged."""
    e = submitted_objects(config)
    o = F.col("o")
    latest = e.groupBy(o["name"].alias("name")).agg(
        F.max_by(F.col("o"), F.struct("submitted_at", "submission_id", "object_index")).alias("s")
    ).where(F.col("name").isNotNull())
    s = F.col("s")
    start, end = parse_config_time(s["extraction_start"]), parse_config_time(s["extraction_end"])
    invalid = (s["extraction_start"].isNotNull() & start.isNull()) | (s["extraction_end"].isNotNull() & end.isNull())
    reg = objects.select(
        "name", *[F.col(c).alias(f"r_{c}") for c in OBJECT_SETTINGS], F.lit(True).alias("_registered")
    )
    j = latest.join(reg, "name", "left")
    sub_storage = _storage_value(_submitted_storage_json(s))
    sub_meta = _metadata_value(_submitted_metadata_json(s))
    pairs = {
        "extraction_start": (start, F.col("r_extraction_start")),
        "extraction_end": (end, F.col("r_extraction_end")),
        "extraction_interval": (s["extraction_interval"], F.col("r_extraction_interval")),
        "extraction_period": (s["extraction_period"], F.col("r_extraction_period")),
        "extraction_timezone": (s["extraction_timezone"], F.col("r_extraction_timezone")),
        "number_of_extraction_attempts": (s["number_of_extraction_attempts"], F.col("r_number_of_extraction_attempts")),
        "data_file_format": (s["data_file_format"], F.col("r_data_file_format")),
        "data_file_schema": (_blank_to_null(s["data_file_schema"]), _blank_to_null(F.col("r_data_file_schema"))),
        "storage": (sub_storage, _storage_value(F.col("r_storage"))),
        "metadata": (sub_meta, _metadata_value(F.col("r_metadata"))),
    }
    diffs = F.filter(
        F.array(*[F.when(~a.eqNullSafe(b), F.lit(k)) for k, (a, b) in sorted(pairs.items())]),
        lambda x: x.isNotNull(),
    )
    status = (
        F.when(F.col("_registered").isNull(), F.lit("new"))
        .when(invalid, F.lit("invalid"))
        .when(F.size(diffs) > 0, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    out = j.select("name", status.alias("status"), F.array_sort(diffs).alias("_diffs"))
    return out.select(
        "name", "status",
        F.when(F.col("status") == "changed", F.col("_diffs")).otherwise(F.array().cast("array<string>")).alias("changed"),
    )
