"""JSON columns of the control tables: typed reads and builds.

Control rows keep settings as JSON text (ledger metadata, load metrics,
storage and query settings).  They are parsed once, with a declared schema,
at the boundary; later steps work with typed columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LEDGER_METADATA_SCHEMA = (
    "parameters struct<datetime: struct<start: string, end: string>, "
    "prefix_path: string, storage_path: string>"
)
LOAD_METRICS_SCHEMA = "extracted_rows bigint, extraction_time double, load_time double"
SOURCE_METADATA_SCHEMA = (
    "dbms string, dsn struct<host: string, port: string, dbname: string>, "
    "maximum_number_of_parallel_connections string"
)
OBJECT_METADATA_SCHEMA = "array_size int, query string, partition_by array<string>"


def json_object_keys(doc: Column | str, *keys: str) -> Column:
    """Keys of the JSON object found at ``keys``, in stored order."""
    inner = F.get_json_object(doc, "$." + ".".join(keys)) if keys else doc
    return F.json_object_keys(inner)


def json_build(**fields: Column) -> Column:
    """Build a JSON object from named columns, writing nulls instead of omitting them."""
    return F.to_json(
        F.struct(*[c.alias(k) for k, c in fields.items()]),
        {"ignoreNullFields": "false"},
    )
