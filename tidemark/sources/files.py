"""File formats a lake or landing zone may hold, read with a declared schema.

Every format round-trips the source rows exactly: text formats keep
microseconds through an explicit time pattern, keep surrounding blanks, spell
infinities the way they are written, and tell empty strings from nulls.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, StructType

NTZ_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Reader and writer options per format.
FORMAT_OPTIONS: dict[str, dict[str, str]] = {
    "parquet": {},
    "orc": {},
    "json": {"timestampNTZFormat": NTZ_TEXT, "ignoreNullFields": "false", "allowNonNumericNumbers": "true"},
    "csv": {
        "header": "true", "timestampNTZFormat": NTZ_TEXT, "multiLine": "true", "escape": '"',
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
        "positiveInf": "Infinity", "negativeInf": "-Infinity", "nanValue": "NaN",
        # Nulls are written as \N, so an empty string stays distinguishable (as "").
        "nullValue": "\\N",
    },
    "xml": {
        "rowTag": "row", "timestampNTZFormat": NTZ_TEXT, "ignoreSurroundingSpaces": "false",
    },
    "avro": {},
}
TEXT_FORMATS = ("json", "csv", "xml")
DESIGN_FORMATS = ["parquet", "orc", "json", "csv", "xml", "avro"]


def write_format(df: DataFrame, path: str, fmt: str) -> None:
    options = {**FORMAT_OPTIONS[fmt], **({"compression": "gzip"} if fmt in TEXT_FORMATS else {})}
    df.write.format(fmt).options(**options).mode("errorifexists").save(path)


def read_format(spark: SparkSession, path: str, fmt: str, schema: str) -> DataFrame:
    """Read ``path`` as ``fmt`` with the schema declared, never inferred."""
    return spark.read.format(fmt).options(**FORMAT_OPTIONS[fmt]).schema(schema).load(path)


def format_available(spark: SparkSession, fmt: str) -> bool:
    """Whether a data source for ``fmt`` is on the classpath (Avro ships as a separate module)."""
    try:
        spark.read.format(fmt).schema("x int").load("/nonexistent-tidemark-probe")
    except Exception as e:
        return "Failed to find data source" not in str(e) and "DATA_SOURCE_NOT_FOUND" not in str(e)
    return True


def _digests(df: DataFrame) -> list[Column]:
    """128 bits that stand for a row; nulls are told apart by a flag, as hashes pass over them."""
    values = [x for c in df.columns for x in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
    return [F.xxhash64(F.lit(salt), *values).alias(f"d{salt}") for salt in (1, 2)]


def multiset_difference(a: DataFrame, b: DataFrame) -> int:
    """Rows in ``a`` not matched in ``b`` plus rows of ``b`` not matched in ``a`` (copies counted).

    Both have the same column types.  Only digests of the rows are shuffled, once.
    """
    sides = a.select(*_digests(a), F.lit(1).alias("n")).union(b.select(*_digests(b), F.lit(-1)))
    return sides.groupBy("d1", "d2").agg(F.abs(F.sum("n")).alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def strict_cast(value: Column, old: DataType, new: DataType) -> tuple[Column, Column]:
    """``value`` as type ``new``, and whether that type can't hold it."""
    cast = value.try_cast(new)
    misfit = value.isNotNull() & cast.isNull()
    if isinstance(old, FractionalType) and isinstance(new, IntegralType):
        misfit = misfit | F.coalesce(cast.cast(old) != value, F.lit(False))
    return cast, misfit


def apply_schema(df: DataFrame, schema_json: str) -> DataFrame:
    """``df`` with the columns that a schema in Spark's JSON form declares, in its order and types.

    A value that can't take its type fails the query that reads it.
    """
    out, types = [], {f.name: f.dataType for f in df.schema.fields}
    for field in StructType.fromJson(json.loads(schema_json)).fields:
        cast, misfit = strict_cast(F.col(field.name), types[field.name], field.dataType)
        message = F.concat(F.lit(f"{field.name} can't be {field.dataType.simpleString()}: "), F.col(field.name).cast("string"))
        out.append(F.when(misfit, F.raise_error(message).cast(field.dataType)).otherwise(cast).alias(field.name))
    return df.select(*out)
