"""Repeatable synthetic source rows of the sample shape, for load tests.

Every value is a function of (seed, column, code) through a 64-bit hash, so
the same seed and row count give the same table however it is partitioned.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import format_label
from tidemark.functions.time import micros_to_ntz, ntz_micros

# Creation times are uniform over [2022-01-01, 2025-01-01).
TIME_FROM, TIME_TO = "2022-01-01 00:00:00", "2025-01-01 00:00:00"


def uniform(seed: int, column: str, key: Column) -> Column:
    """A draw uniform on [0, 1) from 53 hash bits."""
    h = F.xxhash64(F.lit(seed), F.lit(column), key)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def normal(seed: int, column: str, key: Column, mean: float, sd: float) -> Column:
    """A normal draw by the Box-Muller transform of two uniform draws."""
    u1 = F.lit(1.0) - uniform(seed, column + ":1", key)
    u2 = uniform(seed, column + ":2", key)
    return F.lit(mean) + F.lit(sd) * F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def uuid4(seed: int, key: Column) -> Column:
    """Lower-case text of a random version-4 UUID."""
    a = F.lower(F.lpad(F.hex(F.xxhash64(F.lit(seed), F.lit("uuid:hi"), key)), 16, "0"))
    b = F.lower(F.lpad(F.hex(F.xxhash64(F.lit(seed), F.lit("uuid:lo"), key)), 16, "0"))
    variant = F.substring(F.lit("89ab"), (F.xxhash64(F.lit(seed), F.lit("uuid:v"), key) % 4 + 4) % 4 + 1, 1)
    return F.concat_ws(
        "-", F.substring(a, 1, 8), F.substring(a, 9, 4), F.concat(F.lit("4"), F.substring(a, 14, 3)),
        F.concat(variant, F.substring(b, 2, 3)), F.substring(b, 5, 12),
    )


def synthetic_source(spark: SparkSession, n: int, seed: int = 0) -> DataFrame:
    """``n`` rows with code 0..n-1 and the sample distributions."""
    code = F.col("id")
    lo = F.lit(TIME_FROM).cast("timestamp_ntz")
    hi = F.lit(TIME_TO).cast("timestamp_ntz")
    span = ntz_micros(hi) - ntz_micros(lo)
    created = micros_to_ntz(ntz_micros(lo) + F.floor(uniform(seed, "created_at", code) * span).cast("bigint"))
    rows = spark.range(n).select(
        uuid4(seed, code).alias("id"),
        code.cast("int").alias("code"),
        F.concat(F.lit("option "), (F.floor(uniform(seed, "option", code) * 5) + 1).cast("int").cast("string")).alias("option"),
        format_label("description %d", code).alias("description"),
        normal(seed, "value", code, 400.0, 50.0).alias("value"),
        uniform(seed, "rate", code).alias("rate"),
        created.alias("created_at"),
        (uniform(seed, "status", code) < 0.5).alias("status"),
    )
    return rows.select(
        "id", "code", "option", "description", "value", "rate", "created_at",
        F.col("created_at").alias("updated_at"), "status", F.to_date("created_at").alias("date"),
    )
