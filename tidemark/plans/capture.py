"""Extraction modes chosen by a table's columns: update-time windows, creation-time tiers, snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.windows import window_filter

# Creation-time tiers relative to as_of's day: (name, first age in days, last age in days).
RETRO_TIERS = [("today", 0, 0), ("week", 1, 6), ("month", 7, 29)]


def _age_days(as_of: str, col: str = "created_at") -> Column:
    return F.datediff(F.to_date(F.lit(as_of).cast("timestamp_ntz")), F.to_date(F.col(col)))


def retroactive_tiers(df: DataFrame, as_of: str, col: str = "created_at") -> DataFrame:
    """Rows created today so far (tier 'today'), 1-6 days before ('week') or 7-29 days before ('month')."""
    age = _age_days(as_of, col)
    before = F.col(col) < F.lit(as_of).cast("timestamp_ntz")
    tier = F.when((age == 0) & before, F.lit("today"))
    for name, lo, hi in RETRO_TIERS[1:]:
        tier = tier.when((age >= lo) & (age <= hi), F.lit(name))
    return df.withColumn("tier", tier).where(F.col("tier").isNotNull())


def extraction_mode(columns: list[str]) -> str:
    if "updated_at" in columns:
        return "update"
    if "created_at" in columns:
        return "created"
    return "snapshot"


def extract_changes(df: DataFrame, start: str, end: str, as_of: str) -> tuple[str, DataFrame]:
    """One window of changes, by update time if present, else creation-time tiers, else everything."""
    mode = extraction_mode(df.columns)
    if mode == "update":
        return mode, window_filter(df, "updated_at", start, end)
    if mode == "created":
        return mode, retroactive_tiers(df, as_of).drop("tier")
    return mode, df


def snapshot_write(df: DataFrame, path: str, extraction_date: str) -> None:
    """Write ``df`` as the snapshot of ``extraction_date``, replacing that date's partition even if ``df`` is empty."""
    df.write.mode("overwrite").parquet(f"{path}/extraction_date={extraction_date}")


def capture_write(tiers: DataFrame, path: str) -> None:
    """Write the rows of each tier, replacing its previous capture even if the tier is empty now."""
    for tier, *_ in RETRO_TIERS:
        (tiers.where(F.col("tier") == tier).drop("tier").write.mode("overwrite")
         .option("compression", "gzip").parquet(f"{path}/tier={tier}"))
