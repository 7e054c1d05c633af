"""Jobs that write lake folders and publish them as catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.windows import project_with_date, window_filter
from tidemark.plans import capture as CP
from tidemark.session import new_run_dir
from tidemark.sinks import catalog as K
from tidemark.sinks import lake
from tidemark.sources.tables import SOURCE_COLUMNS, read_table

LAKE_SCHEMA = (
    "id string, code bigint, option string, description string, value double, rate double, "
    "created_at timestamp_ntz, updated_at timestamp_ntz, status boolean, date date"
)


def partitioned_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two gzip appends to one date-partitioned folder (October, then 2023-10-31 to November); read back."""
    path = f"{new_run_dir(spark, 'partitioned_append')}/lake"
    rows = project_with_date(read_table(spark, tables_dir, "source_rows"), SOURCE_COLUMNS, "updated_at")
    lake.partitioned_append(window_filter(rows, "updated_at", "2023-10-01 00:00:00", "2023-11-01 00:00:00"), path, ["date"])
    lake.partitioned_append(window_filter(rows, "updated_at", "2023-10-31 00:00:00", "2023-12-01 00:00:00"), path, ["date"])
    return lake.read_lake(spark, path, LAKE_SCHEMA)


def _publish(spark: SparkSession, tables_dir: str, name: str, register_all: bool = True) -> tuple[str, str]:
    """Write the source rows with an update time into a date-partitioned folder and declare a table over it."""
    run = new_run_dir(spark, name)
    path = f"{run}/source_lake"
    rows = read_table(spark, tables_dir, "source_rows").where(F.col("updated_at").isNotNull())
    lake.partitioned_append(project_with_date(rows, SOURCE_COLUMNS, "updated_at"), path, ["date"])
    db = K.create_database(spark, f"{run}/catalog")
    table = f"{db}.source_lake"
    K.external_table(spark, table, K.SOURCE_LAKE_COLUMNS, [("date", "date")], path)
    if spark.table(table).limit(1).count() != 0:
        raise RuntimeError("a declared table must return nothing before its partitions are registered")
    if register_all:
        K.recover_partitions(spark, table)
    return db, table


def lake_table_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declare an external table over a lake folder, register every partition, count rows per partition."""
    _, table = _publish(spark, tables_dir, "lake_table_publish")
    return K.rows_per_partition(spark, table, "date")


def table_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the published lake table, counted through SQL."""
    _, table = _publish(spark, tables_dir, "table_row_count")
    return spark.sql(f"SELECT count(*) AS row_count FROM {table}")


def list_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions registered for the published lake table, as ``date=YYYY-MM-DD``."""
    _, table = _publish(spark, tables_dir, "list_partitions")
    return K.list_partitions(spark, table).select(F.col("partition").alias("partition"))


def add_partitions(spark: SparkSession, tables_dir: str,
                   dates: tuple[str, ...] = ("2023-11-01", "2023-11-02", "2023-11-01", "2023-12-25")) -> DataFrame:
    """Register only the named dates (one repeated, one without data) and count what each holds."""
    _, table = _publish(spark, tables_dir, "add_partitions", register_all=False)
    K.add_partitions(spark, table, [{"date": d} for d in dates])
    registered = K.list_partitions(spark, table).select(
        F.to_date(F.regexp_extract("partition", r"^date=(.*)$", 1)).alias("date")
    )
    counts = K.rows_per_partition(spark, table, "date")
    return registered.join(counts, "date", "left").select(
        "date", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count")
    )


SNAPSHOT_SCHEMA = "id bigint, name string, type string, metadata string, extraction_date date"


def _snapshots(spark: SparkSession, tables_dir: str, path: str,
               dates: tuple[str, ...] = ("2023-11-01", "2023-11-01", "2023-11-02")) -> DataFrame:
    table = read_table(spark, tables_dir, "data_sources")
    for d in dates:
        _, rows = CP.extract_changes(table, d, d, d)
        CP.snapshot_write(rows, path, d)
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)


def full_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot a table without a time column three times (one date repeated); each date replaced whole."""
    path = f"{new_run_dir(spark, 'full_snapshot')}/snapshots"
    return _snapshots(spark, tables_dir, path).select("extraction_date", "id", "name", "type", "metadata")


def describe_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns, types and partition flags of the tables in a fresh catalog database."""
    db, _ = _publish(spark, tables_dir, "describe_tables")
    snap_path = f"{new_run_dir(spark, 'describe_snapshots')}/snapshots"
    _snapshots(spark, tables_dir, snap_path)
    K.external_table(spark, f"{db}.source_snapshots",
                     [("id", "bigint"), ("name", "string"), ("type", "string"), ("metadata", "string")],
                     [("extraction_date", "date")], snap_path)
    K.recover_partitions(spark, f"{db}.source_snapshots")
    return K.describe_tables(spark, db)


def retroactive_capture(spark: SparkSession, tables_dir: str, as_of: str = "2023-11-15 12:00:00") -> DataFrame:
    """Re-read rows by creation time in three tiers; each tier's capture replaces its previous one."""
    path = f"{new_run_dir(spark, 'retroactive_capture')}/capture"
    rows = read_table(spark, tables_dir, "source_rows").select(*SOURCE_COLUMNS)
    tiers = CP.retroactive_tiers(rows, as_of)
    for _ in range(2):
        CP.capture_write(tiers, path)
    schema = ", ".join(LAKE_SCHEMA.split(", ")[:-1]) + ", tier string"
    return spark.read.schema(schema).parquet(path).select("tier", *SOURCE_COLUMNS)


def extract_changes(spark: SparkSession, tables_dir: str, start: str = "2023-11-01 00:00:00",
                    end: str = "2023-11-02 00:00:00", as_of: str = "2023-11-02 00:00:00") -> DataFrame:
    """Row counts one window extracts from three inputs, each in the mode its columns allow."""
    rows = read_table(spark, tables_dir, "source_rows")
    inputs = {
        "updated": rows,
        "created": rows.drop("updated_at"),
        "no_time": read_table(spark, tables_dir, "data_sources"),
    }
    out = []
    for name, df in inputs.items():
        mode, picked = CP.extract_changes(df, start, end, as_of)
        out.append((name, mode, picked.count()))
    return spark.createDataFrame(out, "input_name string, mode string, extracted_rows bigint")
