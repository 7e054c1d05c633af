"""Upkeep of lake tables: merging small files, erasing records, repairing against the source, upgrading types.

Each job finds the partitions that need work, writes only these anew and
switches the table to them (:mod:`tidemark.sinks.tables`), so partitions that
need none keep their files, a stop leaves every partition old or new, and
running a job again changes nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import cut_lineage
from tidemark.sinks.tables import LakeTable
from tidemark.sources.files import strict_cast

FILE_BYTES = 128 * 1024 * 1024


def _join_partitions(rows: DataFrame, found: DataFrame, levels: list[str], how: str) -> DataFrame:
    """Join on the partition columns, null equal to null; ``found`` keeps its other columns only."""
    renamed = found.withColumnsRenamed({c: f"_{c}" for c in levels})
    return rows.join(renamed, reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in levels]), how).drop(*[f"_{c}" for c in levels])


def _names(found: DataFrame, table: LakeTable) -> list[str]:
    """The partitions in ``found`` as the catalog lists them, one name per partition."""
    listed = table.spark.sql(f"SHOW PARTITIONS {table.name}")
    levels = [F.url_decode(F.replace(F.regexp_extract("partition", f"(?:^|/){c}=([^/]*)", 1), F.lit("+"), F.lit("%2B"))) for c in table.partition_by]
    types = {f.name: f.dataType for f in table.rows().schema.fields}
    typed = [F.when(v != "__HIVE_DEFAULT_PARTITION__", v).cast(types[c]).alias(c) for v, c in zip(levels, table.partition_by)]
    return [r.partition for r in _join_partitions(listed.select("partition", *typed), found, table.partition_by, "left_semi").collect()]


def partition_files(table: LakeTable) -> DataFrame:
    """Per partition, its ``row_count``, number of ``files`` and their ``bytes``."""
    return table.files().groupBy(*table.partition_by).agg(
        F.sum("row_count").alias("row_count"), F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"))


def compact(table: LakeTable, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge small files into files of about ``file_bytes``; rows stay as they are.

    A partition that fits in one file ends as one, a larger one with at most twice the files that its size
    needs.  Returns per partition: row_count, files_before, files_after and bytes_after.
    """
    levels = table.partition_by
    before = now = cut_lineage(partition_files(table))
    while True:
        needed = F.greatest(F.lit(1), F.ceil(F.col("bytes") / file_bytes))
        crowded = now.withColumn("_files", needed).where((F.col("files") > 2 * F.col("_files")) | ((F.col("_files") == 1) & (F.col("files") > 1)))
        total = crowded.agg(F.sum("_files")).first()[0]
        if not total:
            break
        rows = _join_partitions(table.rows(), crowded.select(*levels, "_files"), levels, "inner")
        # Rows go to a file by their content, so that a repeated task divides them alike.
        part = F.pmod(F.xxhash64(*table.rows().columns), F.col("_files"))
        table.replace(rows.repartition(total, *levels, part), [], files_set=True)
        # Larger files compress better, so a partition may need fewer files than its size before told.
        now = cut_lineage(partition_files(table))
    after = now.select(*levels, "row_count", F.col("files").alias("files_after"), F.col("bytes").alias("bytes_after"))
    both = _join_partitions(after, before.select(*levels, F.col("files").alias("files_before")), levels, "inner")
    return both.select(*levels, "row_count", "files_before", "files_after", "bytes_after")


def erase(table: LakeTable, records: DataFrame, key: str = "id") -> tuple[DataFrame, list[str]]:
    """Erase all rows whose ``key`` is in ``records``, and the files that held them.

    Rows without a key stay.  Returns a report per partition (rows_before, rows_erased, rewritten), and the
    folders that still hold erased rows because an earlier run wrote them: files of other runs are for the
    storage's owner to remove.
    """
    levels = table.partition_by
    named = cut_lineage(records.select(key).where(F.col(key).isNotNull()).distinct())
    marked = table.rows().select(*{*levels, key}).join(named.withColumn("_named", F.lit(1)), key, "left")
    report = cut_lineage(marked.groupBy(*levels).agg(F.count(F.lit(1)).alias("rows_before"), F.count("_named").alias("rows_erased")))
    hit = report.where("rows_erased > 0")
    names = _names(hit, table)
    if names:
        kept = _join_partitions(table.rows(), hit.select(*levels), levels, "left_semi").join(named, key, "left_anti")
        table.replace(kept, names)
    return report.withColumn("rewritten", F.col("rows_erased") > 0), table.remove_replaced()


def repair(table: LakeTable, source: DataFrame) -> DataFrame:
    """Make every partition hold exactly the rows of ``source``, each as often as there.

    Rows are equal if all columns are; null equals null and NaN equals NaN.  Returns per partition of either
    side: rows_before, rows_missing, rows_surplus, rows_after and rewritten.
    """
    levels, columns = table.partition_by, table.rows().columns
    source = source.select(*columns)
    both = table.rows().withColumn("_held", F.lit(1)).union(source.withColumn("_held", F.lit(0)))
    counted = both.groupBy(*columns).agg(F.sum("_held").alias("held"), F.sum(1 - F.col("_held")).alias("due"))
    report = cut_lineage(counted.groupBy(*levels).agg(
        F.sum("held").alias("rows_before"), F.sum(F.greatest(F.col("due") - F.col("held"), F.lit(0))).alias("rows_missing"),
        F.sum(F.greatest(F.col("held") - F.col("due"), F.lit(0))).alias("rows_surplus"), F.sum("due").alias("rows_after"),
    ).withColumn("rewritten", F.col("rows_missing") + F.col("rows_surplus") > 0))
    wrong = report.where("rewritten")
    if wrong.limit(1).count():
        table.replace(_join_partitions(source, wrong.select(*levels), levels, "left_semi"), _names(wrong, table))
    return report


def upgrade_schema(table: LakeTable) -> DataFrame:
    """Convert partitions whose Parquet files have other column types than the table.

    Columns that a partition lacks become null.  A partition with a value that can't take its new type stays as
    it is.  Returns per partition that differed: the partition columns, misfits (values) and converted.
    """
    levels, spark = table.partition_by, table.spark
    types = {f.name: f.dataType for f in table.rows().schema.fields}
    wanted = {c: t for c, t in types.items() if c not in levels}
    older: dict[str, list[str]] = {}
    partitions = table.partitions()
    with ThreadPoolExecutor(8) as pool:  # each reads the footer of one file
        schemas = list(pool.map(lambda p: spark.read.parquet(table.folder(p)).schema, partitions))
    for partition, held in zip(partitions, schemas):
        if {f.name: f.dataType for f in held.fields} != wanted:
            older.setdefault(", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in held.fields), []).append(partition)
    reports = [spark.createDataFrame([], "misfits bigint, converted boolean").select(*[F.lit(None).cast(types[c]).alias(c) for c in levels], "*")]
    for schema, partitions in older.items():
        with table.written_as(", ".join([schema, *[f"`{c}` {types[c].simpleString()}" for c in levels]]), partitions) as rows:
            held = {f.name: f.dataType for f in rows.schema.fields}
            casts = {c: strict_cast(F.col(c), held[c], t) if c in held else (F.lit(None).cast(t), F.lit(False)) for c, t in wanted.items()}
            misfits = reduce(Column.__add__, [misfit.cast("bigint") for _, misfit in casts.values()])
            report = cut_lineage(rows.groupBy(*levels).agg(F.sum(misfits).alias("misfits")).withColumn("converted", F.col("misfits") == 0))
            typed = rows.select(*[value.alias(c) for c, (value, _) in casts.items()], *levels)
            table.replace(_join_partitions(typed, report.where("converted").select(*levels), levels, "left_semi"), [])
        reports.append(report)
    return reduce(DataFrame.union, reports)
