"""Ordered scans within groups that stay parallel when one group is huge.

``Window.partitionBy(key)`` sends every row of a key to one task; a record
rewritten constantly, or one very large log file, would then be processed by
a single task.  These operators range-partition on ``(key, order)`` first, so
a hot key is split into ranges, run the window within each range, and add
what earlier or later ranges of the same key contribute.  Only keys at the
edges of ranges lie in several of them, so that table has about one row per
range and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import cut_lineage


def _ranges(df: DataFrame, key: str, order: list[str], **summaries: Column) -> tuple[DataFrame, DataFrame]:
    """``df`` with its range ``_part``, and the ``summaries`` of each range of the keys that lie in several."""
    # Range membership must be the same in both.
    ranged = cut_lineage(df.repartitionByRange(key, *order).withColumn("_part", F.spark_partition_id()))
    each = ranged.groupBy(key, "_part").agg(*[c.alias(name) for name, c in summaries.items()])
    several = each.withColumn("_ranges", F.count(F.lit(1)).over(Window.partitionBy(key))).where("_ranges > 1").drop("_ranges")
    return ranged, several


def carry_forward(df: DataFrame, key: str, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row within its ``key``, which is never null."""
    ranged, several = _ranges(df, key, order, _last=F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order))))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = several.select(key, "_part", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    so_far = Window.partitionBy(key, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    here = ranged.withColumn(out, F.last(value, ignorenulls=True).over(so_far))
    return here.join(F.broadcast(carried), [key, "_part"], "left").withColumn(out, F.coalesce(out, "_carried")).drop("_part", "_carried")


def number_versions(df: DataFrame, key: str, order: str, number: str = "version", next_col: str = "next_value") -> DataFrame:
    """Within each ``key``, number rows 1, 2, ... by ``order`` and add the next row's ``order``.

    ``(key, order)`` must be unique and ``key`` never null.  The last row of a key gets a null next value.
    """
    ranged, several = _ranges(df, key, [order], _rows=F.count(F.lit(1)), _first=F.min(order))
    parts = Window.partitionBy(key).orderBy("_part")
    edges = several.select(key, "_part", F.sum("_rows").over(parts.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
                           F.lead("_first").over(parts).alias("_after"))
    rows = Window.partitionBy(key, "_part").orderBy(order)
    here = ranged.withColumn(number, F.row_number().over(rows)).withColumn(next_col, F.lead(order).over(rows))
    return here.join(F.broadcast(edges), [key, "_part"], "left").withColumns({
        number: (F.col(number) + F.coalesce("_before", F.lit(0))).cast("int"), next_col: F.coalesce(next_col, "_after"),
    }).drop("_part", "_before", "_after")
