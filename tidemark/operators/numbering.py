"""Gap-free row numbers in a global order, without moving all rows into one task.

``row_number()`` over an unpartitioned window sorts every row in a single
task.  Instead, rows are range-partitioned on the order (Spark samples the
boundaries), numbered inside each range, and shifted by the sizes of all
earlier ranges (a table with one row per range, broadcast back).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import cut_lineage


def number_rows(df: DataFrame, order: list, name: str = "position", start: int = 1) -> DataFrame:
    """Add ``name``: consecutive numbers from ``start`` in the order given by ``order``.

    ``order`` must be a total order (end it with a unique key) for the
    numbers to be repeatable.
    """
    # Fix range membership so the sizes and the numbering see the same rows.
    ranged = cut_lineage(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = ranged.groupBy("_part").count()
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local") + F.lit(start - 1)).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )
