"""Per-epoch outputs of ``foreachBatch`` writers: replaying an epoch never duplicates it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sinks import fs

_PREFIX = "epoch="


class EpochTable:
    """A folder with one complete sub-folder per micro-batch epoch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, epoch: int) -> str:
        return f"{self.root}/{_PREFIX}{epoch:012d}"

    def done(self, epoch: int) -> bool:
        return fs.exists(self.spark, f"{self.path(epoch)}/_SUCCESS")

    def epochs(self) -> list[int]:
        out = []
        for name, is_dir in fs.list_dir(self.spark, self.root):
            if is_dir and name.startswith(_PREFIX):
                e = int(name[len(_PREFIX):])
                if self.done(e):
                    out.append(e)
        return sorted(out)

    def write(self, epoch: int, df: DataFrame) -> None:
        """Write the epoch's output unless a complete one exists (an interrupted one is replaced)."""
        if not self.done(epoch):
            df.write.mode("overwrite").parquet(self.path(epoch))

    def read_all(self, schema: str, before: int | None = None) -> DataFrame:
        """Union of the complete epochs (only those before ``before`` when given)."""
        paths = [self.path(e) for e in self.epochs() if before is None or e < before]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def latest(self, before: int | None = None) -> int | None:
        eps = [e for e in self.epochs() if before is None or e < before]
        return eps[-1] if eps else None
