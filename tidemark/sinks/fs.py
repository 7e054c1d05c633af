"""Small file-system helpers on any Hadoop URI (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, is_directory) of the entries directly under ``path``; empty if it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [(s.getPath().getName(), bool(s.isDirectory())) for s in fs.listStatus(p)]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """All files below ``path``, as paths relative to it."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    base = p.toUri().getPath().rstrip("/")
    it = fs.listFiles(p, True)
    out = []
    while it.hasNext():
        f = it.next().getPath().toUri().getPath()
        out.append(f[len(base) + 1:])
    return out


def make_dir(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created in the same run (e.g. a staging prefix)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
