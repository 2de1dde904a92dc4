"""Small file-system steps Spark's writers leave to the caller: listing, renaming.

They go through Hadoop's FileSystem API, so any path Spark can write to
(local, HDFS, object stores) works the same way.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, p = _fs(spark, src)
    jvm = spark.sparkContext._jvm
    if not fs.rename(p, jvm.org.apache.hadoop.fs.Path(dst)):
        raise OSError(f"could not rename {src} to {dst}")


def replace(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a file over another in one step, so readers find the old or the new one."""
    jvm, context = spark.sparkContext._jvm, spark.sparkContext
    fs = jvm.org.apache.hadoop.fs
    overwrite = context._gateway.new_array(getattr(fs, "Options$Rename"), 1)
    overwrite[0] = getattr(fs, "Options$Rename").OVERWRITE
    target = fs.Path(dst)
    where = target.getFileSystem(context._jsc.hadoopConfiguration())
    fs.FileContext.getFileContext(where.getUri(), context._jsc.hadoopConfiguration()).rename(
        where.makeQualified(fs.Path(src)), where.makeQualified(target), overwrite)


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a file or folder this run created itself (staging output, emptied folders)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of a ``column=value`` partition layout under ``path``."""
    prefix = f"{column}="
    return [n[len(prefix):] for n in list_names(spark, path) if n.startswith(prefix)]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths matching a glob, from one listing call."""
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p)
    return [] if found is None else [s.getPath().toString() for s in found]
