"""Small file-system helpers on the Hadoop FileSystem API.

These work for any path Spark can write (local, HDFS, object stores), so
markers and version folders live next to the data on shared storage.  Only
metadata (listings, markers) goes through the driver; data is written by
Spark tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def size(spark: SparkSession, path: str) -> int:
    """Bytes of a file, or of all files in a folder."""
    fs, p = _fs_and_path(spark, path)
    return fs.getContentSummary(p).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (overwriting one that exists)."""
    fs, p = _fs_and_path(spark, path)
    fs.create(p, True).close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def remove_created(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (callers check that first)."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def next_version(spark: SparkSession, root: str) -> str:
    """Path of the version folder that follows the highest one under ``root``."""
    versions = [int(n[1:]) for n in list_names(spark, root) if n.startswith("v") and n[1:].isdigit()]
    return f"{root.rstrip('/')}/v{max(versions, default=0) + 1}"


def write_new_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version folder ``root/v<N>`` and return its path.

    Versions are never modified after they are written; readers take the
    highest complete one (see :func:`latest_version`).
    """
    path = next_version(df.sparkSession, root)
    df.write.mode("errorifexists").parquet(path)
    return path


def latest_version(spark: SparkSession, root: str) -> str:
    """Path of the highest version folder under ``root`` that holds a committed write."""
    versions = sorted((int(n[1:]) for n in list_names(spark, root)
                       if n.startswith("v") and n[1:].isdigit()), reverse=True)
    for v in versions:
        path = f"{root.rstrip('/')}/v{v}"
        if exists(spark, f"{path}/_SUCCESS"):
            return path
    raise FileNotFoundError(f"no committed version under {root}")
