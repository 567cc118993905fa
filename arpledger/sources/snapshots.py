"""Versioned, all-or-nothing snapshots on any Hadoop-compatible file system.

A snapshot is written to a new version folder; the committer's ``_SUCCESS``
marker is written last, so readers that pick the newest folder with a
marker never see a partial version, and a failed write leaves the previous
version readable.  Nothing is ever written over an input.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_version_path(root: str) -> str:
    return f"{root.rstrip('/')}/version={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def complete_versions(spark: SparkSession, root: str) -> list[str]:
    """Version folders under ``root`` whose write completed, oldest first."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("version="):
            if fs.exists(st.getPath().suffix("/_SUCCESS")):
                out.append(st.getPath().toString())
    return sorted(out)


def latest_version(spark: SparkSession, root: str) -> str:
    versions = complete_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no published snapshot under {root}")
    return versions[-1]


def publish(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version under ``root`` and return its path."""
    path = new_version_path(root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``."""
    fs, p = _fs(spark, path)
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]
