"""Durable tables with atomic commits, on any file system Spark can reach.

A table is a folder of immutable data versions plus a commit log::

    <root>/_v/<version>/part-*.parquet
    <root>/_commits/<sequence>-<version>-<kind>

A run first writes its rows into a fresh version folder; only when that write has fully
succeeded does it add one small marker to the log. ``kind`` is ``replace`` (the version is the
whole table) or ``add`` (the version adds rows to the table). Readers take the last
``replace`` and every ``add`` after it, so a failed or interrupted write leaves the table
exactly as it was, and a rerun simply commits again. Markers are created with
``overwrite=false``: two writers can never claim the same sequence number.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _jvm_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    p = _jvm_path(spark, path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def _markers(spark: SparkSession, root: str) -> list[tuple[int, str, str]]:
    out = []
    for m in list_names(spark, f"{root}/_commits"):
        parts = m.split("-")
        if len(parts) == 3 and parts[0].isdigit() and parts[2] in ("replace", "add"):
            out.append((int(parts[0]), parts[1], parts[2]))
    return sorted(out)


def live_versions(spark: SparkSession, root: str) -> list[str]:
    """Version folders that make up the table now (empty when nothing was ever committed)."""
    marks = _markers(spark, root)
    start = 0
    for i, (_, _, kind) in enumerate(marks):
        if kind == "replace":
            start = i
    return [v for _, v, _ in marks[start:]]


def is_committed(spark: SparkSession, root: str) -> bool:
    return bool(_markers(spark, root))


def read(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """The table's current rows."""
    versions = live_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"nothing committed under {root}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*[f"{root}/_v/{v}" for v in versions])


def _write_version(df: DataFrame, root: str, partition_by: list[str] | None) -> str:
    version = uuid.uuid4().hex
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/_v/{version}")
    return version


def _mark(spark: SparkSession, root: str, version: str, kind: str) -> None:
    fs, _ = _fs(spark, root)
    for _ in range(100):
        marks = _markers(spark, root)
        seq = max((marks[-1][0] + 1) if marks else 1, int(time.time() * 1000))
        marker = _jvm_path(spark, f"{root}/_commits/{seq:020d}-{version}-{kind}")
        if fs.exists(marker):
            continue
        out = fs.create(marker, False)
        out.close()
        return
    raise RuntimeError(f"could not commit to {root}")


def commit(df: DataFrame, root: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``root`` with ``df``, atomically; returns the committed rows."""
    spark = df.sparkSession
    version = _write_version(df, root, partition_by)
    _mark(spark, root, version, "replace")
    return spark.read.schema(df.schema).parquet(f"{root}/_v/{version}")


def append(df: DataFrame, root: str) -> DataFrame:
    """Add ``df`` to the table at ``root``, atomically; returns all current rows."""
    spark = df.sparkSession
    version = _write_version(df, root, None)
    _mark(spark, root, version, "add")
    return read(spark, root, df.schema)
