"""Session settings and the shared work folder used for lineage cuts and job outputs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

# Settings the library relies on: UTC timestamps, adaptive execution with skew handling,
# and Arrow for the few Python stages.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "tessera", shuffle_partitions: int = 8,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their durable outputs and lineage cuts under it, so that they survive the loss
    of an executor. When it is unset, a folder under the SQL warehouse location is used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        # Fall back to the warehouse location, which a cluster keeps on shared storage.
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = warehouse.rstrip("/") + "/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder."""
    return "/".join([checkpoint_root(spark), "tessera", *parts])


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared work folder for one run's intermediate table."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as a table in the shared work folder and read it back.

    Used where a plan would otherwise recompute an expensive stage (a model scoring, a Python
    kernel) in several branches. Unlike ``localCheckpoint`` the result survives executor loss.
    """
    spark = df.sparkSession
    path = fresh_work_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = file_system(spark, path)
    return fs.exists(hadoop_path)


def published(source: DataFrame, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table that ``build`` makes from the files behind ``source``, written once for all jobs.

    It is found again by the paths, sizes and times of those files, so a changed source is built anew.
    """
    spark = source.sparkSession
    files = source.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    count, mark = files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    root = work_path(spark, "published", f"{name}-{count}-{mark}")
    fs, folder = file_system(spark, root)
    runs = [str(f.getPath()) for f in fs.listStatus(folder)] if fs.exists(folder) else []
    path = next((r for r in sorted(runs) if path_exists(spark, f"{r}/_SUCCESS")), None)
    if path is None:
        path = f"{root}/{uuid.uuid4().hex}"
        build().write.parquet(path)
    return spark.read.parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers when it is not installed on them.

    The package folder is zipped once per process and added with ``addPyFile``, which is how
    Spark distributes Python code to executors.
    """
    import os
    import tempfile
    import zipfile

    conf_key = "spark.tessera.shipped"
    if spark.conf.get(conf_key, "false") == "true":
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="tessera-pkg-")
    archive = os.path.join(out_dir, "tessera.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(conf_key, "true")
