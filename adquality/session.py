"""Session settings and the shared work folder for outputs and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the settings these jobs are written for."""
    builder = SparkSession.builder.master(master).appName("adquality")
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """The session with ``settings``, which get their earlier values back at the end."""
    earlier = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in earlier.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach. When
    it is unset on a local master, a fresh folder under the system temporary
    directory is taken and recorded in the session, so later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    root = tempfile.mkdtemp(prefix="adquality-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/adquality/{job}/{uuid.uuid4().hex}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def saved(frame: DataFrame, job: str) -> DataFrame:
    """``frame`` written once to a run folder of ``job`` and read back.

    Later steps then read a table that outlives lost executors, and whose size
    Spark knows when it picks a join.
    """
    spark = frame.sparkSession
    path = f"{run_folder(spark, job)}/table"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def _store_path(spark: SparkSession, path: str):
    """A path with the file system that holds it, local or not."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def is_file(spark: SparkSession, path: str) -> bool:
    path, store = _store_path(spark, path)
    return store.exists(path) and store.getFileStatus(path).isFile()


def make_folder(spark: SparkSession, path: str) -> None:
    path, store = _store_path(spark, path)
    store.mkdirs(path)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders at ``path``; none if it doesn't exist."""
    path, store = _store_path(spark, path)
    return [one.getPath().getName() for one in store.listStatus(path) if one.isDirectory()] if store.exists(path) else []


def remove_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder that the caller has made itself in this run."""
    path, store = _store_path(spark, path)
    store.delete(path, True)
