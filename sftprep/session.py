"""Session helpers: building a session and finding shared working space."""

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "sftprep", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a session with the defaults this library is tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent, a local session gets a fresh folder of its
    own; a cluster session must have the setting, because executors cannot
    see a folder local to the driver.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="sftprep-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/sftprep-work/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        local = path[len("file:") :]
        os.makedirs(os.path.dirname(local), exist_ok=True)
    elif "://" not in path:
        os.makedirs(os.path.dirname(path), exist_ok=True)
    return path


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run made under ``work_dir``; any other path is refused."""
    root = checkpoint_root(spark).rstrip("/") + "/sftprep-work/"
    if not path.startswith(root):
        raise ValueError(f"not a working folder of this library: {path}")
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


@contextmanager
def working_table(df: DataFrame, name: str, *partition_by: str) -> Iterator[DataFrame]:
    """``df`` stored once in a working folder and read from there; the folder goes when the block ends."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    try:
        df.write.partitionBy(*partition_by).parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        remove_own_folder(spark, path)
