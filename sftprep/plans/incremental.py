"""A dataset that grows: every run prepares only the files that no earlier run has finished.

    <output>/examples/run=<name>/split=<split>   the run's prepared examples
    <output>/finished/run=<name>                 the files it has read
    <output>/reports/run=<name>/eda_stats        statistics of the whole dataset after it
    <output>/committed/<name>                    an empty file, written last

A run counts once its last file is there, so its rows, its files and its report
appear together or not at all.  What a failed run leaves behind is never read.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sftprep.operators import prepare, splits, stats
from sftprep.schema import OUTPUT_COLUMNS, PREPARED
from sftprep.sources import outputs
from sftprep.sources import records as rec

SCHEMA = T.StructType([*PREPARED, T.StructField("split", T.StringType()), T.StructField("run", T.StringType())])


def _committed_folder(spark: SparkSession, output: str):
    """The folder of run names, and its file system."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{output}/committed")
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_runs(spark: SparkSession, output: str) -> list[str]:
    """Names of the runs that count, in order.  Of two runs that ended with one number, the first by name does."""
    folder, files = _committed_folder(spark, output)
    names = sorted(f.getPath().getName() for f in files.listStatus(folder)) if files.exists(folder) else []
    by_number: dict[str, str] = {}
    for name in names:
        by_number.setdefault(name.split("-")[0], name)
    return list(by_number.values())


def read_dataset(spark: SparkSession, output: str, runs: list[str] | None = None) -> DataFrame:
    """The examples of all runs that count, with their ``split`` and the number of their ``run``."""
    names = committed_runs(spark, output) if runs is None else runs
    paths = [f"{output}/examples/run={name}" for name in names]
    if not paths:
        return spark.createDataFrame([], SCHEMA).withColumn("run", F.col("run").cast("int"))
    rows = spark.read.schema(SCHEMA).option("basePath", f"{output}/examples").parquet(*paths)
    return rows.withColumn("run", F.split_part("run", F.lit("-"), F.lit(1)).cast("int"))


def prepare_new_files(files: DataFrame, output: str) -> str | None:
    """Add the examples of all ``files`` (``file_path, content``) not finished yet; returns the run's name, or None without any.

    A file is known by its path alone.  One run at a time should work on an output folder.
    """
    spark, output = files.sparkSession, output.rstrip("/")
    runs = committed_runs(spark, output)
    paths = files.select("file_path").distinct()
    if runs:
        paths = paths.join(spark.read.parquet(*[f"{output}/finished/run={name}" for name in runs]), "file_path", "left_anti")
    if paths.isEmpty():
        return None
    last = int(runs[-1].split("-")[0]) if runs else 0
    name = f"{last + 1:06d}-{uuid.uuid4().hex}"
    # The list is fixed first: files that land from now on belong to the next run.
    paths.write.parquet(f"{output}/finished/run={name}")
    new = files.join(spark.read.parquet(f"{output}/finished/run={name}"), "file_path", "left_semi")
    examples = splits.assign_splits_content_hash(prepare.prepare_records(rec.records_from_files(new)))
    examples.select(*OUTPUT_COLUMNS, "split").write.partitionBy("split").parquet(f"{output}/examples/run={name}")
    outputs.write_report(stats.eda_report(read_dataset(spark, output, [*runs, name])), f"{output}/reports/run={name}")
    folder, system = _committed_folder(spark, output)
    system.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, name), False).close()
    return name


def read_report(spark: SparkSession, output: str) -> DataFrame:
    """The statistics of the whole dataset as of its last run."""
    return outputs.read_report(spark, f"{output}/reports/run={committed_runs(spark, output)[-1]}")
