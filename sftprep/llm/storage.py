"""Intermediate tables in the shared working folder."""

from pyspark.sql import DataFrame

from sftprep.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under ``spark.checkpoint.dir`` and read it from there.

    Later steps then neither repeat the work nor depend on the executors that
    did it, and a join with the table gets a shuffle of its own, which Spark
    can split where a key is hot.  The folder stays, since results read it.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
