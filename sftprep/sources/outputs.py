"""Sinks of the batch job: split directories, the statistics report, quarantine tables."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sftprep.schema import OUTPUT_COLUMNS, SPLITS
from sftprep.session import working_table

REPORT_DIR = "eda_stats"

# Schema of the statistics document as it is written.
REPORT_SCHEMA = T.StructType(
    [
        T.StructField(
            "instruction_len_describe",
            T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType())),
        ),
        T.StructField(
            "instruction_len_histogram",
            T.ArrayType(
                T.StructType([T.StructField("bucket", T.LongType()), T.StructField("count", T.LongType())])
            ),
        ),
        T.StructField(
            "input_presence",
            T.ArrayType(
                T.StructType([T.StructField("has_input", T.StringType()), T.StructField("count", T.LongType())])
            ),
        ),
    ]
)


def copy_splits(staged: DataFrame, root: str, names=SPLITS, mode: str = "overwrite", columns=OUTPUT_COLUMNS) -> None:
    """Write each split of a stored table to ``<root>/<name>``; where the table is partitioned by it, that part alone is read."""

    def write(name: str) -> None:
        staged.where(F.col("split") == name).select(*columns).write.mode(mode).parquet(f"{root.rstrip('/')}/{name}")

    # The writes are independent jobs over the same input; submitted together they share the cores.
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        for done in [pool.submit(write, n) for n in names]:
            done.result()


def write_splits(df: DataFrame, root: str, names=SPLITS, mode: str = "overwrite", columns=OUTPUT_COLUMNS) -> None:
    """Write ``<root>/<name>`` as Parquet for each value of ``split``; an empty split is written with its schema.

    ``df`` is computed once, into a working folder, and each split is copied
    from there.  A random split is thus drawn once per row, whatever is retried.
    """
    with working_table(df.select("split", *columns), "splits", "split") as staged:
        copy_splits(staged, root, names, mode, columns)


def read_split(spark: SparkSession, root: str, split: str = "train", columns=None) -> DataFrame:
    """Load one written split; only its own directory is read."""
    return spark.read.parquet(f"{root.rstrip('/')}/{split}").select(*(columns or OUTPUT_COLUMNS))


def read_splits(spark: SparkSession, root: str, names=SPLITS, columns=OUTPUT_COLUMNS) -> DataFrame:
    """All written splits with ``split`` naming the directory each row came from."""
    parts = [read_split(spark, root, n, columns).select(F.lit(n).alias("split"), *columns) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_json(report: DataFrame) -> DataFrame:
    """The report row as one JSON line; nulls are written as JSON null."""
    cols = [f.name for f in REPORT_SCHEMA.fields]
    return report.select(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("value"))


def write_report(report: DataFrame, root: str, mode: str = "overwrite") -> None:
    """Write the statistics document as one JSON line under ``<root>/eda_stats``."""
    report_json(report).coalesce(1).write.mode(mode).text(f"{root.rstrip('/')}/{REPORT_DIR}")


def read_report(spark: SparkSession, root: str) -> DataFrame:
    """The written report parsed back into its typed columns."""
    text = spark.read.text(f"{root.rstrip('/')}/{REPORT_DIR}")
    return text.select(F.from_json("value", REPORT_SCHEMA).alias("r")).select("r.*")
