"""Jobs over ``record_files``: the landed JSON files of the batch job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sftprep.operators import prepare
from sftprep.session import work_dir
from sftprep.sources import records as rec
from sftprep.sources.tables import read_table


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """The landed files; each is parsed in one task."""
    return read_table(spark, root, "record_files").select("file_path", "content")


def read_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record of every landed file, with its file; a broken file gives one empty record."""
    return rec.records_from_files(landed_files(spark, root))


def quarantine_bad_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed files that are not one JSON array of objects, with the reason.

    The rejected files are written as a table, as the batch job writes them
    beside its output, and read back.
    """
    path = work_dir(spark, "rejected_files")
    rec.quarantine_bad_files(landed_files(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def recover_rejected_records(spark: SparkSession, root: str) -> DataFrame:
    """Complete records of rejected files that the permissive read loses, written as a table and read back."""
    path = work_dir(spark, "recovered_records")
    rec.recover_rejected_records(landed_files(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def non_string_fields(spark: SparkSession, root: str) -> DataFrame:
    """Per file and field, records whose value arrived as a number, boolean, array or object."""
    return rec.non_string_fields(landed_files(spark, root))


def unknown_keys_report(spark: SparkSession, root: str) -> DataFrame:
    """Per file, top-level keys outside the three fields and how many records carry each."""
    return rec.unknown_keys(landed_files(spark, root))


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records loaded, left after cleaning and left after the length filter."""
    return prepare.stage_counts(read_records(spark, root))


def stage_counts_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, cleaned and kept per landed file, every file included.

    An outer explode keeps a file without records as one row with a null
    position, so no join back to the file list is needed.
    """
    files = landed_files(spark, root)
    exploded = files.select(
        "file_path", F.posexplode_outer(rec.parse_records(F.col("content"))).alias("pos", "r")
    ).select("file_path", "pos", "r.*")
    flags = prepare.stage_flags(exploded)
    present = F.col("pos").isNotNull()
    return flags.groupBy("file_path").agg(
        F.count("pos").alias("loaded"),
        F.count_if(present & F.col("cleaned")).alias("cleaned"),
        F.count_if(present & F.col("kept")).alias("filtered"),
    )
