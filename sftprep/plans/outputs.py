"""Jobs that write the job's outputs and read them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sftprep.operators import prepare, stats
from sftprep.operators import splits as split_ops
from sftprep.operators import tokenize as tok
from sftprep.plans import incremental
from sftprep.plans.batch import prepare_dataset as run_prepare_dataset
from sftprep.plans.records import prepared
from sftprep.schema import OUTPUT_COLUMNS
from sftprep.session import work_dir
from sftprep.sources import outputs
from sftprep.sources import records as rec
from sftprep.sources.tables import read_table, table_path
from sftprep.sources.tokenizers import read_tokenizer


def write_splits(spark: SparkSession, root: str) -> DataFrame:
    """Write the record-id-keyed splits and read all three back."""
    out = work_dir(spark, "write_splits")
    outputs.write_splits(split_ops.assign_splits_hash(prepared(spark, root)), out)
    return outputs.read_splits(spark, out)


def read_split(spark: SparkSession, root: str, split: str = "validation") -> DataFrame:
    """One named split read back from written output; only that directory is read."""
    out = work_dir(spark, "read_split")
    outputs.write_splits(split_ops.assign_splits_hash(prepared(spark, root)), out)
    return outputs.read_split(spark, out, split)


def write_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the statistics document twice to one folder, then parse it back."""
    out = work_dir(spark, "write_report")
    report = stats.eda_report(prepared(spark, root))
    outputs.write_report(report, out)
    outputs.write_report(report, out)
    return outputs.read_report(spark, out)


def prepare_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The batch job over the landed files; returns the rows it wrote, with their split."""
    out = work_dir(spark, "prepare_dataset")
    run_prepare_dataset(spark, table_path(root, "record_files"), out, input_format="record-table")
    return outputs.read_splits(spark, out)


def rerun_prepare_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The batch job run twice to one output folder; returns what the second run left."""
    out = work_dir(spark, "rerun_prepare_dataset")
    source = table_path(root, "record_files")
    run_prepare_dataset(spark, source, out, input_format="record-table")
    run_prepare_dataset(spark, source, out, input_format="record-table")
    return outputs.read_splits(spark, out)


def build_finetune_dataset(spark: SparkSession, root: str) -> DataFrame:
    """From landed files to trainer input: token sequences of the tuned model, written per split and read back.

    Splits go by content, so equal examples share one.
    """
    out = work_dir(spark, "build_finetune_dataset")
    prepared = prepare.prepare_records(rec.records_from_files(read_table(spark, root, "record_files")))
    examples = split_ops.training_examples(split_ops.assign_splits_content_hash(prepared), split=None)
    coded = tok.tokenize_with(examples.select("split", "text"), read_tokenizer(read_table(spark, root, "tokenizer_json")))
    columns = ("text", *tok.TOKEN_COLUMNS)
    outputs.write_splits(coded, out, columns=columns)
    return outputs.read_splits(spark, out, columns=columns)


def prepare_new_files(spark: SparkSession, root: str, first_until: str = "2026-01-01") -> DataFrame:
    """The incremental job run twice, first on the files landed before a time, then on all; returns the dataset."""
    out = work_dir(spark, "prepare_new_files")
    files = read_table(spark, root, "record_files")
    incremental.prepare_new_files(files.where(F.col("landed_at") < F.lit(first_until).cast("timestamp")), out)
    incremental.prepare_new_files(files, out)
    return incremental.read_dataset(spark, out).select("run", "split", *OUTPUT_COLUMNS)
