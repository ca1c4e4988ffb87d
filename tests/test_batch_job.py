"""The batch job end to end: layout, column order, types, reruns, report."""

import glob
import json
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sftprep.__main__ import parse_args
from sftprep.plans import batch
from sftprep.plans.records import prepared
from sftprep.schema import OUTPUT_COLUMNS
from sftprep.sources import outputs
from sftprep.sources.tables import table_path
from tests.compare import data_dir, duck, rows_of_sql

from sftprep.plans import sql as reference_sql

TYPES = ["string"] * 4 + ["int"] * 3


@pytest.fixture(scope="module")
def job(spark):
    out = tempfile.mkdtemp(prefix="sftprep-job-") + "/out/"
    source = table_path(data_dir("sf0.01"), "record_files")
    first = batch.prepare_dataset(spark, source, out, input_format="record-table")
    second = batch.prepare_dataset(spark, source, out, input_format="record-table")
    return out.rstrip("/"), first, second


def test_layout_and_schema(spark, job):
    out, _, _ = job
    assert {"train", "validation", "test", "eda_stats", "dropped", "rejected_files"} <= set(os.listdir(out))
    for split in ("train", "validation", "test"):
        schema = spark.read.parquet(f"{out}/{split}").schema
        assert [f.name for f in schema.fields] == list(OUTPUT_COLUMNS)
        assert [f.dataType.simpleString() for f in schema.fields] == TYPES


def test_rerun_replaces_output(spark, job):
    out, first, second = job
    assert first.stages == second.stages and first.splits == second.splits
    rows = outputs.read_splits(spark, out).count()
    assert rows == first.stages["filtered"] == sum(second.splits.values())


def test_written_rows_are_the_prepared_records(spark, job):
    out, _, _ = job
    con = duck(data_dir("sf0.01"))
    want = Counter(rows_of_sql(con, reference_sql.compose(
        "SELECT instruction, input, output, text, instruction_len, input_len, output_len FROM _file_prepared",
        ["_file_prepared"])))
    got = Counter(tuple(r) for r in outputs.read_splits(spark, out).drop("split").collect())
    assert got == want


def test_split_sizes_within_bounds(job):
    _, result, _ = job
    n = result.stages["filtered"]
    for name, w in (("train", 0.8), ("validation", 0.1), ("test", 0.1)):
        assert abs(result.splits[name] - n * w) <= 5 * (n * w * (1 - w)) ** 0.5 + 1


def test_stage_counts_are_monotone(job):
    _, result, _ = job
    s = result.stages
    assert s["loaded"] >= s["cleaned"] >= s["filtered"] > 0


def test_report_is_one_json_line(spark, job):
    out, result, _ = job
    parts = [p for p in glob.glob(f"{out}/eda_stats/part-*")]
    lines = [line for p in parts for line in open(p, encoding="utf-8") if line.strip()]
    assert len(lines) == 1
    doc = json.loads(lines[0])
    assert set(doc) == {"instruction_len_describe", "instruction_len_histogram", "input_presence"}
    assert doc["instruction_len_describe"]["instruction_len"]["0"] == str(result.stages["filtered"])
    assert sum(b["count"] for b in doc["instruction_len_histogram"]) == result.stages["filtered"]
    assert [p["has_input"] for p in doc["input_presence"]] == sorted(p["has_input"] for p in doc["input_presence"])


def test_empty_split_is_written_with_schema(spark):
    out = tempfile.mkdtemp(prefix="sftprep-empty-")
    rows = prepared(spark, data_dir("sf0.001")).withColumn("split", F.lit("train"))
    outputs.write_splits(rows, out)
    empty = spark.read.parquet(f"{out}/test")
    assert empty.count() == 0 and empty.columns == list(OUTPUT_COLUMNS)


def test_command_line_requires_both_paths():
    args = parse_args(["--input", "in/", "--output", "out/"])
    assert args.input == "in/" and args.output == "out/"
    with pytest.raises(SystemExit):
        parse_args(["--input", "x"])


def test_command_line_reads_landed_json_files(spark):
    import duckdb

    from sftprep.__main__ import main

    base = tempfile.mkdtemp(prefix="sftprep-cli-")
    files = duckdb.sql(
        f"SELECT file_path, content FROM read_parquet('{table_path(data_dir('odd'), 'record_files')}')"
    ).fetchall()
    for path, content in files:
        target = os.path.join(base, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as fh:
            fh.write(content)
    out = os.path.join(base, "out") + "/"
    assert main(["--input", f"{base}/landing/*/*.json", "--output", out, "--split", "content-hash"]) == 0
    con = duck(data_dir("odd"))
    want = Counter(rows_of_sql(con, reference_sql.compose(
        "SELECT instruction, input, output, text, instruction_len, input_len, output_len FROM _file_prepared",
        ["_file_prepared"])))
    got = Counter(tuple(r) for r in outputs.read_splits(spark, out.rstrip("/")).drop("split").collect())
    assert got == want
    rejected = {
        (r.file_path.split(base.rstrip("/") + "/", 1)[-1], r.reason)
        for r in spark.read.parquet(os.path.join(base, "out", "rejected_files")).collect()
    }
    assert rejected == set(rows_of_sql(con, reference_sql.load("quarantine_bad_files")))


def test_job_writes_empty_splits_with_schema(spark):
    out = tempfile.mkdtemp(prefix="sftprep-weights-") + "/out"
    source = table_path(data_dir("sf0.001"), "record_files")
    result = batch.prepare_dataset(spark, source, out, input_format="record-table", weights=(1.0, 0.0, 0.0))
    assert result.splits["validation"] == 0 and result.splits["test"] == 0
    assert result.splits["train"] == result.stages["filtered"]
    for split in ("validation", "test"):
        df = spark.read.parquet(f"{out}/{split}")
        assert df.columns == list(OUTPUT_COLUMNS) and df.count() == 0


def test_read_split_narrows_columns_and_reads_one_folder(spark, job):
    out, _, _ = job
    df = outputs.read_split(spark, out, "validation", columns=["text", "output_len"])
    assert df.columns == ["text", "output_len"]
    assert df.count() == spark.read.parquet(f"{out}/validation").count()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "validation" in plan and "/train" not in plan and "ReadSchema: struct<text:string,output_len:int>" in plan


def test_finetune_dataset_holds_every_prepared_record_with_its_tokens(spark):
    from tokenizers import Tokenizer

    from sftprep.plans.outputs import build_finetune_dataset
    from sftprep.sources.tables import read_table
    from sftprep.sources.tokenizers import read_tokenizer

    root = data_dir("odd")
    model = Tokenizer.from_str(read_tokenizer(read_table(spark, root, "tokenizer_json")))
    want = Counter()
    for split, text in rows_of_sql(duck(root), f"SELECT split, text FROM ({reference_sql.load('_file_split')})"):
        ids = model.encode(text + "<|eot_id|>", add_special_tokens=False).ids
        want[split, text + "<|eot_id|>", tuple(ids[:2048]), min(len(ids), 2048), len(ids) > 2048] += 1
    got = Counter((r.split, r.text, tuple(r.input_ids), r.n_tokens, r.truncated)
                  for r in build_finetune_dataset(spark, root).collect())
    assert got == want
