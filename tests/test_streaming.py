"""Streaming jobs: batch independence, landing order, restarts from a checkpoint."""

import json
import os
import tempfile
import time
from collections import Counter

import pytest

from sftprep.operators import prepare
from sftprep.plans import records
from sftprep.sources import records as rec
from sftprep.streaming import jobs
from sftprep.streaming.sources import landed_file_stream, table_stream
from tests.compare import data_dir


def _wait_for_batch(query, timeout=120):
    deadline = time.time() + timeout
    while not [p for p in query.recentProgress if p["numInputRows"] > 0]:
        assert time.time() < deadline, "no batch committed"
        time.sleep(0.2)


@pytest.fixture(scope="module")
def source(spark):
    folder = tempfile.mkdtemp(prefix="sftprep-stream-src-")
    records.records(spark, data_dir("odd")).repartition(4).write.parquet(folder + "/records")
    return folder + "/records"


def test_restart_neither_loses_nor_repeats(spark, source):
    area = tempfile.mkdtemp(prefix="sftprep-stream-")
    schema = spark.read.parquet(source).schema
    first = jobs.stream_prepare_records(
        table_stream(spark, source, schema, max_files_per_trigger=1), area + "/sink", area + "/ck",
        available_now=False, processing_time="1 hour",
    )
    _wait_for_batch(first)
    first.stop()
    partial = spark.read.parquet(area + "/sink").count()
    expected = prepare.prepare_records(spark.read.parquet(source)).select(*jobs.PREPARED_COLUMNS)
    assert 0 < partial < expected.count()
    jobs.finish(jobs.stream_prepare_records(
        table_stream(spark, source, schema, max_files_per_trigger=1), area + "/sink", area + "/ck"))
    got = Counter(map(tuple, spark.read.parquet(area + "/sink").collect()))
    assert got == Counter(map(tuple, expected.collect()))


# Made-up landed files; the third lands last although its folder date is earliest.
FILES = [
    ("landing/d002/b.json", '[{"instruction": "two", "output": "b"}]', 2000),
    ("landing/d003/c.json", '[{"instruction": "three", "output": "c"}, {"instruction": " ", "output": "x"}]', 3000),
    ("landing/d001/late.json", '[{"instruction": "late", "output": "' + " ".join(["w"] * 401) + '"}]', 4000),
    ("landing/d001/a.json", "[]", 1000),
]


@pytest.fixture()
def landing():
    base = tempfile.mkdtemp(prefix="sftprep-landing-")
    for path, content, t in FILES:
        target = os.path.join(base, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as fh:
            fh.write(content)
        os.utime(target, (t, t))
    return base


def test_ingest_reads_every_file_in_landing_order(spark, landing):
    area = tempfile.mkdtemp(prefix="sftprep-ingest-")
    files = landed_file_stream(spark, landing, base=landing, max_files_per_trigger=1)
    q = jobs.stream_ingest_record_files(files, area + "/sink", area + "/ck")
    jobs.finish(q)
    got = sorted(map(tuple, spark.read.parquet(area + "/sink").collect()), key=str)
    table = spark.createDataFrame([(p, c) for p, c, _ in FILES], "file_path string, content string")
    want = sorted(map(tuple, rec.records_from_files(table).collect()), key=str)
    assert got == want
    # The source log in the checkpoint lists each batch's files: oldest first.
    log = os.path.join(area, "ck", "sources", "0")
    order = []
    for batch in sorted((f for f in os.listdir(log) if f.isdigit()), key=int):
        lines = open(os.path.join(log, batch), encoding="utf-8").read().splitlines()[1:]
        order += [os.path.basename(json.loads(line)["path"]) for line in lines]
    assert order == ["a.json", "b.json", "c.json", "late.json"]


def test_running_stage_counts_survive_a_restart(spark, landing):
    area = tempfile.mkdtemp(prefix="sftprep-counts-")

    def start(**trigger):
        files = landed_file_stream(spark, landing, base=landing, max_files_per_trigger=1)
        return jobs.stream_stage_counts(files, area + "/table", area + "/ck", **trigger)

    first = start(available_now=False, processing_time="1 hour")
    _wait_for_batch(first)
    first.stop()
    early = {r.stage: r.rows for r in jobs.read_stage_counts(spark, area + "/table").collect()}
    jobs.finish(start())
    final = {r.stage: r.rows for r in jobs.read_stage_counts(spark, area + "/table").collect()}
    assert final == {"loaded": 4, "cleaned": 3, "filtered": 2}
    assert all(final[k] >= early[k] for k in final)


def test_stream_prepare_dataset_writes_split_folders(spark, landing):
    area = tempfile.mkdtemp(prefix="sftprep-streamjob-")
    files = landed_file_stream(spark, landing, base=landing, max_files_per_trigger=2)
    jobs.finish(*jobs.stream_prepare_dataset(files, area + "/out", area + "/ck"))
    rows = 0
    for split in ("train", "validation", "test"):
        df = spark.read.parquet(f"{area}/out/{split}")
        assert df.columns == ["instruction", "input", "output", "text", "instruction_len", "input_len", "output_len"]
        rows += df.count()
    assert rows == 2


def test_streamed_decoding_equals_batch_decoding(spark):
    from sftprep.plans import generations, streams

    root = data_dir("odd")
    streamed = Counter(map(tuple, streams.stream_decode_generations(spark, root).collect()))
    batch = Counter(map(tuple, generations.decode_generations(spark, root).collect()))
    assert streamed == batch


def test_split_streams_restart_without_loss_or_repeats(spark, landing):
    area = tempfile.mkdtemp(prefix="sftprep-splitstream-")

    def start(**trigger):
        files = landed_file_stream(spark, landing, base=landing, max_files_per_trigger=1)
        return jobs.stream_prepare_dataset(files, area + "/out", area + "/ck", **trigger)

    first = start(available_now=False, processing_time="1 hour")
    for q in first:
        _wait_for_batch(q)
        q.stop()
    jobs.finish(*start())
    rows = Counter()
    for split in ("train", "validation", "test"):
        rows.update(tuple(r) for r in spark.read.parquet(f"{area}/out/{split}").collect())
    table = spark.createDataFrame([(p, c) for p, c, _ in FILES], "file_path string, content string")
    want = prepare.prepare_records(rec.records_from_files(table)).select(
        "instruction", "input", "output", "text", "instruction_len", "input_len", "output_len")
    assert rows == Counter(map(tuple, want.collect()))
