"""The statistics document: its typed shape and its JSON round trip."""

import json
import os
import tempfile

from sftprep.operators import stats
from sftprep.plans import records
from sftprep.sources import outputs
from tests.compare import data_dir

SCHEMA = (
    "struct<instruction_len_describe:map<string,map<string,string>>,"
    "instruction_len_histogram:array<struct<bucket:bigint,count:bigint>>,"
    "input_presence:array<struct<has_input:string,count:bigint>>>"
)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    fa, fb = float(a), float(b)
    return abs(fa - fb) <= 1e-9 * max(abs(fa), abs(fb), 1.0)


def test_report_schema_and_round_trip(spark):
    prepared = records.prepared(spark, data_dir("odd"))
    report = stats.eda_report(prepared)
    assert report.schema.simpleString() == SCHEMA
    out = tempfile.mkdtemp(prefix="sftprep-report-")
    outputs.write_report(report, out)
    outputs.write_report(report, out)
    back = outputs.read_report(spark, out).collect()
    assert len(back) == 1
    a, b = report.first().asDict(recursive=True), back[0].asDict(recursive=True)
    assert a["instruction_len_histogram"] == b["instruction_len_histogram"]
    assert a["input_presence"] == b["input_presence"]
    for col, values in a["instruction_len_describe"].items():
        for pos, v in values.items():
            assert _close(v, b["instruction_len_describe"][col][pos]) if col != "summary" else v == b[
                "instruction_len_describe"][col][pos]
    lines = [ln for f in os.listdir(os.path.join(out, "eda_stats")) if f.startswith("part-")
             for ln in open(os.path.join(out, "eda_stats", f), encoding="utf-8") if ln.strip()]
    assert len(lines) == 1 and set(json.loads(lines[0])) == {
        "instruction_len_describe", "instruction_len_histogram", "input_presence"}


def test_report_agrees_with_separate_profiles(spark):
    prepared = records.prepared(spark, data_dir("sf0.01"))
    doc = stats.eda_report(prepared).first()
    summary = {r.summary: r for r in stats.describe_lengths(prepared).collect()}
    for col in ("instruction_len", "input_len", "output_len"):
        for i, name in enumerate(stats.SUMMARIES):
            assert _close(doc.instruction_len_describe[col][str(i)], summary[name][col])
    hist = [(r.bucket, r["count"]) for r in stats.length_histogram(prepared).collect()]
    assert [(e.bucket, e["count"]) for e in doc.instruction_len_histogram] == hist
    presence = sorted((r.has_input, r["count"]) for r in stats.input_presence(prepared).collect())
    assert [(e.has_input, e["count"]) for e in doc.input_presence] == presence
