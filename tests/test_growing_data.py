"""Jobs that keep results current as data arrives: incremental runs, daily profiles, repeated deliveries."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sftprep.functions.prompts import inference_prompt
from sftprep.operators import prepare, profiles, stats
from sftprep.plans import incremental, outputs, profile, records
from sftprep.plans import sql as reference_sql
from sftprep.session import work_dir
from sftprep.sources.tables import read_table
from sftprep.streaming import jobs
from sftprep.streaming.sources import table_stream
from tests.compare import data_dir, duck, rows_of_sql


def test_new_files_are_added_to_the_dataset(spark):
    root = data_dir("sf0.01")
    found = outputs.prepare_new_files(spark, root)
    assert found.columns[:2] == ["run", "split"] and {r.run for r in found.select("run").distinct().collect()} == {1, 2}
    want = Counter(rows_of_sql(duck(root), reference_sql.load("_file_split")))
    assert Counter(tuple(r)[1:] for r in found.collect()) == want


# Made-up landed files.
FIRST = [("a.json", '[{"instruction": "one", "output": "x"}, {"instruction": "two", "output": "y"}]'), ("b.json", "[]")]
LATER = [("c.json", '[{"instruction": "one", "output": "x"}]')]


def test_a_failed_run_adds_nothing_and_can_be_repeated(spark, monkeypatch):
    out = work_dir(spark, "test_runs")
    table = spark.createDataFrame(FIRST, "file_path string, content string")
    incremental.prepare_new_files(table, out + "/")
    before = sorted(incremental.read_dataset(spark, out).collect())
    assert incremental.prepare_new_files(table, out) is None

    everything = spark.createDataFrame(FIRST + LATER, "file_path string, content string")
    with monkeypatch.context() as patch:
        def stop(*_):
            raise OSError("made-up failure just before the run ends")

        patch.setattr(incremental.outputs, "write_report", stop)
        with pytest.raises(OSError):
            incremental.prepare_new_files(everything, out)
    assert sorted(incremental.read_dataset(spark, out).collect()) == before

    assert incremental.prepare_new_files(everything, out)
    rows = incremental.read_dataset(spark, out)
    assert Counter((r.run, r.instruction) for r in rows.collect()) == {(1, "one"): 1, (1, "two"): 1, (2, "one"): 1}
    assert incremental.read_report(spark, out).collect() == stats.eda_report(rows).collect()
    assert incremental.prepare_new_files(everything, out) is None


def test_an_empty_landing_folder_makes_no_run(spark):
    out = work_dir(spark, "test_runs")
    assert incremental.prepare_new_files(spark.createDataFrame([], "file_path string, content string"), out) is None
    assert incremental.read_dataset(spark, out).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_monthly_report(spark, tables):
    root = data_dir(tables)
    examples = prepare.prepare_records(records.records(spark, root)).withColumn("prompt", inference_prompt())
    months = defaultdict(list)
    for r in examples.select(F.to_date(F.date_trunc("month", "created_at")), "output_len", "prompt").collect():
        months[r[0]].append(tuple(r)[1:])
    found = {r.month: r for r in profile.report_from_profiles(spark, root).collect()}
    assert set(found) == set(months) and None in months
    for month, rows in months.items():
        r, lengths, prompts = found[month], sorted(n for n, _ in rows), len({p for _, p in rows})
        assert (r.examples, r.mean_output_len) == (len(rows), pytest.approx(sum(lengths) / len(rows)))
        assert r.median_output_len == lengths[math.ceil(len(rows) * 0.5) - 1]
        assert r.p99_output_len == lengths[math.ceil(len(rows) * 0.99) - 1]
        assert abs(r.distinct_prompts - prompts) <= max(1, 0.05 * prompts)


def test_late_records_update_their_day(spark):
    rows = prepare.prepare_records(records.records(spark, data_dir("odd"))).withColumn("prompt", inference_prompt())
    late = F.pmod(F.xxhash64("record_id"), F.lit(3)) == 0
    merged = profiles.merge_profiles(profiles.daily_profiles(rows.where(~late)), profiles.daily_profiles(rows.where(late)))
    whole = profiles.daily_profiles(rows)

    def facts(df):
        size = F.hll_sketch_estimate("prompts")
        return {r[0]: (sorted(r[1].items()), r[2]) for r in df.select("day", "lengths", size).collect()}

    assert facts(merged) == facts(whole) and merged.count() == whole.count()


def test_repeated_deliveries_are_appended_once(spark):
    rows = records.records(spark, data_dir("odd"))
    area = work_dir(spark, "test_once")
    expected = Counter(tuple(r) for r in records.prepared(spark, data_dir("odd")).distinct().select(*jobs.PREPARED_COLUMNS).collect())
    for delivery in range(3):
        rows.write.mode("append").parquet(f"{area}/source")
        # Every delivery is read by a new start of the stream.
        source = table_stream(spark, f"{area}/source", rows.schema, max_files_per_trigger=1)
        jobs.finish(jobs.stream_prepare_once(source, f"{area}/sink", f"{area}/checkpoint"))
        assert Counter(map(tuple, spark.read.parquet(f"{area}/sink").collect())) == expected
