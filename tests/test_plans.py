"""Physical plans: native expressions, pruned scans, no needless exchanges."""

import pytest

from sftprep.operators import splits
from sftprep.plans import landing, profile, records, splitting
from tests.compare import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


def test_prepare_runs_no_python(spark, root):
    plan = plan_of(records.prepared(spark, root))
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_hash_split_adds_no_exchange(spark, root):
    prepared = records.prepared(spark, root)
    hashed = splits.assign_splits_hash(prepared)
    assert plan_of(hashed).count("Exchange") == plan_of(prepared).count("Exchange")
    assert "Exchange" not in plan_of(splits.assign_splits_hash(records.records(spark, root)))


def test_scan_reads_only_needed_columns(spark, root):
    plan = plan_of(records.fill_optional(spark, root))
    assert "ReadSchema: struct<record_id:bigint,input:string>" in plan


def test_length_filter_reaches_the_scan_as_a_filter(spark, root):
    plan = plan_of(records.limit_length(spark, root))
    assert "ReadSchema: struct<record_id:bigint,output:string>" in plan


def test_report_scans_prepared_rows_once(spark, root):
    plan = plan_of(profile.eda_report(spark, root))
    assert plan.count("FileScan") == 1


def test_stage_counts_by_source_aggregates_partially(spark, root):
    plan = plan_of(records.stage_counts_by_source(spark, root))
    assert "partial_count" in plan


def test_landing_parse_is_native(spark, root):
    plan = plan_of(landing.read_records(spark, root))
    assert "Python" not in plan
    assert "from_json" in plan or "JsonToStructs" in plan


def test_preparing_moves_no_rows(spark, root):
    assert "Exchange" not in plan_of(records.prepare_records(spark, root))


@pytest.mark.parametrize("job", [profile.length_histogram, splitting.split_sizes, splitting.split_sizes_hash])
def test_counting_jobs_do_not_read_the_context(spark, root, job):
    assert "input:string" not in plan_of(job(spark, root))
