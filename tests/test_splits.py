"""Split assignment against its definitions, on the project tables."""

import hashlib
from collections import Counter

import pytest

from sftprep.operators import splits
from sftprep.plans import records, splitting
from tests.compare import data_dir


@pytest.fixture(scope="module")
def prepared(spark):
    return records.prepared(spark, data_dir("sf0.01"))


def _split_of(h):
    return "train" if h < 0.8 * 2**32 else "validation" if h < 0.9 * 2**32 else "test"


def test_hash_split_row_by_row(prepared):
    for r in splits.assign_splits_hash(prepared).select("record_id", "split").collect():
        h = int(hashlib.md5(f"42:{r.record_id}".encode()).hexdigest()[:8], 16)
        assert r.split == _split_of(h)


def test_content_hash_split_row_by_row(prepared):
    rows = splits.assign_splits_content_hash(prepared).collect()
    for r in rows:
        key = "".join(hashlib.md5(v.encode()).hexdigest() for v in (r.instruction, r.input, r.output))
        h = int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16)
        assert r.split == _split_of(h)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_replay_matches_random_split_over_one_partition(spark, tables):
    prepared = records.prepared(spark, data_dir(tables))
    ordered = prepared.drop("record_id").select(*splits.PREPARED_ORDER).coalesce(1)
    want = Counter()
    for name, part in zip(("train", "validation", "test"), ordered.randomSplit([0.8, 0.1, 0.1], seed=42)):
        want.update((name,) + tuple(r) for r in part.collect())
    got = Counter(
        (r.split,) + tuple(r[c] for c in splits.PREPARED_ORDER)
        for r in splitting.replayed_random_split(spark, data_dir(tables)).collect()
    )
    assert got == want


def test_random_split_sizes_within_bounds(spark):
    out = splitting.assign_splits_random(spark, data_dir("sf0.01"))
    n = out.count()
    sizes = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    for name, w in (("train", 0.8), ("validation", 0.1), ("test", 0.1)):
        assert abs(sizes.get(name, 0) - n * w) <= 5 * (n * w * (1 - w)) ** 0.5 + 1


def test_random_split_keeps_rows_as_a_multiset(spark, prepared):
    out = splitting.assign_splits_random(spark, data_dir("sf0.01")).drop("split")
    assert Counter(map(tuple, out.collect())) == Counter(map(tuple, prepared.collect()))


def test_split_sizes_describe_one_assignment(spark):
    got = {r.split: r.rows for r in splitting.split_sizes(spark, data_dir("sf0.01")).collect()}
    assert sum(got.values()) == records.prepared(spark, data_dir("sf0.01")).count()


def test_cross_split_duplicates_only_lists_leaks(spark):
    rows = splitting.cross_split_duplicates(spark, data_dir("odd")).collect()
    assert all(len(r.splits) > 1 and r.splits == sorted(r.splits) and r.rows >= 2 for r in rows)


def test_approx_length_quantiles_within_rank_bounds(spark):
    from sftprep.plans import profile

    root = data_dir("odd")
    rows = records.prepared(spark, root).select("instruction_len", "input_len", "output_len").collect()
    n = len(rows)
    for r in profile.approx_length_quantiles(spark, root).collect():
        values = [row[r.field] for row in rows]
        below = sum(v < r.value for v in values)
        at_most = sum(v <= r.value for v in values)
        assert below <= (r.q + 0.01) * n and at_most >= (r.q - 0.01) * n, (r.field, r.q, r.value)


def test_replay_of_no_rows_is_empty(spark, prepared):
    empty = prepared.where("false")
    out = splits.replay_random_split(empty)
    assert out.count() == 0 and "split" in out.columns
