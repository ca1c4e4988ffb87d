"""Property tests: word counts, idempotent cleaning, partition-independent splits."""

import hypothesis.strategies as st
from hypothesis import HealthCheck, given, settings

from sftprep.functions.text import word_count
from sftprep.operators import clean, splits, stats

SPACES = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0        　"
text = st.text(alphabet=st.sampled_from(list(SPACES) + list("ab​é{}%$\\")), max_size=30)
SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(text, min_size=1, max_size=20))
def test_word_count_equals_python_split(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(word_count("s")).collect()]
    assert got == [len(v.split()) for v in values]


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), text), st.one_of(st.none(), text), st.one_of(st.none(), text)),
                max_size=20))
def test_cleaning_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "instruction string, input string, output string")
    once = clean.clean_records(df)
    twice = clean.clean_records(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_hash_split_ignores_partitioning(spark):
    df = spark.range(0, 3000).withColumnRenamed("id", "record_id")
    a = {r.record_id: r.split for r in splits.assign_splits_hash(df.repartition(1)).collect()}
    b = {r.record_id: r.split for r in splits.assign_splits_hash(df.repartition(7, "record_id")).collect()}
    assert a == b


def test_random_split_is_complete_and_disjoint(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "record_id").repartition(5)
    out = splits.assign_splits_random(df).collect()
    assert sorted(r.record_id for r in out) == list(range(5000))
    n = len(out)
    for name, w in zip(("train", "validation", "test"), (0.8, 0.1, 0.1)):
        k = sum(r.split == name for r in out)
        assert abs(k - n * w) <= 5 * (n * w * (1 - w)) ** 0.5 + 1


def test_split_sizes_count_every_row(spark):
    df = spark.range(0, 1000).withColumnRenamed("id", "record_id")
    sizes = {r.split: r.rows for r in stats.split_sizes(splits.assign_splits_hash(df)).collect()}
    assert set(sizes) == {"train", "validation", "test"} and sum(sizes.values()) == 1000
    empty = {r.split: r.rows for r in stats.split_sizes(splits.assign_splits_hash(df.where("false"))).collect()}
    assert empty == {"train": 0, "validation": 0, "test": 0}


def test_hash_split_rejects_a_null_key(spark):
    import pytest

    df = spark.createDataFrame([(1,), (None,)], "record_id long")
    with pytest.raises(Exception):
        splits.assign_splits_hash(df).collect()


def test_weights_are_checked():
    import pytest

    from sftprep.functions.hashing import thresholds
    from sftprep.operators.splits import cumulative_bounds

    for bad in ((0.0, 0.0), (1.0, -0.5)):
        with pytest.raises(ValueError):
            thresholds(bad)
        with pytest.raises(ValueError):
            cumulative_bounds(bad)


def test_assign_splits_dispatches(spark):
    df = spark.range(0, 200).withColumnRenamed("id", "record_id").selectExpr(
        "record_id", "'a' as instruction", "'' as input", "cast(record_id as string) as output")
    by_id = {r.record_id: r.split for r in splits.assign_splits(df, method="hash", key="record_id").collect()}
    assert by_id == {r.record_id: r.split for r in splits.assign_splits_hash(df).collect()}
    by_content = splits.assign_splits(df, method="hash").collect()
    assert [r.split for r in by_content] == [r.split for r in splits.assign_splits_content_hash(df).collect()]
    assert splits.assign_splits(df).count() == 200


@SETTINGS
@given(st.lists(st.lists(st.integers(min_value=0, max_value=257), max_size=24), min_size=1, max_size=25))
def test_decoding_matches_python_on_any_bytes(spark, sequences):
    from sftprep.functions.tokens import ByteVocab, decode_bytes

    vocab = ByteVocab(tuple(range(256)), {"<|eot_id|>": 256})
    df = spark.createDataFrame([(s,) for s in sequences], "ids array<int>")
    got = [r[0] for r in df.select(decode_bytes("ids", vocab)).collect()]
    want = [bytes(x for x in s if x <= 255).decode("utf-8", "replace") for s in sequences]
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(text, st.one_of(st.none(), text), text), min_size=1, max_size=15))
def test_render_matches_python_formatting(spark, rows):
    from sftprep.functions.prompts import NO_INPUT_TEMPLATE, WITH_INPUT_TEMPLATE, render_prompt

    df = spark.createDataFrame(rows, "instruction string, input string, output string")
    got = [r[0] for r in df.select(render_prompt()).collect()]
    want = []
    for instruction, inp, output in rows:
        if inp and inp.strip():
            want.append(WITH_INPUT_TEMPLATE.format(instruction=instruction, input=inp, output=output))
        else:
            want.append(NO_INPUT_TEMPLATE.format(instruction=instruction, output=output))
    assert got == want
