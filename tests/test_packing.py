"""Packed training sequences against placing them one by one, and models ranked by their comparisons."""

import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sftprep.operators import generations as gen
from sftprep.operators.packing import places, plan_blocks, write_packed_sequences
from sftprep.plans import tokens
from sftprep.session import work_dir
from sftprep.sources.tables import read_table
from sftprep.sources.tokenizers import read_tokenizer
from tests.compare import data_dir


@pytest.fixture(scope="module")
def model(spark):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(read_tokenizer(read_table(spark, data_dir("odd"), "tokenizer_json")))


def best_fit(lengths, size):
    """What is left of each block when every sequence goes to the fullest block that has room."""
    spaces = []
    for length in sorted(lengths, reverse=True):
        room = [s for s in spaces if s >= length]
        if room:
            spaces.remove(min(room))
        spaces.append(min(room, default=size) - length)
    return sorted(spaces)


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_plan_is_that_of_placing_one_by_one(counts):
    plan = plan_blocks(counts, 30)
    spaces = [30 - sum(n * each for n, each in f.content) for f in plan for _ in range(f.blocks)]
    assert sorted(spaces) == best_fit(list(Counter(counts).elements()), 30)
    ranks = {}
    for length, start, stop, _, _ in places(plan):
        assert start == ranks.get(length, 0) < stop
        ranks[length] = stop
    assert ranks == counts


def test_odd_rows_and_a_common_length(spark, model):
    # Made-up examples: most have one length, one is cut, and two have nothing to encode.
    rows = [(i % 50, "ab") for i in range(900)] + [(None, "abc"), (901, "xyz" * 50), (902, None), (903, "")]
    path = work_dir(spark, "test_packing")
    write_packed_sequences(spark.createDataFrame(rows, "record_id bigint, text string").repartition(7), model.to_str(), path, 20)
    blocks = spark.read.parquet(path).collect()
    ids = Counter(i for r in blocks for i in r.record_ids)
    assert ids == Counter({i: 18 for i in range(50)}) + Counter([None, 901])
    assert max(r.n_tokens for r in blocks) == 20
    path = work_dir(spark, "test_packing")
    write_packed_sequences(spark.createDataFrame([], "record_id bigint, text string"), model.to_str(), path)
    assert spark.read.parquet(path).count() == 0


def test_model_ranks_fit_made_up_comparisons(spark):
    duels = {("a", "b"): (30, 10, 4), ("b", "c"): (12, 9, 0), ("c", "d"): (5, 0, 0)}
    rows = []
    for (one, other), (wins, losses, ties) in duels.items():
        records = wins + losses + ties
        rows += [("test", one, other, records, wins, losses, ties), ("test", other, one, records, losses, wins, ties)]
    rows += [("train", "a", "b", 2, 1, 1, 0), ("train", "b", "a", 2, 1, 1, 0)]
    pairs = spark.createDataFrame(rows, "split string, model string, rival string, records long, wins long, losses long, ties long")
    found = {(r.split, r.model): r for r in gen.rank_models(pairs).collect()}
    assert {k[1]: r["rank"] for k, r in found.items() if k[0] == "test"} == {"a": 1, "b": 2, "c": 3, "d": 4}
    assert [found["train", m]["rank"] for m in "ab"] == [1, 1]
    assert sum(r.strength for k, r in found.items() if k[0] == "test") == pytest.approx(0)
    for name in "abcd":
        # At the best fit, the wins that the strengths predict are those that were counted.
        won = predicted = 0
        for _, one, other, records, wins, _, ties in rows[:6]:
            if one == name:
                won += wins + (ties + 1) / 2
                predicted += (records + 1) / (1 + math.exp(found["test", other].strength - found["test", one].strength))
        assert predicted == pytest.approx(won, rel=1e-6)
