"""Sharding by bytes with equal texts together."""

import random
from collections import Counter, defaultdict

import pytest

from sftprep.llm import shards
from sftprep.session import work_dir

SCHEMA = "doc_id bigint, size bigint, text_key bigint, shard string, slot string"


def sharded(spark, rows, n=6):
    table = spark.createDataFrame([(i, s, k, "x", "y") for i, (s, k) in enumerate(rows)], SCHEMA)
    found = shards.assign_shards(table.repartition(7), shards=n).collect()
    assert sorted((r["doc_id"], r["size"], r["text_key"]) for r in found) == [(i, *r) for i, r in enumerate(rows)]
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert set(slots) <= set(range(n))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return found


def test_equal_shards_with_texts_together(spark):
    rng = random.Random(2)
    rows = [(rng.randint(8, 3000), rng.getrandbits(63) - (1 << 62)) for _ in range(6000)]
    rows += [(1000, 77)] * 4000 + [(500, 5)] * 1500 + [(900, None)] * 40 + [(None, 3)]
    found = sharded(spark, rows)
    load = Counter()
    homes = defaultdict(set)
    for r in found:
        load[r["shard"]] += r["size"] or 0
        homes[r["text_key"]].add(r["shard"])
    assert max(load.values()) < 1.02 * min(load.values())
    # Only the text that is larger than a shard is spread.
    assert [key for key, where in homes.items() if len(where) > 1] == [77]


@pytest.mark.parametrize("rows", [[], [(5, 1)], [(0, 1)] * 9, [(10, i) for i in range(6)], [(1 << 40, 1), (1, 2), (1, 3)]])
def test_few_rows(spark, rows):
    found = sharded(spark, rows)
    if len(rows) == 6:
        assert len({r["shard"] for r in found}) == 6


def test_written_shards(spark):
    table = spark.createDataFrame([(i, 8 + i % 50, i * 2**40, "", "") for i in range(2000)], SCHEMA)
    path = work_dir(spark, "test_shards")
    shards.write_shards(shards.assign_shards(table, shards=4), path)
    assert spark.read.parquet(path).count() == 2000
    one = [r["slot"] for r in spark.read.parquet(f"{path}/shard=2").orderBy("slot").collect()]
    assert one == list(range(len(one))) and len(one) > 400
