"""Trainer input, length caps and model comparisons against plain Python."""

import glob
import os
from collections import defaultdict
from statistics import mean, stdev

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sftprep.functions.prompts import render_prompt
from sftprep.functions.text import word_count
from sftprep.operators import generations as gen
from sftprep.operators import tokenize
from sftprep.operators.epochs import write_training_epoch
from sftprep.plans import tokens
from sftprep.plans import sql as reference_sql
from sftprep.session import work_dir
from sftprep.sources.tables import read_table
from sftprep.sources.tokenizers import read_tokenizer
from tests.compare import data_dir, duck, rows_of_sql


@pytest.fixture(scope="module")
def model(spark):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(read_tokenizer(read_table(spark, data_dir("odd"), "tokenizer_json")))


def ids_of(model, text):
    return model.encode(text, add_special_tokens=False).ids


def rank_correlation(xs, ys):
    def ranks(values):
        places = defaultdict(list)
        for i, v in enumerate(sorted(values)):
            places[v].append(i)
        return [mean(places[v]) for v in values]

    a, b = ranks(xs), ranks(ys)
    ma, mb = mean(a), mean(b)
    top = sum((x - ma) * (y - mb) for x, y in zip(a, b))
    return top / (sum((x - ma) ** 2 for x in a) * sum((y - mb) ** 2 for y in b)) ** 0.5


def test_epoch_is_written_in_order_and_the_same_from_any_layout(spark, model):
    # Made-up examples; one of them is repeated in a third of all rows.
    rows = [(i, f"text {i}") for i in range(600)] + [(7, "text 7")] * 300
    table = spark.createDataFrame(rows, "record_id bigint, text string")
    found = []
    for parts in (1, 9):
        path = work_dir(spark, "test_epoch")
        write_training_epoch(table.repartition(parts), model.to_str(), path)
        files = [pq.read_table(f).to_pylist() for f in sorted(glob.glob(os.path.join(path.removeprefix("file:"), "part-*")))]
        found.append([(r["batch"], r["record_id"]) for file in files for r in file])
        assert [b for b, _ in found[-1]] == [i // 2 for i in range(900)]
    assert found[0] == found[1]
    alone = [b for b, i in found[0] if i == 7]
    assert max(alone) - min(alone) > 400 and len(set(alone)) > 200


def test_length_caps(spark, model):
    root = data_dir("odd")
    sql = reference_sql.compose("SELECT instruction, input, output FROM _cleaned", ["_cleaned"])
    cleaned = spark.createDataFrame(rows_of_sql(duck(root), sql), "instruction string, input string, output string")
    text = F.concat(render_prompt(), F.lit("<|eot_id|>")).alias("text")
    texts = [(len(r.output.split()), len(ids_of(model, r.text))) for r in cleaned.select("output", text).collect()]
    whole = tokens.choose_length_cap(spark, root)
    assert [kind for _, kind in whole.dtypes] == ["int", "bigint", "bigint", "bigint"]
    rows = cleaned.select(word_count("output").alias("output_len"), text)
    for max_len, found in ((2048, whole), (300, tokenize.length_caps(rows, model.to_str(), 300))):
        want = {}
        for cap in {n for n, _ in texts} | {400}:
            kept = [size > max_len for n, size in texts if n <= cap]
            want[cap] = (len(kept), sum(kept), sum(size <= max_len for n, size in texts if n > cap))
        assert {r.cap: tuple(r)[1:] for r in found.collect()} == want
    assert 0 < want[400][1] < want[400][0]


def test_word_overlap_of_made_up_texts(spark):
    rows = [("a b b", "b b b c"), ("", " "), ("x", "y"), ("same text", "text same")]
    found = spark.createDataFrame(rows, "a string, b string").select(gen.word_overlap("a", "b")).collect()
    assert [r[0] for r in found] == [4 / 7, 0.0, 0.0, 1.0]
