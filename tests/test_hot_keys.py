"""Joins and groupings where one key holds most rows; all rows are made up."""

import json
import os

from pyspark.sql import functions as F

from sftprep.operators import generations, splits
from sftprep.sources import large_files


def test_an_example_repeated_across_splits_is_found_once(spark):
    rows = [("hot", None, "x", s) for s in ("train", "test", "train")] * 2000
    rows += [("one", "", "x", "train")] * 3 + [("two", "", "x", "validation"), ("two", "", "x", "test")]
    table = spark.createDataFrame(rows, "instruction string, input string, output string, split string")
    found = {r["instruction"]: (r["splits"], r["rows"]) for r in splits.cross_split_duplicates(table).collect()}
    assert found == {"hot": (["test", "train"], 6000), "two": (["test", "validation"], 2)}


def test_models_are_scored_on_what_has_a_response_and_a_reference(spark):
    rows = [("m", "train", True, 2, 2), ("m", "train", False, 4, 3), ("m", "train", None, 9, None), ("m", "test", None, None, 5)]
    table = spark.createDataFrame(
        rows, "model string, split string, exact_match boolean, response_words int, reference_words int"
    )
    found = {r["split"]: tuple(r)[2:] for r in generations.evaluate_models(table).collect()}
    assert found == {"train": (3, 2, 1, 0.5, 3.0, 2.5), "test": (1, 0, 0, None, None, None)}


def test_elements_of_one_file_stay_spread(spark, scratch):
    folder = f"{scratch}/one-file"
    os.makedirs(folder)
    with open(f"{folder}/all.json", "w") as file:
        json.dump([{"instruction": f"ask {i}", "output": "x"} for i in range(400)], file)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = large_files.parse_large_files(large_files.read_pieces(spark, folder, 0))
        in_tasks = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(in_tasks) == 400 and max(in_tasks) < 200
