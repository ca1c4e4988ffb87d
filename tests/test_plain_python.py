"""Profiles, token jobs and completion checks against the same rules in plain Python, over the tables with odd rows."""

import hashlib
import json
import statistics
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from sftprep.functions.prompts import NO_INPUT_TEMPLATE, WITH_INPUT_TEMPLATE
from sftprep.plans import generations, landing, profile, records, splitting, tokens
from tests.compare import data_dir

LENGTHS = ("instruction_len", "input_len", "output_len")
MARKER, MARKER_ID, CAP = "<|eot_id|>", 256, 2048


def read(name):
    return pq.read_table(f"{data_dir('odd')}/{name}.parquet").to_pylist()


def is_clean(r):
    return all(r[f] is not None and r[f].strip(" ") for f in ("instruction", "output"))


def render(r):
    template = WITH_INPUT_TEMPLATE if (r["input"] or "").split() else NO_INPUT_TEMPLATE
    return template.format_map(r)


def split_of(record_id):
    place = int(hashlib.md5(f"42:{record_id}".encode()).hexdigest()[:8], 16) / 2**32
    return "train" if place < 0.8 else "validation" if place < 0.9 else "test"


def encode(text):
    ids = []
    for i, part in enumerate(text.split(MARKER)):
        ids += [MARKER_ID] * (i > 0) + list(part.encode())
    return ids


def prepare(rows):
    found = []
    for r in filter(is_clean, rows):
        r = r | {f: (r[f] or "").strip(" ") for f in ("instruction", "input", "output")}
        r |= {f"{f}_len": len(r[f].split()) for f in ("instruction", "input", "output")}
        if r["output_len"] <= 400:
            found.append(r | {"text": render(r), "split": split_of(r.get("record_id"))})
    return found


@pytest.fixture(scope="module")
def raw():
    return read("instruction_records")


@pytest.fixture(scope="module")
def prepared(raw):
    return prepare(raw)


def rows_of(df):
    return Counter(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect())


def test_stage_counts_by_source(spark, raw, prepared):
    loaded, kept = Counter(r["source"] for r in raw), Counter(r["source"] for r in prepared)
    cleaned = Counter(r["source"] for r in raw if is_clean(r))
    want = Counter((s, n, cleaned[s], kept[s]) for s, n in loaded.items())
    assert rows_of(records.stage_counts_by_source(spark, data_dir("odd"))) == want


def test_stage_counts_by_file(spark):
    sound = {}
    for file in read("record_files"):
        try:
            objects = json.loads(file["content"], parse_int=str, parse_float=str)
        except ValueError:
            continue
        if isinstance(objects, list) and all(isinstance(x, dict) for x in objects):
            fields = [{f: x.get(f) for f in ("instruction", "input", "output")} for x in objects]
            rows = [{f: v if v is None or isinstance(v, str) else json.dumps(v) for f, v in r.items()} for r in fields]
            sound[file["file_path"]] = (len(rows), sum(map(is_clean, rows)), len(prepare(rows)))
    found = {r[0]: tuple(r[1:]) for r in landing.stage_counts_by_file(spark, data_dir("odd")).collect()}
    assert set(found) == {file["file_path"] for file in read("record_files")}
    assert sound and {path: found[path] for path in sound} == sound


def test_length_histograms(spark, prepared):
    want = Counter((f, r[f] // 10 * 10) for r in prepared for f in LENGTHS)
    found = profile.length_histograms_all(spark, data_dir("odd")).collect()
    assert {(r["field"], r["bucket"]): r["count"] for r in found} == want and len(found) == len(want)


def test_lengths_by_split(spark, prepared):
    found = {(r["split"], r["summary"]): r for r in splitting.describe_lengths_by_split(spark, data_dir("odd")).collect()}
    assert len(found) == 15
    for split in ("train", "validation", "test"):
        for f in LENGTHS:
            values = [r[f] for r in prepared if r["split"] == split]
            want = {"count": len(values), "mean": statistics.mean(values), "stddev": statistics.stdev(values),
                    "min": min(values), "max": max(values)}
            assert {s: found[split, s][f] for s in want} == pytest.approx(want)


def test_input_presence_by_split(spark, prepared):
    want = Counter((r["split"], str(r["input_len"] > 0).lower()) for r in prepared)
    found = splitting.input_presence_by_split(spark, data_dir("odd")).collect()
    assert {(r["split"], r["has_input"]): r["count"] for r in found} == want


def test_examples_in_several_splits(spark, prepared):
    places = defaultdict(set)
    for r in prepared:
        places[r["instruction"], r["input"], r["output"]].add(r["split"])
    want = {example for example, splits in places.items() if len(splits) > 1}
    found = splitting.cross_split_duplicates(spark, data_dir("odd")).collect()
    assert {(r["instruction"], r["input"], r["output"]) for r in found} == want and want


def test_token_length_stats(spark, raw):
    full = [len(encode(render(r) + MARKER)) for r in raw if r["instruction"] is not None and r["output"] is not None]
    capped = [min(n, CAP) for n in full]
    found = tokens.token_length_stats(spark, data_dir("odd")).first().asDict()
    assert found == pytest.approx({
        "sequences": len(full), "truncated": sum(n > CAP for n in full), "min_tokens": min(capped),
        "max_tokens": max(capped), "mean_tokens": statistics.mean(capped), "mean_uncapped": statistics.mean(full),
    })


def test_token_budget_and_truncated_examples(spark, prepared):
    full = [(r["record_id"], len(encode(r["text"] + MARKER))) for r in prepared if r["split"] == "train"]
    cut = Counter((i, n) for i, n in full if n > CAP)
    assert cut and rows_of(tokens.truncated_examples(spark, data_dir("odd"))) == cut
    assert tokens.train_token_budget(spark, data_dir("odd")).first().asDict() == {
        "examples": len(full), "tokens": sum(min(n, CAP) for _, n in full), "uncapped_tokens": sum(n for _, n in full),
        "truncated": cut.total(),
    }


def test_inference_inputs(spark, prepared):
    want = Counter()
    for r in prepared:
        if r["split"] == "test":
            prompt = render(r | {"output": ""})
            want[r["record_id"], prompt, tuple(encode(prompt)), len(encode(prompt))] += 1
    assert rows_of(tokens.inference_inputs(spark, data_dir("odd"))) == want


def test_generation_outcomes(spark):
    models = defaultdict(list)
    for r in {r["generation_id"]: r for r in read("generations")}.values():
        new = None if r["output_ids"] is None else r["output_ids"][len(r["prompt_ids"]) :]
        outcome = ("failed" if new is None else "ended" if MARKER_ID in new
                   else "capped" if len(new) >= r["max_new_tokens"] else "other")
        models[r["model"]].append((outcome, new))
    found = {r["model"]: r.asDict() for r in generations.generation_outcomes(spark, data_dir("odd")).collect()}
    assert set(found) == set(models)
    for model, rows in models.items():
        counts = Counter(outcome for outcome, _ in rows)
        want = {k: counts[k] for k in ("failed", "ended", "capped", "other")} | {"generations": len(rows)}
        assert {k: found[model][k] for k in want} == want
        lengths = [len(new) for _, new in rows if new is not None]
        assert found[model]["mean_new_tokens"] == (pytest.approx(statistics.mean(lengths)) if lengths else None)


def test_echo_mismatches(spark):
    # Made-up completions: echoed, changed, cut short, failed, and without a prompt.
    rows = [(1, 7, [1, 2], [1, 2, 3]), (2, 7, [1, 2], [1, 3, 3]), (3, 7, [1, 2], [1]), (4, 7, [1], None), (5, 7, [], [9])]
    table = spark.createDataFrame(
        rows + rows[1:2], "generation_id bigint, record_id bigint, prompt_ids array<int>, output_ids array<int>"
    )
    assert rows_of(generations.gen.echo_mismatches(table)) == Counter({(2, 7, 2, 3): 2, (3, 7, 2, 1): 1})
