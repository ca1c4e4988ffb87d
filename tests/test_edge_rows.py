"""Hand-written records covering each cleaning, measuring and rendering rule."""

import pytest

from sftprep.functions.prompts import NO_INPUT_TEMPLATE, WITH_INPUT_TEMPLATE
from sftprep.operators import clean, prepare, stats
from sftprep.schema import RAW_RECORD


def words(n):
    return " ".join(f"w{i}" for i in range(n))


# (id, instruction, input, output, expected lengths or None if dropped, template)
EDGE = [
    (1, "Name a colour.", "", "Blue.", (3, 0, 1), "no"),
    (2, "Add these.", "2 3", "5", (2, 2, 1), "with"),
    (3, "  Pad me  ", None, " ok ", (2, 0, 1), "no"),
    (4, None, "", "x", None, None),
    (5, "   ", "", "x", None, None),
    (6, "q", "", "", None, None),
    (7, "q", "", None, None, None),
    (8, "\t", "", "\n", (0, 0, 0), "no"),
    (9, "q", " \n", "a", (1, 0, 1), "no"),
    (10, "a\u00a0b\u001fc", "\u3000", "x\u200by", (3, 0, 1), "no"),
    (11, "Use {input} and %s", "{output}", "$1 \\", (4, 1, 2), "with"),
    (12, "q", "", words(400), (1, 0, 400), "no"),
    (13, "q", "", words(401), None, None),
    (14, words(500), "", "a", (500, 0, 1), "no"),
    (15, "Name a colour.", "", "Blue.", (3, 0, 1), "no"),
]


@pytest.fixture(scope="module")
def edge(spark):
    rows = [(i, a, b, c) for i, a, b, c, _, _ in EDGE]
    return spark.createDataFrame(rows, "record_id long, instruction string, input string, output string")


def test_prepare_keeps_and_measures_as_specified(edge):
    got = {r.record_id: r for r in prepare.prepare_records(edge).collect()}
    for i, a, b, c, lengths, template in EDGE:
        if lengths is None:
            assert i not in got, i
            continue
        r = got[i]
        assert (r.instruction_len, r.input_len, r.output_len) == lengths, i
        t = WITH_INPUT_TEMPLATE if template == "with" else NO_INPUT_TEMPLATE
        expected = t.replace("{instruction}", r.instruction, 1).replace("{output}", r.output, 1)
        if template == "with":
            expected = t.format_map({"instruction": r.instruction, "input": r.input, "output": r.output})
        else:
            expected = t.format_map({"instruction": r.instruction, "output": r.output})
        assert r.text == expected, i


def test_values_are_inserted_literally(edge):
    r = prepare.prepare_records(edge).where("record_id = 11").first()
    assert "Use {input} and %s" in r.text and "### Input:\n{output}\n" in r.text and r.text.endswith("$1 \\")


def test_trim_keeps_other_white_space(edge):
    r = {x.record_id: x for x in clean.clean_records(edge).collect()}
    assert r[3].instruction == "Pad me" and r[3].input == "" and r[3].output == "ok"
    assert r[8].instruction == "\t" and r[8].output == "\n"
    assert r[9].input == "\n"


def test_stage_counts_of_edge_rows(edge):
    got = {r.stage: r.rows for r in prepare.stage_counts(edge).collect()}
    assert got == {"loaded": 15, "cleaned": 11, "filtered": 10}


def test_dropped_rows_and_prepared_rows_partition_the_input(edge):
    kept = prepare.prepare_records(edge).count()
    dropped = {r.record_id: (r.reason, r.output_len) for r in prepare.dropped_records(edge).collect()}
    assert kept + len(dropped) == 15
    assert dropped == {
        4: ("blank_instruction", None),
        5: ("blank_instruction", None),
        6: ("blank_output", None),
        7: ("blank_output", None),
        13: ("too_long", 401),
    }


def test_report_for_two_rows(spark, edge):
    two = prepare.prepare_records(edge.where("record_id in (1, 2)"))
    r = stats.eda_report(two).first().asDict(recursive=True)
    d = r["instruction_len_describe"]
    assert d["summary"] == {"0": "count", "1": "mean", "2": "stddev", "3": "min", "4": "max"}
    assert d["instruction_len"]["0"] == "2" and d["instruction_len"]["3"] == "2" and d["instruction_len"]["4"] == "3"
    assert float(d["instruction_len"]["1"]) == 2.5
    assert abs(float(d["instruction_len"]["2"]) - 0.7071067811865476) < 1e-12
    assert d["output_len"]["2"] == "0.0" and d["input_len"]["1"] == "1.0"
    assert r["instruction_len_histogram"] == [{"bucket": 0, "count": 2}]
    assert r["input_presence"] == [{"has_input": "false", "count": 1}, {"has_input": "true", "count": 1}]


def test_summary_edge_cases(spark, edge):
    one = prepare.prepare_records(edge.where("record_id = 1"))
    got = {r.summary: r.instruction_len for r in stats.describe_lengths(one).collect()}
    assert got == {"count": 1.0, "mean": 3.0, "stddev": None, "min": 3.0, "max": 3.0}
    none = prepare.prepare_records(edge.where("false"))
    got = {r.summary: r.instruction_len for r in stats.describe_lengths(none).collect()}
    assert got == {"count": 0.0, "mean": None, "stddev": None, "min": None, "max": None}
    report = stats.eda_report(none).first()
    assert report.instruction_len_describe["output_len"]["0"] == "0"
    assert report.instruction_len_histogram == [] and report.input_presence == []


def test_histogram_is_ordered_and_sums_to_rows(edge):
    prepared = prepare.prepare_records(edge)
    rows = stats.length_histogram(prepared).collect()
    assert [r.bucket for r in rows] == sorted(r.bucket for r in rows)
    assert sum(r["count"] for r in rows) == prepared.count()


def test_input_presence_counts_strings(edge):
    got = {r.has_input: r["count"] for r in stats.input_presence(prepare.prepare_records(edge)).collect()}
    assert got == {"true": 2, "false": 8}


def test_raw_schema_is_three_nullable_strings():
    assert [(f.name, f.dataType.simpleString(), f.nullable) for f in RAW_RECORD.fields] == [
        ("instruction", "string", True),
        ("input", "string", True),
        ("output", "string", True),
    ]


def test_zero_width_space_is_a_word(spark):
    df = spark.createDataFrame([("\u200b",), ("\u00a0",), (" \n",)], "input string")
    from sftprep.functions.text import word_count

    assert [r[0] for r in df.select(word_count("input")).collect()] == [1, 0, 0]


def test_preview_takes_the_first_rows_in_order(spark, edge):
    from sftprep.operators import measure

    prepared = prepare.prepare_records(edge)
    rows = measure.preview(prepared, n=2, chars=20).collect()
    assert [r.record_id for r in rows] == [1, 2]
    assert rows[0].preview == "Below is an instruct"
