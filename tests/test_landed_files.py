"""Reading landed JSON files: each file shape, from real files and from a table of them."""

import json
import os
import tempfile

import pytest

from sftprep.plans import batch
from sftprep.sources import large_files
from sftprep.sources import records as rec

# Made-up file contents for the test; the broken ones are broken on purpose.
CASES = {
    "empty.json": ("[]", [], None),
    "keys.json": (
        '[{"instruction": "a", "extra": 1}, {"output": "b", "Input": "c"}]',
        [("a", None, None), (None, None, "b")],
        None,
    ),
    "typed.json": (
        '[{"instruction": 12, "input": true, "output": {"k": [1, "x"]}}]',
        [("12", "true", '{"k":[1,"x"]}')],
        None,
    ),
    "truncated.json": ('[{"instruction": "a", "output": "b"}, {"instr', [(None, None, None)], "unparsable"),
    "mixed.json": ('[{"instruction": "a"}, 5]', [(None, None, None)], "non_object_element"),
    "lines.json": ('{"instruction": "a"}\n{"instruction": "b"}\n', [("a", None, None)], "unparsable"),
    "object.json": ('{"instruction": "solo", "output": "x"}', [("solo", None, "x")], "not_array"),
    "closed.json": ('{"instruction": "a"}] [', [("a", None, None)], "unparsable"),
    "null element.json": ('[{"instruction": "a"}, null]', [(None, None, None)], "non_object_element"),
    "only+null.json": ("[null]", [(None, None, None)], "non_object_element"),
    "blank.json": ("[{}]", [(None, None, None)], None),
    "numbers.json": (
        '[{"instruction": 2.50, "input": 1e3, "output": 0.12345678901234567890123},'
        ' {"instruction": 1E400, "input": {"output": 2.50}, "output": "\\"input\\": 2.50, "}]',
        [("2.50", "1e3", "0.12345678901234567890123"), ("1E400", '{"output":2.5}', '"input": 2.50, ')],
        None,
    ),
    "escaped keys.json": (
        '[{"instruc\\u0074ion": 2.50, "\\u006Futput": 1e3, "note": "\\u0069nput: 2.50"}]', [("2.50", None, "1e3")], None,
    ),
    "quotes.json": ("[{'instruction': 'a'}]", [("a", None, None)], "unparsable"),
    "nan.json": ('[{"other": NaN}]', [(None, None, None)], "unparsable"),
    "pretty.json": (json.dumps([{"output": "\u00e9\u3000", "instruction": "q"}], indent=2, ensure_ascii=True),
                    [("q", None, "\u00e9\u3000")], None),
}


@pytest.fixture(scope="module")
def landed(spark):
    folder = tempfile.mkdtemp(prefix="sftprep-landed-")
    for name, (content, _, _) in CASES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(content)
    return folder


def _by_file(rows):
    out = {}
    for r in rows:
        out.setdefault(os.path.basename(r.file_path), []).append((r.instruction, r.input, r.output))
    return out


def test_read_records_from_files(spark, landed):
    got = _by_file(rec.read_records(spark, landed).collect())
    for name, (_, expected, _) in CASES.items():
        assert sorted(got.get(name, []), key=str) == sorted(expected, key=str), name


@pytest.mark.parametrize("mark", ["", "\ufeff"])
@pytest.mark.parametrize("encoding", ["utf-8", "utf-16-le", "utf-16-be", "utf-32-le", "utf-32-be"])
def test_files_in_every_encoding(spark, encoding, mark):
    folder = tempfile.mkdtemp(prefix="sftprep-encoded-")
    for name, (content, _, _) in CASES.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write((mark + content).encode(encoding))
    # Made up: the second half of a surrogate pair alone, which no reader accepts.
    with open(os.path.join(folder, "damaged.json"), "wb") as fh:
        fh.write('["'.encode("utf-16-le") + b"\x00\xdc" + '"]'.encode("utf-16-le"))
    got = _by_file(rec.read_records(spark, folder).collect())
    assert got.pop("damaged.json") == [(None, None, None)]
    want = {name: sorted(records, key=str) for name, (_, records, _) in CASES.items() if records}
    assert {name: sorted(records, key=str) for name, records in got.items()} == want


def test_read_records_from_a_table_of_files(spark):
    table = spark.createDataFrame([(n, c) for n, (c, _, _) in CASES.items()], "file_path string, content string")
    got = _by_file(rec.records_from_files(table).collect())
    for name, (_, expected, _) in CASES.items():
        assert sorted(got.get(name, []), key=str) == sorted(expected, key=str), name


def test_quarantine_reasons(spark):
    table = spark.createDataFrame([(n, c) for n, (c, _, _) in CASES.items()], "file_path string, content string")
    got = {r.file_path: r.reason for r in rec.quarantine_bad_files(table).collect()}
    assert got == {n: reason for n, (_, _, reason) in CASES.items() if reason}


# Made-up damaged files, and the records that reading them loses.
LOST = {
    "lines": ('{"instruction": "a"}\n{"instruction": "b", "input": 2.50}\n{"output": "c"', [("b", "2.50", None)]),
    "cut off": ('[{"instruction": "a", "output": {"input": "x"}}, {"other": 1}, {"instr',
                [("a", None, '{"input":"x"}'), (None, None, None)]),
    "stray element": ('[5, {"instruction": "a"}, [{"instruction": "nested"}], {"instruction": "a"}]', [("a", None, None)] * 2),
    "two arrays": ('[{"instruction": "a"}] [{"instruction": "b"}, {"instruction": "c"}', [("b", None, None), ("c", None, None)]),
    "empty array first": ('[]\n{"instruction": "b"}', [("b", None, None)]),
    "number first": ('7 {"instruction": "b"} nonsense {"instruction": "c"}', [("b", None, None)]),
    "not a number": ('[{"instruction": "a"}, {"instruction": NaN}]', []),
    "missing comma": ('[3, {"instruction": "a"} {"instruction": "b"}]', [("a", None, None)]),
    "single object": ('{"instruction": "a"}', []),
    "blank": (" \n", []),
    "long number": ('[1, {"input": ' + "1" * 900 + "}]", [(None, "1" * 900, None)]),
    "deep": ("[" * 100_000, []),
    "missing": (None, []),
    "sound": ('[{"instruction": "a"}]', []),
}


def test_records_recovered_from_rejected_files(spark):
    table = spark.createDataFrame([(n, c) for n, (c, _) in LOST.items()], "file_path string, content string")
    got = _by_file(rec.recover_rejected_records(table).collect())
    assert {n: sorted(r, key=str) for n, r in got.items()} == {n: sorted(r, key=str) for n, (_, r) in LOST.items() if r}


def test_unknown_keys_and_non_string_fields(spark):
    table = spark.createDataFrame([(n, c) for n, (c, _, _) in CASES.items()], "file_path string, content string")
    keys = {(r.file_path, r.extra_key): r["count"] for r in rec.unknown_keys(table).collect()}
    assert keys == {("keys.json", "extra"): 1, ("keys.json", "Input"): 1, ("nan.json", "other"): 1,
                    ("escaped keys.json", "note"): 1}
    odd = {(r.file_path, r.field): r["count"] for r in rec.non_string_fields(table).collect()}
    assert odd == {("typed.json", "instruction"): 1, ("typed.json", "input"): 1, ("typed.json", "output"): 1,
                   ("numbers.json", "instruction"): 2, ("numbers.json", "input"): 2, ("numbers.json", "output"): 1,
                   ("escaped keys.json", "instruction"): 1, ("escaped keys.json", "output"): 1}


def test_failfast_mode_rejects_a_broken_file(spark):
    table = spark.createDataFrame([("bad.json", CASES["truncated.json"][0])], "file_path string, content string")
    with pytest.raises(Exception):
        rec.records_from_files(table, mode="FAILFAST").collect()
    good = spark.createDataFrame([("ok.json", CASES["keys.json"][0])], "file_path string, content string")
    assert rec.records_from_files(good, mode="FAILFAST").count() == 2


# Made-up files that are hard to cut into records, with and without damage.
CUT = {
    "strings": '[{"instruction":"a\\\\\\" } ] [ {","output":"b\\\\"},{"input":{"x":{"y":[1,{}]}}}\n]\n',
    "many": "[" + ",".join('{"instruction":"%d } \\" {","output":"%s"}' % (i, "é}" * (i % 7)) for i in range(60)) + "]",
    "marked": '\ufeff[{"instruction":"a"}]',
    "spaced": ' [\n]\t',
    "comma last": '[{"instruction":"a"},]',
    "comma first": '[,{"instruction":"a"}]',
    "no comma": '[{"instruction":"a"} {"instruction":"c"}]',
    "text after": '[{"instruction":"a"}] x',
    "two arrays": '[{"instruction":"a"}] [{"instruction":"b"},{"instruction":"c"}]',
    "cut after a value": '[{"instruction":"a"},{"instruction":"b"',
}


def test_files_read_in_pieces_give_the_same_records(spark):
    folder = tempfile.mkdtemp(prefix="sftprep-pieces-")
    arrays = {name: content for name, (content, _, _) in CASES.items() if content.startswith("[")} | CUT
    for name, content in arrays.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(content)
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    # Blocks of a few bytes: records and strings run over their ends.
    spark.conf.set(size, "50")
    try:
        pieces = spark.createDataFrame(large_files.read_pieces(spark, folder, 0).toPandas())
    finally:
        spark.conf.set(size, before)
    assert pieces.select("block").distinct().count() > 20
    got = sorted(map(tuple, large_files.parse_large_files(pieces).collect()), key=str)
    assert got == sorted(map(tuple, rec.parse_files(rec.read_files(spark, folder)).collect()), key=str)


def test_pieces_of_a_lone_object_do_not_parse(spark):
    folder = tempfile.mkdtemp(prefix="sftprep-object-")
    with open(os.path.join(folder, "a.json"), "w", encoding="utf-8") as fh:
        fh.write('{"instruction": "a"}')
    found = large_files.parse_large_files(large_files.read_pieces(spark, folder, 0)).drop("file_path").collect()
    assert list(map(tuple, found)) == [("unparsable", 0, None, None, None)]
    assert large_files.read_pieces(spark, folder, 20).isEmpty()
    with pytest.raises(Exception, match="not an array of records"):
        large_files.parse_large_files(large_files.read_pieces(spark, folder, 0), "FAILFAST").collect()


def test_a_file_is_validated_once_and_not_for_every_record(spark):
    """A made-up file of 50,000 records takes seconds; validated for each of them it would take hours."""
    out = tempfile.mkdtemp(prefix="sftprep-one-file-")
    os.mkdir(f"{out}/landing")
    records = [{"instruction": f"Task {i}", "input": "", "output": "word " * (1 if i % 10 else 401)} for i in range(50_000)]
    with open(f"{out}/landing/all.json", "w", encoding="utf-8") as fh:
        json.dump(records, fh, indent=2)
    plan = rec.parse_files(rec.read_files(spark, f"{out}/landing"))._jdf.queryExecution().optimizedPlan().toString()
    above = plan.split("Generate")[0]
    assert "Generate" in plan and "from_json" not in above.lower()
    for whole_bytes in (batch.WHOLE_BYTES, 1 << 20):
        result = batch.prepare_dataset(spark, f"{out}/landing", f"{out}/{whole_bytes}", whole_bytes=whole_bytes)
        assert (result.stages["loaded"], result.stages["filtered"], sum(result.splits.values())) == (50_000, 45_000, 45_000)
