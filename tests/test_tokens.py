"""Byte-level tokens: encoding, decoding, round trips and the subword tokenizer path."""

from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sftprep.functions.prompts import inference_prompt, render_prompt, training_text
from sftprep.functions.tokens import encode_bytes, encoded_length, load_byte_vocab
from sftprep.operators import generations as gen
from sftprep.operators import tokenize as tok
from sftprep.plans import generations, records, splitting, tokens
from sftprep.sources.tables import read_table
from sftprep.sources.tokenizers import read_tokenizer
from tests.compare import data_dir


@pytest.fixture(scope="module")
def vocab(spark):
    return load_byte_vocab(read_table(spark, data_dir("sf0.01"), "token_vocab"))


def _python_ids(text):
    out = []
    for i, piece in enumerate(text.split("<|eot_id|>")):
        if i:
            out.append(256)
        out.extend(piece.encode("utf-8"))
    return out


def test_encode_matches_python(spark, vocab):
    texts = ["", "a", "é<|eot_id|>", "<|eot_id|><|eot_id|>", "x<|eot_id|", "​\U0001f642", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(encode_bytes("t", vocab).alias("ids"), encoded_length("t", vocab).alias("n")).collect()
    for t, r in zip(texts, rows):
        if t is None:
            assert r.ids is None and r.n is None
        else:
            assert r.ids == _python_ids(t) and r.n == len(r.ids)


def test_cap_flags_truncation(spark, vocab):
    df = spark.createDataFrame([("a" * 10,), ("b" * 3,), (None,)], "t string")
    rows = tok.tokenize(df, vocab, col="t", max_len=4).collect()
    assert [(r.input_ids, r.n_tokens, r.truncated) for r in rows] == [
        ([97] * 4, 4, True),
        ([98] * 3, 3, False),
        (None, None, None),
    ]


def test_decode_matches_python_on_logged_completions(spark, vocab):
    logged = read_table(spark, data_dir("odd"), "generations")
    rows = gen.decode_generations(logged, vocab).select("prompt_ids", "output_ids", "n_new_tokens", "response")
    for r in rows.collect():
        if r.output_ids is None:
            assert r.response is None and r.n_new_tokens is None
            continue
        new = r.output_ids[len(r.prompt_ids):]
        assert r.n_new_tokens == len(new)
        assert r.response == bytes(x for x in new if 0 <= x <= 255).decode("utf-8", "replace")


def test_decode_replaces_cut_characters(spark, vocab):
    # A made-up completion that stops inside a three-byte character.
    df = spark.createDataFrame([([], [104, 105, 226, 130, 256])], "prompt_ids array<int>, output_ids array<int>")
    assert gen.decode_generations(df, vocab).first().response == "hi�"


def test_prompt_then_response_round_trips(spark, vocab):
    prepared = records.prepared(spark, data_dir("sf0.01"))
    coded = prepared.select(
        "output",
        encode_bytes(inference_prompt(), vocab).alias("prompt_ids"),
        encode_bytes(training_text(render_prompt()), vocab).alias("output_ids"),
    )
    decoded = gen.decode_generations(coded, vocab)
    assert decoded.where(F.col("response") != F.concat(F.col("output"))).count() == 0


def test_model_tokenizer_decodes_to_the_text_and_caps(spark):
    import json

    from tokenizers import Tokenizer

    root = data_dir("sf0.001")
    content = read_tokenizer(read_table(spark, root, "tokenizer_json"))
    model = Tokenizer.from_str(content)
    merged = {i for i in json.loads(content)["model"]["vocab"].values() if i > 256}
    text = {r.record_id: r.text for r in splitting.training_text(spark, root).collect()}
    rows = tokens.tokenize_model_vocab(spark, root).collect()
    assert {r.record_id for r in rows} == set(text)
    for r in rows:
        decoded = model.decode(r.input_ids, skip_special_tokens=False)
        assert decoded == text[r.record_id] or r.truncated and text[r.record_id].startswith(decoded.rstrip("\ufffd"))
        assert r.n_tokens == len(r.input_ids) <= 2048 and (r.n_tokens == 2048 or not r.truncated)
    assert any(merged & set(r.input_ids) for r in rows)

    odd = spark.createDataFrame([("a" * 7,), ("",), (None,)], "text string")
    got = [(r.n_tokens, r.truncated) for r in tok.tokenize_with(odd, content, max_len=1).collect()]
    assert got == [(1, True), (0, False), (None, None)]


def test_tokenizer_never_gets_a_whole_batch():
    given = []

    def encode(texts, add_special_tokens):
        given.append(sum(map(len, texts)))
        return [SimpleNamespace(ids=[ord(c) for c in t]) for t in texts]

    texts = ["ab" * 1000, None, "", "c" * 5] * 500 + ["d" * 400_000]
    pieces = list(tok.encode_in_pieces(pa.array(texts), SimpleNamespace(encode_batch_fast=encode), 3))
    assert sorted(given)[-1] == 400_000 and sorted(given)[-2] <= tok.ENCODED_BYTES
    rows = pa.chunked_array(pieces).to_pylist()
    assert [r["input_ids"] for r in rows] == [[ord(c) for c in (t or "")[:3]] for t in texts]
    assert [(r["n_tokens"], r["truncated"]) for r in rows] == [(min(len(t or ""), 3), len(t or "") > 3) for t in texts]


def test_approx_token_quantiles_within_rank_bounds(spark):
    root = data_dir("sf0.01")
    lengths = sorted(r.full_tokens for r in tokens._training_sequences(spark, root).where("text is not null").collect())
    n = len(lengths)
    for r in tokens.approx_token_quantiles(spark, root).collect():
        below = sum(x < r.value for x in lengths)
        at_most = sum(x <= r.value for x in lengths)
        assert below <= (r.q + 0.001) * n and at_most >= (r.q - 0.001) * n


def test_compare_responses_flags(spark):
    root = data_dir("sf0.01")
    rows = generations.compare_responses(spark, root).collect()
    assert len({r.generation_id for r in rows}) == len(rows)
    for r in rows:
        if r.response is None or r.reference is None:
            assert r.exact_match is None
        else:
            assert r.exact_match == (r.response.strip(" ") == r.reference)
        assert (r.response_words is None) == (r.response is None)
        assert (r.reference_words is None) == (r.reference is None)


def test_decode_generations_keeps_every_logged_row(spark):
    root = data_dir("odd")
    assert generations.decode_generations(spark, root).count() == read_table(spark, root, "generations").count()


def test_responses_before_and_after_tuning_against_brute_force(spark):
    root = data_dir("odd")
    response = {r.generation_id: r.response for r in generations.decode_generations(spark, root).collect()}
    latest = {}
    for r in sorted(read_table(spark, root, "generations").collect(), key=lambda r: (r.generated_at, r.generation_id)):
        if r.output_ids is not None:
            latest[r.record_id, r.model] = response[r.generation_id]
    prompt = {r.record_id: r.prompt for r in records.inference_prompt(spark, root).collect()}
    reference = {r.record_id: r.output for r in records.prepared(spark, root).collect()}
    untuned = generations.UNTUNED_MODEL
    want = {
        (i, m, prompt.get(i), reference.get(i), latest[i, untuned], text)
        for (i, m), text in latest.items() if m != untuned and (i, untuned) in latest
    }
    got = [tuple(r) for r in generations.compare_before_after_tuning(spark, root).collect()]
    assert len(got) == len(want) and set(got) == want


def test_latest_completion_counts_and_failed_ones_do_not(spark):
    # Made-up completions: the last of "new" failed, and two of "old" share their time.
    rows = [(1, "new", 1, 10, "a"), (1, "new", 2, 20, "b"), (1, "new", 3, 30, None), (1, "old", 4, 5, "c"),
            (1, "old", 5, 5, ""), (2, "new", 6, 1, "d"), (3, "old", 7, 1, "e")]
    table = spark.createDataFrame(
        rows + rows, "record_id bigint, model string, generation_id bigint, generated_at bigint, response string")
    assert [tuple(r) for r in gen.compare_before_after(table, "old").collect()] == [(1, "", "new", "b")]


def test_compare_responses_against_brute_force(spark):
    root = data_dir("odd")
    decoded = {}
    for r in generations.decode_generations(spark, root).collect():
        decoded[r.generation_id] = r
    reference = {r.record_id: r.output for r in records.prepared(spark, root).collect()}
    got = {r.generation_id: r for r in generations.compare_responses(spark, root).collect()}
    assert set(got) == set(decoded)
    for gid, d in decoded.items():
        ref = reference.get(d.record_id)
        row = got[gid]
        assert (row.record_id, row.model, row.response, row.reference) == (d.record_id, d.model, d.response, ref)
        expected = None if d.response is None or ref is None else d.response.strip(" ") == ref
        assert row.exact_match == expected
        assert row.response_words == (None if d.response is None else len(d.response.split()))
        assert row.reference_words == (None if ref is None else len(ref.split()))
