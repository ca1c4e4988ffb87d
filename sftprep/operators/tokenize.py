"""Tokenization of training text under a sequence cap, and token budgets.

Two tokenizers are supported:

* a byte-level vocabulary table, applied with native expressions
  (``sftprep.functions.tokens``);
* any serialized ``tokenizers`` tokenizer, such as the tuned model's own,
  applied by an iterator Arrow UDF that loads it once per task.
"""

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sftprep.functions.tokens import ByteVocab, encode_bytes, encoded_length
from sftprep.functions.text import _col
from sftprep.llm.textbytes import chunks
from sftprep.schema import MAX_OUTPUT_WORDS, MAX_SEQ_LEN

TOKEN_COLUMNS = ("input_ids", "n_tokens", "truncated")
# Bytes of text that a tokenizer encodes at once; its results take about a hundred times as much.
ENCODED_BYTES = 1 << 18


def byte_token_columns(text, vocab: ByteVocab, max_len: int | None = MAX_SEQ_LEN) -> dict:
    """``input_ids`` (first ``max_len`` ids), ``n_tokens``, ``truncated`` and ``full_tokens``.

    The whole text is encoded and the ids are then capped.  The full length
    is counted without building the array, and the capped length follows
    from it, so jobs that only count tokens never build id arrays.  Null
    text gives nulls.
    """
    text = _col(text)
    full = encoded_length(text, vocab)
    if max_len is None:
        ids = encode_bytes(text, vocab)
        return {"input_ids": ids, "n_tokens": F.size(ids), "truncated": F.lit(False), "full_tokens": full}
    return {
        "input_ids": F.slice(encode_bytes(text, vocab), 1, max_len),
        "n_tokens": F.when(full.isNotNull(), F.least(full, F.lit(max_len))),
        "truncated": full > F.lit(max_len),
        "full_tokens": full,
    }


def tokenize(df: DataFrame, vocab: ByteVocab, col: str = "text", max_len: int | None = MAX_SEQ_LEN,
             keep_full: bool = False) -> DataFrame:
    """Add ``input_ids``, ``n_tokens`` and ``truncated`` (and ``full_tokens`` if asked)."""
    cols = byte_token_columns(col, vocab, max_len)
    if not keep_full:
        cols.pop("full_tokens")
    return df.withColumns(cols)


def tokenize_with(df: DataFrame, tokenizer: str, col: str = "text", max_len: int = MAX_SEQ_LEN) -> DataFrame:
    """Add ``input_ids``, ``n_tokens`` and ``truncated`` using the JSON text of a ``tokenizers`` tokenizer."""
    coded = df.withColumn("_tok", model_token_columns(F.col(col), tokenizer, max_len))
    return coded.withColumns({c: F.col(f"_tok.{c}") for c in TOKEN_COLUMNS}).drop("_tok")


def token_length_stats(df: DataFrame) -> DataFrame:
    """Sequences, truncated sequences, min/max/mean capped length, mean full length."""
    return df.agg(
        F.count(F.lit(1)).alias("sequences"),
        F.count_if("truncated").alias("truncated"),
        F.min("n_tokens").alias("min_tokens"),
        F.max("n_tokens").alias("max_tokens"),
        F.avg("n_tokens").alias("mean_tokens"),
        F.avg("full_tokens").alias("mean_uncapped"),
    )


def token_budget(df: DataFrame) -> DataFrame:
    """Examples, tokens after the cap, tokens before it, truncated examples; zeros when empty."""
    return df.agg(
        F.count(F.lit(1)).alias("examples"),
        F.coalesce(F.sum("n_tokens"), F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce(F.sum("full_tokens"), F.lit(0)).cast("bigint").alias("uncapped_tokens"),
        F.count_if("truncated").alias("truncated"),
    )


def token_quantiles(df: DataFrame, col: str = "full_tokens", qs=(0.5, 0.9, 0.95, 0.99, 0.999),
                    accuracy: int = 100000) -> DataFrame:
    """Approximate percentiles of a token length; about ``1/accuracy`` rank error."""
    wide = df.agg(F.percentile_approx(col, [float(q) for q in qs], accuracy).alias("p"))
    entries = [F.struct(F.lit(float(q)).alias("q"), F.get(F.col("p"), i).cast("int").alias("value"))
               for i, q in enumerate(qs)]
    return wide.select(F.inline(F.array(*entries)))


def encode_in_pieces(texts: pa.Array, model, max_len: int) -> Iterator[pa.Array]:
    """The texts' ``input_ids``, ``n_tokens`` and ``truncated``, a few texts at a time.

    What a tokenizer returns takes far more memory than the text, so it never gets a whole batch.
    """
    for piece in chunks(texts, ENCODED_BYTES):
        ids = [c.ids for c in model.encode_batch_fast(piece.to_pylist(), add_special_tokens=False)]
        columns = [
            pa.array([i[:max_len] for i in ids], pa.list_(pa.int32())),
            pa.array([min(len(i), max_len) for i in ids], pa.int32()),
            pa.array([len(i) > max_len for i in ids], pa.bool_()),
        ]
        yield pa.StructArray.from_arrays(columns, list(TOKEN_COLUMNS))


def model_token_columns(text: Column, tokenizer: str, max_len: int = MAX_SEQ_LEN) -> Column:
    """Struct of ``input_ids``, ``n_tokens`` and ``truncated`` from a tokenizer's JSON text; null for null text.

    Each task loads the tokenizer once and encodes whole texts.
    """

    @F.arrow_udf("struct<input_ids: array<int>, n_tokens: int, truncated: boolean>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        model = Tokenizer.from_str(tokenizer)
        model.no_truncation()
        model.no_padding()
        for texts in batches:
            yield from encode_in_pieces(texts, model, max_len)

    return F.when(text.isNotNull(), encode(text))


def length_caps(df: DataFrame, tokenizer: str, max_len: int = MAX_SEQ_LEN, always: tuple[int, ...] = (MAX_OUTPUT_WORDS,)) -> DataFrame:
    """What every possible cap on ``output_len`` would keep, and how that agrees with the ``max_len`` tokens of a sequence.

    ``df`` has ``output_len`` and the training ``text``.  One row for each
    length that occurs and each in ``always``: ``kept`` rows at or below the
    cap, ``kept_cut`` of them that do not fit, and ``dropped_fitting`` rows
    above it that do.  A text of fewer bytes than ``max_len`` always fits a
    byte-level tokenizer, so only longer ones are encoded.
    """
    text = F.col("text")
    cut = model_token_columns(F.when(F.octet_length(text) >= max_len, text), tokenizer, max_len)["truncated"]
    by_length = df.select("output_len", F.coalesce(cut, F.lit(False)).alias("cut")).groupBy("output_len").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("cut").alias("n_cut")
    )
    asked = df.sparkSession.range(1).select(F.explode(F.lit(list(always))).alias("output_len"), F.lit(0).alias("n"), F.lit(0).alias("n_cut"))
    # From here on there is one row for each length.
    caps = by_length.unionByName(asked).groupBy("output_len").agg(F.sum("n").alias("n"), F.sum("n_cut").alias("n_cut"))
    up_to, all_rows = Window.orderBy("output_len"), Window.partitionBy()
    kept, kept_cut = F.sum("n").over(up_to), F.sum("n_cut").over(up_to)
    fitting = F.sum(F.col("n") - F.col("n_cut")).over(all_rows)
    return caps.select(
        F.col("output_len").alias("cap"), kept.alias("kept"), kept_cut.alias("kept_cut"),
        (fitting - kept + kept_cut).alias("dropped_fitting"),
    )
