"""Jobs that tokenize training and inference text with the byte-level vocabulary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sftprep.functions.prompts import inference_prompt as _inference_prompt
from sftprep.functions.tokens import ByteVocab, encode_bytes, load_byte_vocab
from sftprep.operators import clean, measure
from sftprep.operators import splits as split_ops
from sftprep.operators import tokenize as tok
from sftprep.operators.epochs import write_training_epoch as write_epoch
from sftprep.operators.packing import write_packed_sequences
from sftprep.plans.records import prepared, records
from sftprep.schema import END_MARKER
from sftprep.session import work_dir
from sftprep.sources.tables import read_table
from sftprep.sources.tokenizers import read_tokenizer


def vocab(spark: SparkSession, root: str) -> ByteVocab:
    """The byte-level vocabulary stored as the token_vocab table."""
    return load_byte_vocab(read_table(spark, root, "token_vocab"))


def _training_sequences(spark: SparkSession, root: str) -> DataFrame:
    raw = records(spark, root, ("record_id", "instruction", "input", "output"))
    text = measure.training_text(raw, END_MARKER).select("record_id", "text")
    return tok.tokenize(text, vocab(spark, root), keep_full=True)


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Raw records rendered with the end marker and encoded as capped byte tokens."""
    return _training_sequences(spark, root).select("record_id", "text", *tok.TOKEN_COLUMNS)


def _train_text(spark: SparkSession, root: str) -> DataFrame:
    hashed = split_ops.assign_splits_hash(prepared(spark, root))
    return split_ops.training_examples(hashed, END_MARKER).select("record_id", "text")


def tokenize_text(spark: SparkSession, root: str) -> DataFrame:
    """Train-split training text encoded under the 2048-token cap."""
    return tok.tokenize(_train_text(spark, root), vocab(spark, root)).select("record_id", *tok.TOKEN_COLUMNS)


def token_length_stats(spark: SparkSession, root: str) -> DataFrame:
    """How long the training sequences are in tokens and how many exceed the cap."""
    seqs = _training_sequences(spark, root).where(F.col("text").isNotNull())
    return tok.token_length_stats(seqs)


def approx_token_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate percentiles of full training-sequence lengths, to judge a sequence cap."""
    seqs = _training_sequences(spark, root).where(F.col("text").isNotNull())
    return tok.token_quantiles(seqs)


def truncated_examples(spark: SparkSession, root: str) -> DataFrame:
    """Train examples whose token sequence exceeds the cap, with its full length."""
    coded = tok.tokenize(_train_text(spark, root), vocab(spark, root), keep_full=True)
    return coded.where("truncated").select("record_id", "full_tokens")


def train_token_budget(spark: SparkSession, root: str) -> DataFrame:
    """One training epoch's token budget over the train split, before and after the cap."""
    coded = tok.tokenize(_train_text(spark, root), vocab(spark, root), keep_full=True)
    return tok.token_budget(coded)


def inference_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Tokenized inference prompts of the held-out test records, uncapped, no marker."""
    hashed = split_ops.assign_splits_hash(prepared(spark, root))
    test = hashed.where(F.col("split") == "test").select("record_id", _inference_prompt().alias("prompt"))
    ids = encode_bytes("prompt", vocab(spark, root))
    return test.select("record_id", "prompt", ids.alias("prompt_ids")).withColumn(
        "n_tokens", F.size("prompt_ids")
    )


def tokenize_model_vocab(spark: SparkSession, root: str) -> DataFrame:
    """Train-split training text encoded by the tuned model's own subword tokenizer."""
    tokenizer = read_tokenizer(read_table(spark, root, "tokenizer_json"))
    return tok.tokenize_with(_train_text(spark, root), tokenizer).select("record_id", *tok.TOKEN_COLUMNS)


def write_training_epoch(spark: SparkSession, root: str) -> DataFrame:
    """Token sequences of the train split, shuffled and written in batch order, then read back."""
    path = work_dir(spark, "training_epoch")
    write_epoch(_train_text(spark, root), read_tokenizer(read_table(spark, root, "tokenizer_json")), path)
    return spark.read.parquet(path)


def pack_training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Token sequences of the train split, packed into blocks of at most 2048 tokens, written and read back."""
    path = work_dir(spark, "packed_sequences")
    write_packed_sequences(_train_text(spark, root), read_tokenizer(read_table(spark, root, "tokenizer_json")), path)
    return spark.read.parquet(path)


def choose_length_cap(spark: SparkSession, root: str) -> DataFrame:
    """Every possible cap on the response's words beside the 2048 tokens of a training sequence."""
    cleaned = clean.clean_records(records(spark, root, ("instruction", "input", "output")))
    rows = measure.training_text(measure.with_lengths(cleaned, cols=("output",)), END_MARKER).select("output_len", "text")
    return tok.length_caps(rows, read_tokenizer(read_table(spark, root, "tokenizer_json")))
