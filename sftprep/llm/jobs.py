"""The operators of this package applied to the stored tables, each to all rows and whole texts."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sftprep.llm import (
    exact_copies, languages, mixture, near_texts, near_vectors, personal_data, repeated_lines, resampling, shards, subwords,
    token_counts, toxicity, whitening,
)
from sftprep.llm.storage import stored
from sftprep.llm.words import count_words
from sftprep.session import work_dir
from sftprep.sources.tables import read_table

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
# The labels that the toxicity model predicts in turn: fit to read at all, then toxic.
LABEL_CHAIN = ("quality", "toxic")


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return read_table(spark, root, "documents").select(*columns)


def _labels(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the strict spans, and all spans."""
    found = personal_data.find_personal_data(documents(spark, root, "doc_id", "text"))
    strict = F.filter("spans", lambda s: s["strict"])
    counts = [
        F.size(F.filter(strict["kind"], lambda k: k == F.lit(kind))).cast("long").alias(f"n_{kind}")
        for kind in personal_data.KINDS
    ]
    return found.select(
        "doc_id", *counts, F.sha2(_labels(strict), 256).alias("base_sha256"), _labels(F.col("spans")).alias("spans")
    )


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from each document when the sources are mixed to weights 5, 2 and 1 in turn."""
    docs = documents(spark, root, "doc_id", "source", "text")
    size, text_key = count_words(F.col("text")).alias("size"), F.xxhash64("text").alias("text_key")
    sizes = stored(docs.select("doc_id", "source", size, text_key), "document_sizes")
    mixed = mixture.mix_sources(sizes, mixture.cycled_weights(sizes, SOURCE_WEIGHTS), id_cols=("doc_id", "text_key"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def repeated_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Lines dropped from each document because ten or more documents have them, and a digest of the rest."""
    cleaned = repeated_lines.drop_repeated_lines(documents(spark, root, "doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For each document, the one that stays for its text, from a new index over the whole table."""
    index = exact_copies.open_index(spark, work_dir(spark, "digest_index"))
    found = exact_copies.deduplicate(documents(spark, root, "doc_id", "text"), index)
    exact_copies.close_index(spark, index)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For each embedding, how many others with its label are near-duplicates, and their component."""
    return near_vectors.near_duplicate_vectors(read_table(spark, root, "embeddings"))


def subword_round_trip(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document under a byte-level BPE vocabulary, and digests of the ids and of the decoded text."""
    vocabulary = subwords.read_vocabulary(tokenizer or tokenizer_file("byte_bpe_50k.json"))
    coded = documents(spark, root, "doc_id", "text").select("doc_id", subwords.encode(F.col("text"), vocabulary).alias("ids"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(subwords.decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def unigram_token_counts(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Number of unigram tokens in every document."""
    pieces = token_counts.read_pieces(model or tokenizer_file("piece_bpe_32k.model"))
    docs = documents(spark, root, "doc_id", "text")
    return docs.select("doc_id", token_counts.count_tokens(F.col("text"), pieces).alias("n_tokens"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the rest are marked as held out."""
    docs = documents(spark, root, "doc_id", "text", "lang").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    )
    model = languages.train_languages(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", languages.language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def near_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """For each document, how many others share four fifths of their five-word sequences, and their group."""
    return near_texts.near_duplicate_texts(documents(spark, root, "doc_id", "text"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is toxic, and the verdict."""
    docs = documents(spark, root, "doc_id", "text")
    chain = toxicity.train_toxicity(docs, read_table(spark, root, "labels"), LABEL_CHAIN)
    return toxicity.judge(docs, chain).select("doc_id", "toxicity", "is_toxic")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first 32 whitened components of every embedding."""
    found = whitening.whiten_vectors(read_table(spark, root, "embeddings"))
    # Beyond about ten million vectors the deviation may pass what a long holds; it is null then.
    return found.withColumn("deviation", F.col("deviation").try_cast("bigint"))


def target_resampling(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark texts."""
    drawn = resampling.resample(documents(spark, root, "doc_id", "text"), read_table(spark, root, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts together; each row has 8 bytes besides its text."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = documents(spark, root, "doc_id", "text").select(
        "doc_id", (F.octet_length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
        F.xxhash64(data).alias("text_key"),
    )
    return shards.assign_shards(rows).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
