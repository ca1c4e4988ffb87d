"""From raw documents to the tokens of a training mixture.

Every stage takes all that the one before it kept.  ``run`` writes each
stage's result to the shared working folder and goes on from there, so that a
failure costs one stage at most.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sftprep.llm import jobs, mixture, near_texts, repeated_lines, subwords, toxicity
from sftprep.llm.storage import stored
from sftprep.llm.words import count_words
from sftprep.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _documents(df: DataFrame) -> DataFrame:
    """The columns of documents, with the length of the text as it is now."""
    return df.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labels table, does not reject."""
    chain = toxicity.train_toxicity(docs, read_table(spark, sf_dir, "labels"), jobs.LABEL_CHAIN)
    return toxicity.judge(docs, chain).where(~F.col("is_toxic")).select(*COLUMNS)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share; null texts become empty."""
    return _documents(repeated_lines.drop_repeated_lines(docs))


def _text_ids(docs: DataFrame) -> DataFrame:
    """Add ``text_id``: the document's id, or a number of its own where an id stands for several texts.

    The text that sorts first by its hash keeps the id; the others get numbers
    beyond ordinary ids, so that groups go on to keep the smallest real id.
    """
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    first = docs.groupBy("doc_id").agg(F.min(text_hash).alias("first"), F.max(text_hash).alias("last"))
    shared = stored(first.where("doc_id IS NOT NULL AND first <> last").select("doc_id", "first"), "shared_ids")
    other = F.shiftrightunsigned(F.xxhash64("doc_id", text_hash), 2) + (1 << 62)
    text_id = F.when(F.col("first") != text_hash, other).otherwise(F.col("doc_id"))
    return docs.join(shared, "doc_id", "left").withColumn("text_id", text_id).drop("first")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; rows without id stay, and different texts under one id count apart."""
    named = _text_ids(docs)
    kept = near_texts.near_duplicate_texts(named, id_col="text_id").where("kept").select(F.col("doc_id").alias("text_id")).distinct()
    unnamed = docs.where(F.col("doc_id").isNull())
    return named.join(kept, "text_id", "left_semi").dropDuplicates(["text_id"]).select(*COLUMNS).union(unnamed.select(*COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixture by source weights: documents as often as they are taken; those without words have nothing to give."""
    sized = docs.withColumn("size", count_words(F.col("text")))
    mixed = mixture.mix_sources(sized, mixture.cycled_weights(docs, jobs.SOURCE_WEIGHTS), id_cols=("doc_id", "text"))
    return _documents(mixture.take_mixture(mixed))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    vocabulary = subwords.read_vocabulary(jobs.tokenizer_file("byte_bpe_50k.json"))
    coded = docs.select("doc_id", "source", subwords.encode_and_check(F.col("text"), vocabulary).alias("coded"))
    return coded.select("doc_id", "source", F.size("coded.input_ids").alias("n_tokens"), "coded.input_ids", "coded.intact")


STAGES = [
    ("toxicity", remove_toxic),
    ("repeated_lines", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixture", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
