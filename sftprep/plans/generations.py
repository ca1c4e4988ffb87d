"""Jobs over ``generations``: decoding logged completions and judging them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sftprep.functions.prompts import inference_prompt
from sftprep.operators import generations as gen
from sftprep.operators.splits import assign_splits_hash
from sftprep.plans.records import measured, prepared
from sftprep.plans.tokens import vocab
from sftprep.sources.tables import read_table

# The model as it was before tuning.
UNTUNED_MODEL = "base-3b-q4"


def logged(spark: SparkSession, root: str) -> DataFrame:
    """The generations table of logged completions."""
    return read_table(spark, root, "generations")


def decode_generations(spark: SparkSession, root: str) -> DataFrame:
    """Each logged completion with its new tokens counted and decoded to text."""
    decoded = gen.decode_generations(logged(spark, root), vocab(spark, root))
    return decoded.select("generation_id", "record_id", "model", "n_new_tokens", "response")


def generation_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per model: completions that failed, ended with the marker, hit the cap, or other."""
    return gen.generation_outcomes(logged(spark, root), vocab(spark, root))


def echo_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Completions whose output does not begin with their prompt ids."""
    return gen.echo_mismatches(logged(spark, root))


def compare_responses(spark: SparkSession, root: str) -> DataFrame:
    """Each completion beside its record's prepared response."""
    decoded = gen.one_per_key(decode_generations(spark, root), "generation_id")
    # Copies of a record are equal.  Dropping them by text too leaves the join its own shuffle,
    # in which Spark can split a record with very many completions.
    refs = measured(spark, root).select("record_id", "output", "output_len").dropDuplicates(["record_id", "output"])
    return gen.compare_responses(decoded, refs)


def evaluate_models(spark: SparkSession, root: str) -> DataFrame:
    """Exact-match rate and response length of each model, apart for each split of the records."""
    return gen.evaluate_models(assign_splits_hash(compare_responses(spark, root)))


def compare_before_after_tuning(spark: SparkSession, root: str, untuned: str = UNTUNED_MODEL) -> DataFrame:
    """Each tuned model's response beside the untuned model's, with the record's prompt and reference."""
    pairs = gen.compare_before_after(gen.decode_generations(logged(spark, root), vocab(spark, root)), untuned)
    asked = prepared(spark, root).select("record_id", inference_prompt().alias("prompt"), F.col("output").alias("reference"))
    return pairs.join(gen.one_per_key(asked, "record_id"), "record_id", "left").select(
        "record_id", "model", "prompt", "reference", "untuned_response", "tuned_response"
    )


def pending_generations(spark: SparkSession, root: str) -> DataFrame:
    """Prompts of held-out test records that a model has not completed, to resume batch generation."""
    held_out = assign_splits_hash(prepared(spark, root)).where(F.col("split") == "test")
    prompts = gen.one_per_key(held_out.select("record_id", inference_prompt().alias("prompt")), "record_id")
    return gen.pending_generations(prompts, logged(spark, root))


def compare_model_pairs(spark: SparkSession, root: str) -> DataFrame:
    """For every two models and each split of the records, which one's latest responses come closer to the references."""
    latest = gen.latest_responses(gen.decode_generations(logged(spark, root), vocab(spark, root)))
    references = gen.one_per_key(measured(spark, root).select("record_id", F.col("output").alias("reference")), "record_id")
    return gen.compare_model_pairs(assign_splits_hash(latest.join(references, "record_id")))


def rank_models(spark: SparkSession, root: str) -> DataFrame:
    """The models in order of strength in each split of the records, fitted to all pairwise comparisons."""
    return gen.rank_models(compare_model_pairs(spark, root))
