"""Logged model completions: decoding, outcomes and evaluation against references."""

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sftprep.functions.text import trim_spaces, word_count
from sftprep.functions.tokens import ByteVocab, decode_bytes
from sftprep.schema import END_MARKER


def new_ids(prompt_ids: str = "prompt_ids", output_ids: str = "output_ids"):
    """The ids after the echoed prompt: ``output_ids`` past its first ``size(prompt_ids)``."""
    start = F.size(prompt_ids) + F.lit(1)
    length = F.greatest(F.size(output_ids) - F.size(prompt_ids), F.lit(0))
    return F.when(F.col(output_ids).isNotNull(), F.slice(output_ids, start, length))


def decode_generations(df: DataFrame, vocab: ByteVocab, prompt_ids: str = "prompt_ids",
                       output_ids: str = "output_ids") -> DataFrame:
    """Add ``n_new_tokens`` and ``response``, the new ids decoded without special tokens."""
    fresh = df.withColumn("_new", new_ids(prompt_ids, output_ids))
    return fresh.withColumns(
        {"n_new_tokens": F.size("_new"), "response": decode_bytes(F.col("_new"), vocab)}
    ).drop("_new")


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` where rows sharing it are copies.

    Map-side partial aggregation collapses copies within each task first, so
    a key repeated across a third of the table still shuffles one row per task.
    """
    return df.dropDuplicates([key])


def generation_outcomes(df: DataFrame, vocab: ByteVocab, end_marker: str = END_MARKER) -> DataFrame:
    """Per model: completions, failed, ended with the marker, stopped at the cap, other, mean new ids."""
    end_id = vocab.special_id(end_marker)
    fresh = df.withColumn("_new", new_ids())
    failed = F.col("output_ids").isNull()
    ended = ~failed & F.array_contains("_new", end_id)
    capped = ~failed & ~F.array_contains("_new", end_id) & (F.size("_new") >= F.col("max_new_tokens"))
    # Classify each logged row first, so that removing repeated log rows
    # shuffles a few scalars per completion rather than its token arrays.
    outcomes = fresh.select(
        "generation_id",
        "model",
        failed.alias("failed"),
        ended.alias("ended"),
        capped.alias("capped"),
        F.when(~failed, F.size("_new")).alias("n_new"),
    )
    once = one_per_key(outcomes, "generation_id")
    return once.groupBy("model").agg(
        F.count(F.lit(1)).alias("generations"),
        F.count_if("failed").alias("failed"),
        F.count_if("ended").alias("ended"),
        F.count_if("capped").alias("capped"),
        F.count_if(~F.col("failed") & ~F.col("ended") & ~F.col("capped")).alias("other"),
        F.avg("n_new").alias("mean_new_tokens"),
    )


def echo_mismatches(df: DataFrame) -> DataFrame:
    """Completions whose output does not start with their prompt ids."""
    head = F.slice("output_ids", 1, F.size("prompt_ids"))
    bad = (F.size("output_ids") < F.size("prompt_ids")) | (head != F.col("prompt_ids"))
    return df.where(F.col("output_ids").isNotNull() & bad).select(
        "generation_id",
        "record_id",
        F.size("prompt_ids").alias("prompt_tokens"),
        F.size("output_ids").alias("output_tokens"),
    )


def _words_or_null(c: str):
    return F.when(F.col(c).isNotNull(), word_count(c))


def compare_responses(decoded: DataFrame, references: DataFrame) -> DataFrame:
    """Pair each completion with its record's prepared output.

    ``decoded`` holds one row per completion; ``references`` one row per
    record id with its ``output`` and ``output_len``.  The join is an equi-join
    on the record id; where both sides are shuffled for it, adaptive execution
    splits a record prompted unusually often.
    """
    refs = references.select("record_id", F.col("output").alias("reference"), "output_len")
    joined = decoded.join(refs, "record_id", "left")
    match = F.when(
        F.col("response").isNotNull() & F.col("reference").isNotNull(),
        trim_spaces("response") == F.col("reference"),
    )
    return joined.select(
        "generation_id",
        "record_id",
        "model",
        "response",
        "reference",
        match.alias("exact_match"),
        _words_or_null("response").alias("response_words"),
        F.col("output_len").alias("reference_words"),
    )


def evaluate_models(compared: DataFrame) -> DataFrame:
    """Per model and split, how often responses equal their reference, and the mean lengths of both.

    ``compared`` holds rows of ``compare_responses`` with a ``split``.  Only
    completions with a response and a reference are scored.
    """
    scored = F.col("exact_match").isNotNull()
    return compared.groupBy("model", "split").agg(
        F.count(F.lit(1)).alias("generations"),
        F.count("exact_match").alias("scored"),
        F.count_if("exact_match").alias("exact_matches"),
        F.avg(F.col("exact_match").cast("double")).alias("exact_match_rate"),
        F.avg(F.when(scored, F.col("response_words"))).alias("mean_response_words"),
        F.avg(F.when(scored, F.col("reference_words"))).alias("mean_reference_words"),
    )


def latest_responses(decoded: DataFrame) -> DataFrame:
    """The latest response of each model to each record; failed completions, which have none, don't count."""
    return decoded.where(F.col("response").isNotNull()).groupBy("record_id", "model").agg(
        F.max_by("response", F.struct("generated_at", "generation_id")).alias("response")
    )


def compare_before_after(decoded: DataFrame, untuned: str) -> DataFrame:
    """Each tuned model's latest response to a record beside that of the untuned model.

    ``decoded`` needs ``record_id``, ``model``, ``generation_id``,
    ``generated_at`` and ``response``; rows without a response are failed
    completions and don't count.  Records that only one side completed are
    left out.  A task keeps one response for each record and model before
    anything is shuffled, so a record prompted very often stays small.
    """
    latest = latest_responses(decoded)
    is_untuned = F.col("model") == untuned
    sides = latest.groupBy("record_id").agg(
        F.max(F.when(is_untuned, F.col("response"))).alias("untuned_response"),
        F.collect_list(F.when(~is_untuned, F.struct("model", F.col("response").alias("tuned_response")))).alias("tuned"),
    )
    return sides.where(F.col("untuned_response").isNotNull()).select("record_id", "untuned_response", F.inline("tuned"))


def pending_generations(prompts: DataFrame, logged: DataFrame) -> DataFrame:
    """The ``record_id, prompt`` rows that each model in the log has yet to complete.

    ``failed_attempts`` counts the completions logged for the pair, all of which failed.
    """
    tries = logged.groupBy("model", "record_id").agg(
        F.count_distinct("generation_id").alias("failed_attempts"),
        F.bool_or(F.col("output_ids").isNotNull()).alias("completed"),
    )
    models = logged.select(F.collect_set("model")).scalar()
    wanted = prompts.select(F.explode(models).alias("model"), "record_id", "prompt")
    return wanted.join(tries, ["model", "record_id"], "left").where(~F.coalesce("completed", F.lit(False))).select(
        "model", "record_id", "prompt", F.coalesce("failed_attempts", F.lit(0)).alias("failed_attempts")
    )


@F.pandas_udf(T.DoubleType())
def word_overlap(left: pd.Series, right: pd.Series) -> pd.Series:
    """Twice the words two texts share, each as often as both have it, over the words of both; 0 without any."""

    def score(a: str, b: str) -> float:
        a, b = Counter(a.split()), Counter(b.split())
        total = a.total() + b.total()
        return 2 * (a & b).total() / total if total else 0.0

    return pd.Series([score(a, b) for a, b in zip(left, right)], dtype=float)


def compare_model_pairs(answers: DataFrame) -> DataFrame:
    """For every two models that answered the same records, which comes closer to the references, by ``split``.

    ``answers`` has one row for each record and model: ``record_id, split,
    model, response, reference``, none null.  Each pair is listed both ways.
    ``standard_error`` is that of the mean difference; null for one record.
    """
    scored = answers.select("record_id", "split", "model", word_overlap("response", "reference").alias("score"))
    # A record has one entry for each model, so its pairs stay few.
    sides = scored.groupBy("split", "record_id").agg(F.collect_list(F.struct("model", "score")).alias("sides"))
    one = sides.select("split", "sides", F.explode("sides").alias("one"))
    pairs = one.select("split", "one", F.explode("sides").alias("other")).where("one.model <> other.model")
    ours, theirs = F.col("one.score"), F.col("other.score")
    return pairs.groupBy("split", F.col("one.model").alias("model"), F.col("other.model").alias("rival")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(ours > theirs).alias("wins"),
        F.count_if(ours < theirs).alias("losses"),
        F.count_if(ours == theirs).alias("ties"),
        F.avg(ours).alias("mean_score"),
        F.avg(theirs).alias("rival_mean_score"),
        (F.stddev_samp(ours - theirs) / F.sqrt(F.count(F.lit(1)))).alias("standard_error"),
    )


def fit_strengths(pairs: pd.DataFrame) -> pd.DataFrame:
    """Strengths of the models of one split, from ``compare_model_pairs`` rows, with ranks from 1."""
    names = sorted(set(pairs["model"]))
    place = {name: i for i, name in enumerate(names)}
    won, met = np.zeros(len(names)), np.zeros((len(names), len(names)))
    for row in pairs.itertuples():
        # One drawn comparison more for each pair keeps the strength of a model that always wins finite.
        won[place[row.model]] += row.wins + (row.ties + 1) / 2
        met[place[row.model], place[row.rival]] = row.records + 1
    strength, before = np.ones(len(names)), np.zeros(len(names))
    while np.abs(strength - before).max() > 1e-12 * strength.max():
        before = strength
        strength = won / (met / (before[:, None] + before[None, :])).sum(axis=1)
        strength = strength / np.exp(np.log(strength).mean())
    found = pd.DataFrame({"split": pairs["split"].iloc[0], "model": names, "strength": np.log(strength)})
    return found.assign(rank=found["strength"].round(9).rank(method="min", ascending=False).astype(int))


def rank_models(pairs: DataFrame) -> DataFrame:
    """One order of the models in each split that fits all their pairwise comparisons best.

    ``pairs`` are rows of ``compare_model_pairs``.  A model beats another with
    probability ``1 / (1 + exp(other strength - its strength))``; a tie counts
    half for each.  The strengths of a split add up to 0.  Models need not have
    answered the same records, as long as rivals link them.  A task handles the
    pairs of one split, a row for every two models.
    """
    return pairs.groupBy("split").applyInPandas(fit_strengths, "split string, model string, strength double, rank int")
