"""Toxicity by a chain of classifiers.

The categories are predicted one after another.  Each has a sparse logistic
model on the words of a text and their beginnings, and on the probabilities of
the categories before it.  In training those probabilities are out-of-fold:
they come from models that have not seen the document.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sftprep.llm.storage import stored
from sftprep.llm.textbytes import chunks, hash_words, text_bytes, word_starts
from sftprep.llm.words import in_sample

# Bytes of ASCII that are no letters and no digits stand between words.
BETWEEN = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
# Beginnings of words, in bytes, that count as features beside the whole words.
PREFIXES = (4, 5, 6)
# About this many labelled documents are learned from at most, half of them positive if there are as many.
SAMPLE_ROWS = 4000
# For each category, the features that tell its documents best from the others are offered to its model.
OFFERED = 500
FOLDS = 3
THRESHOLD = 0.5


class Link(NamedTuple):
    """One category's model: sorted feature hashes, their weights, weights of earlier categories, and the bias."""

    category: str
    features: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    bias: float


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' lower-cased words and word beginnings, and the text that each is from."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    starts, counts = word_starts(data, offsets, BETWEEN)
    hashes = hash_words(data, starts, BETWEEN, PREFIXES)
    text = np.repeat(np.arange(len(texts)), np.diff(counts))
    return hashes.ravel(), np.tile(text, len(hashes))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Rows(NamedTuple):
    """A sparse 0/1 matrix as the positions of its ones, beside a dense one."""

    row: np.ndarray
    column: np.ndarray
    dense: np.ndarray


def fit_logistic(x: Rows, columns: int, y: np.ndarray, penalty: float = 0.003, rounds: int = 600) -> np.ndarray:
    """Logistic regression with an L1 penalty, by accelerated proximal gradient steps.

    The penalty shrinks with the root of the number of rows, as chance
    differences do.  Weights come in the order sparse columns, dense columns,
    bias; the bias is not penalised.
    """
    n, extra = len(y), x.dense.shape[1]
    penalty = penalty / np.sqrt(n)
    weights = np.zeros(columns + extra + 1)
    ahead = weights
    ones = np.bincount(x.row, minlength=n).max(initial=0)
    size = 0.25 * (ones + extra + 1)
    for step in range(rounds):
        score = np.bincount(x.row, ahead[x.column], minlength=n) + x.dense @ ahead[columns:-1] + ahead[-1]
        wrong = (sigmoid(score) - y) / n
        slope = np.concatenate([np.bincount(x.column, wrong[x.row], minlength=columns), wrong @ x.dense, [wrong.sum()]])
        new = ahead - slope / size
        new[:-1] = np.sign(new[:-1]) * np.maximum(0, np.abs(new[:-1]) - penalty / size)
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return weights


def telling_features(row: np.ndarray, feature: np.ndarray, y: np.ndarray, most: int = OFFERED) -> np.ndarray:
    """The features, each given once for a row, whose presence depends most on ``y`` by a chi-squared test."""
    names, number = np.unique(feature, return_inverse=True)
    seen = np.bincount(number, minlength=len(names))
    hits = np.bincount(number, y[row], minlength=len(names))
    n, positive = len(y), y.sum()
    spread = seen * (n - seen) * positive * (n - positive)
    chi = np.where((seen > 2) & (spread > 0), n * (n * hits - seen * positive) ** 2 / np.maximum(spread, 1), 0)
    return np.sort(names[np.argsort(-chi, kind="stable")[:most]][: (chi > 0).sum()])


def positions(names: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which features are among the sorted names, and where."""
    if not len(names):
        return np.zeros(len(feature), bool), np.zeros(len(feature), np.int64)
    where = np.minimum(np.searchsorted(names, feature), len(names) - 1)
    return names[where] == feature, where


def fit_link(category: str, row: np.ndarray, feature: np.ndarray, earlier: np.ndarray, y: np.ndarray) -> Link:
    """Fit one category's model on all rows given; features come once for a row."""
    names = telling_features(row, feature, y)
    known, where = positions(names, feature)
    weights = fit_logistic(Rows(row[known], where[known], earlier), len(names), y)
    used = np.flatnonzero(weights[: len(names)])
    return Link(category, names[used], weights[used], weights[len(names) : -1], float(weights[-1]))


def probability(link: Link, row: np.ndarray, feature: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """The category's probability for each row, given those of the categories before it."""
    known, where = positions(link.features, feature)
    return sigmoid(np.bincount(row[known], link.weights[where[known]], len(earlier)) + earlier @ link.earlier + link.bias)


def fit_chain(categories: list[str], row: np.ndarray, feature: np.ndarray, labels: np.ndarray, fold: np.ndarray) -> list[Link]:
    """Fit the chain; ``labels`` has a column of 0 and 1 for each category, ``fold`` a number below ``FOLDS`` for each row."""
    chain, earlier = [], np.zeros((len(labels), 0))
    for k, category in enumerate(categories):
        y = labels[:, k].astype(np.float64)
        chain.append(fit_link(category, row, feature, earlier, y))
        if k + 1 == len(categories):
            break
        unseen = np.zeros(len(labels))
        for f in range(FOLDS):
            number = np.cumsum(fold != f) - 1
            rest = fold[row] != f
            link = fit_link(category, number[row[rest]], feature[rest], earlier[fold != f], y[fold != f])
            unseen[fold == f] = probability(link, row, feature, earlier)[fold == f]
        earlier = np.column_stack([earlier, unseen])
    return chain


def offered_features(sample: DataFrame, categories: int, most: int = OFFERED) -> list[int]:
    """The features that ``telling_features`` would find for any model of the chain, from ``fold, labels, features``.

    A model learns from all rows or, for out-of-fold predictions, from all but
    one fold.  Features are counted by fold where the texts are, and only the
    best of each model leave Spark, however long the texts.
    """
    folds = range(FOLDS)
    label = [F.get("labels", F.lit(k)) for k in range(categories)]
    sizes = {r["fold"]: r for r in sample.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), F.array(*map(F.sum, label)).alias("hits")).collect()}
    single = sample.select("fold", "labels", F.explode("features").alias("feature"))
    counts = single.groupBy("feature").agg(
        *[F.count_if(F.col("fold") == f).alias(f"seen_{f}") for f in folds],
        *[F.count_if((F.col("fold") == f) & (label[k] == 1)).alias(f"hits_{f}_{k}") for f in folds for k in range(categories)],
    )

    def score(k: int, learned: list[int]) -> Column:
        n = float(sum(sizes[f]["n"] for f in learned if f in sizes))
        positive = float(sum(sizes[f]["hits"][k] for f in learned if f in sizes))
        seen = sum(F.col(f"seen_{f}") for f in learned).cast("double")
        hits = sum(F.col(f"hits_{f}_{k}") for f in learned).cast("double")
        spread = seen * (F.lit(n) - seen) * positive * (n - positive)
        gap = F.lit(n) * hits - seen * positive
        return F.when((seen > 2) & (spread > 0), F.lit(n) * (gap * gap) / spread)

    models = [(k, list(folds)) for k in range(categories)]
    models += [(k, [f for f in folds if f != unseen]) for k in range(categories - 1) for unseen in folds]
    scores = F.array(*[F.struct(F.lit(i).alias("model"), score(*m).alias("score")) for i, m in enumerate(models)])
    # Hashes are ordered as unsigned numbers, as they are where the models are fitted.
    best = Window.partitionBy("model").orderBy(F.desc("score"), F.col("feature") < 0, "feature")
    scored = counts.select("feature", F.inline(scores)).where("score > 0")
    return [r[0] for r in scored.withColumn("place", F.row_number().over(best)).where(F.col("place") <= most).select("feature").distinct().collect()]


def train_toxicity(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...], id_col: str = "doc_id",
                   text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[Link]:
    """Learn the chain from a bounded sample of labelled documents.

    ``labels`` has 0 or 1 for each category; rows with a null there are left
    out, and so are documents without text.  The last category is the one
    wanted: the sample holds as many of its documents as there is room for, up
    to half, and the bias is put right afterwards.  Without documents of both
    kinds the chain is empty.
    """
    target = categories[-1]
    known = labels.select(F.col(id_col).alias("id"), *[F.col(c).cast("int").alias(c) for c in categories]).dropna()
    counts = {r[0]: r[1] for r in known.groupBy(target).count().collect()}
    if not counts.get(0) or not counts.get(1):
        return []
    total = F.when(F.col(target) == 1, counts[1]).otherwise(counts[0])
    # About sample_rows rows, so that every task can hold them all.
    chosen = F.broadcast(known.where(in_sample(F.col("id"), sample_rows // 2, total)))

    @F.arrow_udf("array<bigint>")
    def distinct_features(texts: pa.Array) -> pa.Array:
        out = []
        for part in chunks(texts):
            feature, row = word_features(part)
            out += [np.unique(feature[row == i]).view(np.int64) for i in range(len(part))]
        return pa.array(out, pa.list_(pa.int64()))

    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = stored(
        texts.join(chosen, "id").select(
            "id", F.pmod(F.xxhash64("id"), F.lit(FOLDS)).cast("int").alias("fold"), F.array(*categories).alias("labels"),
            distinct_features("text").alias("features"),
        ),
        "labelled_features",
    )
    offered = F.array(*[F.lit(f).cast("long") for f in offered_features(sample, len(categories))]).cast("array<bigint>")
    known = sample.select("id", "fold", "labels", F.array_intersect("features", offered).alias("features")).toArrow()
    known = known.sort_by("id").combine_chunks()
    if not len(known):
        return []
    y = np.array(known["labels"].to_pylist())
    positive = y[:, -1].sum()
    if not 0 < positive < len(y):
        return []
    lists = known["features"].chunk(0)
    row = np.repeat(np.arange(len(y)), lists.value_lengths().to_numpy(zero_copy_only=False))
    feature = lists.flatten().to_numpy().view(np.uint64)
    chain = fit_chain(list(categories), row, feature, y, known["fold"].to_numpy())
    shift = np.log(counts[1] / counts[0]) - np.log(positive / (len(y) - positive))
    return [*chain[:-1], chain[-1]._replace(bias=chain[-1].bias + float(shift))]


def toxicity_of(text: Column, chain: list[Link]) -> Column:
    """Struct with the probability of each category of the chain, on the whole text; null texts count as empty."""
    fields = ", ".join(f"`{link.category}`: double" for link in chain)

    @F.arrow_udf(f"struct<{fields}>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [np.zeros((0, len(chain)))]
            for part in chunks(texts):
                feature, row = word_features(part)
                useful = np.isin(feature, np.concatenate([link.features for link in chain]))
                row, feature = np.array(sorted(set(zip(row[useful].tolist(), feature[useful].tolist()))), np.uint64).reshape(-1, 2).T
                found = np.zeros((len(part), 0))
                for link in chain:
                    found = np.column_stack([found, probability(link, row.astype(np.int64), feature, found)])
                parts.append(found)
            columns = [pa.array(c) for c in np.concatenate(parts).T]
            yield pa.StructArray.from_arrays(columns, [link.category for link in chain])

    return predicted(text)


def judge(docs: DataFrame, chain: list[Link], text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Add ``toxicity``, the probability of the chain's last category, and ``is_toxic``; they replace such columns.

    With an empty chain nothing is toxic.
    """
    score = toxicity_of(F.col(text_col), chain)[chain[-1].category] if chain else F.lit(0.0)
    return docs.withColumn("toxicity", score).withColumn("is_toxic", F.col("toxicity") >= threshold)
