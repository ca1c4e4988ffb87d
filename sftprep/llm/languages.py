"""Language identification in two steps: the family first, then the language within it.

Linear support vector machines, one for each pair of classes, separate the
families and then the closely related languages of each.  They see the
frequencies of three-byte sequences in lower-cased text.
"""

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sftprep.llm.textbytes import chunks, odd_numbers, text_bytes
from sftprep.llm.words import in_sample

UNDETERMINED = "und"
# Languages by family; one that is missing here is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
FAMILY = {language: family for family, languages in FAMILIES.items() for language in languages}
FEATURES = 4096
# About this many documents are learned from at most, as many of each language as there is room for.
SAMPLE_ROWS = 3000


class Separator(NamedTuple):
    """A linear rule: positive for ``yes``, negative for ``no``."""

    yes: str
    no: str
    weights: np.ndarray


class LanguageModel(NamedTuple):
    families: list[str]
    between: list[Separator]
    languages: dict[str, list[str]]
    within: dict[str, list[Separator]]


def features(texts: pa.Array) -> np.ndarray:
    """Square roots of the frequencies of hashed three-byte sequences, a row of length 1 for each text.

    Bytes that are no letters count as spaces, and sequences of spaces alone are left out.
    """
    data, offsets = text_bytes(pc.utf8_lower(texts))
    letter = (data >= 0x80) | ((data >= 0x61) & (data <= 0x7A))
    data = np.where(letter, data, 0x20).astype(np.uint64)
    a, b, c = odd_numbers(3, seed=3)
    code = ((data[:-2] * a + data[1:-1] * b + data[2:] * c) >> np.uint64(40)) % np.uint64(FEATURES)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))[: len(code)]
    inside = np.arange(len(code)) + 3 <= offsets[1:][text]
    inside &= letter[:-2] | letter[1:-1] | letter[2:]
    cells = text[inside] * FEATURES + code[inside].astype(np.int64)
    counts = np.bincount(cells, minlength=len(texts) * FEATURES).reshape(-1, FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def fit_separator(x: np.ndarray, sign: np.ndarray, penalty: float = 1e-4, rounds: int = 150) -> np.ndarray:
    """Weights, the last one the bias, of a support vector machine with squared hinge loss.

    Both classes weigh the same.  Accelerated gradient steps; rows of ``x`` have length 1.
    """
    share = np.where(sign > 0, 0.5 / max(1, (sign > 0).sum()), 0.5 / max(1, (sign < 0).sum()))
    weights = np.zeros(x.shape[1] + 1)
    ahead = weights
    for step in range(rounds):
        short = np.maximum(0, 1 - sign * (x @ ahead[:-1] + ahead[-1])) * sign * share
        slope = penalty * ahead - 2 * np.append(short @ x, short.sum())
        new = ahead - slope / (4 + penalty)
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return weights


def fit_pairs(x: np.ndarray, names: np.ndarray) -> list[Separator]:
    """A separator for each pair of classes."""
    out = []
    for yes, no in combinations(sorted(set(names)), 2):
        rows = (names == yes) | (names == no)
        out.append(Separator(yes, no, fit_separator(x[rows], np.where(names[rows] == yes, 1.0, -1.0))))
    return out


def fit_languages(x: np.ndarray, languages: np.ndarray) -> LanguageModel:
    """Fit the separators between families and those within each."""
    family = np.array([FAMILY.get(name, name) for name in languages], object)
    members = {f: sorted(set(languages[family == f])) for f in sorted(set(family))}
    within = {f: fit_pairs(x[family == f], languages[family == f]) for f in members}
    return LanguageModel(list(members), fit_pairs(x, family), members, within)


def choose(x: np.ndarray, names: list[str], separators: list[Separator]) -> tuple[np.ndarray, np.ndarray]:
    """The class that wins most pairs, and a score from 0 to 1 for its narrowest margin."""
    votes = np.zeros((len(x), len(names)))
    margin = np.full((len(x), len(names)), np.inf)
    for s in separators:
        value = x @ s.weights[:-1] + s.weights[-1]
        for name, side in ((s.yes, value), (s.no, -value)):
            votes[:, names.index(name)] += (side > 0) + np.tanh(side) / (4 * len(names))
            margin[:, names.index(name)] = np.minimum(margin[:, names.index(name)], side)
    best = votes.argmax(axis=1)
    return best, 1 / (1 + np.exp(-3 * np.minimum(margin[np.arange(len(x)), best], 10)))


def predict(x: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each row."""
    family, score = choose(x, model.families, model.between)
    language = np.empty(len(x), object)
    for i, name in enumerate(model.families):
        rows = np.flatnonzero(family == i)
        best, inner = choose(x[rows], model.languages[name], model.within[name])
        language[rows] = np.array(model.languages[name], object)[best]
        score[rows] *= inner
    return language, score


def train_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Learn from a bounded sample of labelled documents; None if there are none.

    The sample takes the same number of documents of each language, chosen by
    a hash of their ids, and only their feature rows reach the driver.
    Documents without text, language or id are left out.
    """
    named = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & F.col(id_col).isNotNull())
    known = named.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"))
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    total = F.element_at(F.create_map(*[F.lit(x) for pair in counts.items() for x in pair]), F.col("lang"))
    wanted = in_sample(F.col("id"), max(1, sample_rows // len(counts)), total)

    @F.arrow_udf("binary")
    def feature_rows(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for part in chunks(texts) for row in features(part)], pa.binary())

    texts = named.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    rows = texts.where(wanted).select("lang", feature_rows("text").alias("row")).toArrow()
    if not len(rows):
        return None
    x = np.frombuffer(b"".join(rows["row"].to_pylist()), np.float32).reshape(len(rows), -1)
    return fit_languages(x, np.array(rows["lang"].to_pylist(), object))


def language_of(text: Column, model: LanguageModel | None) -> Column:
    """Struct of ``lang`` and ``score``; "und" and 0 where a text is null or has no letters, or nothing was learned."""
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown

    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        found = [predict(features(part), model) for part in chunks(texts)]
        names = pa.array([name for names, _ in found for name in names], pa.string())
        scores = pa.array([s for _, scores in found for s in scores], pa.float64())
        return pa.StructArray.from_arrays([names, scores], ["lang", "score"])

    return F.when(text.rlike(r"\p{L}"), predicted(text)).otherwise(unknown)
