"""Counting unigram tokens without building them.

An Aho-Corasick automaton finds every vocabulary piece in a word, and dynamic
programming keeps the best score and its number of pieces for each end.
"""

import math
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sftprep.llm.textbytes import chunks

SPACE_MARK = "▁"
# What an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0
# Characters of words whose counts a task remembers; they take about twenty times as many bytes.
REMEMBERED = 1 << 22


class Pieces(NamedTuple):
    """A scored vocabulary, and whether characters outside it are spelled in bytes."""

    scores: dict[str, float]
    spells_bytes: bool


def read_pieces(path: str) -> Pieces:
    """Pieces and scores of a SentencePiece model file on the submitting machine."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    return Pieces({model.id_to_piece(i): model.get_score(i) for i in ids}, any(model.is_byte(i) for i in ids))


class PieceCounter:
    """Counts the pieces in the best segmentation of single words.

    Ties go as in the tokenizer: of equally good ways to reach an end, the one
    whose last piece is longest stays.  A character that is no piece itself is
    unknown; it counts as its bytes if the vocabulary has them, and otherwise
    as one piece together with the unknown characters around it.
    """

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.unknown = min(pieces.scores.values()) - UNKNOWN_PENALTY
        self.found = ahocorasick.Automaton()
        for piece, score in pieces.scores.items():
            if piece:
                self.found.add_word(piece, (len(piece), score))
        self.found.make_automaton()
        self.known = {piece for piece in pieces.scores if len(piece) == 1}

    def count(self, word: str) -> int:
        if not self.known.issuperset(word):
            return self._count_with_unknown(word)
        scores, counts = [0.0] + [-math.inf] * len(word), [0] * (len(word) + 1)
        # Of the pieces with the same end, the longest is found first.
        for last, (length, score) in self.found.iter(word):
            end = last + 1
            total = scores[end - length] + score
            if total > scores[end]:
                scores[end], counts[end] = total, counts[end - length] + 1
        return counts[-1]

    def _count_with_unknown(self, word: str) -> int:
        size = len(word)
        scores, counts, strange = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        hits = [[] for _ in range(size)]
        for end, hit in self.found.iter(word):
            hits[end].append(hit)
        for end, ways in enumerate(hits, 1):
            best = None
            for length, score in sorted(ways, reverse=True):
                total = scores[end - length] + score
                if best is None or total > best:
                    best, counts[end], strange[end] = total, counts[end - length] + 1, False
            if not any(length == 1 for length, _ in ways):
                total = scores[end - 1] + self.unknown
                if best is None or total > best:
                    best, strange[end] = total, True
                    if self.pieces.spells_bytes:
                        counts[end] = counts[end - 1] + len(word[end - 1].encode())
                    else:
                        counts[end] = counts[end - 1] + (not strange[end - 1])
            scores[end] = best
        return counts[size]


def count_in_batches(batches: Iterator[pa.Array], word: re.Pattern, count: Callable[[str], int]) -> Iterator[pa.Array]:
    """Total of ``count`` over the words of each text, with the counts of words met before remembered across batches."""
    known, size = {}, 0
    for texts in batches:
        totals = []
        for part in chunks(texts, 1 << 23):
            for value in part.to_pylist():
                if size > REMEMBERED:
                    known, size = {}, 0
                words = word.findall((SPACE_MARK + value).replace(" ", SPACE_MARK)) if value else []
                for w in words:
                    if w not in known:
                        known[w] = count(w)
                        size += len(w)
                totals.append(sum(map(known.__getitem__, words)))
        yield pa.array(totals, pa.int64())


def count_tokens(text: Column, pieces: Pieces) -> Column:
    """Number of tokens in the best segmentation of the whole text; 0 for null and empty texts.

    Spaces are marked as in the vocabulary, with one more before the text.
    No piece joins a word to a mark that follows it, so the words of a text
    are segmented apart, and a task remembers the counts of those it has met.
    """
    joins = any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", piece) for piece in pieces.scores)
    word = re.compile(".+" if joins else f"{SPACE_MARK}+[^{SPACE_MARK}]*|[^{SPACE_MARK}]+", re.DOTALL)

    @F.arrow_udf("bigint")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from count_in_batches(batches, word, PieceCounter(pieces).count)

    return counted(text)
