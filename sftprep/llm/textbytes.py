"""Words and word n-grams of many texts at once, as arrays of 64-bit hashes.

The functions work on the bytes of an Arrow string array, so a task hashes a
batch of texts without a Python object per word.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; temporary arrays take about forty times as much.
CHUNK_BYTES = 1 << 20
# Texts handled at once, however short they are.
CHUNK_TEXTS = 1000

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """The texts, null as empty, in slices of about ``size`` bytes and a bounded number; a longer text has a slice of its own."""
    texts = texts.fill_null("") if texts.null_count else texts
    ends = text_bytes(texts)[1][1:]
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, min(start + CHUNK_TEXTS, int(np.searchsorted(ends, before + size, side="right"))))
        yield texts.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets at which each text begins and the last ends."""
    _, ends, data = texts.buffers()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(ends, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def odd_numbers(n: int, seed: int = 0) -> np.ndarray:
    """``n`` fixed random odd multipliers."""
    return scramble(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


def word_starts(data: np.ndarray, offsets: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin, and the number of words before each text; ``between`` marks the bytes outside words."""
    inside = ~between[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    return starts, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, between: np.ndarray, prefixes: tuple[int, ...] = ()) -> np.ndarray:
    """Hash of every word; with ``prefixes``, one row for each of those numbers of first bytes follows."""
    if not len(starts):
        return np.zeros((1 + len(prefixes), 0) if prefixes else 0, np.uint64)
    if len(data) - starts[0] > CHUNK_BYTES and len(starts) > 1:
        # More is hashed in parts, cut between words.
        ends, parts, at = np.append(starts[1:], len(data)), [], 0
        while at < len(starts):
            stop = max(at + 1, int(np.searchsorted(ends, starts[at] + CHUNK_BYTES, side="right")))
            part = data[starts[at] : ends[stop - 1]]
            parts.append(hash_words(part, starts[at:stop] - starts[at], between, prefixes))
            at = stop
        return np.concatenate(parts, axis=-1)
    tail = data[starts[0] :]
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(len(tail)) - np.repeat(starts - starts[0], lengths)
    value = (tail.astype(np.uint64) + np.uint64(1)) * odd_numbers(int(lengths.max()))[place]
    value[between[tail]] = 0
    whole = scramble(np.add.reduceat(value, starts - starts[0]))
    if not prefixes:
        return whole
    begins = [np.add.reduceat(np.where(place < n, value, np.uint64(0)), starts - starts[0]) for n in prefixes]
    return np.stack([whole, *map(scramble, begins)])


def hash_ngrams(words: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words and their offsets by text; a shorter text is one run."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    total, starts = np.zeros(len(words), np.uint64), np.zeros(len(words), bool)
    for at in range(0, len(words), CHUNK_BYTES):
        where = np.arange(at, min(at + CHUNK_BYTES, len(words)))
        begin, end = offsets[:-1][text[where]], offsets[1:][text[where]]
        for k, factor in enumerate(odd_numbers(n, seed=1)):
            there = where[where + k < end]
            total[there] += words[there + k] * factor
        starts[where] = (where + n <= end) | (where == begin)
    counts = np.bincount(text[starts], minlength=len(offsets) - 1)
    return scramble(total[starts]), np.concatenate([[0], np.cumsum(counts)])


def text_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word n-grams of the texts, and their offsets by text."""
    data, offsets = text_bytes(texts)
    starts, counts = word_starts(data, offsets, SPACE)
    return hash_ngrams(hash_words(data, starts, SPACE), counts, n)
