"""Encoding text into byte-pair tokens, and back, with forced boundaries.

Two bytes that stand side by side in no token of the vocabulary always belong
to different tokens.  Texts are cut at such places, the fragments, mostly
single words, are encoded once for each batch, and their ids are strung
together.
"""

import json
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from sftprep.llm.textbytes import SPACE, chunks, text_bytes

# Fragments handed to the tokenizer at once; its results take about a kilobyte each.
FRAGMENTS = 5000
# Bytes of text within which each distinct fragment is encoded once.
DISTINCT_BYTES = 1 << 23

ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = True


class Vocabulary(NamedTuple):
    """A serialized tokenizer, the bytes of each of its ids, and where it always cuts."""

    serialized: str
    tokens: list[bytes]
    cuts: np.ndarray


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves, the others for the characters from U+0100 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE tokenizer from a ``tokenizers`` JSON file on the submitting machine; tasks get a copy."""
    with open(path, encoding="utf-8") as file:
        serialized = file.read()
    spec = json.loads(serialized)
    special = {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    letter = byte_letters()
    ids = {i: bytes(letter[c] for c in token) for token, i in spec["model"]["vocab"].items() if i not in special} | special
    tokens = [ids.get(i, b"") for i in range(max(ids) + 1)]
    return Vocabulary(serialized, tokens, forced_cuts(tokens))


def forced_cuts(tokens: list[bytes]) -> np.ndarray:
    """Table of byte pairs between which a text can be cut without changing its tokens.

    The pair must occur inside no token.  As the tokenizer first splits texts
    by a pattern that looks ahead at white space, a cut must also leave the
    pieces' beginnings as they are: that holds before white space, and between
    two letters or digits.
    """
    joined = np.zeros((256, 256), bool)
    for token in tokens:
        codes = np.frombuffer(token, np.uint8)
        joined[codes[:-1], codes[1:]] = True
    return ~joined & (SPACE[None, :] | (ALPHANUMERIC[:, None] & ALPHANUMERIC[None, :]))


def fragments(texts: pa.Array, cuts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The texts' fragments one after another, without copying bytes, and their offsets by text."""
    data, offsets = text_bytes(texts)
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = cuts[data[:-1], data[1:]]
    begins[offsets] = True
    ends = np.flatnonzero(begins)
    parts = pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data))
    return parts, np.searchsorted(ends, offsets)


def encode_texts(texts: pa.Array, tokenizer, cuts: np.ndarray) -> pa.Array:
    """Token ids of each text."""
    parts, offsets = fragments(texts, cuts)
    coded = parts.dictionary_encode()
    lengths, flat = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
    for i in range(0, len(coded.dictionary), FRAGMENTS):
        words = coded.dictionary.slice(i, FRAGMENTS).to_pylist()
        ids = [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        lengths.append(np.array([len(x) for x in ids], np.int64))
        flat.append(np.array([i for x in ids for i in x], np.int32))
    lengths, flat = np.concatenate(lengths), np.concatenate(flat)
    starts = np.concatenate([[0], np.cumsum(lengths)])

    which = coded.indices.to_numpy(zero_copy_only=False)
    counts = lengths[which] if len(which) else np.zeros(0, np.int64)
    ends = np.concatenate([[0], np.cumsum(counts)])
    source = np.arange(ends[-1]) + np.repeat(starts[:-1][which] - ends[:-1], counts)
    return pa.ListArray.from_arrays(pa.array(ends[offsets].astype(np.int32)), pa.array(flat[source]))


def load_tokenizer(vocabulary: Vocabulary):
    """The vocabulary's tokenizer, for use inside a task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary.serialized)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Ids of the text's tokens, as the ``tokenizers`` library gives them without added special tokens.

    Null and empty texts have no ids.  The name of a special token inside a
    text is that token, as in the library.
    """

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(vocabulary)
        for texts in batches:
            parts = [encode_texts(part, tokenizer, vocabulary.cuts) for part in chunks(texts, DISTINCT_BYTES)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return encoded(text)


def decode_ids(lists: pa.Array, tokens: pa.Array) -> pa.Array:
    """The text of each list of ids; ``tokens`` has the bytes of each id, and an empty entry at its end."""
    ids = lists.flatten()
    known = pc.and_kleene(pc.greater_equal(ids, 0), pc.less(ids, len(tokens) - 1))
    spelled = tokens.take(pc.if_else(pc.fill_null(known, False), ids, len(tokens) - 1))
    _, ends, data = spelled.buffers()
    ends = np.frombuffer(ends, np.int64)[spelled.offset : spelled.offset + len(spelled) + 1]
    counts = pc.fill_null(lists.value_lengths(), 0).to_numpy(zero_copy_only=False)
    ends = ends[np.concatenate([[0], np.cumsum(counts)])]
    texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(ends), data])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:  # ids may end amid a character
        return pa.array([text.decode("utf-8", "replace") for text in texts.to_pylist()], pa.string())


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text of token ids, special tokens included; null ids give an empty text.

    Ids outside the vocabulary are skipped, and bytes that are no UTF-8 give replacement characters.
    """

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array([*vocabulary.tokens, b""], pa.large_binary())
        for lists in batches:
            parts = [decode_ids(lists.slice(i, 500), tokens) for i in range(0, len(lists), 500)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return decoded(ids)


def encode_and_check(text: Column, vocabulary: Vocabulary) -> Column:
    """Struct of ``input_ids``, as ``encode`` gives them, and ``intact``: whether they decode to the text again.

    One Python process does both, part by part, so the ids are sent once and
    the decoded texts never leave it.  A null text counts as empty.
    """

    @F.arrow_udf("struct<input_ids: array<int>, intact: boolean>")
    def checked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(vocabulary)
        tokens = pa.array([*vocabulary.tokens, b""], pa.large_binary())
        for texts in batches:
            ids, intact = [pa.array([], pa.list_(pa.int32()))], [pa.array([], pa.bool_())]
            for part in chunks(texts, DISTINCT_BYTES):
                ids.append(encode_texts(part, tokenizer, vocabulary.cuts))
                for i in range(0, len(part), 500):
                    intact.append(pc.equal(decode_ids(ids[-1].slice(i, 500), tokens), part.slice(i, 500).cast(pa.string())))
            yield pa.StructArray.from_arrays([pa.concat_arrays(ids), pa.concat_arrays(intact)], ["input_ids", "intact"])

    return checked(text)
