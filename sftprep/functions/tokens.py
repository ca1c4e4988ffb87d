"""Byte-level token ids as native Spark expressions.

A byte-level vocabulary gives every UTF-8 byte one id and every special
piece (such as the end marker) one id of its own.  Encoding splits the text
on the special pieces, turns each remaining piece into its UTF-8 bytes and
maps each byte to its id; decoding keeps the byte ids, joins their bytes
and decodes them as UTF-8, replacing each ill-formed sequence with U+FFFD.
Everything stays in generated JVM code: no Python runs per row.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sftprep.functions.text import _col

# Piece text of a byte token, such as <0x41> for byte 0x41.
_BYTE_PIECE = "^<0x([0-9A-Fa-f]{2})>$"


@dataclass(frozen=True)
class ByteVocab:
    """Ids of the 256 bytes and of the special pieces."""

    byte_ids: tuple  # byte_ids[b] is the id of byte b
    specials: dict  # piece text -> id

    @property
    def identity(self) -> bool:
        return self.byte_ids == tuple(range(256))

    def special_id(self, piece: str) -> int:
        return self.specials[piece]


def load_byte_vocab(vocab: DataFrame) -> ByteVocab:
    """Read a ``token_id, piece, byte_value, is_special`` table into a ``ByteVocab``.

    Only byte and special tokens leave the table, whatever else it holds.  A
    byte token without a ``byte_value`` takes the byte its ``<0xNN>`` piece names.
    """
    named = F.conv(F.nullif(F.regexp_extract("piece", _BYTE_PIECE, 1), F.lit("")), 16, 10).cast("int")
    byte = F.coalesce(F.col("byte_value"), named)
    rows = vocab.select("token_id", "piece", "is_special", byte.alias("byte"))
    byte_ids = [None] * 256
    specials = {}
    for r in rows.where(F.col("is_special") | F.col("byte").between(0, 255)).collect():
        if r.is_special:
            specials[r.piece] = int(r.token_id)
        else:
            byte_ids[r.byte] = int(r.token_id)
    if any(i is None for i in byte_ids):
        raise ValueError("vocabulary lacks an id for some byte")
    return ByteVocab(tuple(byte_ids), specials)


def _utf8_bytes(piece: Column) -> Column:
    """The UTF-8 bytes of a string as an array of ints 0-255.

    Re-reading the UTF-8 bytes as Latin-1 gives one character per byte whose
    code point is the byte value; splitting into characters and taking each
    code point is linear in the text and stays in generated code.
    """
    latin = F.decode(F.encode(piece, "UTF-8"), "ISO-8859-1")
    codes = F.transform(F.split(latin, "", -1), lambda c: F.ascii(c))
    return F.when(F.length(piece) == 0, F.array().cast("array<int>")).otherwise(codes)


def encode_bytes(text, vocab: ByteVocab, specials=None) -> Column:
    """Token ids of ``text``; each special piece is one id, all else one id per byte.

    Null text gives null.
    """
    text = _col(text)
    pieces = sorted(vocab.specials if specials is None else specials, key=len, reverse=True)

    def ids_of(piece: Column) -> Column:
        raw = _utf8_bytes(piece)
        if vocab.identity:
            return raw
        table = F.array(*[F.lit(i) for i in vocab.byte_ids])
        return F.transform(raw, lambda b: F.element_at(table, b + 1))

    if not pieces:
        return ids_of(text)
    pattern = "|".join(re.escape(p) for p in pieces)
    lookup = F.create_map(*[x for p in pieces for x in (F.lit(p), F.lit(vocab.specials[p]))])
    parts = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(f"({pattern})"), 1)
    # parts[0], special[0], parts[1], special[1], ..., parts[n]
    chunks = F.transform(
        parts,
        lambda p, i: F.concat(
            F.when(i > 0, F.array(F.element_at(lookup, F.get(found, i - 1)))).otherwise(
                F.array().cast("array<int>")
            ),
            ids_of(p),
        ),
    )
    return F.when(text.isNull(), F.lit(None).cast("array<int>")).otherwise(F.flatten(chunks))


def encoded_length(text, vocab: ByteVocab, specials=None) -> Column:
    """Length of ``encode_bytes(text)`` without building the array."""
    text = _col(text)
    pieces = sorted(vocab.specials if specials is None else specials, key=len, reverse=True)
    length = F.octet_length(text)
    if not pieces:
        return length
    pattern = "|".join(re.escape(p) for p in pieces)
    found = F.regexp_extract_all(text, F.lit(f"({pattern})"), 1)
    saved = F.aggregate(found, F.lit(0), lambda acc, p: acc + F.octet_length(p) - 1)
    return length - saved


def decode_bytes(ids, vocab: ByteVocab) -> Column:
    """Text of the byte ids in ``ids``; other ids are skipped.

    Bytes that are not well-formed UTF-8 become U+FFFD, one per maximal
    ill-formed subsequence.
    """
    ids = _col(ids)
    if vocab.identity:
        byte_vals = F.filter(ids, lambda x: (x >= 0) & (x <= 255))
    else:
        inverse = {tid: b for b, tid in enumerate(vocab.byte_ids)}
        lookup = F.create_map(*[x for tid, b in sorted(inverse.items()) for x in (F.lit(tid), F.lit(b))])
        byte_vals = F.filter(F.transform(ids, lambda x: F.element_at(lookup, x)), lambda b: b.isNotNull())
    hexed = F.array_join(F.transform(byte_vals, lambda b: F.lpad(F.hex(b), 2, "0")), "")
    return F.make_valid_utf8(F.unhex(hexed).cast("string"))
