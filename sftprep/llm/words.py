"""White space and words as all operators on documents see them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = " \t\n\x0b\x0c\r"
SPACE_CLASS = r"\x20\x09-\x0D"


def whole_text(text: Column) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(text.cast("string"), F.lit(""))


def count_words(text: Column) -> Column:
    """Number of maximal runs without white space; 0 for null."""
    return F.regexp_count(whole_text(text), F.lit(f"[^{SPACE_CLASS}]+")).cast("long")


def single_spaced(text: Column) -> Column:
    """The text with each run of white space replaced by one space.

    A lone space is already right and is not matched, which leaves most texts untouched.
    """
    return F.regexp_replace(
        whole_text(text), rf"[\x09-\x0D][{SPACE_CLASS}]*+|\x20[{SPACE_CLASS}]++", " "
    )


def wide_hash(*cols: Column) -> list[Column]:
    """Two independent 64-bit hashes of the columns, which together tell any two values apart."""
    return [F.xxhash64(F.lit(seed), *cols) for seed in (1, 2)]


def in_sample(key: Column, wanted: int, total: int | Column) -> Column:
    """Whether a row is in a sample of about ``wanted`` rows out of ``total``, chosen by a hash of its key.

    Every task decides alone, so drawing the sample moves no other rows.
    """
    return F.pmod(F.xxhash64(F.lit(3), key), F.lit(1 << 30)) / F.lit(1 << 30) * total < wanted
