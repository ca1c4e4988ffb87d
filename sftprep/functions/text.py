"""Whitespace rules.

Two definitions of white space are in play, on purpose:

* Cleaning trims and tests only U+0020, the space character, as Spark's
  ``trim`` does.  A tab-only instruction therefore survives cleaning.
* Counting words and choosing a prompt template use Unicode white space, the
  set Python's ``str.split()`` splits on.  Java's ``\\s`` covers only part of
  that set, so the set is spelled out as a character class.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() defines it: U+0009-000D,
# U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F,
# U+205F and U+3000.  U+200B (zero width space) is not white space.
WHITESPACE_CLASS = (
    r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
# One word: a maximal run of characters outside that set.
WORD = "[^" + WHITESPACE_CLASS + "]+"
# Any single character outside that set.
NON_SPACE = "[^" + WHITESPACE_CLASS + "]"
# The same set as a string of its characters.
WHITESPACE_CHARS = "".join(
    chr(c)
    for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
              0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_count(c) -> Column:
    """Number of words in a string column; null, empty and blank give 0.

    Every white-space character is first mapped to U+0020 with ``translate``
    (a per-character lookup), each run of other characters is collapsed to
    one character, and the spaces are dropped: the length left is the word
    count.  This is about three times faster than counting regex matches,
    which Spark evaluates by materialising every match.
    """
    spaced = F.translate(F.coalesce(_col(c), F.lit("")), WHITESPACE_CHARS, " " * len(WHITESPACE_CHARS))
    runs = F.regexp_replace(spaced, "[^ ]+", "x")
    return F.length(F.replace(runs, F.lit(" "), F.lit("")))


def has_word(c) -> Column:
    """True when the value holds a character outside Unicode white space.

    Null when the value is null, so ``when(has_word(x), ...)`` falls through
    to ``otherwise`` for a missing value.
    """
    return _col(c).rlike(NON_SPACE)


def trim_spaces(c) -> Column:
    """Strip leading and trailing U+0020 only; tabs, newlines and U+00A0 stay."""
    return F.trim(_col(c))


def is_filled(c) -> Column:
    """Not null and not empty once U+0020 is stripped from both ends."""
    c = _col(c)
    return c.isNotNull() & (F.trim(c) != F.lit(""))
