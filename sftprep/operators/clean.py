"""Cleaning: drop blank records, trim spaces, fill missing context."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sftprep.functions.text import is_filled, trim_spaces
from sftprep.schema import FIELDS

REQUIRED = ("instruction", "output")


def require_text(df: DataFrame, cols=REQUIRED) -> DataFrame:
    """Keep rows whose required fields are non-null and not only spaces.

    Only U+0020 counts as blank here: a field of tabs, newlines or U+00A0
    stays.  All columns pass through unchanged, padding included.
    """
    return df.where(reduce(lambda a, b: a & b, [is_filled(c) for c in cols]))


def trim_text(df: DataFrame, cols=FIELDS) -> DataFrame:
    """Strip leading and trailing U+0020 from each text field; null stays null."""
    return df.withColumns({c: trim_spaces(c) for c in cols})


def fill_optional(df: DataFrame, cols=("input",), value: str = "") -> DataFrame:
    """Replace a null optional field with ``value``; other values are untouched."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in cols})


def clean_records(df: DataFrame) -> DataFrame:
    """Require text, trim spaces, fill missing context.  Idempotent."""
    return df.transform(require_text).transform(trim_text).transform(fill_optional)
