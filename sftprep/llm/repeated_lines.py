"""Removal of lines that many documents share, such as menus and licence notes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sftprep.llm.storage import stored
from sftprep.llm.words import SPACES, whole_text, wide_hash

MIN_DOCUMENTS = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINE, ROW = ["_line_a", "_line_b"], ["_row_a", "_row_b"]


def line_keys(text: Column) -> Column:
    """The text's lines as they are compared: A-Z lower-cased, white space stripped at both ends."""
    plain = F.octet_length(text) == F.char_length(text)  # in ASCII, lower() changes A-Z only, and is faster
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.transform(F.split(lowered, "\n"), lambda line: F.btrim(line, F.lit(SPACES)))


def drop_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = 1,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop every line whose key is found in at least ``min_documents`` documents.

    Returns the input with the lines that stay in ``text_col``, joined by line
    feeds, and with ``n_lines`` (before) and ``n_dropped``, which replace
    columns of those names.  Names that begin with ``_line_`` or ``_row_`` are
    reserved.  Each row is one document, repeated rows and rows without id
    too.  A null or empty text is one empty line; keys shorter than
    ``min_chars`` characters are never dropped.  A document that loses all
    its lines stays with an empty text.

    Only hashes of lines are shuffled to count and match them; texts are moved
    once, to meet the positions of the lines they lose.
    """
    text = whole_text(F.col(text_col))
    long_enough = F.char_length("_key") >= min_chars
    line_hash = [h.alias(n) for h, n in zip(wide_hash(F.col("_key")), LINE)]
    row_hash = [h.alias(n) for h, n in zip(wide_hash(F.col(id_col), text), ROW)]

    once_each = docs.select(F.explode(F.array_distinct(line_keys(text))).alias("_key")).where(long_enough)
    counts = once_each.select(*line_hash).groupBy(*LINE).agg(F.count(F.lit(1)).alias("documents"))
    common = stored(counts.where(F.col("documents") >= min_documents).select(*LINE), "common_lines")

    lines = docs.select(*row_hash, F.posexplode(line_keys(text)).alias("_line_no", "_key")).where(long_enough)
    found = lines.select(*ROW, "_line_no", *line_hash).join(common, LINE, "left_semi")
    dropped = found.groupBy(*ROW).agg(F.collect_set("_line_no").alias("_line_drop"))

    whole = F.split(text, "\n")
    last = F.size(whole) - 1
    stay = F.array_except(F.sequence(F.lit(0), last), F.col("_line_drop"))
    rest = F.array_join(F.transform(stay, lambda i: F.get(whole, i)), "\n")
    lost = F.col("_line_drop").isNotNull()
    return (
        docs.withColumns(dict(zip(ROW, wide_hash(F.col(id_col), text))))
        .join(dropped, ROW, "left")
        .withColumns({
            "n_lines": (last + 1).cast("long"),
            "n_dropped": F.when(lost, F.size("_line_drop")).otherwise(0).cast("long"),
            text_col: F.when(lost, rest).otherwise(text),
        })
        .drop(*ROW, "_line_drop")
    )
