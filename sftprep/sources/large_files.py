"""Record files of any size: one JSON array cut into its elements by many tasks.

Spark reads such a file in blocks, as lines that end with ``}``.  The number of
quotation marks before a piece says whether it begins inside a string, and the
brackets outside strings say how deep it lies.  An element of the array ends
with a piece after which only the array itself is open.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sftprep.sources import records as rec

BLOCK = ["file_path", "block"]
SPACE = r"[ \t\n\r]*"
# What stands before an element: the array's own bracket, perhaps with a byte-order mark, or a comma.
BEFORE_FIRST = rf"^\x{{FEFF}}?{SPACE}\["
BEFORE_OTHERS = rf"^{SPACE},"


def _count(text: Column, chars: str) -> Column:
    return F.length(text) - F.length(F.translate(text, chars, ""))


def _depth_change(plain: Column) -> Column:
    """Brackets opened less those closed, outside strings; ``plain`` has no escapes and begins outside."""
    outside = F.regexp_replace(plain, '"[^"]*+"?', "")
    return _count(outside, "{[") - _count(outside, "]")


def read_pieces(spark: SparkSession, path: str, larger_than: int) -> DataFrame:
    """The text between closing braces of all files under ``path`` with more bytes than ``larger_than``.

    ``quotes`` counts the piece's quotation marks.  ``outside`` and ``inside``
    say how much deeper it leads, where it begins outside or inside a string.
    """
    lines = spark.read.option("lineSep", "}").text(path).where(F.col("_metadata.file_size") > larger_than)
    plain = F.regexp_replace("value", r"(?s)\\.", "")
    return lines.select(
        rec.plain_path(F.col("_metadata.file_path")).alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("piece"),
        F.col("value").alias("text"),
        _count(plain, '"').alias("quotes"),
        _depth_change(plain).alias("outside"),
        _depth_change(F.concat(F.lit('"'), plain)).alias("inside"),
    )


def with_total_before(pieces: DataFrame, value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier pieces of the file.

    Each block is summed in a task of its own; only block totals are added up by file.
    """
    valued = pieces.withColumn("_value", value)
    in_block = Window.partitionBy(*BLOCK).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = valued.groupBy(*BLOCK).agg(F.sum("_value").alias("_sum")).select(*BLOCK, F.sum("_sum").over(earlier).alias("_start"))
    total = F.coalesce("_start", F.lit(0)) + F.coalesce("_inside", F.lit(0))
    return (
        valued.withColumn("_inside", F.sum("_value").over(in_block)).join(starts, BLOCK)
        .withColumn(name, total).drop("_value", "_inside", "_start")
    )


def array_elements(pieces: DataFrame) -> DataFrame:
    """The elements of every file's array, numbered, as ``file_path, element, array, is_end, is_placed``.

    ``array`` holds one element in brackets of its own.  What follows the last
    object makes a row too; it ``is_end`` if it begins with the bracket that
    closes the array.  ``is_placed`` is false where the text before an element
    is not what belongs there.
    """
    within = F.col("quotes_before") % 2 == 1
    ends_outside = (F.col("quotes_before") + F.col("quotes")) % 2 == 0
    change = F.when(within, F.col("inside")).otherwise(F.col("outside")) - ends_outside.cast("int")
    numbered = with_total_before(pieces, F.col("quotes"), "quotes_before")
    numbered = with_total_before(numbered, change, "depth_before")
    numbered = numbered.withColumn("closes", ends_outside & (F.col("depth_before") + change == 1))
    numbered = with_total_before(numbered, F.col("closes").cast("int"), "element")

    parts = F.array_sort(F.collect_list(F.struct("block", "piece", "text")))
    whole = numbered.groupBy("file_path", "element").agg(parts.alias("parts"), F.bool_or("closes").alias("closed"))
    text = F.concat(F.array_join("parts.text", "}"), F.when(F.col("closed"), F.lit("}]")).otherwise(F.lit("")))
    is_first = F.col("element") == 0
    before = F.when(is_first, F.lit(BEFORE_FIRST)).otherwise(F.lit(BEFORE_OTHERS))
    closes_array = F.when(is_first, F.lit(rf"{BEFORE_FIRST}{SPACE}\]")).otherwise(F.lit(rf"^{SPACE}\]"))
    texts = whole.select("file_path", "element", text.alias("text")).withColumn("is_end", F.regexp_like("text", closes_array))
    bare_end = F.col("is_end") & ~is_first
    array = F.when(bare_end, F.concat(F.lit("["), F.col("text"))).otherwise(F.regexp_replace("text", before, F.lit("[")))
    is_placed = F.col("is_end") | (F.regexp_like("text", before) & ~array.rlike(rf"^\[{SPACE}\]"))
    return texts.select("file_path", "element", array.alias("array"), "is_end", is_placed.alias("is_placed"))


def parse_large_files(pieces: DataFrame, mode: str = "PERMISSIVE") -> DataFrame:
    """Records of large files, in the form that ``records.parse_files`` gives those of others.

    A file that is no array counts as one that does not parse, even if it begins with an object.
    """
    array = F.col("array")
    broken = ~F.col("is_placed") | rec.is_broken(F.from_json(array, rec.RECORD_ARRAY))
    elements = array_elements(pieces).select(
        "file_path", "element", "is_end", broken.alias("broken"),
        rec.file_shape(array).alias("reason"), rec.parse_records(array).alias("records"),
    )
    firsts = [F.min(F.when(F.col(c), F.col("element"))).alias(c) for c in ("is_end", "broken")]
    fails = F.col("is_end").isNull() | F.coalesce(F.col("broken") < F.col("is_end"), F.lit(False))
    files = elements.groupBy("file_path").agg(*firsts, F.max("reason").alias("reason")).select(
        "file_path", F.col("is_end").alias("end"), fails.alias("fails"),
        F.coalesce("reason", F.when(fails, F.lit("unparsable"))).alias("file_reason"),
    )
    if mode.upper() == "FAILFAST":
        stop = F.raise_error(F.concat(F.lit("not an array of records: "), F.col("file_path")))
        files = files.withColumn("fails", F.when(F.col("fails"), stop.cast("boolean")).otherwise(F.lit(False)))
    is_first = F.col("element") == 0
    found = F.when(F.col("fails"), rec.empty_record()).otherwise(F.col("records"))
    # There is one row for each file, and all elements of a file would meet in one task if both sides were dealt by it.
    # An empty array keeps one row, without a record.
    rows = elements.drop("reason").join(F.broadcast(files), "file_path").where(
        F.when(F.col("fails"), is_first).otherwise((F.col("element") < F.col("end")) | is_first)
    )
    return rows.select("file_path", "file_reason", "element", F.explode_outer(found).alias("record")).select(
        "file_path", "file_reason", F.when(F.col("record").isNotNull(), F.col("element")).alias("pos"), "record.*"
    )
