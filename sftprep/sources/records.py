"""Landed JSON record files.

A landed file holds one JSON array of record objects, in any of the encodings
JSON allows.  Each file is one row (``file_path``, ``content``) and is parsed
with ``from_json`` against the fixed three-field string schema, so files spread
over tasks like any other rows; ``large_files`` cuts those that are too large
for that.  The parse follows Spark's permissive JSON reading:

* an array of objects gives one record per object, ``[]`` none;
* a single top-level object gives one record;
* of several top-level values (JSON Lines), only the first is read;
* content that does not parse, an array holding a non-object element, or
  any other top-level value gives one record with every field null;
* only the exact keys ``instruction``, ``input`` and ``output`` are read;
  numbers and booleans arrive as they are written, arrays and objects as
  compact JSON text.
"""

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sftprep.schema import FIELDS, RAW_RECORD

RECORD_ARRAY = T.ArrayType(RAW_RECORD)
# Field names as a file may write them: each letter plain or as its \\u escape.
WRITTEN_FIELDS = "|".join("".join(rf"(?:{c}|\\u00(?i:{ord(c):02x}))" for c in name) for name in FIELDS)
# A field whose value is a bare number, which is quoted to keep its digits as they were written.
NUMBER_VALUE = (
    rf'("(?:{WRITTEN_FIELDS})"\s*:\s*)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}}])'
)
# The first bytes of text that begins with an ASCII character or a byte-order mark, in hexadecimal, by encoding.
ENCODINGS = {"utf-32-be": "^0000", "utf-32-le": "^(FFFE0000|..000000)", "utf-16-be": "^(FEFF|00)", "utf-16-le": "^(FFFE|..00)"}
BYTE_ORDER_MARK = "\ufeff"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The same records with each field kept as a variant, which remembers its JSON type.
TYPED_RECORD_ARRAY = "array<struct<instruction:variant,input:variant,output:variant>>"


def empty_record() -> Column:
    """What a file that does not parse gives: one record with every field null."""
    return F.array(F.struct(*[F.lit(None).cast("string").alias(f) for f in FIELDS]))


def _has_null(array: Column) -> Column:
    """Whether an array has an element that was no object."""
    return F.exists(array, lambda x: x.isNull())


def is_broken(parsed: Column) -> Column:
    """Whether a file's text gave no array of records."""
    return parsed.isNull() | _has_null(parsed)


def _with_number_text(content: Column, parsed: Column) -> Column:
    """Records as parsed, with numbers as they stand in the file: 2.50 stays 2.50.

    Arrays and objects keep the value parsed first, as quoting would also change fields inside them.
    """
    quoted = F.from_json(F.regexp_replace(content, NUMBER_VALUE, '$1"$2"'), RECORD_ARRAY)
    nested = r"^[\[{]"
    picked = F.zip_with(
        parsed, quoted,
        lambda a, b: F.struct(*[F.when(a[f].rlike(nested), a[f]).otherwise(b[f]).alias(f) for f in FIELDS]),
    )
    return F.when(content.rlike(NUMBER_VALUE), picked).otherwise(parsed)


def parse_records(content: Column, mode: str = "PERMISSIVE", schema: T.StructType = RAW_RECORD) -> Column:
    """Array of record structs from one file's text, against a fixed ``schema``.

    ``PERMISSIVE`` turns content that does not parse into one all-null
    record; ``FAILFAST`` fails the job on it instead.
    """
    array = T.ArrayType(schema)
    if mode.upper() == "FAILFAST":
        return F.from_json(content, array, {"mode": "FAILFAST"})
    parsed = F.from_json(content, array)
    broken = is_broken(parsed)
    if schema == RAW_RECORD:
        empty = empty_record()
        parsed = _with_number_text(content, parsed)
    else:
        empty = F.array(F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]))
    return F.when(broken, empty).otherwise(parsed)


def records_from_files(files: DataFrame, content: str = "content", keep=("file_path",),
                       mode: str = "PERMISSIVE", schema: T.StructType = RAW_RECORD) -> DataFrame:
    """One row per record read from each file row; ``keep`` columns are carried."""
    return files.select(*keep, F.inline(parse_records(F.col(content), mode, schema)))


def plain_path(path: Column) -> Column:
    """A file's path as it is named in its folder, without percent-encoding."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


@F.pandas_udf(T.StringType())
def _decoded(contents: pd.Series, encodings: pd.Series) -> pd.Series:
    def decode(content: bytes | None, encoding: str | None) -> str | None:
        try:
            return content.decode(encoding) if encoding else None
        except UnicodeDecodeError:
            return None

    return pd.Series([decode(c, e) for c, e in zip(contents, encodings)], dtype=object)


def file_text(content: Column) -> Column:
    """The text of a JSON file from its bytes, in whichever UTF encoding it is, without a byte-order mark.

    Only files in UTF-16 and UTF-32 pass through Python: Spark's own decoding
    fails the job where a file is damaged.
    """
    head = F.hex(F.substring(content, 1, 4))
    encoding = F.coalesce(*[F.when(head.rlike(first), F.lit(name)) for name, first in ENCODINGS.items()])
    text = F.coalesce(_decoded(F.when(encoding.isNotNull(), content), encoding), content.cast("string"))
    return F.when(F.startswith(text, F.lit(BYTE_ORDER_MARK)), F.substring(text, 2, (1 << 31) - 1)).otherwise(text)


def with_text(files: DataFrame) -> DataFrame:
    """Files read as bytes, with their plain path and their text."""
    return files.select(plain_path(F.col("_metadata.file_path")).alias("file_path"), file_text(F.col("content")).alias("content"))


def read_files(spark: SparkSession, path: str, up_to: int | None = None) -> DataFrame:
    """Landed files under ``path`` (a folder or glob), one row per file, with its text; ``up_to`` leaves larger ones out."""
    files = spark.read.format("binaryFile").load(path)
    return with_text(files if up_to is None else files.where(F.col("length") <= up_to))


def parse_files(files: DataFrame, mode: str = "PERMISSIVE") -> DataFrame:
    """``file_path, file_reason, pos`` and the fields of every record; a file without records keeps one row, whose ``pos`` is null.

    ``file_reason`` says why a file is not one array of objects.  Each file is
    validated and parsed in one step and its records are taken apart in the
    next, so the time it takes grows with the file and not with its records.
    """
    content = F.col("content")
    parsed = files.select("file_path", file_shape(content).alias("file_reason"), parse_records(content, mode).alias("records"))
    return parsed.select("file_path", "file_reason", F.posexplode_outer("records").alias("pos", "record")).select(
        "file_path", "file_reason", "pos", "record.*"
    )


def read_records(spark: SparkSession, path: str, schema: T.StructType = RAW_RECORD,
                 mode: str = "PERMISSIVE") -> DataFrame:
    """Records of the JSON files under ``path``, one row each, with ``file_path``."""
    return records_from_files(read_files(spark, path), mode=mode, schema=schema)


def read_record_table(spark: SparkSession, path: str) -> DataFrame:
    """Records of a Parquet table of landed files (``file_path``, ``content``)."""
    return records_from_files(spark.read.parquet(path).select("file_path", "content"))


# ---------------------------------------------------------------------------
# Validation of landed files


def file_shape(content: Column) -> Column:
    """Why a file is not one JSON array of objects, or null when it is.

    ``unparsable``: not exactly one well-formed JSON value.  Wrapped in
    brackets, one value becomes a one-element array, while several values or
    a broken one fail to parse.  A value followed by text that closes the
    bracket early (``{...}] [``) parses to one element too, so the text is
    also wrapped as ``[text,0]``, which holds exactly two elements only when
    the text is a single value.
    ``not_array``: one value, but not an array.
    ``non_object_element``: an array with an element that is not an object.
    """
    as_list = T.ArrayType(T.StringType())
    alone = F.size(F.from_json(F.concat(F.lit("["), content, F.lit("]")), as_list, STRICT_JSON)) == 1
    paired = F.size(F.from_json(F.concat(F.lit("["), content, F.lit(",0]")), as_list, STRICT_JSON)) == 2
    single = alone & paired
    is_array = content.rlike(r"^[ \t\n\r]*\[")
    objects = F.from_json(content, T.ArrayType(T.MapType(T.StringType(), T.StringType())))
    return (
        F.when(~F.coalesce(single, F.lit(False)), F.lit("unparsable"))
        .when(~is_array, F.lit("not_array"))
        .when(objects.isNull() | _has_null(objects), F.lit("non_object_element"))
    )


def quarantine_bad_files(files: DataFrame, content: str = "content", keep=("file_path",)) -> DataFrame:
    """Files that are not one JSON array of objects, with ``reason``."""
    return files.select(*keep, file_shape(F.col(content)).alias("reason")).where(F.col("reason").isNotNull())


def complete_objects(content: str) -> list[list[str]]:
    """Text of each complete object in a damaged file, in one list for every top-level value.

    Reads JSON values one after another up to the first error.  Objects count
    where they are a top-level value or a direct element of a top-level
    array, even of one that is never closed.
    """
    def refuse(constant: str):
        raise ValueError(f"{constant} is no JSON")

    # Numbers stay text, as only the places where values end matter.
    decoder = json.JSONDecoder(parse_constant=refuse, parse_int=str, parse_float=str)
    found: list[list[str]] = []

    def after_space(at: int) -> int:
        while content[at : at + 1] in (" ", "\t", "\n", "\r"):
            at += 1
        return at

    def read_value(at: int) -> int:
        value, end = decoder.raw_decode(content, at)
        if isinstance(value, dict):
            found[-1].append(content[at:end])
        return after_space(end)

    at = after_space(0)
    try:
        while at < len(content):
            found.append([])
            if content[at] != "[":
                at = read_value(at)
                continue
            at = after_space(at + 1)
            if content[at : at + 1] != "]":
                at = read_value(at)
                while content[at : at + 1] == ",":
                    at = read_value(after_space(at + 1))
            if content[at : at + 1] != "]":
                break
            at = after_space(at + 1)
    except (ValueError, RecursionError):
        pass  # the file is damaged from here on
    return found


@F.pandas_udf(T.ArrayType(T.ArrayType(T.StringType())))
def _complete_objects(contents: pd.Series) -> pd.Series:
    return contents.map(complete_objects)


def recover_rejected_records(files: DataFrame, content: str = "content", keep=("file_path",)) -> DataFrame:
    """Records of rejected files that ``records_from_files`` does not return, one row each.

    Of a file whose first value can be read, that value's records are there
    already, and only those of later values are recovered.  Python runs on
    rejected files alone: Spark's reader does not say where a value ends.
    """
    text = F.col(content)
    rejected = files.where(text.isNotNull() & file_shape(text).isNotNull())
    found = rejected.select(
        *keep, is_broken(F.from_json(text, RECORD_ARRAY)).alias("_broken"), _complete_objects(text).alias("_found")
    )
    later = F.slice("_found", F.lit(2), F.greatest(F.size("_found") - 1, F.lit(0)))
    lost = found.select(*keep, F.explode(F.flatten(F.when(F.col("_broken"), F.col("_found")).otherwise(later))).alias("_text"))
    return records_from_files(lost, "_text", keep)


def read_objects(content: Column, value_type: str = "variant") -> Column:
    """The objects a file's records come from, each as a map from key to value.

    The array's elements when the file is an array of objects, else the first
    top-level value when that is an object, else none.
    """
    as_array = F.from_json(content, f"array<map<string,{value_type}>>")
    first = F.from_json(content, f"map<string,{value_type}>")
    found = F.coalesce(as_array, F.when(first.isNotNull(), F.array(first)), F.array())
    return F.when(_has_null(found), F.array()).otherwise(found)


def non_string_fields(files: DataFrame, content: str = "content", keep=("file_path",)) -> DataFrame:
    """Per file and field, records whose value arrived as a number, boolean, array or object."""
    array = F.from_json(F.col(content), TYPED_RECORD_ARRAY)
    typed = files.select(*keep, F.inline(F.when(~_has_null(array), array)))
    kinds = typed.select(
        *keep,
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(f).alias("field"), F.schema_of_variant(F.col(f)).alias("kind"))
                    for f in FIELDS
                ]
            )
        ),
    )
    odd = kinds.where(F.col("kind").isNotNull() & ~F.col("kind").isin("STRING", "VOID"))
    return odd.groupBy(*keep, "field").agg(F.count(F.lit(1)).alias("count"))


def unknown_keys(files: DataFrame, content: str = "content", keep=("file_path",)) -> DataFrame:
    """Per file, top-level keys outside the three fields and how many records hold each."""
    objs = files.select(*keep, F.explode(read_objects(F.col(content), "string")).alias("obj"))
    keys = objs.select(*keep, F.explode(F.array_distinct(F.map_keys("obj"))).alias("extra_key"))
    return (
        keys.where(~F.col("extra_key").isin(*FIELDS))
        .groupBy(*keep, "extra_key")
        .agg(F.count(F.lit(1)).alias("count"))
    )
