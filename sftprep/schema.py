"""Fixed schemas, column names and defaults shared by every step."""

from pyspark.sql import types as T

# The three text fields of an instruction record, in record order.
FIELDS = ("instruction", "input", "output")
# Word-length columns added for each field.
LENGTHS = ("instruction_len", "input_len", "output_len")
# Columns of a written split, in the order they are stored.
OUTPUT_COLUMNS = (
    "instruction",
    "input",
    "output",
    "text",
    "instruction_len",
    "input_len",
    "output_len",
)
# Split names and their default weights.
SPLITS = ("train", "validation", "test")
SPLIT_WEIGHTS = (0.8, 0.1, 0.1)
SEED = 42
# Responses longer than this many words are dropped (the bound is inclusive).
MAX_OUTPUT_WORDS = 400
# End-of-sequence marker of the tuned model's tokenizer and its sequence cap.
END_MARKER = "<|eot_id|>"
MAX_SEQ_LEN = 2048

# A raw record as it lands in a JSON file: three string fields, all nullable.
RAW_RECORD = T.StructType([T.StructField(f, T.StringType(), True) for f in FIELDS])

# Schema of a prepared example as written to a split.
PREPARED = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in ("instruction", "input", "output", "text")]
    + [T.StructField(c, T.IntegerType(), True) for c in LENGTHS]
)
