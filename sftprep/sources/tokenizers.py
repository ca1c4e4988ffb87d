"""Serialized subword tokenizers, stored one to a row beside the name of their model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_tokenizer(table: DataFrame, model: str | None = None) -> str:
    """JSON text of one model's tokenizer from a ``model, content`` table; the first by name unless ``model`` is given."""
    rows = table if model is None else table.where(F.col("model") == model)
    found = rows.orderBy("model").select("content").first()
    if found is None:
        raise ValueError(f"no tokenizer for {model or 'any model'}")
    return found["content"]
