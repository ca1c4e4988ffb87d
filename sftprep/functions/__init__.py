"""Column functions: word counts, prompt rendering, split hashing, byte tokens."""

from sftprep.functions.prompts import (
    NO_INPUT_TEMPLATE,
    WITH_INPUT_TEMPLATE,
    inference_prompt,
    render_prompt,
    training_text,
)
from sftprep.functions.text import WORD, has_word, is_filled, trim_spaces, word_count

__all__ = [
    "NO_INPUT_TEMPLATE",
    "WITH_INPUT_TEMPLATE",
    "WORD",
    "has_word",
    "inference_prompt",
    "is_filled",
    "render_prompt",
    "training_text",
    "trim_spaces",
    "word_count",
]
