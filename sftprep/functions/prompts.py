"""Prompt rendering.

The two templates are byte-exact: each ``\\n`` is one line feed and nothing
trails the ``{output}`` slot.  Values are inserted once and literally, so a
``{input}`` or ``%s`` inside a value stays as it is.  The template is split
into literal pieces on the driver and the pieces are concatenated with the
columns, which keeps rendering inside generated JVM code.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from sftprep.functions.text import _col, has_word

# Prompt used when the record carries context in its input field.
WITH_INPUT_TEMPLATE = (
    "Below is an instruction that describes a task, paired with an input that "
    "provides further context. Write a response that appropriately completes the "
    "request.\n\n"
    "### Instruction:\n{instruction}\n\n"
    "### Input:\n{input}\n\n"
    "### Response:\n{output}"
)
# Prompt used when the input field is missing or only white space.
NO_INPUT_TEMPLATE = (
    "Below is an instruction that describes a task. Write a response that "
    "appropriately completes the request.\n\n"
    "### Instruction:\n{instruction}\n\n"
    "### Response:\n{output}"
)

_SLOT = re.compile(r"\{(instruction|input|output)\}")


def fill_template(template: str, values: dict) -> Column:
    """Concatenate the template's literal pieces with the given columns.

    The result is null when any inserted column is null, as ``concat`` is.
    """
    parts = []
    pos = 0
    for m in _SLOT.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos : m.start()]))
        parts.append(values[m.group(1)])
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts)


def render_prompt(
    instruction="instruction",
    input="input",
    output="output",
    with_input: str = WITH_INPUT_TEMPLATE,
    no_input: str = NO_INPUT_TEMPLATE,
) -> Column:
    """Render a record into prompt text.

    The with-input template is used when ``input`` holds a character outside
    Unicode white space, the no-input template otherwise (a null input
    included).  Null instruction or output gives null.
    """
    values = {"instruction": _col(instruction), "input": _col(input), "output": _col(output)}
    return F.when(has_word(values["input"]), fill_template(with_input, values)).otherwise(
        fill_template(no_input, values)
    )


def inference_prompt(instruction="instruction", input="input", **templates) -> Column:
    """The prompt a model completes: the template up to the response header."""
    return render_prompt(instruction, input, F.lit(""), **templates)


def training_text(text="text", end_marker: str = "<|eot_id|>") -> Column:
    """Rendered text followed directly by the tokenizer's end-of-sequence marker."""
    return F.concat(_col(text), F.lit(end_marker))
