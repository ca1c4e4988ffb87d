"""Spark-native preparation of instruction-tuning datasets.

Records with ``instruction``, ``input`` and ``output`` text are cleaned,
measured in words, filtered by response length, rendered into prompt text,
profiled, tokenized and split into train, validation and test sets.  Every
step is a ``Column`` or ``DataFrame`` function that composes with
``DataFrame.transform``; only the sinks and the batch job run actions.
"""

import sys

from pyspark import cloudpickle

from sftprep.schema import (
    END_MARKER,
    FIELDS,
    LENGTHS,
    MAX_OUTPUT_WORDS,
    MAX_SEQ_LEN,
    OUTPUT_COLUMNS,
    SEED,
    SPLIT_WEIGHTS,
    SPLITS,
)

__all__ = [
    "END_MARKER",
    "FIELDS",
    "LENGTHS",
    "MAX_OUTPUT_WORDS",
    "MAX_SEQ_LEN",
    "OUTPUT_COLUMNS",
    "SEED",
    "SPLIT_WEIGHTS",
    "SPLITS",
]

# Python functions that run in tasks (Pandas UDFs) are shipped by value, so
# executors need only pandas and numpy, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
