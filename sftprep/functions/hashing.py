"""Hash keys that place a row in a split independently of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sftprep.functions.text import _col
from sftprep.schema import FIELDS, SEED, SPLIT_WEIGHTS, SPLITS

_SPACE = float(2**32)


def hash_fraction_key(key, seed: int = SEED) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') as an unsigned 32-bit value."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def content_key(cols=FIELDS) -> Column:
    """md5 of each field, concatenated: equal examples get equal keys."""
    return F.concat(*[F.md5(_col(c)) for c in cols])


def thresholds(weights=SPLIT_WEIGHTS) -> list[float]:
    """Cumulative normalised weights scaled to 2^32, one per split."""
    if any(w < 0 for w in weights) or sum(weights) <= 0:
        raise ValueError("weights must be non-negative with a positive sum")
    total = float(sum(weights))
    out, acc = [], 0.0
    for w in weights:
        acc += w
        out.append(acc / total * _SPACE)
    return out


def split_by_hash(h: Column, weights=SPLIT_WEIGHTS, names=SPLITS) -> Column:
    """The first split whose cumulative threshold exceeds ``h``."""
    if len(weights) != len(names):
        raise ValueError("one weight per split name")
    bounds = thresholds(weights)
    # A missing key has no place: fail rather than let it fall into the last split.
    expr = F.when(h.isNull(), F.raise_error(F.lit("split key is null")).cast("string"))
    for name, bound in zip(names[:-1], bounds[:-1]):
        expr = expr.when(h.cast("double") < F.lit(bound), F.lit(name))
    return expr.otherwise(F.lit(names[-1]))
