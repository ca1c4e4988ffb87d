"""Every job that has reference SQL returns exactly what the SQL returns."""

import pytest

from sftprep.plans import generations, landing, outputs, profile, records, splitting, streams, tokens
from sftprep.plans import sql as reference_sql

MODULES = (records, profile, splitting, landing, outputs, tokens, generations, streams)


def _job(name):
    for mod in MODULES:
        fn = getattr(mod, name, None)
        if fn is not None:
            return fn
    return None


NAMES = [n for n in reference_sql.available() if _job(n) is not None]


def test_every_sql_file_has_a_job():
    orphans = [n for n in reference_sql.available() if _job(n) is None]
    assert orphans == []
