"""The digests and sizes that the stored-table jobs return, against plain Python over whole texts."""

import hashlib
import re
import zlib
from collections import Counter

import pytest

from sftprep.llm import jobs
from tests.compare import data_dir

SPACES = " \t\n\x0b\x0c\r"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark):
    return {r.doc_id: r.text or "" for r in jobs.documents(spark, data_dir("odd"), "doc_id", "text").collect()}


def test_digests_of_normalised_texts(spark, texts):
    found = {r.doc_id: r.text_sha256 for r in jobs.exact_duplicates(spark, data_dir("odd")).collect()}
    assert found == {i: sha(re.sub(r"[ \t-\r]+", " ", text)) for i, text in texts.items()}


def test_digests_of_texts_without_repeated_lines(spark, texts):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACES))

    seen = Counter(k for text in texts.values() for k in {key(line) for line in text.split("\n")})
    found = {r.doc_id: r.kept_sha256 for r in jobs.repeated_line_removal(spark, data_dir("odd")).collect()}
    assert found == {
        i: sha("\n".join(line for line in text.split("\n") if not key(line) or seen[key(line)] < 10)) for i, text in texts.items()
    }


def test_sizes_and_checksums_of_sharded_texts(spark, texts):
    rows = jobs.document_shards(spark, data_dir("odd")).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        i: (len(text.encode()) + 8, zlib.crc32(text.encode())) for i, text in texts.items()
    }
    load = Counter()
    for r in rows:
        load[r.shard] += r.size
    assert len(load) == 24 and max(load.values()) <= max(1.1 * sum(load.values()) / 24, max(r.size for r in rows))
