"""Documents drawn for their likeness to a target, against plain Python. All texts are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from sftprep.llm import resampling

SCHEMA = "doc_id bigint, text string, score string, rank bigint, buckets int"


def features(text, longest=1):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), runs


def expected(docs, target, percent, least_words, longest, buckets=10_000, seed=2024):
    def bucket(f):
        return zlib.crc32(f.encode()) % buckets

    s = Counter(bucket(f) for _, text in docs for f in features(text, longest)[1])
    t = Counter(bucket(f) for text in target for f in features(text, longest)[1])
    gain = [
        math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
        for b in range(buckets)
    ]
    rows = []
    for i, text in docs:
        n_words, found = features(text, longest)
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(f)] for f in found)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append((i, len(found), weight, score, n_words >= least_words))
    order = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    drawn = order[: len(order) * percent // 100]
    ranks = [(*r[:4], n) for n, r in enumerate(drawn, 1)]
    rest = Counter(r[:4] for r in rows) - Counter(r[:4] for r in drawn)
    return ranks + [(*r, None) for r in rest.elements()]


def check(spark, docs, target, percent=30, least_words=3, longest=1):
    table = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in docs], SCHEMA)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = resampling.resample(table, wanted, percent, least_words=least_words, longest=longest)
    got = [tuple(r) for r in found.select("doc_id", "n_features", "weight", "score", "rank").collect()]
    assert sorted(got, key=str) == sorted(expected(docs, target, percent, least_words, longest), key=str)


def some_texts(n):
    rng = random.Random(5)
    words = ["tea", "Coffee", "ÄPFEL", "日本", "x9", "it's", "a_b", "milk", "jam"]
    return [rng.choice([" ", "\n", ", "]).join(rng.choices(words, k=rng.randint(0, 40))) for _ in range(n)]


def test_whole_result(spark):
    docs = list(enumerate(some_texts(600)))
    docs += [(1000, None), (1001, ""), (1002, "... !"), (1003, "word " * 50_000), (None, "tea milk jam tea")]
    # A third of all rows repeat one document.
    check(spark, docs + [(7, docs[7][1])] * 300, ["tea milk", "TEA jam jam", None, ""])


def test_longer_runs_and_small_tables(spark):
    docs = list(enumerate(some_texts(40)))
    check(spark, docs, some_texts(5), least_words=1, longest=3)
    check(spark, docs, [], percent=0)
    check(spark, docs, ["tea"], percent=100, least_words=0)
    check(spark, [], ["tea"])


def test_cut_over_many_rounds(spark):
    rng = random.Random(1)
    rows = [(rng.randint(0, 50), rng.randint(0, 10**9)) for _ in range(20_000)]
    table = spark.createDataFrame(rows, "a bigint, b bigint")
    rows.sort()
    for k in (1, 2, 9_999, 20_000):
        assert resampling.cut_key(table, ["a", "b"], k) == rows[k - 1]
