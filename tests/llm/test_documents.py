"""Operators on documents against plain Python, on small rows that hold every oddity. All texts are made up."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sftprep.llm import (
    exact_copies, languages, mixture, near_texts, personal_data, repeated_lines, subwords, token_counts, toxicity,
)
from sftprep.llm.words import count_words
from sftprep.session import work_dir

SCHEMA = "doc_id bigint, text string, source string, kept string, size bigint, band int"
SPACES = " \t\n\x0b\x0c\r"


def table(spark, texts, sources=None):
    """Documents numbered from 1, with columns whose names the operators use themselves."""
    rows = [(i, t, sources[i - 1] if sources else "a", "x", None, 7) for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


ODD = [None, "", " ", "\n", "a  b", "a\tb", "a b", "ä" * 3, "word " * 30_000, "one\n\ntwo\n", "one\n\ntwo\n", "日本 語"]


def test_exact_copies_over_two_batches(spark):
    path = work_dir(spark, "test_index")
    index = exact_copies.open_index(spark, path, buckets=4)
    first = by_id(exact_copies.deduplicate(table(spark, ODD), index))
    groups = defaultdict(list)
    for i, text in enumerate(ODD, 1):
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(i)
    for text, ids in groups.items():
        for i in ids:
            assert (first[i]["keep_id"], first[i]["group_size"], first[i]["kept"]) == (ids[0], len(ids), i == ids[0])
            assert bytes(first[i]["digest"]).hex() == hashlib.sha256(text.encode()).hexdigest()
    # A later session finds the index by its folder alone.
    exact_copies.close_index(spark, index)
    assert not spark.catalog.tableExists(index)
    assert exact_copies.open_index(spark.newSession(), path, buckets=4) == index
    later = table(spark, ["a b", "new", "new"]).withColumn("doc_id", F.col("doc_id") + 100)
    second = by_id(exact_copies.deduplicate(later, index))
    assert [(second[i]["keep_id"], second[i]["kept"]) for i in (101, 102, 103)] == [(5, False), (102, True), (102, False)]
    assert exact_copies.deduplicate(table(spark, []), index).count() == 0


def test_repeated_lines(spark):
    texts = ODD + [f"Menu \n{i}\n\tMENU\nÄ" for i in range(3)] + ["menu", "ä\nmenu"] + ["twice\ntwice"] * 2
    found = by_id(repeated_lines.drop_repeated_lines(table(spark, texts), min_documents=4))
    low = str.maketrans(repeated_lines.UPPER, repeated_lines.LOWER)
    keys = [[line.strip(SPACES).translate(low) for line in (t or "").split("\n")] for t in texts]
    seen = Counter(key for doc in keys for key in set(doc))
    for i, (text, doc) in enumerate(zip(texts, keys), 1):
        lines = (text or "").split("\n")
        stay = [line for line, key in zip(lines, doc) if not key or seen[key] < 4]
        row = found[i]
        assert (row["text"], row["n_lines"], row["n_dropped"]) == ("\n".join(stay), len(lines), len(lines) - len(stay))
        assert row["kept"] == "x"


def test_repeated_rows_and_missing_ids_keep_their_lines(spark):
    rows = [(None, "same\nown", "a", "x", 1, 1)] * 3 + [(1, "other", "a", "x", 1, 1)]
    found = repeated_lines.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA), min_documents=4).collect()
    assert sorted(r["text"] for r in found) == ["other"] + ["same\nown"] * 3


def test_mixture_meets_its_targets(spark):
    sources = [None, "a", "b", "b", "c", "c", "c", "b", "a", "c", "c", "empty"] + ["c"] * 40
    texts = ODD[:-1] + [""] + ["five words are in here"] * 40
    docs = table(spark, texts, sources).withColumn("size", count_words(F.col("text")))
    mixed = mixture.mix_sources(docs, mixture.cycled_weights(docs, (5.0, 2.0, 1.0)))
    rows = mixed.collect()
    assert len(rows) == len(texts)
    taken, size, target = Counter(), Counter(), {}
    for r in rows:
        assert r["size"] == len(re.findall(r"[^ \t-\r]+", texts[r["doc_id"] - 1] or ""))
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        size[r["source"]] += r["size"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) < 1 and target[s] <= 3 * size[s] for s in target)
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert sorted(map(str, rows)) == sorted(map(str, mixed.collect()))

    words = Counter()
    for r in mixture.take_mixture(mixed).collect():
        words[r["source"]] += len((r["text"] or "").split())
        assert texts[r["doc_id"] - 1].startswith(r["text"])
    assert words == +taken


def test_shares_beyond_a_limit_go_to_the_others(spark):
    rows = [("a", False, 10, 5.0), ("b", False, 1000, 2.0), ("c", False, 1000, 1.0), ("", True, 0, 5.0)]
    sizes = spark.createDataFrame(rows, "_mix_source string, _mix_missing boolean, source_size bigint, weight double")
    found = {r["_mix_source"]: r["target"] for r in mixture.source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 30, "b": 1980 * 2 / 3, "c": 1980 / 3, "": 0})


# Made-up addresses and numbers.
PERSONAL = [
    "mail a.b@c.de, x@y@z.org _q@r.s.t. a@b", "a@b._x@y.zz a@b.c_x@y.zz", "1.2.3.4.5.6.7.8 300.1.1.1 01.002.3.255",
    "4111 1111 1111 1111 and 4111-1111-1111-1112", "+49 (30) 1234-5678 ++1 234 +1 2", "é 4111111111111111@x.com",
    "+1 (555) 555-2485", "1" * 5000, "a" * 5000 + "@", "9 " * 3000, "a@b" + ".c" * 20_000,
]
BASE = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
]


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return {
        "email": True, "ip": kind != "ip" or all(int(p) < 256 for p in value.split(".")), "phone": 9 <= len(digits) <= 15,
        "card": 12 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0,
    }[kind]


def test_strict_personal_data_equals_plain_patterns(spark):
    texts = PERSONAL + ODD
    found = by_id(personal_data.find_personal_data(table(spark, texts)))
    for i, text in enumerate(texts, 1):
        want = [(m.start(), order, m.end(), kind, m[0]) for order, (kind, pattern) in enumerate(BASE)
                for m in re.finditer(pattern, text or "") if valid(kind, m[0])]
        got = [(s["start"], s["end"], s["kind"], s["value"]) for s in found[i]["spans"] if s["strict"]]
        assert got == [(a, e, k, v) for a, _, e, k, v in sorted(want)]


def test_votes_separate_personal_data():
    counts = {(True, 1, 1, 1): 50, (True, -1, -1, 0): 80, (False, 1, 1, 1): 5, (False, 1, 0, -1): 9, (False, -1, 0, 0): 9}
    odds = personal_data.vote_log_odds(counts)
    assert set(odds) == {(1, 1, 1), (1, 0, -1), (-1, 0, 0)}
    assert odds[1, 1, 1] > 3 and odds[1, 0, -1] < 1 and odds[-1, 0, 0] < -1
    assert personal_data.vote_log_odds({}) == {}


# Made-up loose matches, and whether they are personal data.
LOOSE = {
    "write to jane.doe [at] example [dot] com soon": "jane.doe [at] example [dot] com",
    "jane.doe (at) example.com": "jane.doe (at) example.com",
    "call 555-123-4567": "555-123-4567",
    "phone (555) 555-2485 today": "(555) 555-2485",
    "order 555-123-4567 shipped": None,
    "invoice 212-555-0199": None,
    "meet me (at) noon.today1": None,
    "part 12345 1234 12345": None,
    "nothing here": None,
}


@pytest.mark.parametrize("n", [0, 200])
def test_loose_matches_are_judged_beside_strict_ones(spark, n):
    sure = [f"user{i}@mail{i}.org" for i in range(n)] + [f"call +1 (555) 555-{1000 + i}" for i in range(n)]
    found = by_id(personal_data.find_personal_data(table(spark, list(LOOSE) + sure)))
    got = [[s["value"] for s in found[i]["spans"]] for i in range(1, len(LOOSE) + 1)]
    assert got == [[value] if value else [] for value in LOOSE.values()]


def test_near_duplicate_texts(spark):
    words = [f"w{i}" for i in range(300)]
    base = " ".join(words)
    many = [" ".join(words[:k] + ["x"] + words[k + 1 :]) for k in range(0, 300, 10)]
    texts = ODD + [base, base + "  ", base.replace(" ", "\n"), " ".join(words[:200])] + many + ["a b c d", "a b c e"]
    found = by_id(near_texts.near_duplicate_texts(table(spark, texts)))
    grams = []
    for text in texts:
        w = re.findall(r"[^ \t-\r]+", text or "")
        grams.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = defaultdict(set)
    for a in range(len(texts)):
        for b in range(a):
            if grams[a] and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b]):
                links[a].add(b)
                links[b].add(a)
    for i in range(len(texts)):
        reached, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo += new
        row = found[i + 1]
        assert (row["n_links"], row["group_id"], row["kept"]) == (len(links[i]), min(reached) + 1, i == min(reached))
    assert near_texts.near_duplicate_texts(table(spark, [])).count() == 0


def test_bands_reach_the_recall():
    bands, rows = near_texts.choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and 1 - (1 - 0.4**rows) ** bands <= 0.2


@pytest.fixture(scope="module")
def tokenizers_folder():
    return os.environ["TOKENIZER_DIR"]


STRANGE = ODD + [
    "don't !'s x's  y　　z", "  lead and trail  ", "<|endoftext|> a <|endoftext|>b", "zqxjzqxj" * 50, "a\r\n\r\n b",
    "€1,000.00 -- ½ x²", "🙂🙃 a🙂b", "<s> <0x0A> ▁▁x", "\x00\x01", "tabs\t\tand  two",
]


def test_subwords_equal_the_library_and_decode_back(spark, tokenizers_folder):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers_folder, "byte_bpe_50k.json")
    library, vocabulary = Tokenizer.from_file(path), subwords.read_vocabulary(path)
    coded = table(spark, STRANGE).select("doc_id", subwords.encode(F.col("text"), vocabulary).alias("ids"))
    found = by_id(coded.withColumn("back", subwords.decode(F.col("ids"), vocabulary)))
    checked = table(spark, STRANGE).select("doc_id", subwords.encode_and_check(F.col("text"), vocabulary).alias("c"))
    assert {i: (r["c"]["input_ids"], r["c"]["intact"]) for i, r in by_id(checked).items()} == {
        i: (r["ids"], True) for i, r in found.items()
    }
    for i, text in enumerate(STRANGE, 1):
        assert found[i]["ids"] == library.encode(text or "", add_special_tokens=False).ids
        assert found[i]["back"] == (text or "")


def test_decoding_broken_and_unknown_ids(spark, tokenizers_folder):
    vocabulary = subwords.read_vocabulary(os.path.join(tokenizers_folder, "byte_bpe_50k.json"))
    half = vocabulary.tokens.index("é".encode()[:1])
    rows = spark.createDataFrame([(1, None), (2, []), (3, [half]), (4, [-1, 10**6])], "doc_id int, ids array<int>")
    found = by_id(rows.withColumn("text", subwords.decode(F.col("ids"), vocabulary)))
    assert [found[i]["text"] for i in (1, 2, 3, 4)] == ["", "", "�", ""]


@pytest.mark.parametrize("spells_bytes", [True, False])
def test_unigram_counts_equal_the_library(spark, tokenizers_folder, spells_bytes):
    from tokenizers import Tokenizer, models

    pieces = token_counts.read_pieces(os.path.join(tokenizers_folder, "piece_bpe_32k.model"))
    if not spells_bytes:
        # Equal scores, so that ties decide.
        scores = {"<unk>": -9.0, "▁": -1.0, "a": -1.0, "b": -1.0, "ab": -2.0, "ba": -2.0, "▁a": -2.0, "aba": -3.0, "?": -9.0}
        pieces = token_counts.Pieces(scores, False)
    library = Tokenizer(models.Unigram(list(pieces.scores.items()), 0, spells_bytes))
    texts = [t for t in STRANGE if not t or len(t) < 1000] + ["abab baba", "ababa", "a?xyb", "bxab"]
    found = by_id(table(spark, texts).select("doc_id", token_counts.count_tokens(F.col("text"), pieces).alias("n")))
    for i, text in enumerate(texts, 1):
        whole = "▁" + (text or "").replace(" ", "▁")
        assert found[i]["n"] == (len(library.encode(whole, add_special_tokens=False).ids) if text else 0), text


def test_words_are_counted_once_for_many_batches(monkeypatch):
    counted = []

    def count(word):
        counted.append(word)
        return len(word)

    def totals():
        batches = iter([pa.array(["ab c", None] * 1500), pa.array(["c ab", ""])])
        return [n for found in token_counts.count_in_batches(batches, re.compile("▁[^▁]*"), count) for n in found.to_pylist()]

    assert totals() == [5, 0] * 1501
    assert sorted(counted) == ["▁ab", "▁c"]
    monkeypatch.setattr(token_counts, "REMEMBERED", 4)
    assert totals() == [5, 0] * 1501


# A few made-up sentences of each language.
SPOKEN = {
    "en": "the house and the garden were there when they thought of this with that other thing",
    "de": "das haus und der garten waren nicht dort als sie über diese schöne zeit nachgedacht haben",
    "fr": "la maison et le jardin étaient là quand ils ont pensé à cette chose avec les autres",
    "es": "la casa y el jardín estaban allí cuando ellos pensaron en aquella cosa con los otros niños",
}


def test_languages(spark):
    rows, i = [], 0
    for lang, text in SPOKEN.items():
        words = text.split()
        for k in range(40):
            i += 1
            rows.append((i, " ".join(words[(k * 3 + j * 5) % len(words)] for j in range(8)), lang))
    docs = spark.createDataFrame(rows + [(500, None, "en"), (501, "12 !?", None), (None, "the", "en")],
                                 "doc_id bigint, text string, lang string")
    model = languages.train_languages(docs.where("doc_id % 4 != 2 OR doc_id >= 500"))
    found = docs.select("doc_id", "lang", languages.language_of(F.col("text"), model).alias("l")).collect()
    unseen = [r["l"]["lang"] == r["lang"] for r in found if r["doc_id"] and r["doc_id"] % 4 == 2 and r["doc_id"] < 500]
    assert sum(unseen) >= 0.9 * len(unseen)
    assert all(0 <= r["l"]["score"] <= 1 for r in found)
    assert {r["l"]["lang"] for r in found if r["doc_id"] in (500, 501)} == {"und"}
    assert languages.train_languages(docs.where("false")) is None
    assert docs.select(languages.language_of(F.col("text"), None)["lang"]).distinct().collect()[0][0] == "und"


def test_features_offered_to_the_toxicity_models(spark):
    random = np.random.default_rng(1)
    labels, fold = random.integers(0, 2, (90, 2)), random.integers(0, 3, 90)
    features = [np.unique(random.integers(0, 40, 12)) * 0x0765432101234567 for _ in labels]
    features = [np.append(f, 77 + y[0]).astype(np.int64) for f, y in zip(features, labels)]
    sample = spark.createDataFrame(
        [(int(f), y.tolist(), x.tolist()) for f, y, x in zip(fold, labels, features)], "fold int, labels array<int>, features array<bigint>"
    )
    want = set()
    for category, unseen in [(0, None), (1, None), (0, 0), (0, 1), (0, 2)]:
        learned = np.flatnonzero(fold != unseen) if unseen is not None else np.arange(90)
        row = np.repeat(np.arange(len(learned)), [len(features[i]) for i in learned])
        feature = np.concatenate([features[i] for i in learned]).view(np.uint64)
        want |= set(toxicity.telling_features(row, feature, labels[learned, category].astype(float), 5).view(np.int64).tolist())
    found = toxicity.offered_features(sample, 2, 5)
    assert len(found) == len(set(found)) and set(found) == want and {77, 78} <= want


def test_mixture_spreads_rows_without_id(spark):
    docs = spark.range(3000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("a").alias("source"),
                                    F.lit(2).alias("size"), F.col("id").alias("text_key"))
    weights = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    mixed = mixture.mix_sources(docs, weights, id_cols=("doc_id", "text_key"), max_epochs=1)
    assert mixed.select(F.sum("taken")).first()[0] == 6000
    assert "range" not in " ".join(mixed.columns) and mixed.count() == 3000


def test_toxicity(spark):
    # "grr" words stand for insults.
    texts = [" ".join(f"w{(i * 7 + j * j) % 50}" for j in range(40)) + (f" Grrr{i % 9}!" if i % 4 == 0 else "") for i in range(400)]
    docs = table(spark, texts + [None, "", "long " * 30_000 + "grrr77"])
    labels = spark.createDataFrame(
        [(i, int(i % 3 > 0), int((i - 1) % 4 == 0)) for i in range(1, 301)] + [(1000, 1, 1), (301, None, 1)],
        "doc_id bigint, quality int, toxic int",
    )
    chain = toxicity.train_toxicity(docs, labels, ("quality", "toxic"))
    assert [link.category for link in chain] == ["quality", "toxic"] and len(chain[1].earlier) == 1
    found = by_id(toxicity.judge(docs, chain))
    assert all(found[i]["is_toxic"] == ((i - 1) % 4 == 0) for i in range(1, 401))
    assert [found[i]["is_toxic"] for i in (401, 402, 403)] == [False, False, True]
    assert toxicity.train_toxicity(docs, labels.where("toxic = 0"), ("quality", "toxic")) == []
    assert not toxicity.judge(docs, []).where("is_toxic").count()
