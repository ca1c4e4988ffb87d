"""What each stage of the corpus pipeline keeps."""

from collections import Counter

import corpus_pipeline as pipeline
from sftprep.llm import jobs
from sftprep.sources.tables import read_table
from tests.compare import data_dir

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def docs_of(spark, rows):
    return spark.createDataFrame([(i, text, "en", source, len(text or "")) for i, text, source in rows], SCHEMA)


def words(start, n=60):
    return " ".join(f"w{k}" for k in range(start, start + n))


def test_toxic_documents_go(spark):
    root = data_dir("sf0.001")
    docs = read_table(spark, root, "documents")
    rejected = {r.doc_id for r in jobs.document_toxicity(spark, root).where("is_toxic").collect()}
    kept = pipeline.remove_toxic(spark, docs, root)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(r.doc_id for r in docs.collect() if r.doc_id not in rejected)


def test_lines_of_ten_documents_go_and_lengths_follow(spark):
    rows = [(i, f"own {i}\n Shared LINE ", "a") for i in range(10)] + [(10, None, "a"), (11, "shared line", None)]
    found = {r.doc_id: (r.text, r.n_chars) for r in pipeline.remove_repeated_lines(spark, docs_of(spark, rows), "").collect()}
    assert found == {i: (f"own {i}", 5) for i in range(10)} | {10: ("", 0), 11: ("", 0)}


def test_one_document_of_each_group_stays_and_no_text_is_lost(spark):
    rows = [
        (1, words(0), "a"), (2, words(0) + " end", "a"), (3, words(100), "b"),
        # Different texts under one id: one is new, one is a near copy of document 1, one repeats a row.
        (4, words(200), "a"), (4, words(300), "a"), (4, "start " + words(0), "b"), (4, words(200), "a"),
        (5, None, "a"), (6, "", None), (None, words(100), "a"), (None, None, None),
    ]
    kept = pipeline.remove_near_duplicates(spark, docs_of(spark, rows), "")
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(
        [(1, words(0)), (3, words(100)), (4, words(200)), (4, words(300)), (5, None), (6, ""), (None, words(100)), (None, None)]
    )


def test_mixture_and_tokens(spark):
    rows = [(i, words(i, 20), "abc"[i % 3]) for i in range(60)] + [(None, words(7, 20), None), (99, None, "a"), (98, " ", "b")]
    mixed = pipeline.mix_sources(spark, docs_of(spark, rows), "")
    taken = Counter()
    for r in mixed.collect():
        assert any(r.doc_id == i and text.startswith(r.text) for i, text, _ in rows if text) and r.n_chars == len(r.text)
        taken[r.source] += len(r.text.split())
    # 1,220 words in all; weights 5, 2, 1 and 5 again, of which the last source can give 60 at most.
    assert taken == {"a": 725, "b": 290, "c": 145, None: 60}
    coded = pipeline.encode(spark, mixed, "").collect()
    assert len(coded) == mixed.count() and all(r.intact and r.n_tokens == len(r.input_ids) > 0 for r in coded)
