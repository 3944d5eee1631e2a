from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from headway.scratch import materialize
from tests.llm.support import make_random_text
from tests.support import sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_handles_edge_case_rows(spark, table):
    rng = random.Random(19)
    first = make_random_text(rng, 60)
    second = make_random_text(rng, 60)
    long_text = make_random_text(rng, 30_000)
    rows = [
        (1, first, "xx"),
        (1, first, "xx"),
        (2, f"{first}!\n{second}", None),
        (3, first, "xx"),
        (4, first.upper(), "xx"),
        (5, "12 34", "xx"),
        (6, None, None),
        (7, "", "xx"),
        (None, long_text, "xx"),
    ]
    docs = table(
        [(*row, None, None, 1, 2) for row in rows],
        f"{DOCUMENTS_SCHEMA}, row int, ids int",
    )
    input_dtypes, doc_ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, "unused"))
        assert docs.dtypes == input_dtypes
        doc_ids_by_stage.append([doc_id for (doc_id,) in sorted_rows(docs, "doc_id")])
    assert doc_ids_by_stage == [
        [1, 1, 2, 3, 4, None],
        [1, 1, 2, 4, None],
        [1, 2, None],
        [1, 2, None],
    ]
    assert sorted_rows(docs.filter("doc_id = 2")) == [
        (2, second, "xx", None, len(second), 1, 2)
    ]
    encoded = sorted_rows(
        corpus_pipeline.encode_pieces(spark, docs, "unused"),
        "doc_id",
        "ids",
        "n_tokens",
    )
    assert [row[0] for row in encoded] == [1, 2, None] and all(
        len(ids) == count > 60 for _, ids, count in encoded
    )


def test_identify_language_does_not_drop_all_rows_of_unlabelled_corpus(spark, table):
    docs = table(
        [(1, "some words", None), (2, "12", None)],
        "doc_id long, text string, lang string",
    )
    assert sorted_rows(corpus_pipeline.identify_language(spark, docs, "unused")) == [
        (1, "some words", None)
    ]


def test_empty_input_produces_empty_output(spark, table, tmp_path):
    table([], DOCUMENTS_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_full_run_deduplicates_text_across_doc_ids(spark, tiny_dir):
    texts = dict(
        sorted_rows(
            spark.read.parquet(f"{tiny_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    doc_id_counts = Counter(
        doc_id
        for (doc_id,) in sorted_rows(corpus_pipeline.run(spark, tiny_dir), "doc_id")
    )
    assert len(doc_id_counts) > len(texts) / 2 and max(doc_id_counts.values()) <= 3
    assert len({texts[doc_id] for doc_id in doc_id_counts}) == len(doc_id_counts)


def test_restart_reruns_only_incomplete_and_stale_stages(
    spark, table, tmp_path, monkeypatch
):
    documents_path = str(tmp_path / "documents.parquet")
    stage_calls = []

    def keep_all(spark, docs, sf_dir):
        stage_calls.append("keep")
        return docs

    def flaky_encode(spark, docs, sf_dir):
        stage_calls.append("encode")
        if stage_calls.count("encode") == 1:
            raise ValueError("made-up failure")
        return docs

    def run() -> list[tuple]:
        return sorted_rows(
            corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")), "doc_id"
        )

    monkeypatch.setattr(corpus_pipeline, "encode_pieces", flaky_encode)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("keep", keep_all), ("encode", flaky_encode)]
    )
    table([(1, "one", "xx", "web", 3)], DOCUMENTS_SCHEMA).write.parquet(documents_path)
    with pytest.raises(ValueError, match="made-up failure"):
        run()
    assert run() == run() == [(1,)] and stage_calls == ["keep", "encode", "encode"]

    monkeypatch.setattr(corpus_pipeline, "model_digest", lambda: "another vocabulary")
    assert run() == [(1,)] and stage_calls[3:] == ["encode"]
    table([(2, "two", "xx", "web", 3)], DOCUMENTS_SCHEMA).write.parquet(
        documents_path, "append"
    )
    assert run() == [(1,), (2,)] and stage_calls[4:] == ["keep", "encode"]
