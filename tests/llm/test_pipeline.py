"""Tests for each pipeline stage and for empty input tables. All texts and secrets are synthetic."""

import random

import pytest

import corpus_pipeline
from forecourt.llm import queries
from forecourt.sources.scratch import materialize
from tests.llm.corpus import (
    make_document,
    edge_case_documents,
    random_text,
    write_corpus,
)
from tests.support import assert_same_rows

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    benchmark_text = random_text(rng, 30)
    original = random_text(rng, 3000)
    rows = [make_document(doc_id, random_text(rng, 50)) for doc_id in range(20)] + [
        make_document(20, "1234 !!"),
        make_document(21, "αβγ δεζ", None),
        make_document(22, original),
        make_document(23, original.upper()),
        make_document(24, f"{original} ka"),
        make_document(25, f"{random_text(rng, 40)} {benchmark_text}"),
        make_document(26, "ka lo password=madeup123 mi"),
    ]
    data_dir = write_corpus(tmp_path, rows, benchmark=[(1, benchmark_text)])
    docs = queries.read_table(spark, data_dir, "documents")
    schema, remaining_ids = docs.schema, set(range(27))
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{20, 21}, {23, 24}, {25}, set()]
    ):
        docs, remaining_ids = (
            materialize(stage(spark, docs, data_dir)),
            remaining_ids - dropped_ids,
        )
        assert docs.schema == schema
        assert_same_rows(docs.select("doc_id"), [(doc_id,) for doc_id in remaining_ids])
    assert_same_rows(
        docs.filter("doc_id = 26").select("text", "n_chars"),
        [("ka lo [REDACTED] mi", 19)],
    )
    assert_same_rows(
        corpus_pipeline.run(spark, data_dir),
        STAGES["best_fit_packing"](spark, docs, data_dir),
    )


def test_run_stops_after_named_stage(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        [make_document(1, "ka lo"), make_document(2, "ka lo"), make_document(3, "42")],
    )
    assert_same_rows(
        corpus_pipeline.run(spark, data_dir, until="language_id").select("doc_id"),
        [(1,), (2,)],
    )
    with pytest.raises(ValueError, match="no stage"):
        corpus_pipeline.run(spark, data_dir, until="language")


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("language_id", [9000, 9001, 9002, 9004]),
        ("simhash_near_dedup", [9001, 9002, 9008]),
        ("benchmark_decontamination", []),
        ("secret_scans", []),
    ],
)
def test_stages_leave_retained_edge_case_rows_unchanged(spark, tmp_path, name, dropped):
    data_dir = write_corpus(
        tmp_path,
        edge_case_documents(),
        benchmark=[(1, "one two three four five six seven eight")],
    )
    docs = queries.read_table(spark, data_dir, "documents")
    assert_same_rows(
        STAGES[name](spark, docs, data_dir),
        [row for row in docs.collect() if row.doc_id not in dropped],
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.simhash_groups,
        queries.benchmark_contamination,
        queries.packed_pieces,
        queries.toxicity_scores,
        queries.language_model_scores,
        queries.shuffled_shards,
        queries.quality_scores,
        queries.language_predictions,
        queries.secret_findings,
        queries.quality_verdicts,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
