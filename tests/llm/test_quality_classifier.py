"""Tests for co-training on a small labelled set plus unlabelled documents. Texts and labels are synthetic."""

import random

from forecourt.llm import quality_classifier, queries
from forecourt.llm.quality_classifier import CoTrainingConfig
from tests.llm.corpus import (
    make_document,
    in_fold,
    edge_case_documents,
    random_text,
    write_corpus,
)
from tests.support import assert_same_rows


def test_accuracy_and_calibration_on_held_out_sample(spark, sample_root):
    data_dir = f"{sample_root}/sf0.1"
    labelled = queries.quality_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    brier_exprs = (
        f"avg(pow({column} - quality, 2))"
        for column in ("score", "content_score", "metadata_score")
    )
    accuracy, *brier_scores = (
        labelled.filter("held_out")
        .selectExpr("avg(int(int(kept) = quality))", *brier_exprs)
        .first()
    )
    assert accuracy > 0.98 and max(brier_scores) < 0.02


def test_co_training_generalizes_metadata_view_to_unlabelled_sources(spark, tmp_path):
    """Low- and high-quality texts differ only in their letters, and only the two old sources are labelled."""
    rng = random.Random(0)
    corruption_table = str.maketrans("kalomi", "zuvybe")
    sources = ["old bad", "old good", "new bad", "new good"]
    rows = []
    for doc_id in range(800):
        text = random_text(rng, 80)
        rows.append(
            make_document(
                doc_id,
                text if doc_id % 2 else text.translate(corruption_table),
                source=sources[doc_id % 4],
            )
        )
    data_dir = write_corpus(
        tmp_path,
        rows,
        [(doc_id, doc_id % 2, 0) for doc_id in range(800) if doc_id % 4 < 2],
    )
    docs, labels = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )

    def compute_metadata_mae(exchanges):
        scores = quality_classifier.classify(
            docs, labels, ["source"], CoTrainingConfig(exchanges=exchanges)
        )
        return (
            scores.filter("doc_id % 4 >= 2")
            .selectExpr("avg(abs(metadata_score - doc_id % 2))")
            .first()[0]
        )

    assert compute_metadata_mae(exchanges=0) > 0.3
    assert compute_metadata_mae(exchanges=1) < 0.1


def test_scores_edge_case_rows_and_ignores_held_out_labels(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        make_document(n, random_text(rng, 50).replace(" ", " " if n % 3 else "### "))
        for n in range(150)
    ]
    labels = [(n, int((n % 3 > 0) != in_fold(n, 0, 5)), 0) for n in range(150)]
    labels += [
        (9000, 0, None),
        (9008, 1, 0),
        (9008, 1, 0),
        (9001, None, 0),
        (None, 1, 0),
        (12345, 1, 0),
    ]
    rows += edge_case_documents()
    scores = queries.quality_scores(
        spark, write_corpus(tmp_path, rows, labels)
    ).collect()
    assert_same_rows(
        [(row.doc_id, 0 <= row.score <= 1) for row in scores],
        [(row[0], True) for row in rows],
    )
    assert all(
        row.kept == (row.doc_id % 3 > 0) for row in scores if row.doc_id in range(150)
    )


def test_single_class_labels_keep_all_documents(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        [make_document(1, "ka"), make_document(2, None)],
        [(1, 1, 0), (2, 1, 0)],
    )
    assert_same_rows(
        queries.quality_scores(spark, data_dir).select("score", "kept"),
        [(0.5, True)] * 2,
    )
