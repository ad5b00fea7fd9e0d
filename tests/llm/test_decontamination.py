"""Test spaced-seed matching against brute-force alignment. The texts and the benchmark are synthetic."""

import random

import pytest

from forecourt.llm import decontamination, queries
from tests.llm.corpus import (
    make_document,
    edge_case_documents,
    random_text,
    write_corpus,
)
from tests.support import assert_same_rows


def reference_overlaps(doc_words, item_words):
    """Yield (document start, length, item start) for the span covered by each alignment's matching windows."""
    for diagonal in (
        range(-len(item_words), len(doc_words)) if len(item_words) >= 7 else ()
    ):
        matches = [
            i
            for i, word in enumerate(item_words)
            if 0 <= i + diagonal < len(doc_words) and doc_words[i + diagonal] == word
        ]
        windows = ([i for i in matches if start <= i < start + 13] for start in matches)
        if covered := [
            i
            for window in windows
            if len(window) >= min(11, len(item_words))
            for i in window
        ]:
            yield min(covered) + diagonal, max(covered) - min(covered) + 1, min(covered)


def test_overlaps_match_brute_force_alignment(spark, tmp_path):
    rng = random.Random(0)
    items = [
        (i, random_text(rng, num_words))
        for i, num_words in enumerate([5, 7, 9, 11, 12, 13, 20, 30, 45])
    ]
    rows = []
    for i in range(200):
        mutation_rate = rng.choice([0, 0.1, 0.2, 0.4])
        passage = [
            "other" if rng.random() < mutation_rate else word
            for word in rng.choice(items)[1].split()
        ]
        padding = [random_text(rng, rng.choice([0, 1, 15])) for _ in range(2)]
        rows.append(
            make_document(
                i, f" {' '.join(passage[rng.choice([0, 0, 3]) :])} ".join(padding)
            )
        )

    expected = [
        (doc_id, item_id, len(item.split()), *span)
        for doc_id, text, *_ in rows
        for item_id, item in items
        for span in reference_overlaps(text.split(), item.split())
    ]
    assert 40 < len(expected) < 160
    data_dir = write_corpus(tmp_path, rows, benchmark=items)
    tables = [
        queries.read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    ]
    assert_same_rows(decontamination.find_overlaps(*tables), expected)
    clean_ids = {row[:1] for row in rows} - {overlap[:1] for overlap in expected}
    assert_same_rows(
        decontamination.decontaminate(*tables).select("doc_id"), list(clean_ids)
    )


def test_ignores_case_and_punctuation_without_flagging_edge_cases(spark, tmp_path):
    rng = random.Random(1)
    item = random_text(rng, 20, "bb")
    chinese_item = "天地玄黄宇宙洪荒日月盈昃辰宿列张"
    first_half = " ".join(item.split()[:10])
    second_half = " ".join(item.split()[10:])
    contaminated = [
        make_document(1, "ka lo\n" + item.upper().replace(" ", "!!\n| ")),
        make_document(2, f"他说{chinese_item}。"),
    ]
    clean = [
        make_document(3, first_half),
        make_document(4, second_half),
        *edge_case_documents(),
    ]
    benchmark = [(8, item), (7, item), (None, chinese_item), (5, None), (6, "")]
    result = queries.benchmark_contamination(
        spark, write_corpus(tmp_path, contaminated + clean, benchmark=benchmark)
    )
    expected_flagged = [(1, True, 1, 7, 20), (2, True, 1, None, 16)]
    assert_same_rows(
        result, expected_flagged + [(row[0], False, 0, None, 0) for row in clean]
    )


def test_empty_benchmark_removes_no_documents(spark, tmp_path):
    data_dir = write_corpus(tmp_path, edge_case_documents())
    docs, benchmark = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    assert_same_rows(decontamination.decontaminate(docs, benchmark), docs)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        decontamination.SeedConfig(masks=("111111",))


def test_removes_only_contaminated_rows_when_many_items_share_a_passage(
    spark, tmp_path
):
    rng = random.Random(2)
    template = random_text(rng, 15, "bb")
    benchmark = [
        (item_id, f"{template} {random_text(rng, 10, 'bb')}") for item_id in range(300)
    ]
    clean = [make_document(doc_id, random_text(rng, 30)) for doc_id in (None, 1, 1000)]
    contaminated = [
        make_document(doc_id, f"{random_text(rng, 5)} {template}")
        for doc_id in (None, *range(300))
    ]
    data_dir = write_corpus(tmp_path, clean + contaminated, benchmark=benchmark)
    tables = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    assert_same_rows(
        decontamination.decontaminate(*tables).select(
            "doc_id", "text", "lang", "source"
        ),
        clean,
    )
