"""Tests for the quality rule cascade against reference implementations. Texts are synthetic."""

import random
import re
from collections import Counter

import duckdb
from pyspark.sql.functions import assert_true

from forecourt.llm import plain_sql, quality_rules, queries
from forecourt.llm.quality_rules import RULES, RuleEstimate, Rule
from tests.llm.corpus import (
    make_document,
    edge_case_documents,
    random_text,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows


def reference_quality_result(doc_id, text, *_):
    text, words = text or "", split_words(text)
    word_count = len(words)
    char_count = sum(map(len, words))
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(word_count - 7)]
    ngram_counts = Counter(ngrams)
    repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    symbol_count, repeated_lines = len(re.findall("[#*$%&|<>]", text)), len(
        lines
    ) - len(set(lines))
    fails_base_rules = word_count < 20 or 100 * repeated_words > 30 * word_count
    passes_all_rules = not fails_base_rules and all(
        [
            3 * word_count <= char_count <= 12 * word_count,
            10 * symbol_count <= word_count,
            5 * sum(map(str.isupper, text)) <= 2 * char_count,
            2 * repeated_lines <= len(lines),
            5 * sum(any(map(str.isalpha, word)) for word in words) >= 3 * word_count,
            10 * sum(map(str.__eq__, words, words[1:])) <= 3 * word_count,
        ]
    )
    return (
        doc_id,
        word_count,
        char_count,
        symbol_count,
        repeated_lines,
        repeated_words,
        fails_base_rules,
        passes_all_rules,
    )


def test_metrics_and_verdicts_match_reference_without_python_udfs(spark, tmp_path):
    rng = random.Random(0)
    rows = edge_case_documents() + [
        make_document(-1, "ka lo " * 50_000),
        make_document(-2, "x " * 8),
        make_document(-3, "x " * 9),
    ]
    for doc_id in range(800):
        noise_fragments = [
            random_text(rng, 9),
            "ka\r",
            " ",
            "#é*🙂|",
            "LOUD WORDS " * 4,
            "12345 678 " * 4,
            "ten " * 7,
        ]
        noise_rate = doc_id / 1000
        parts = [
            (
                rng.choice(noise_fragments)
                if rng.random() < noise_rate
                else random_text(rng, 5)
            )
            for _ in range(doc_id % 17)
        ]
        rows.append(
            make_document(
                doc_id, "".join(part + rng.choice(" \n\n\t") for part in parts)
            )
        )

    verdicts = queries.quality_verdicts(spark, write_corpus(tmp_path, rows))
    expected = [reference_quality_result(*row) for row in rows]
    assert min(Counter(row[-2:] for row in expected).values()) > 30
    assert_same_rows(verdicts, expected)
    assert not re.search(
        "Python|Arrow|Pandas", verdicts._jdf.queryExecution().executedPlan().toString()
    )


def test_sample_verdicts_match_plain_sql(spark, sample_root):
    data_dir = f"{sample_root}/sf0.01"
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(plain_sql.QUALITY_FILTER_SQL)
        verdicts = queries.quality_verdicts(spark, data_dir)
        assert verdicts.columns == expected.columns
        assert_same_rows(verdicts, expected.fetchall())


def test_rules_are_ordered_by_rejections_per_cost():
    estimates = [
        RuleEstimate(RULES[0], 10, 0.0),
        RuleEstimate(RULES[1], 1000, 0.9),
        RuleEstimate(RULES[2], 10, 0.1),
    ]
    assert quality_rules.order_rules(estimates) == [RULES[2], RULES[1], RULES[0]]


def test_estimates_cost_and_selectivity_from_sample(spark):
    rng = random.Random(1)
    docs = spark.createDataFrame(
        [(random_text(rng, 20_000 if i % 4 else 5),) for i in range(20)], "text string"
    )
    too_short, repeated_passages = quality_rules.estimate(
        docs.coalesce(1), quality_rules.BASE_RULES
    )
    assert (too_short.rejection_rate, repeated_passages.rejection_rate) == (0.25, 0)
    assert 0 < too_short.nanoseconds < repeated_passages.nanoseconds


def test_rejection_short_circuits_later_rules(spark, tmp_path, monkeypatch):
    asserting_rule = Rule(
        "trap",
        ("n_words",),
        lambda word_count: assert_true(word_count >= 20).isNotNull(),
    )
    monkeypatch.setattr(
        quality_rules,
        "estimate",
        lambda *_: [
            RuleEstimate(asserting_rule, 1, 0.1),
            RuleEstimate(RULES[0], 1, 0.5),
        ],
    )
    docs = queries.read_table(
        spark,
        write_corpus(tmp_path, [make_document(1, "ka"), make_document(2, "ka " * 20)]),
        "documents",
    )
    assert_same_rows(
        quality_rules.evaluate_rules(docs), [(1, "too_short", False), (2, None, True)]
    )
    assert_same_rows(quality_rules.filter_documents(docs), docs.where("doc_id = 2"))
