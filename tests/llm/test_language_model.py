"""Test the PPM model and the unigram baseline against reference implementations. The texts are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pytest

from forecourt.llm import likelihood, ppm, queries
from tests.llm.corpus import (
    make_document,
    in_fold,
    lower_ascii,
    edge_case_documents,
    random_text,
    split_words,
    write_corpus,
)

END_SYMBOL = 255


class ReferencePpm:
    """PPMC with update exclusion, trained byte by byte."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = defaultdict(Counter)
        for text in texts:
            for contexts, symbol in self.steps(text):
                for context in contexts:
                    self.counts[context][symbol] += 1
                    if self.counts[context][symbol] > 1:
                        break

    def steps(self, text):
        symbols = (
            b"\xfe" * self.order
            + " ".join(split_words(lower_ascii(text))).encode()
            + bytes([END_SYMBOL])
        )
        for pos in range(self.order, len(symbols)):
            yield (
                symbols[pos - depth : pos] for depth in range(self.order, -1, -1)
            ), symbols[pos]

    def probability(self, contexts, symbol):
        escape_prob, excluded = 1.0, set()
        for context in contexts:
            symbol_counts = {
                byte: count
                for byte, count in self.counts.get(context, {}).items()
                if byte not in excluded
            }
            if symbol in symbol_counts:
                return (
                    escape_prob
                    * symbol_counts[symbol]
                    / (sum(symbol_counts.values()) + len(symbol_counts))
                )
            if symbol_counts:
                escape_prob *= len(symbol_counts) / (
                    sum(symbol_counts.values()) + len(symbol_counts)
                )
                excluded.update(symbol_counts)
        return escape_prob / (256 - len(excluded))

    def log10p(self, text):
        return sum(math.log10(self.probability(*step)) for step in self.steps(text))


def assert_close(actual, expected):
    actual, expected = (
        sorted(map(tuple, rows), key=lambda row: str(row[0]))
        for rows in (actual.collect(), expected)
    )
    assert actual == [
        tuple(pytest.approx(x, rel=1e-9) if isinstance(x, float) else x for x in row)
        for row in expected
    ]


def test_reference_probabilities_sum_to_one():
    model = ReferencePpm(["abracadabra", "a bra"], 2)
    for contexts in ([b"ra", b"a", b""], [b"zz", b"z", b""]):
        assert sum(
            model.probability(contexts, symbol) for symbol in range(256)
        ) == pytest.approx(1)


def test_ppm_and_unigram_scores_match_reference(spark, tmp_path):
    rng = random.Random(0)
    rows = edge_case_documents() + [
        make_document(n, random_text(rng, n, "bb" if n % 9 == 0 else "aa"))
        for n in range(60)
    ]
    rows += [
        make_document(n, random_text(rng, 9, "cc"))
        for n in range(100, 120)
        if in_fold(n, 1, 5)
    ]
    training_texts = [text for doc_id, text, *_ in rows if not in_fold(doc_id, 1, 5)]
    model = ReferencePpm(training_texts, ppm.ORDER)
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_words(lower_ascii(text)), None]
    )
    total = counts.total()

    def build_expected_row(doc_id, text, *_):
        token_counts = [
            counts[token] for token in [*split_words(lower_ascii(text)), None]
        ]
        unigram_log10p = sum(
            math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        return (
            doc_id,
            in_fold(doc_id, 1, 5),
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
            unigram_log10p,
            model.log10p(text),
        )

    scores = queries.language_model_scores(spark, write_corpus(tmp_path, rows))
    assert_close(
        scores.drop("bits_per_byte"), [build_expected_row(*row) for row in rows]
    )


@pytest.mark.parametrize("order, training_rows", [(0, 20), (3, 20), (2, 0)])
def test_scores_match_reference_for_non_broadcast_keys(spark, order, training_rows):
    rng = random.Random(order)
    rows = [
        (doc_id, random_text(rng, 20, "aa" if doc_id < 25 else "bb"))
        for doc_id in range(30)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = ppm.train(docs.filter(f"doc_id < {training_rows}"), order)
    reference_model = ReferencePpm([text for _, text in rows[:training_rows]], order)
    scores = likelihood.score(docs, {"ppm": model}, frequent_keys=10).select(
        "doc_id", "ppm.log10p"
    )
    assert_close(
        scores, [(doc_id, reference_model.log10p(text)) for doc_id, text in rows]
    )
