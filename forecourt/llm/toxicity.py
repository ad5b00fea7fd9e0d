"""Toxicity scoring based on clauses matched by a weighted finite-state grammar; see `toxicity_grammar`.

A match's weight is its word's strength times the weights on its arc. Weights are summed per clause or document, and a
sum w scores 1 - exp(-w): the probability that at least one match is actually abusive.

Labelled documents extend the insult vocabulary, in any language, and tune the grammar weights.
"""

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    desc,
    exp,
    explode,
    expm1,
    inline_outer,
    lit,
    log,
    map_from_arrays,
    size,
    sort_array,
    when,
)

from forecourt.llm import toxicity_grammar as grammar
from forecourt.llm.batches import map_texts, make_text_udf
from forecourt.llm.bounded import label_sample
from forecourt.llm.words import Words, combine_hashes, hash_strings, factorize_hashes
from forecourt.sources.scratch import materialize

MAX_EXAMPLES = 50_000
MAX_INSULTS = 20_000

_MIN_TOXIC_RATIO = 0.8
_MIN_STRENGTH = 0.1
_FITTING_STEPS = 60
_MARKS = "".join(grammar.MARKS.values())
_MATCHES_SCHEMA = "matches array<struct<start: long, end: long, pattern: array<string>, strength: double>>"


class ToxicityModel(NamedTuple):
    """Model parameters: the strength of each insult (0 to 1) and the grammar weights."""

    insults: dict[str, float]
    weights: dict[str, float]


UNTRAINED_MODEL = ToxicityModel(
    dict.fromkeys(grammar.VOCABULARY[grammar.INSULT].split(), 1.0),
    grammar.PRIOR_WEIGHTS,
)


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_insults: int = MAX_INSULTS,
) -> ToxicityModel:
    """Fit a model on up to `max_examples` documents whose `toxic` label is 0 or 1.

    Learns at most `max_insults` words. Returns `UNTRAINED_MODEL` unless both classes are present.
    """
    examples = materialize(
        docs.select("doc_id", "text").join(
            label_sample(labels, "toxic", max_examples), "doc_id"
        )
    )
    base_rate = examples.agg(avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return UNTRAINED_MODEL
    insults = _learn_insults(examples, base_rate, max_insults)
    return ToxicityModel(insults, _fit_weights(examples, insults))


def score(docs: DataFrame, model: ToxicityModel = UNTRAINED_MODEL) -> DataFrame:
    """Return each row's `doc_id`, toxicity `score` (0 to 1) and number of matched clauses (`n_clauses`).

    Texts with no match, including null and empty ones, get the background score. Texts are not truncated. Duplicate
    rows and null ids each get their own result. Other columns are ignored; empty input gives empty output.
    """
    matched = docs.select("doc_id", _find_matches(model.insults).alias("matches"))
    background = lit(model.weights["background"])
    total_weight = aggregate(
        "matches", background, lambda acc, match: acc + _match_weight(match, model)
    )
    return matched.select(
        "doc_id",
        (-expm1(-total_weight)).alias("score"),
        size(array_distinct("matches.start")).alias("n_clauses"),
    )


def score_clauses(docs: DataFrame, model: ToxicityModel = UNTRAINED_MODEL) -> DataFrame:
    """Return each matched clause's `doc_id`, `start` and `end` (code point offsets), `patterns` and `score`."""
    matches = docs.select(
        "doc_id", explode(_find_matches(model.insults)).alias("match")
    )
    return matches.groupBy("doc_id", "match.start", "match.end").agg(
        sort_array(collect_set(array_join("match.pattern", "+"))).alias("patterns"),
        (-expm1(-F.sum(_match_weight(col("match"), model)))).alias("score"),
    )


def _find_matches(insults: dict[str, float]) -> Column:
    return make_text_udf(_Matcher(insults), _MATCHES_SCHEMA)("text")["matches"]


def _match_weight(match: Column, model: ToxicityModel) -> Column:
    weights = map_from_arrays(
        lit(list(model.weights)), lit(list(model.weights.values()))
    )
    return aggregate(
        match["pattern"], match["strength"], lambda acc, name: acc * weights[name]
    )


def _learn_insults(
    examples: DataFrame, base_rate: float, max_insults: int
) -> dict[str, float]:
    """Down-weight built-in insults found in clean documents and add words strongly associated with toxic ones.

    A toxic document counts towards a word only if it is the first to use it in some (previous word, next word) context,
    so duplicates and near-duplicates of one text do not turn all its rare words into insults. A new word's strength is
    its toxic ratio times the probability that the ratio is not due to chance, corrected for the number of words tested.
    """
    occurrences = map_texts(
        examples.where("label = 1"),
        _words_in_context,
        "word string, context long, doc_id long",
    )
    first_occurrences = occurrences.groupBy("word", "context").agg(
        F.min("doc_id").alias("doc_id")
    )
    toxic_counts = materialize(
        first_occurrences.groupBy("word").agg(count_distinct("doc_id").alias("toxic"))
    )
    clean_counts = map_texts(
        examples.where("label = 0"), _document_frequencies, "word string, clean long"
    )
    counts = toxic_counts.join(
        clean_counts.groupBy("word").agg(F.sum("clean").alias("clean")), "word", "full"
    ).fillna(0)

    toxic, clean = col("toxic"), col("clean")
    toxic_ratio = toxic / (toxic + clean)
    log_likelihood_ratio = toxic * log(toxic_ratio / base_rate) + coalesce(
        clean * log((1 - toxic_ratio) / (1 - base_rate)), lit(0)
    )
    learned_strength = toxic_ratio / (
        1 + toxic_counts.count() * exp(-log_likelihood_ratio)
    )
    is_builtin = col("word").isin(list(UNTRAINED_MODEL.insults))
    strength = when(is_builtin, (toxic + 1) / (toxic + clean + 1))
    strength = strength.when(
        toxic_ratio > max(_MIN_TOXIC_RATIO, base_rate), learned_strength
    )
    selected = counts.select("word", strength.alias("strength")).where(
        is_builtin | (col("strength") >= _MIN_STRENGTH)
    )
    selected = selected.orderBy(is_builtin.desc(), desc("strength"), "word").limit(
        len(UNTRAINED_MODEL.insults) + max_insults
    )
    insults = UNTRAINED_MODEL.insults | dict(selected.collect())
    return {
        word: strength
        for word, strength in insults.items()
        if strength >= _MIN_STRENGTH
    }


def _words_in_context(texts: list[bytes], batch: pa.RecordBatch) -> dict:
    words = Words(texts)
    same_text = np.diff(words.owners) == 0
    prev_hashes = np.zeros_like(words.hashes)
    next_hashes = np.zeros_like(words.hashes)
    prev_hashes[1:], next_hashes[:-1] = (
        words.hashes[:-1] * same_text,
        words.hashes[1:] * same_text,
    )
    return {
        "word": words.spellings(np.arange(len(words.owners))),
        "context": combine_hashes(prev_hashes, next_hashes),
        "doc_id": batch["doc_id"].take(words.owners),
    }


def _document_frequencies(texts: list[bytes], _: pa.RecordBatch) -> dict:
    words = Words(texts)
    word_ids, sample_indices = factorize_hashes(words.hashes)
    return {
        "word": words.spellings(sample_indices),
        "clean": np.bincount(pd.unique(word_ids << 32 | words.owners) >> 32),
    }


def _fit_weights(examples: DataFrame, insults: dict[str, float]) -> dict[str, float]:
    """Fit MAP weights under log-normal priors, using Fisher scoring on each example's total strength per pattern."""
    matches = examples.select("doc_id", "label", inline_outer(_find_matches(insults)))
    pattern_totals = matches.groupBy(
        "doc_id", "label", concat_ws("+", "pattern").alias("pattern")
    ).sum("strength")
    features = (
        pattern_totals.toArrow()
        .to_pandas()
        .pivot(index=["doc_id", "label"], columns="pattern", values="sum(strength)")
    )
    features = features.fillna(0.0).assign(background=1.0)
    strengths = features.to_numpy(np.float64)
    labels = features.index.get_level_values("label").to_numpy()
    incidence = np.array(
        [
            [name in pattern.split("+") for name in grammar.PRIOR_WEIGHTS]
            for pattern in features
        ],
        float,
    )

    prior_mean = np.log(list(grammar.PRIOR_WEIGHTS.values()))
    log_weights = prior_mean.copy()
    for _ in range(_FITTING_STEPS):
        contributions = strengths * np.exp(incidence @ log_weights)
        probs = -np.expm1(-contributions.sum(axis=1))
        jacobian = contributions @ incidence
        gradient = jacobian.T @ (labels / probs - 1) - (log_weights - prior_mean)
        fisher_info = jacobian.T @ (jacobian * (1 / probs - 1)[:, None]) + np.eye(
            len(log_weights)
        )
        step = np.linalg.solve(fisher_info, gradient)
        log_weights += step / max(2.0, 4 * np.abs(step).max())
    return dict(zip(grammar.PRIOR_WEIGHTS, np.exp(log_weights).tolist()))


class _Matcher:
    """Runs the grammar over batches of texts, building the transducer and lexicon once per task."""

    def __init__(self, insults: dict[str, float]):
        self._insults = insults

    @cached_property
    def _machine(self) -> grammar.Transducer:
        return grammar.build_grammar()

    @cached_property
    def _lexicon(self) -> tuple[pd.Index, np.ndarray, np.ndarray]:
        """Hashes, classes and strengths of known words. The last class and strength apply to unknown words."""
        entries = {
            word: (grammar.INSULT, strength) for word, strength in self._insults.items()
        }
        vocabulary = {
            symbol: words.split()
            for symbol, words in grammar.VOCABULARY.items()
            if symbol != grammar.INSULT
        }
        entries |= {
            word: (symbol, 1.0)
            for symbol, words in (vocabulary | grammar.MARKS).items()
            for word in words
        }
        word_classes, strengths = zip(*entries.values(), (grammar.WORD, 1.0))
        return (
            pd.Index(hash_strings(list(entries))),
            np.array(word_classes),
            np.array(strengths),
        )

    def __call__(self, texts: list[bytes]) -> dict:
        hash_index, word_classes, strengths = self._lexicon
        words = Words(texts, marks=_MARKS)
        entry_indices = hash_index.get_indexer(words.hashes)
        symbols = word_classes[entry_indices]
        matches = [[] for _ in texts]
        for start, end, in_quote in _iter_candidate_clauses(symbols, words.owners):
            text_index = words.owners[start]
            prefix = [grammar.QUOTE] * in_quote
            span = (
                words.starts[start] - words.text_starts[text_index],
                words.ends[end - 1] - words.text_starts[text_index],
            )
            for position, pattern in self._machine.matches(
                prefix + symbols[start:end].tolist()
            ):
                matches[text_index].append(
                    (
                        *span,
                        list(pattern),
                        strengths[entry_indices[start + position - len(prefix)]],
                    )
                )
        return {"matches": matches}


def _iter_candidate_clauses(
    symbols: np.ndarray, text_indices: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Yield (start word, end word, in_quote) for each clause with an insult or violent verb, as no other can match.
    `in_quote` is 1 if the clause starts inside a quotation opened earlier on the same line, else 0.
    """
    is_line_start = np.diff(text_indices, prepend=-1) != 0
    is_line_start[1:] |= symbols[:-1] == grammar.NEWLINE
    is_clause_start = is_line_start.copy()
    is_clause_start[1:] |= symbols[:-1] == grammar.STOP
    line_starts = np.flatnonzero(is_line_start)
    boundaries = np.append(np.flatnonzero(is_clause_start), len(symbols))

    triggers = np.flatnonzero(
        (symbols == grammar.INSULT) | (symbols == grammar.VIOLENCE)
    )
    candidates = np.unique(np.searchsorted(boundaries, triggers, "right")) - 1
    clause_starts = boundaries[candidates]
    quotes = np.flatnonzero(symbols == grammar.QUOTE)
    clause_line_starts = line_starts[
        np.searchsorted(line_starts, clause_starts, "right") - 1
    ]
    preceding_quotes = np.searchsorted(quotes, clause_starts) - np.searchsorted(
        quotes, clause_line_starts
    )
    return zip(
        clause_starts.tolist(),
        boundaries[candidates + 1].tolist(),
        (preceding_quotes % 2).tolist(),
    )
