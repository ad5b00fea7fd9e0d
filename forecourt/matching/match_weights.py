"""Unsupervised estimation of match weights for record linkage.

Uses the Fellegi-Sunter (1969) model: the weight of a field comparison outcome is the log ratio of its probability
among matches (the m probability) to its probability among random record pairs (the u probability).
"""

import math
from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, when

BLOCKING_FIELDS = ("dob", "address", "vehicle")
FIELDS = ("name", *BLOCKING_FIELDS)

_FITTING_STEPS = 50

# A field name and whether two records agree on that field.
Outcome = tuple[str, bool]


class MatchWeights(NamedTuple):
    """Prior log odds that two random records match, and the additive weight of each comparison outcome."""

    prior: float
    by_outcome: dict[Outcome, float]

    def probability(self) -> Column:
        """Return the match probability of a compared pair. Null outcomes have zero weight."""
        log_odds = lit(self.prior)
        for (field, agrees), weight in self.by_outcome.items():
            log_odds += when(col(field) == agrees, weight).otherwise(0.0)
        return 1 / (1 + exp(-log_odds))

    def probability_of(self, pattern: Row) -> float:
        log_odds = self.prior + sum(
            self.by_outcome.get((field, pattern[field]), 0) for field in FIELDS
        )
        return 1 / (1 + math.exp(-log_odds))


def fit(
    value_counts: DataFrame, comparisons: DataFrame, similar_name_rate: float
) -> MatchWeights:
    """Fit the match weights using expectation maximisation (EM).

    `value_counts` has the record `count` for each `field` and `value`. `comparisons` has one nullable boolean per
    field and the number of `pairs` each row represents. Spark aggregates these to one row per field and one count per
    agreement pattern (at most 54). `similar_name_rate` is the probability that two differently named, non-matching
    records have similar names.
    """
    u_probabilities, total_pairs = _estimate_u_probabilities(
        value_counts, similar_name_rate
    )
    patterns = comparisons.groupBy(*FIELDS).agg(F.sum("pairs").alias("pairs")).collect()
    expected_matches = {
        pattern: 0.9 * pattern.pairs for pattern in sorted(patterns, key=repr)
    }
    for _ in range(_FITTING_STEPS):
        weights = _estimate_weights(expected_matches, u_probabilities, total_pairs)
        expected_matches = {
            pattern: weights.probability_of(pattern) * pattern.pairs
            for pattern in expected_matches
        }
    return weights


def _estimate_weights(
    expected_matches: dict[Row, float],
    u_probabilities: dict[Outcome, float],
    total_pairs: float,
) -> MatchWeights:
    """Estimate the weights from the expected number of matches per agreement pattern (the M-step).

    A field's m probabilities use only the pairs that agree on some other blocking field, since the remaining pairs
    agree on this field by construction.
    """
    outcome_counts = Counter()
    for pattern, match_count in expected_matches.items():
        for field in FIELDS:
            if any(
                pattern[blocking_field]
                for blocking_field in BLOCKING_FIELDS
                if blocking_field != field
            ):
                outcome_counts[field, pattern[field]] += match_count

    by_outcome = {}
    for (field, agrees), u_probability in u_probabilities.items():
        m_probability = (outcome_counts[field, agrees] + 1) / (
            outcome_counts[field, True] + outcome_counts[field, False] + 2
        )
        by_outcome[field, agrees] = math.log(m_probability / u_probability)
    total_matches = sum(expected_matches.values())
    return MatchWeights(
        math.log((total_matches + 1) / (total_pairs - total_matches + 1)), by_outcome
    )


def _estimate_u_probabilities(
    value_counts: DataFrame, similar_name_rate: float
) -> tuple[dict[Outcome, float], float]:
    """Return the probability of each outcome among non-matches, and the total number of record pairs."""

    def count_pairs(record_count: Column) -> Column:
        return record_count.cast("double") * (record_count - 1) / 2

    totals = value_counts.groupBy("field").agg(
        F.sum(count_pairs(col("count"))), count_pairs(F.sum("count"))
    )
    u_probabilities, total_pairs = {}, 0.0
    for field, agreeing_pairs, field_pairs in sorted(totals.collect()):
        agreement_rate = (agreeing_pairs + 1) / (field_pairs + 2)
        u_probabilities[field, True] = agreement_rate
        u_probabilities[field, False] = 1 - agreement_rate
        if field == "name":
            u_probabilities[field, False], total_pairs = (
                1 - agreement_rate
            ) * similar_name_rate, field_pairs
    return u_probabilities, total_pairs
