"""Fuzzy matching of likely duplicate customer and address records."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lower, regexp_replace

from forecourt.operators.similarity import (
    expand_to_record_pairs,
    ngram_jaccard_join,
    group_by_text,
    edit_distance_join,
)
from forecourt.plans.views import PLACEHOLDER_BIRTH_DATE

_NGRAM_SIZE = 3


def find_duplicate_customers(customers: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return all pairs of cleaned customers with the same birth date and names within edit distance `max_edits`.

    Placeholder birth dates are excluded. Case and repeated spaces are ignored.
    """
    normalized_name = regexp_replace(lower("customer_name"), " +", " ")
    eligible = customers.filter(
        (col("dob") > PLACEHOLDER_BIRTH_DATE) & (col("customer_name") != "")
    )
    records = eligible.select(
        "id", col("dob").alias("block"), normalized_name.alias("text")
    )
    groups = group_by_text(records)
    similar_pairs = edit_distance_join(groups, max_edits).select(
        "a", "b", col("a.block").alias("dob"), "edits"
    )
    return expand_to_record_pairs(records, groups, similar_pairs)


def find_similar_addresses(
    current_addresses: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return all pairs of addresses in the same city with a trigram Jaccard similarity of at least `threshold`.

    Only ASCII letters and digits are compared; punctuation, whitespace and case are ignored.
    """
    normalized_address = regexp_replace(lower("address"), "[^a-z0-9]+", "")
    records = current_addresses.select(
        "id", lower("city").alias("block"), normalized_address.alias("text")
    ).filter((col("block") != "") & (length("text") >= _NGRAM_SIZE))
    groups = group_by_text(records)
    return expand_to_record_pairs(
        records, groups, ngram_jaccard_join(groups, threshold, _NGRAM_SIZE)
    )
