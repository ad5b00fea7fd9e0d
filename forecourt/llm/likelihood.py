"""Compute document log probabilities under count-based models that are too large to broadcast.

A model represents a text as a sequence of 64-bit keys, such as words or byte n-grams, each with its own probability. A
bounded set of frequent keys is broadcast and scored map-side. Only the remaining occurrences are shuffled and joined
with the full model. No keys are dropped, and hot keys are never shuffled.
"""

from collections.abc import Callable
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    struct,
    when,
)

from forecourt.llm.batches import SLICE_BYTES, to_list_array, map_texts, make_text_udf
from forecourt.llm.bounded import select_top_within_budget
from forecourt.operators.joins import lookup
from forecourt.sources.scratch import materialize

MAX_FREQUENT_KEYS = 1_000_000

KeyExtractor = Callable[[bytes], np.ndarray]


class Model(NamedTuple):
    """A count-based language model.

    `keys_of` extracts at least one key from a text. `seen` holds each training `key` with its `count` and `log10p`, and
    `total` is the sum of those counts. `price` adds `log10p` and `seen` columns to any DataFrame with a `key` column.
    """

    keys_of: KeyExtractor
    seen: DataFrame
    total: int
    price: Callable[[DataFrame], DataFrame]


def count_keys(docs: DataFrame, keys_of: KeyExtractor) -> DataFrame:
    """Compute and materialize the `count` of each `key`, pre-aggregating within slices and tasks before the shuffle."""
    partial_counts = map_texts(
        docs.select("text"),
        partial(_count_slice_keys, keys_of),
        "key long, count long",
        4 * SLICE_BYTES,
    )
    return materialize(partial_counts.groupBy("key").agg(F.sum("count").alias("count")))


def train_unigram_model(docs: DataFrame, smoothing: float = 0.5) -> Model:
    """Train a unigram model with additive smoothing, used as the baseline for other models.

    Texts are split on ASCII whitespace, with A to Z lowercased and one end token appended. All unseen tokens share a
    single additional vocabulary entry.
    """
    counts = count_keys(docs, _token_keys)
    total, vocab_size = counts.agg(coalesce(F.sum("count"), lit(0)), count("*")).first()
    log10p = log10(
        (coalesce("count", lit(0)) + smoothing) / (total + smoothing * (vocab_size + 1))
    )

    def add_log_probs(df: DataFrame) -> DataFrame:
        return lookup(df, counts, ["key"]).withColumns(
            {"log10p": log10p, "seen": col("count").isNotNull()}
        )

    return Model(_token_keys, counts.withColumn("log10p", log10p), total, add_log_probs)


def score(
    docs: DataFrame, models: dict[str, Model], frequent_keys: int = MAX_FREQUENT_KEYS
) -> DataFrame:
    """Return each row's `doc_id` and a struct column named after each model, holding the text's `log10p`, its number
    of `keys` and how many of them were `seen` in training.

    Null texts are treated as empty and still have an end token. Texts are not truncated. Duplicate rows and null ids
    are scored independently, other columns are ignored, and empty input produces empty output. `frequent_keys` only
    affects performance.
    """
    partial_scores = (
        _score_frequent_keys(model, frequent_keys).alias(name)
        for name, model in models.items()
    )
    materialized = materialize(
        docs.select("doc_id", *partial_scores).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    scores = materialized
    for name, model in models.items():
        rare_keys = model.price(materialized.select("row", inline(col(name)["rare"])))
        rare_scores = rare_keys.groupBy("row").agg(
            F.sum(col("times") * col("log10p")).alias("log10p"),
            F.sum(when(~col("seen"), col("times"))).alias("unseen"),
        )
        total_score = struct(
            (col(name)["log10p"] + coalesce("log10p", lit(0.0))).alias("log10p"),
            col(name)["keys"].alias("keys"),
            (col(name)["keys"] - coalesce("unseen", lit(0))).alias("seen"),
        )
        scores = (
            scores.join(rare_scores, "row", "left")
            .withColumn(name, total_score)
            .drop("log10p", "unseen")
        )
    return scores.drop("row")


def _score_frequent_keys(model: Model, frequent_keys: int) -> Column:
    table = (
        select_top_within_budget(model.seen, col("count"), "key", frequent_keys)
        .select("key", "log10p")
        .toArrow()
    )
    log_probs = model.seen.sparkSession.sparkContext.broadcast(
        (table["key"].to_numpy(), table["log10p"].to_numpy())
    )
    schema = "log10p double, keys long, rare array<struct<key: long, times: long>>"
    return make_text_udf(_FrequentKeyScorer(model.keys_of, log_probs), schema)("text")


class _FrequentKeyScorer:
    """Sums the log probabilities of each text's frequent keys and counts its rare keys, building one index per task."""

    def __init__(self, keys_of: KeyExtractor, log_probs: Broadcast):
        self._keys_of, self._prices = keys_of, log_probs

    @cached_property
    def _table(self) -> tuple[pd.Index, np.ndarray]:
        """The key index and log probabilities, with a trailing zero so that missing keys (index -1) contribute nothing."""
        keys, log_probs = self._prices.value
        return pd.Index(keys), np.append(log_probs, 0.0)

    def __call__(self, texts: list[bytes]) -> dict:
        index, log_probs = self._table
        keys_per_text = [self._keys_of(text) for text in texts]
        lengths = np.array([len(keys) for keys in keys_per_text])
        keys = np.concatenate(keys_per_text)
        ends = np.cumsum(lengths)
        key_idx = index.get_indexer(keys)

        rare_idx = np.flatnonzero(key_idx < 0)
        codes, unique_keys = pd.factorize(keys[rare_idx])
        text_key_pairs, counts = np.unique(
            np.searchsorted(ends, rare_idx, "right") << 32 | codes, return_counts=True
        )
        rare_keys = pa.StructArray.from_arrays(
            [unique_keys[text_key_pairs & 0xFFFFFFFF], counts], ["key", "times"]
        )
        return {
            "log10p": np.add.reduceat(log_probs[key_idx], ends - lengths),
            "keys": lengths,
            "rare": to_list_array(
                rare_keys, np.bincount(text_key_pairs >> 32, minlength=len(texts))
            ),
        }


def _count_slice_keys(
    keys_of: KeyExtractor, texts: list[bytes], _: pa.RecordBatch
) -> dict:
    keys, counts = np.unique(
        np.concatenate([keys_of(text) for text in texts]), return_counts=True
    )
    return {"key": keys, "count": counts}


def _token_keys(text: bytes) -> np.ndarray:
    """Hash each token to a 64-bit key, using the empty string as the end token."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, [*text.lower().split(), b""]), np.uint64
    ).view(np.int64)
