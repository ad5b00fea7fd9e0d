"""Word-based language identification with backoff to shorter character n-grams (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary (OOV) word is
scored by the mean log frequency of its known n-grams, using the longest n-gram length with a match. Features missing
from a language receive a penalty score.

Words are lowercased runs of letters and marks, padded with a space on each side before n-grams are extracted.
"""

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, lit, regexp_extract_all

from forecourt.llm.batches import map_texts, make_text_udf
from forecourt.llm.bounded import sample_balanced_texts
from forecourt.llm.words import (
    Words,
    combine_hashes,
    expand_ranges,
    hash_strings,
    factorize_hashes,
)
from forecourt.operators.skew import repartition_across_cluster
from forecourt.sources.scratch import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
MAX_TRAINING_BYTES = 32 << 20
MIN_SCORE = 0.3

_WORD_LEVEL = 0
_ENTRY_SCHEMA = "lang string, level int, hash long, count long"
_UNICODE_CATEGORIES = "LM"
_LETTER = regex.compile(r"\p{L}")


class LanguageModel(NamedTuple):
    """The supported `languages` and their broadcast lookup `tables`: one for words, then one per n-gram length.

    Each table holds the distinct feature hashes, the offsets of each feature's entries, and each entry's language and
    gain (its log frequency minus the penalty).
    """

    languages: list[str]
    tables: Broadcast


def train(
    docs: DataFrame,
    max_ngram_length: int = MAX_NGRAM_LENGTH,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> LanguageModel:
    """Train a model by counting words in texts with a non-null `lang`, and n-grams in each language's distinct words.

    Training uses a deduplicated, language-balanced sample of at most `max_bytes`. The model retains every count from
    that sample, so this limit also bounds the model size.
    """
    sample = sample_balanced_texts(docs, "lang", max_bytes)
    words = map_texts(sample, _count_words, "lang string, feature string, count long")
    words = materialize(
        words.groupBy("lang", "feature").agg(F.sum("count").alias("count"))
    )

    padded = concat(lit(" "), "feature", lit(" "))
    ngram_arrays = (
        regexp_extract_all(padded, lit(f"(?=(.{{{length}}}))"))
        for length in range(1, max_ngram_length + 1)
    )
    ngrams = repartition_across_cluster(words.drop("count")).select(
        "lang", explode(concat(*ngram_arrays)).alias("feature")
    )
    ngrams = ngrams.where(col("feature") != " ").groupBy("lang", "feature").count()

    counts = words.withColumn("level", lit(_WORD_LEVEL)).unionByName(
        ngrams.withColumn("level", F.length("feature"))
    )
    entries = (
        map_texts(
            counts.withColumnRenamed("feature", "text"), _hash_entries, _ENTRY_SCHEMA
        )
        .toArrow()
        .to_pandas()
    )
    entries["language"], languages = pd.factorize(entries["lang"], sort=True)
    tables = [
        _table(entries[entries["level"] == level])
        for level in range(max_ngram_length + 1)
    ]
    return LanguageModel(
        list(languages), docs.sparkSession.sparkContext.broadcast(tables)
    )


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct with the most likely language (`lang_pred`) and a confidence `score` between 0 and 1.

    Ties are broken by language name. Texts with no known features score 0. The result is `und` with score 0 if the
    text is null or has no letters, or if the model has no languages. Texts are not truncated.
    """
    return make_text_udf(_Predictor(model), "lang_pred string, score double")(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id` with the fields from `predict_language`. Duplicate rows and null ids each get a
    result, other columns are ignored, and empty input produces empty output."""
    return docs.select(
        "doc_id", predict_language(col("text"), model).alias("result")
    ).select("doc_id", "result.*")


def filter_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose text is in a supported language with a confidence of at least `min_score`, preserving all columns.

    A model with no languages cannot rule out any text, so in that case only texts without letters are dropped.
    """
    if not model.languages:
        return docs.where(col("text").rlike(_LETTER.pattern))
    prediction = predict_language(col("text"), model)
    return docs.where(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _hash_entries(features: list[bytes], batch: pa.RecordBatch) -> dict:
    hashes = hash_strings([feature.decode() for feature in features])
    return {
        "lang": batch["lang"],
        "level": batch["level"],
        "hash": hashes,
        "count": batch["count"],
    }


def _count_words(texts: list[bytes], batch: pa.RecordBatch) -> dict:
    words = Words(texts, _UNICODE_CATEGORIES)
    language_ids = batch["lang"].dictionary_encode().indices.to_numpy().astype(np.int64)
    codes, unique_idx = factorize_hashes(
        combine_hashes(language_ids[words.owners], words.hashes)
    )
    return {
        "lang": batch["lang"].take(words.owners[unique_idx]),
        "feature": words.spellings(unique_idx),
        "count": np.bincount(codes),
    }


def _table(entries: pd.DataFrame) -> tuple[np.ndarray, ...]:
    """Build the lookup table for one model level. The penalty is the log of half the level's lowest frequency."""
    entries = entries.sort_values(["hash", "language"])
    hashes, offsets = np.unique(entries["hash"].to_numpy(), return_index=True)
    frequencies = entries["count"] / entries.groupby("language")["count"].transform(
        "sum"
    )
    gains = np.log(2 * frequencies / frequencies.min()).to_numpy()
    return (
        hashes,
        np.append(offsets, len(entries)),
        entries["language"].to_numpy(),
        gains,
    )


class _Predictor:
    """Predicts languages for slices of texts, building the lookup indexes once per task."""

    def __init__(self, model: LanguageModel):
        self._languages, self._tables = model

    @cached_property
    def _indexes(self) -> list[pd.Index]:
        return [pd.Index(table[0]) for table in self._tables.value]

    def __call__(self, texts: list[bytes]) -> dict:
        if not self._languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        words = Words(texts, _UNICODE_CATEGORIES)
        gains = self._backed_off_gains(words)
        # Words within a text are highly correlated, so normalize by the square root of the word count.
        logits = gains / np.sqrt(np.maximum(words.counts, 1))[:, None]
        confidence = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        has_letter = np.array(
            [bool(_LETTER.search(text.decode(errors="replace"))) for text in texts]
        )
        return {
            "lang_pred": np.where(
                has_letter,
                np.array(self._languages, object)[gains.argmax(axis=1)],
                UNDETERMINED,
            ),
            "score": np.where(has_letter & gains.any(axis=1), confidence, 0.0),
        }

    def _backed_off_gains(self, words: Words) -> np.ndarray:
        """Sum word gains per text and language, backing off to n-grams for OOV words."""
        feature_idx = self._indexes[_WORD_LEVEL].get_indexer(words.hashes)
        known = feature_idx >= 0
        gains = self._gains(
            _WORD_LEVEL,
            feature_idx[known],
            words.owners[known],
            np.ones(known.sum()),
            len(words.counts),
        )
        oov_idx = np.flatnonzero(~known)
        for length in range(len(self._indexes) - 1, 0, -1):
            padded_starts = words.starts[oov_idx] - 1
            padded_ends = words.ends[oov_idx] + 1
            starts, word_idx = expand_ranges(
                padded_starts, np.maximum(padded_ends - padded_starts - length + 1, 0)
            )
            feature_idx = self._indexes[length].get_indexer(
                words.hasher.of(starts, starts + length)
            )
            feature_idx, word_idx = (
                feature_idx[feature_idx >= 0],
                word_idx[feature_idx >= 0],
            )
            hits = np.bincount(word_idx, minlength=len(oov_idx))
            gains += self._gains(
                length,
                feature_idx,
                words.owners[oov_idx][word_idx],
                1 / hits[word_idx],
                len(words.counts),
            )
            oov_idx = oov_idx[hits == 0]
        return gains

    def _gains(
        self,
        level: int,
        feature_idx: np.ndarray,
        text_idx: np.ndarray,
        weights: np.ndarray,
        texts: int,
    ) -> np.ndarray:
        _, offsets, language_ids, gains = self._tables.value[level]
        entry_idx, match_idx = expand_ranges(
            offsets[feature_idx], offsets[feature_idx + 1] - offsets[feature_idx]
        )
        flat_idx = text_idx[match_idx] * len(self._languages) + language_ids[entry_idx]
        sums = np.bincount(
            flat_idx,
            gains[entry_idx] * weights[match_idx],
            texts * len(self._languages),
        )
        return sums.reshape(texts, -1).astype(np.float64)
