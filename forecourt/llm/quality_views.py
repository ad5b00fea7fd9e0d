"""Two separate feature views of a document for the quality classifier, each a fixed-length byte vector.

The content view captures a text's words and punctuation, but not their case or layout. The metadata view captures the
page's source and layout, but none of its words. Each byte encodes one feature in the range 0 to 1.
"""

import string
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, lit, pmod, xxhash64

from forecourt.llm.batches import make_text_udf
from forecourt.llm.words import Words, combine_hashes

VIEWS = ("content", "metadata")

_WORD_BUCKETS = 384
# Hash each category to several buckets, so that two categories rarely get the same encoding.
_FIELD_BUCKETS = 96
_BUCKETS_PER_CATEGORY = 3
_LAYOUT_STEPS = 8

# Sets of byte values for uppercase letters, digits, punctuation, whitespace and non-ASCII characters.
_BYTE_CLASSES = [
    *(
        chars.encode()
        for chars in (
            string.ascii_uppercase,
            string.digits,
            string.punctuation,
            string.whitespace,
        )
    ),
    bytes(range(128, 256)),
]


def extract_views(text: Column, metadata_cols: Sequence[str]) -> Column:
    """Return a struct of both feature views. `metadata_cols` names categorical columns, such as source or host."""
    hashes = (
        xxhash64(lit(f"{name} {salt}"), name)
        for name in metadata_cols
        for salt in range(_BUCKETS_PER_CATEGORY)
    )
    buckets = (pmod(value, lit(_FIELD_BUCKETS)) for value in hashes)
    return make_text_udf(_compute_views, "content binary, metadata binary")(
        text, array(*buckets).cast("array<int>")
    )


def to_feature_matrix(encoded_features: Sequence[bytes]) -> np.ndarray:
    """Decode one view's byte vectors into a feature matrix with one row per document."""
    return np.frombuffer(b"".join(encoded_features), np.uint8).reshape(
        len(encoded_features), -1
    ) / np.float32(255)


def _compute_views(texts: list[bytes], field_buckets: pa.ListArray) -> dict:
    categorical = np.zeros((len(texts), _FIELD_BUCKETS))
    doc_indices = np.repeat(
        np.arange(len(texts)), field_buckets.value_lengths().to_numpy()
    )
    categorical[doc_indices, field_buckets.flatten().to_numpy()] = 1
    # Piecewise-linear encoding lets a linear model penalise both very low and very high values of a feature.
    layout = np.array([_layout_features(text) for text in texts])
    binned = np.clip(
        layout[:, :, None] * _LAYOUT_STEPS - np.arange(_LAYOUT_STEPS), 0, 1
    ).reshape(len(texts), -1)
    return {
        "content": _as_bytes(_content_features(texts)),
        "metadata": _as_bytes(np.hstack([categorical, binned])),
    }


def _content_features(texts: list[bytes]) -> np.ndarray:
    """Compute the square roots of hashed token frequencies and the ratios of distinct unigrams and bigrams."""
    words = Words(texts, marks=string.punctuation)
    doc_lengths = np.maximum(words.counts, 1)[:, None]
    flat_indices = words.owners * _WORD_BUCKETS + words.hashes % _WORD_BUCKETS
    counts = np.bincount(flat_indices, minlength=len(texts) * _WORD_BUCKETS).reshape(
        len(texts), -1
    )

    prev_hashes = np.zeros_like(words.hashes)
    prev_hashes[1:] = words.hashes[:-1] * (np.diff(words.owners) == 0)
    distinct_counts = [
        np.bincount(
            words.owners[~pd.Index(combine_hashes(words.owners, *parts)).duplicated()],
            minlength=len(texts),
        )
        for parts in ([words.hashes], [prev_hashes, words.hashes])
    ]
    return np.hstack(
        [np.sqrt(counts / doc_lengths), np.column_stack(distinct_counts) / doc_lengths]
    )


def _layout_features(text: bytes) -> list[float]:
    """Compute features for size, line count, line length, duplicate lines, compression ratio and byte class ratios."""
    size = max(1, len(text))
    lines = text.splitlines() or [b""]
    log_sizes = np.log2([size, len(lines), 1 + size / len(lines)]) / [20, 12, 12]
    class_ratios = [
        1 - len(text.translate(None, byte_class)) / size for byte_class in _BYTE_CLASSES
    ]
    return [
        *log_sizes,
        1 - len(set(lines)) / len(lines),
        len(zlib.compress(text, 1)) / size,
        *np.sqrt(class_ratios),
    ]


def _as_bytes(matrix: np.ndarray) -> list[bytes]:
    return [row.tobytes() for row in np.rint(matrix * 255).astype(np.uint8)]
