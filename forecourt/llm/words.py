"""Vectorized word tokenization of text batches into flat arrays, with 64-bit hashing of arbitrary substrings."""

import unicodedata
from functools import cached_property

import numpy as np
import pandas as pd

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)

# Kana and Han ideographs are written without spaces, so each character counts as a word.
_UNSPACED_SCRIPT_RANGES = (
    range(0x3040, 0x3100),
    range(0x3400, 0xA000),
    range(0x20000, 0x32400),
)

_GAP, _JOINING, _ALONE = 0, 1, 2


class Words:
    """The lowercased words of a batch of texts, in order.

    A word is a run of characters in the given major Unicode categories, by default letters, marks and numbers. Each
    character in `marks` is a standalone word, and all other characters are separators.

    `letters` holds the concatenated texts with separators replaced by spaces. `starts` and `ends` are word offsets into
    it, and `text_starts` are text offsets. `owners` holds each word's text index, and `counts` each text's word count.
    """

    def __init__(self, texts: list[bytes], categories: str = "LMN", marks: str = ""):
        decoded = [text.decode(errors="replace") for text in texts]
        codes = code_points(" ".join(["", *decoded, ""])).astype(np.intp)
        unique_codes = np.flatnonzero(np.bincount(codes))
        class_table = np.zeros(unique_codes[-1] + 1, np.uint8)
        lower_table = np.full(unique_codes[-1] + 1, ord(" "), np.uint32)
        for code in unique_codes.tolist():
            if char_class := _classify_code_point(code, categories, marks):
                class_table[code], lower_table[code] = char_class, ord(
                    chr(code).lower()[0]
                )

        char_classes = class_table[codes]
        is_boundary = (char_classes[1:] & char_classes[:-1]) != _JOINING
        self.letters = lower_table[codes]
        self.starts = np.flatnonzero((char_classes[1:] != _GAP) & is_boundary) + 1
        self.ends = np.flatnonzero((char_classes[:-1] != _GAP) & is_boundary) + 1
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in decoded)])
        self.counts = np.diff(np.searchsorted(self.starts, self.text_starts))
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    @cached_property
    def hasher(self) -> "RunHasher":
        return RunHasher(self.letters)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.hasher.of(self.starts, self.ends)

    def spellings(self, indices: np.ndarray) -> list[str]:
        """Return the words at `indices` as strings."""
        text = self.letters.tobytes().decode("utf-32-le")
        return [
            text[start:end]
            for start, end in zip(
                self.starts[indices].tolist(), self.ends[indices].tolist()
            )
        ]


class RunHasher:
    """Computes a position-independent polynomial hash of any run of code points in constant time."""

    def __init__(self, codes: np.ndarray):
        self._sums = np.full(len(codes) + 1, _BASE, np.uint64)
        self._sums[0] = 0
        terms = self._sums[1:]
        np.cumprod(terms, out=terms)
        terms *= codes
        np.cumsum(terms, out=terms)
        self._unshift = np.full(len(codes) + 1, _INVERSE_BASE, np.uint64)
        np.cumprod(self._unshift, out=self._unshift)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix_bits((self._sums[ends] - self._sums[starts]) * self._unshift[starts])


def hash_strings(strings: list[str]) -> np.ndarray:
    """Hash each string consistently with `Words` and `RunHasher`."""
    offsets = np.cumsum([0, *map(len, strings)])
    return RunHasher(code_points("".join(strings))).of(offsets[:-1], offsets[1:])


def combine_hashes(*hashes: np.ndarray) -> np.ndarray:
    """Combine hash arrays element-wise. The result depends on argument order."""
    combined = np.zeros(len(hashes[0]), np.uint64)
    for part in hashes:
        combined *= np.uint64(_BASE)
        combined += part.view(np.uint64)
    return mix_bits(combined)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply avalanche mixing to uint64 values and return them as signed integers for Spark."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(_BASE)
    return (values ^ (values >> np.uint64(29))).view(np.int64)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode hashes as dense integer ids, returning the ids and the index of one occurrence of each."""
    ids, uniques = pd.factorize(hashes)
    sample_indices = np.empty(len(uniques), np.intp)
    sample_indices[ids] = np.arange(len(ids))
    return ids, sample_indices


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every position in the given ranges, along with the index of its range."""
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        np.arange(len(range_indices))
        + (starts - np.cumsum(lengths) + lengths)[range_indices],
        range_indices,
    )


def _classify_code_point(code: int, categories: str, marks: str) -> int:
    if chr(code) in marks:
        return _ALONE
    if unicodedata.category(chr(code))[0] not in categories:
        return _GAP
    return (
        _ALONE if any(code in block for block in _UNSPACED_SCRIPT_RANGES) else _JOINING
    )
