"""Encode texts as little-endian uint32 token ids using a `tokenizers` definition file."""

import re
import string
import struct
from collections.abc import Callable
from functools import partial

from tokenizers import Tokenizer

ID_BYTES = 4

_MAX_CACHED_WORDS = 340_000

# Letters unchanged by NFC and NFKC normalization, and punctuation that may trail a word.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_TRAILING_PUNCTUATION = "!#$%&*,.:;?"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_TRAILING_PUNCTUATION}]*)")

# Detects tokenizers that use context across whitespace or trailing punctuation: their per-word encoding will differ.
_PROBE_TEXT = " ".join(
    [
        " The  quick\tfox\n\njumps,\r\nit's\x0b42\x0cTIMES!! Unquestionably... e.g. (naïve) 漢字 x_y",
        *(f"{letter}a{letter}" for letter in _LETTERS),
        *(f"end{mark} End{mark * 3}" for mark in _TRAILING_PUNCTUATION),
    ]
)


def build_encoder(tokenizer_json: str) -> Callable[[bytes], bytes]:
    """Build a function that encodes UTF-8 text as packed token ids, without special tokens, padding or truncation.

    Tokenizers that encode words independently are run once per distinct word, which is several times faster.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode_full = partial(_encode, tokenizer)
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return encode_full
    encode_cached = _WordTokenCache(tokenizer).of_text
    return (
        encode_cached
        if encode_cached(_PROBE_TEXT.encode()) == encode_full(_PROBE_TEXT.encode())
        else encode_full
    )


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode(tokenizer: Tokenizer, text: bytes) -> bytes:
    return pack_ids(
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
    )


class _WordTokenCache(dict):
    """Cache of token ids by word. Plain words bypass the expensive pre-tokenizer and go directly to the model."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        normalize = tokenizer.normalizer.normalize_str
        self._spelling = {
            ord(letter): "".join(part for part, _ in pre_tokenize(normalize(letter)))
            for letter in _LETTERS
        }
        self._fold = str.lower if normalize(_LETTERS) == _LETTERS.lower() else str

    def of_text(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        match = _PLAIN_WORD.fullmatch(word.decode(errors="replace"))
        if not match:
            ids = _encode(self._tokenizer, word)
        elif (base_word := self._fold(match[1])) != match[0]:
            ids = self[base_word.encode()] + self[match[2].encode()]
        else:
            ids = pack_ids(
                [
                    token.id
                    for token in self._tokenize(base_word.translate(self._spelling))
                ]
            )
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids
