"""Text normalization and matching."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    initcap,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    rlike,
    translate,
    trim,
    when,
)

_WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"
_COMBINING_ACCENT = r"[\x{300}-\x{36f}]"
_UNCASED = r"[^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"


def _accented_capitals() -> tuple[str, str]:
    """Return the accented uppercase Latin, Greek and Cyrillic letters and their base letters."""
    uppercase_letters = filter(str.isupper, map(chr, range(0xC0, 0x2000)))
    accented = [
        letter
        for letter in uppercase_letters
        if not unicodedata.is_normalized("NFD", letter)
    ]
    return "".join(accented), "".join(
        unicodedata.normalize("NFD", letter)[0] for letter in accented
    )


_ACCENTED, _UNACCENTED = _accented_capitals()


def match_key(text: Column | str) -> Column:
    """Build a case- and accent-insensitive match key. Whitespace is significant.

    Unlike a collated column, a plain string key keeps aggregations and joins on Spark's hash and binary-sort paths.
    ASCII text, the common case, is only uppercased.
    """
    upper = F.upper(text)
    unaccented = regexp_replace(
        translate(upper, _ACCENTED, _UNACCENTED), _COMBINING_ACCENT, ""
    )
    return when(length(text) == octet_length(text), upper).otherwise(unaccented)


def match_key_sql(column: str) -> str:
    """Return the Spark SQL expression equivalent to `match_key`."""
    upper = f"upper({column})"
    unaccented = f"regexp_replace(translate({upper}, '{_ACCENTED}', '{_UNACCENTED}'), r'{_COMBINING_ACCENT}', '')"
    return f"if(length({column}) = octet_length({column}), {upper}, {unaccented})"


def letters_and_digits(text: Column | str) -> Column:
    """Build an alphanumeric `match_key` that also ignores whitespace and punctuation. Return null if it is empty."""
    return nullif(regexp_replace(match_key(text), r"[^\p{L}\p{N}]+", ""), lit(""))


def strip_white_space(text: Column | str) -> Column:
    """Strip all leading and trailing Unicode whitespace; `trim` removes only plain spaces."""
    return regexp_extract(text, rf"(?s)[^{_WHITE_SPACE}](?:.*[^{_WHITE_SPACE}])?", 0)


def title_case(text: Column | str) -> Column:
    """Capitalize each sequence of letters, so that `kab.bogor` becomes `Kab.Bogor`.

    `initcap` treats only spaces as word boundaries, so a space is temporarily inserted after each non-letter.
    """
    spaced = regexp_replace(text, _UNCASED, "$0 ")
    title_cased = regexp_replace(initcap(spaced), f"({_UNCASED}) ", "$1")
    return when(rlike(text, lit("[^A-Za-z ]")), title_cased).otherwise(initcap(text))


def standard_code(text: Column | str) -> Column:
    """Normalize a code by trimming spaces and converting to uppercase."""
    return F.upper(trim(text))


def null_if_in(text: Column, *null_tokens: str) -> Column:
    """Replace values that match any of `null_tokens` with null."""
    return when(~text.isin(*null_tokens), text)
