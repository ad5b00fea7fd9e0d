"""Parsers for manually entered numbers, dates and timestamps. Unparseable text yields null, even in ANSI mode."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    substring_index,
    timestamp_add,
    transform,
    trim,
    try_to_timestamp,
    unix_micros,
    when,
)

_YEAR = r"(?!0000)\d{4}"
DASHED_DATE = rf"^{_YEAR}-\d\d?-\d\d?\z"
SLASHED_DATE = rf"^{_YEAR}/\d\d?/\d\d?\z"
DAY_FIRST_DATE = rf"^(\d\d?)/(\d\d?)/({_YEAR})\z"

_TIMESTAMP = (
    rf"^\s*({_YEAR}([-/])\d\d\2\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?)?)\s*\z"
)

_PLAIN_INTEGER = r"^\d+(?:\.0)?\z"
_DECIMAL = r"^\s*+([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))?\s*+\z"
_BIGINT_DIGITS = 19


def typed_date(text: Column) -> Column:
    """Parse a date in year-month-day, year/month/day or day/month/year format. The year must have four digits."""
    normalized = (
        when(text.rlike(DASHED_DATE), text)
        .when(text.rlike(SLASHED_DATE), replace(text, lit("/"), lit("-")))
        .when(
            text.rlike(DAY_FIRST_DATE), regexp_replace(text, DAY_FIRST_DATE, "$3-$2-$1")
        )
    )
    return normalized.try_cast("date")


def typed_timestamp(text: Column | str, other_formats: Sequence[str] = ()) -> Column:
    """Parse a year-first date with an optional time of day as a `timestamp_ntz` with microsecond precision.

    Fall back to `other_formats` in order. These are Spark datetime patterns without a time zone.
    """
    normalized = replace(regexp_extract(text, _TIMESTAMP, 1), lit("/"), lit("-"))
    return coalesce(
        normalized.try_cast("timestamp_ntz"),
        *(_parse_formatted_timestamp(text, fmt) for fmt in other_formats),
    )


def price_amount(price: Column | str) -> Column:
    """Parse the leading amount of a price string after removing the dots used as thousands separators.

    Return 0 if there is no leading number, and null if the amount is negative or overflows a bigint.
    """
    normalized = replace(price, lit("."))
    digits = regexp_extract(normalized, r"^\s*\+?(\d+)", 1)
    return when(
        ~normalized.rlike(r"^\s*-\d"), concat(lit("0"), digits).try_cast("bigint")
    )


def whole_number(text: Column) -> Column:
    """Parse an integer in any decimal notation (`7`, `007`, `7.0`, `7e2`) exactly, provided it fits in a bigint."""
    fast_path = when(text.rlike(_PLAIN_INTEGER), substring_index(text, ".", 1))
    return fast_path.otherwise(
        _apply_without_codegen(_expand_scientific_notation, text)
    ).try_cast("bigint")


def is_fraction(text: Column) -> Column:
    """Check whether the text is a non-integer decimal number, such as `7.5` or `75e-1`."""
    return when(
        ~text.rlike(_PLAIN_INTEGER), _apply_without_codegen(_has_fractional_part, text)
    ).otherwise(False)


def _parse_formatted_timestamp(text: Column | str, pattern: str) -> Column:
    """Parse a `timestamp_ntz` via UTC, since the time may fall in a DST gap in the session time zone."""
    instant = try_to_timestamp(concat(trim(text), lit(" Z")), lit(f"{pattern} X"))
    return timestamp_add(
        "microsecond", unix_micros(instant), lit("1970-01-01").cast("timestamp_ntz")
    )


def _apply_without_codegen(func: Callable[[Column], Column], value: Column) -> Column:
    """Evaluate a large, rarely needed expression as a lambda, which Spark excludes from code generation.

    Inlining it would make the generated per-row method too large for the JVM to compile.
    """
    return transform(array(value), func)[0]


def _expand_scientific_notation(text: Column) -> Column:
    sign, digits, exponent = _scientific_parts(text)
    return (
        when(~text.rlike(_DECIMAL), lit(None))
        .when(digits == "", "0")
        .when(
            exponent.between(0, _BIGINT_DIGITS),
            concat(sign, digits, repeat(lit("0"), exponent.try_cast("int"))),
        )
    )


def _has_fractional_part(text: Column) -> Column:
    _, digits, exponent = _scientific_parts(text)
    return (digits != "") & (exponent < 0)


def _scientific_parts(text: Column) -> tuple[Column, Column, Column]:
    """Split a decimal number into its sign, digits without trailing zeros, and base-10 exponent.

    The digits are kept as a string because a double or decimal would lose precision on long numbers.
    """
    sign, int_part, frac_part, exp_part = (
        regexp_extract(text, _DECIMAL, group) for group in (1, 2, 3, 4)
    )
    digits = regexp_extract(concat(int_part, frac_part), r"^\d*[1-9]", 0)
    exponent = (
        coalesce(exp_part.try_cast("double"), lit(0.0))
        + length(int_part)
        - length(digits)
    )
    return sign, digits, exponent
