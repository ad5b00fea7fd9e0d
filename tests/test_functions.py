"""Boundary-value tests for column functions. The malformed strings are synthetic."""

import random
import unicodedata
from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.sql.functions import collate, collect_set, lit

from forecourt.functions import classes, parsing, text, times
from tests.support import evaluate_column_function, settings

CASES = {
    parsing.typed_date: {
        "1977-2-3": date(1977, 2, 3),
        "1980/11/05": date(1980, 11, 5),
        "03/02/1977": date(1977, 2, 3),
        "19/01/1995": date(1995, 1, 19),
        "29/2/2000": date(2000, 2, 29),
        **dict.fromkeys(
            [
                "29/2/1900",
                "1977-02-30",
                "77-02-03",
                "03-02-1977",
                "0000-01-01",
                "1977-00-01",
            ]
        ),
        **dict.fromkeys(
            ["1977-02-03 ", "1977-02-03\n", "1977-02", "1977-02-03T00", "", None]
        ),
    },
    parsing.typed_timestamp: {
        "2024-03-10": datetime(2024, 3, 10),
        "\t2024/03/10 02:30:00 ": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30:00.000007": datetime(2024, 3, 10, 2, 30, 0, 7),
        **dict.fromkeys(
            [
                "2024-03/10",
                "2024-03-10 24:00:00",
                "2024-03-10 23:59:60",
                "2024-03-10 02:30",
            ]
        ),
        **dict.fromkeys(
            [
                "2024-03-10 02:30:00.1234567",
                "2024-03-10 02:30:00+07:00",
                "now",
                "",
                None,
            ]
        ),
    },
    parsing.price_amount: {
        "284.700.000": 284_700_000,
        "1500.50": 150050,
        "1.500,50": 1500,
        " +007": 7,
        "9223372036854775807": 2**63 - 1,
        **dict.fromkeys(["Rp 5.000", "", "-", "- 5", "+-5"], 0),
        **dict.fromkeys(["-5", " -.5", "-0", "9223372036854775808", None]),
    },
    classes.customer_type: {
        **dict.fromkeys(["PT Maju", "  pt maju"], "CORPORATE"),
        **dict.fromkeys(
            ["PT.Maju", "PT", "PT ", "\tPT Maju", "PT\xa0Maju", None], "INDIVIDUAL"
        ),
    },
    text.standard_code: {" rtn ": "RTN", "rtn\t": "RTN\t", "": "", None: None},
    text.letters_and_digits: {"Kab. D'Ér-2": "KABDER2", " - ": None, None: None},
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_string_functions_return_expected_values(spark, function, ansi):
    cases = CASES[function]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(zip(cases, evaluate_column_function(spark, function, cases))) == cases
        )


def test_price_class_boundaries(spark):
    amounts = [
        None,
        99_999_999,
        100_000_000,
        249_999_999,
        250_000_000,
        400_000_000,
        400_000_001,
    ]
    expected = [
        "UNCLASSIFIED",
        "UNCLASSIFIED",
        "LOW",
        "LOW",
        "MEDIUM",
        "MEDIUM",
        "HIGH",
    ]
    assert (
        evaluate_column_function(spark, classes.price_class, amounts, "bigint")
        == expected
    )


def test_service_priority_boundaries(spark):
    assert evaluate_column_function(
        spark, classes.service_priority, [4, 5, 10, 11], "bigint"
    ) == ["LOW", "MED", "MED", "HIGH"]


def test_decimal_strings_are_parsed_without_precision_loss(spark):
    literals = [
        f"{sign}{integer_part}{fractional_part}{exponent}"
        for sign in ("", "+", "-")
        for integer_part in (
            "",
            "0",
            "007",
            "70",
            str(2**53 + 1),
            str(2**63),
            "1" + "0" * 45,
        )
        for fractional_part in ("", ".", ".0", ".50", "." + "0" * 44 + "1")
        for exponent in ("", "e0", "E+1", "e-1", "e18", "e45", "e-45", "e400")
        if integer_part or fractional_part.strip(".")
    ]
    values = [Fraction(literal) for literal in literals]
    expected_integers = [
        int(value) if value.denominator == 1 and -(2**63) <= value < 2**63 else None
        for value in values
    ]
    assert (
        evaluate_column_function(spark, parsing.whole_number, literals)
        == expected_integers
    )
    assert evaluate_column_function(spark, parsing.is_fraction, literals) == [
        value.denominator > 1 for value in values
    ]


def test_invalid_numeric_strings_are_neither_integers_nor_fractions(spark):
    invalid_values = [
        None,
        "",
        ".",
        "e5",
        "7e",
        "7.5.1",
        "7,5",
        "0x10",
        "1_000",
        "inf",
        "NaN",
        "7d",
        "1e" + "9" * 400,
    ]
    assert set(
        evaluate_column_function(spark, parsing.whole_number, invalid_values)
    ) == {None}
    assert set(
        evaluate_column_function(spark, parsing.is_fraction, invalid_values)
    ) == {False}


@pytest.mark.parametrize(
    "function, in_python",
    [(text.title_case, str.title), (text.strip_white_space, str.strip)],
)
def test_string_normalization_matches_python(spark, function, in_python):
    rng = random.Random(0)
    alphabet = (
        "aZ éÖжЖßǆ.'-_2\t\n\x1c\x85\xa0\N{IDEOGRAPHIC SPACE}\N{ZERO WIDTH SPACE}北🏠$\\"
    )
    values = [
        "".join(rng.choices(alphabet[: rng.choice([3, 30])], k=rng.randrange(8)))
        for _ in range(3000)
    ]
    assert evaluate_column_function(spark, function, values) == [
        in_python(value) for value in values
    ]


def test_match_keys_group_like_case_and_accent_insensitive_collation(spark):
    chars = [
        char
        for char in map(chr, range(0x180))
        if unicodedata.normalize("NFD", char)[0].isascii()
    ]
    variants = {
        unicodedata.normalize(form, char)
        for char in chars
        if char.isalpha()
        for form in ("NFC", "NFD")
    }
    df = spark.createDataFrame(
        [(variant + suffix,) for variant in variants for suffix in ("", " ")],
        "value string",
    )

    def collect_groups(key):
        return {
            frozenset(members)
            for _, members in df.groupBy(key).agg(collect_set("value")).collect()
        }

    assert collect_groups(text.match_key("value")) == collect_groups(
        collate("value", "UNICODE_CI_AI")
    )


def test_timestamps_round_to_nearest_millisecond_even_in_dst_gap(spark):
    dst_gap = datetime(2024, 3, 10, 2, 30)
    timestamps = [
        dst_gap.replace(microsecond=499),
        dst_gap.replace(microsecond=500),
        datetime(1960, 12, 31, 23, 59, 59, 999500),
    ]
    expected = [dst_gap, dst_gap.replace(microsecond=1000), datetime(1961, 1, 1)]
    assert (
        evaluate_column_function(
            spark, times.nearest_millisecond, timestamps, "timestamp_ntz"
        )
        == expected
    )


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    as_of_dates = [
        date(2021, 2, 28),
        date(2021, 3, 1),
        date(2024, 2, 29),
        date(2020, 2, 28),
    ]
    ages = evaluate_column_function(
        spark,
        lambda as_of: times.age_in_years(lit(date(2020, 2, 29)), as_of),
        as_of_dates,
        "date",
    )
    assert ages == [0, 1, 4, -1]
