"""Unit tests for column functions. The passwords and mojibake strings are synthetic test data."""

import csv
import io
import math
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyloom.functions import columns, dates, delimited, numbers, parsing, text
from tests.support import create_df

few_large_examples = settings(
    max_examples=4,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def apply(spark, column_fn, values, data_type="string"):
    df = create_df(spark, f"place int, value {data_type}", enumerate(values))
    return [
        result
        for _, result in sorted(df.select("place", column_fn(F.col("value"))).collect())
    ]


def assert_cases(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, column_fn, cases, data_type))) == cases


def test_repair_mojibake_decodes_one_layer_and_preserves_valid_text(spark):
    cases = {
        "NÃºria": "Núria",
        "Ã‰lise": "Élise",
        "NÃƒÂºria": "NÃºria",
        "Núria": "Núria",
        "Ã©Ł": "Ã©Ł",
        "Ã©é": "Ã©é",
    }
    assert_cases(spark, text.repair_mojibake, {**cases, "": "", None: None})


@few_large_examples
@given(st.lists(st.text(), min_size=30))
def test_repair_mojibake_restores_utf8_decoded_as_latin1(spark, originals):
    garbled = [original.encode("utf-8").decode("latin-1") for original in originals]
    assert apply(spark, text.repair_mojibake, garbled) == originals


def test_repair_mojibake_and_split_quoted_handle_long_strings(spark):
    assert apply(spark, text.repair_mojibake, ["Ã©" * 200_000]) == ["é" * 200_000]
    line = '"' + 'a""' * 200_000 + '";b'
    assert apply(spark, lambda value: delimited.split_quoted(value, ";"), [line]) == [
        ['a"' * 200_000, "b"]
    ]


@few_large_examples
@given(
    st.lists(st.lists(st.text('ab;," \\é'), min_size=2), min_size=30),
    st.sampled_from(";,|"),
)
def test_split_quoted_round_trips_csv_writer_output(spark, records, delimiter):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert (
        apply(spark, lambda line: delimited.split_quoted(line, delimiter), lines)
        == records
    )


def test_split_quoted_returns_null_for_malformed_quoting(spark):
    cases = {'a;"b': None, '"a"b;c': None, '"': None, 'a"b;c': ['a"b', "c"], "": [""]}
    assert_cases(spark, lambda line: delimited.split_quoted(line, ";"), cases)


def test_like_ignores_only_ascii_case_and_matches_non_wildcards_literally(spark):
    cases = {
        "xA.-é": True,
        "a.\néz": True,
        "ab-é": False,
        "a.é": False,
        "a.-É": False,
        None: None,
    }
    assert_cases(spark, lambda value: text.like_ignoring_case(value, "%a._é%"), cases)


def test_password_rules(spark):
    cases = {
        "xJm@Qn7?2A": [],
        "xJm@Qn7?2": ["too_short"],
        "xjm@qn7?2a": ["no_upper"],
        "XJM@QN7?2A": ["no_lower"],
        "xJm@Qnu?nA": ["no_digit"],
        "xJm3Qn7m2A": ["no_symbol"],
        "xJmtQnUmNA": ["no_digit", "no_symbol"],
        None: ["too_short"],
    }
    assert_cases(spark, lambda password: text.password_violations(password, 10), cases)


@pytest.mark.parametrize(
    ("decimal_mark", "cases"),
    [
        (
            None,
            {
                "1.250 €": 1250,
                "1,250": 1250,
                "1.800,50": 180050,
                " dos mil€": 2000,
                "molts": None,
                "": None,
            },
        ),
        (",", {"1.800,50": Decimal("1800.50"), "1.800": 1800, "1,800": None}),
        (".", {"1,800.5": Decimal("1800.50"), "dos mil": 2000}),
    ],
)
def test_parse_free_text_amount(spark, decimal_mark, cases):
    def parse(value):
        return parsing.parse_free_text_amount(
            parsing.strip_currency(value, ["€"]), {"dos mil": 2000}, decimal_mark
        )

    assert_cases(spark, parse, cases)


def test_parse_short_date_pivots_two_digit_years_at_70(spark):
    cases = {
        "12/31/69": date(2069, 12, 31),
        " 01/01/70": date(1970, 1, 1),
        "02/30/24": None,
        "1/1/70": None,
    }
    assert_cases(spark, parsing.parse_short_date, cases)


def test_parse_timestamp_returns_null_for_incomplete_or_invalid_values(spark):
    invalid_cases = dict.fromkeys(
        [
            "2023-02-29 00:00:00",
            "2024-01-01",
            "2024-01-01T00:00:00",
            "0000-01-01 00:00:00",
        ]
    )
    assert_cases(
        spark,
        parsing.parse_timestamp,
        {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30), **invalid_cases},
    )


def test_age_uses_365_day_years_and_rounds_down(spark):
    cases = {
        date(2025, 1, 1): 1,
        date(2025, 1, 2): 0,
        date(2026, 1, 2): -1,
        date(2008, 1, 6): 18,
    }
    assert_cases(
        spark,
        lambda birth_date: dates.age_in_years(birth_date, date(2026, 1, 1)),
        cases,
        "date",
    )


def test_bins_include_lower_edge(spark):
    cases = {
        17: None,
        18: "young",
        29: "young",
        30: "old",
        149: "old",
        150: None,
        None: None,
    }
    assert_cases(
        spark,
        lambda age: numbers.bin_by_lower_edges(
            age, {"young": 18, "old": 30}, below=150
        ),
        cases,
        "int",
    )


def test_unmapped_values_have_null_category_position_and_are_not_recoded(spark):
    assert_cases(
        spark,
        lambda day: columns.category_position(day, dates.DAY_NAMES),
        {"Sunday": 7, "sunday": None, None: None},
    )
    assert_cases(spark, lambda value: text.recode(value, {}), {"kept": "kept"})


@few_large_examples
@given(
    st.lists(
        st.tuples(st.integers(-(10**24), 10**24), st.integers(-(10**12), 10**12)),
        min_size=20,
    ),
    st.booleans(),
)
def test_rounded_quotient_is_exact(spark, generated_pairs, half_even):
    edge_cases = [
        (5, 2),
        (7, 2),
        (-5, 2),
        (5, -2),
        (10**12 - 1, 2 * 10**12),
        (10**12 + 1, 2 * 10**12),
        (1, 0),
    ]
    pairs = [
        {"dividend": Decimal(cents) / 100, "divisor": divisor}
        for cents, divisor in edge_cases + generated_pairs
    ]

    def compute_expected(dividend, divisor):
        if not divisor:
            return None
        cents = Fraction(dividend) * 100 / divisor
        half_up_cents = math.floor(abs(cents) + Fraction(1, 2)) * (
            1 if cents > 0 else -1
        )
        return Decimal(round(cents) if half_even else half_up_cents) / 100

    def compute_actual(pair):
        return numbers.rounded_quotient(pair["dividend"], pair["divisor"], half_even)

    data_type = "struct<dividend: decimal(28,2), divisor: bigint>"
    assert apply(spark, compute_actual, pairs, data_type) == [
        compute_expected(**pair) for pair in pairs
    ]


@pytest.mark.parametrize("value", ["1.125", 10])
def test_decimal_literal_rejects_values_exceeding_precision_or_scale(spark, value):
    with pytest.raises(ValueError, match="does not fit"):
        numbers.decimal_literal(value, DecimalType(3, 2))
