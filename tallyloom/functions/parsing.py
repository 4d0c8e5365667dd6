"""Strict parsing of strings into typed values.

Spark's casts accept padding, suffixes and partial dates. Loaders need to distinguish valid from invalid values, so
each parser validates the exact format before casting.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from tallyloom.functions.columns import map_lookup
from tallyloom.functions.numbers import MONEY
from tallyloom.functions.text import matches_whole, recode, remove_all, strip

DIGIT_FLAGS = {"0": False, "1": True}
WORD_FLAGS = {"False": False, "True": True}
TWO_DIGIT_YEAR_PIVOT = 70


def cast_if_matches(text: Column, pattern: str, data_type: DataType | str) -> Column:
    """Cast ``text`` to ``data_type`` if it fully matches ``pattern`` and is in range, otherwise return null."""
    return F.when(matches_whole(text, pattern), text.try_cast(data_type))


def parse_digits(text: Column, max_digits: int = 18) -> Column:
    """Parse a string containing only ASCII digits as a bigint."""
    return cast_if_matches(text, rf"\d{{1,{max_digits}}}", "bigint")


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` string as a timestamp without time zone."""
    return cast_if_matches(
        text, r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", TimestampNTZType()
    )


def parse_short_date(text: Column) -> Column:
    """Parse a valid ``mm/dd/yy`` date, ignoring surrounding spaces. Years 70-99 map to 19xx and 00-69 to 20xx."""
    trimmed = F.trim(text)
    month, day, year = (F.substring(trimmed, start, 2) for start in (1, 4, 7))
    century = F.when(year.try_cast("int") >= TWO_DIGIT_YEAR_PIVOT, "19").otherwise("20")
    iso_date = F.concat_ws("-", F.concat(century, year), month, day)
    return F.when(matches_whole(trimmed, r"\d\d/\d\d/\d\d"), iso_date.try_cast("date"))


def parse_price(text: Column) -> Column:
    """Parse a list price such as ``$12.50``. The dollar sign and surrounding spaces are optional."""
    return cast_if_matches(
        F.trim(remove_all(text, ["$"])), r"\d{1,16}(?:\.\d{1,2})?", MONEY
    )


def strip_currency(text: Column, currency_symbols: Sequence[str]) -> Column:
    """Remove currency symbols and surrounding whitespace from a free-text amount."""
    return strip(remove_all(text, currency_symbols))


def parse_free_text_amount(
    text: Column, number_words: Mapping[str, int], decimal_mark: str | None = None
) -> Column:
    """Parse a free-text amount written in digits or as one of ``number_words``. Apply ``strip_currency`` first.

    By default both ``.`` and ``,`` are thousands separators, so ``1.800,50`` parses as 180050. Pass one of them
    as ``decimal_mark`` to parse cents.
    """
    if decimal_mark not in (None, ".", ","):
        raise ValueError(f"The decimal mark must be '.' or ',', not {decimal_mark!r}")
    numeric_text = recode(
        text, {words: str(number) for words, number in number_words.items()}
    )
    digits = remove_all(
        numeric_text, [separator for separator in ".," if separator != decimal_mark]
    )
    return cast_if_matches(
        F.replace(digits, F.lit(","), F.lit(".")), r"[+-]?\d{1,15}(?:\.\d{1,2})?", MONEY
    )


def parse_as(
    text: Column,
    data_type: DataType,
    boolean_values: Mapping[str, bool] = DIGIT_FLAGS,
    exponents: bool = False,
) -> Column:
    """Parse a field from a delimited file as ``data_type``.

    ``boolean_values`` maps strings to booleans. ``exponents`` allows scientific notation (``1e-05``) for doubles.
    """
    match data_type:
        case StringType():
            return text
        case BooleanType():
            return map_lookup(text, boolean_values)
        case TimestampNTZType():
            return parse_timestamp(text)
        case IntegralType():
            return cast_if_matches(text, r"[+-]?\d++", data_type)
        case DecimalType():
            return cast_if_matches(
                text, rf"[+-]?(?=\.?\d)\d*+(?:\.\d{{0,{data_type.scale}}})?", data_type
            )
        case DoubleType():
            exponent_pattern = r"(?:[eE][+-]?\d++)?" if exponents else ""
            return cast_if_matches(
                text, rf"[+-]?(?=\.?\d)\d*+(?:\.\d*+)?{exponent_pattern}", data_type
            )
    raise TypeError(f"Cannot read {data_type.simpleString()} from text")
