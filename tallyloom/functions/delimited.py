"""Functions for splitting a line of delimited text into fields."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.text import matches_whole


def split_plain(line: Column, separator: str) -> Column:
    """Split a line on a literal separator, keeping empty fields."""
    return F.split(line, re.escape(separator))


def split_quoted(line: Column, separator: str) -> Column:
    """Split a line whose fields may be double-quoted, returning null if the quoting is malformed.

    Quoted fields may contain the single-character separator and escape quotes by doubling them. A quote in the
    middle of an unquoted field is a literal. Unlike ``from_csv``, this preserves the actual field count and
    rejects unclosed quotes.
    """
    if len(separator) != 1 or separator == '"':
        raise ValueError(
            f"The separator must be one character other than a quote, not {separator!r}"
        )
    sep_pattern = re.escape(separator)
    field_pattern = rf'"(?:[^"]++|"")*+"|(?!")[^{sep_pattern}]*+'
    terminated_line = F.concat(line, F.lit(separator))
    raw_fields = F.regexp_extract_all(
        terminated_line, F.lit(rf"({field_pattern}){sep_pattern}")
    )
    return F.when(~line.contains('"'), split_plain(line, separator)).when(
        matches_whole(terminated_line, rf"(?:(?:{field_pattern}){sep_pattern})++"),
        F.transform(raw_fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    content = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)
