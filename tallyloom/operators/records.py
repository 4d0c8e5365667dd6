"""Parsing of delimited lines and JSON documents from a string column into records."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.functions.columns import (
    all_of,
    with_pushdown_barrier,
    null_as_false,
    named,
)
from tallyloom.functions.delimited import split_quoted
from tallyloom.functions.documents import is_valid_json
from tallyloom.functions.parsing import parse_as
from tallyloom.functions.text import empty_as_null


def parse_delimited_lines(
    lines_df: DataFrame,
    schema: StructType,
    separator: str,
    parsers: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Parse ``line_text`` by position into the columns of ``schema`` and add a ``well_formed`` flag.

    A line is well formed if its quotes are closed, it has one field per column and every non-empty field
    parses as its column's type. ``parsers`` overrides the default parser for individual columns.
    """
    fields = F.col("_fields")
    raw_values = {
        field.name: empty_as_null(F.get(fields, i)) for i, field in enumerate(schema)
    }
    parsed_values = {
        field.name: parse_as(raw_values[field.name], field.dataType) for field in schema
    }
    parsed_values.update(
        {name: parse(raw_values[name]) for name, parse in (parsers or {}).items()}
    )
    all_values_parsed = all_of(
        named(name).isNotNull() | raw_value.isNull()
        for name, raw_value in raw_values.items()
    )
    return (
        lines_df.withColumn(
            "_fields",
            with_pushdown_barrier(split_quoted(F.col("line_text"), separator)),
        )
        .withColumns(parsed_values)
        .withColumn(
            "well_formed",
            null_as_false((F.array_size(fields) == len(schema)) & all_values_parsed),
        )
        .drop("_fields")
    )


def with_parsed_json(
    df: DataFrame, json_col: str, shape: str, output_col: str = "document"
) -> DataFrame:
    """Copy ``json_col`` to ``output_col``, nulling values that are not complete, valid JSON of the given ``shape``."""
    return df.withColumn(
        output_col,
        with_pushdown_barrier(
            F.when(is_valid_json(named(json_col), shape), named(json_col))
        ),
    )


def explode_map_entries(df: DataFrame, map_col: str, keep: Sequence[str]) -> DataFrame:
    """Explode a JSON object parsed as a map into one row per entry: the ``keep`` columns, ``name`` and ``value``.

    If an object has duplicate keys, only the last occurrence is kept.
    """
    keys = F.map_keys(map_col)
    entries_df = df.withColumn(
        "has_repeats", F.size(F.array_distinct(keys)) < F.size(keys)
    ).select(
        *keep,
        map_col,
        "has_repeats",
        F.posexplode(map_col).alias("index", "name", "value")
    )
    has_later_duplicate = F.array_contains(
        F.slice(keys, F.col("index") + 2, F.size(keys)), F.col("name")
    )
    return entries_df.filter(~(F.col("has_repeats") & has_later_duplicate)).select(
        *keep, "name", "value"
    )
