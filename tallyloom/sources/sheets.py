"""Parse spreadsheet exports: delimited files with a preamble and a header that varies by file."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.functions.columns import (
    with_pushdown_barrier,
    first_failed_check,
    map_lookup,
)
from tallyloom.functions.delimited import split_quoted
from tallyloom.functions.parsing import WORD_FLAGS, parse_as
from tallyloom.functions.text import empty_as_null
from tallyloom.operators.joins import join_lookup
from tallyloom.sources.text_files import LINE_COLUMNS


def parse_sheets(
    lines_df: DataFrame,
    schema: StructType,
    preamble_lines: int,
    names_by_position: Mapping[int, str],
    separator: str = ",",
) -> DataFrame:
    """Parse the lines below each file's header into the columns of ``schema`` and a ``rejection`` reason.

    Header names are overridden by ``names_by_position`` (1-based); otherwise their spaces are replaced with
    ``_``. Columns are then matched by name within each file. Missing columns and values that cannot be parsed
    as the declared type become null. A line is rejected if its file has no readable header, or if its field
    count differs from the header's.
    """
    header_line_no = preamble_lines + 1
    fields = F.col("fields")
    split_fields = with_pushdown_barrier(split_quoted(F.col("line_text"), separator))
    header_names = F.transform(
        fields,
        lambda name, index: F.coalesce(
            map_lookup(index + 1, names_by_position), F.translate(name, " ", "_")
        ),
    )
    headers_df = (
        lines_df.filter(F.col("line_no") == header_line_no)
        .withColumn("fields", split_fields)
        .withColumn("names", header_names)
    )
    layouts_df = headers_df.select(
        "file_name",
        F.array_size(fields).alias("width"),
        F.array(
            *(F.array_position("names", name).cast("int") - 1 for name in schema.names)
        ).alias("indexes"),
    )
    # Keep every line of a file too short to have a header, so it is rejected rather than silently dropped.
    body_df = join_lookup(lines_df, layouts_df, ["file_name"]).filter(
        (F.col("line_no") > header_line_no) | F.col("indexes").isNull()
    )
    raw_values = [
        empty_as_null(F.get(fields, F.col("indexes")[position]))
        for position in range(len(schema))
    ]
    rejection_reason = first_failed_check(
        {
            "no_header": F.col("width").isNotNull(),
            "wrong_fields": F.array_size(fields) == F.col("width"),
        }
    )
    return body_df.withColumn("fields", split_fields).select(
        *LINE_COLUMNS,
        rejection_reason.alias("rejection"),
        *(
            parse_as(raw_value, field.dataType, WORD_FLAGS, exponents=True).alias(
                field.name
            )
            for raw_value, field in zip(raw_values, schema)
        ),
    )
