"""Parse clinic queues from ``name|age|symptoms`` lines and rank patients by symptom risk score."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.delimited import split_plain
from tallyloom.functions.text import (
    matches_whole,
    normalize_tokens,
    strip,
    token_weight_sum,
)
from tallyloom.operators.ranking import sort_with_rank
from tallyloom.sources.text_files import LINE_KEY

# Each symptom's contribution to the risk score.
SYMPTOM_WEIGHTS = {
    "dificultad_respirar": 5,
    "dolor_pecho": 4,
    "fiebre_alta": 3,
    "tos": 1,
    "fatiga": 1,
    "dolor_cabeza": 1,
}


def build_queues(
    lines: DataFrame, weights: Mapping[str, int] = SYMPTOM_WEIGHTS
) -> DataFrame:
    """Rank valid records by descending ``risk`` within each file, adding ``place``. Ties are broken by line number."""
    fields = split_plain(F.col("line_text"), "|")
    records = lines.filter(_is_valid_record()).select(
        *LINE_KEY,
        F.get(fields, 0).alias("patient_name"),
        strip(F.get(fields, 1)).try_cast("int").alias("age"),
        normalize_tokens(F.get(fields, 2)).alias("symptoms"),
    )
    scored = records.withColumns(
        {
            "symptoms": F.array_join("symptoms", ","),
            "risk": token_weight_sum(F.col("symptoms"), weights),
        }
    )
    return sort_with_rank(scored, [F.desc("risk"), "line_no"], within=["file_name"])


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that do not have exactly three fields or whose age is not an integer."""
    return lines.filter(~_is_valid_record())


def _is_valid_record() -> Column:
    return matches_whole(F.col("line_text"), r"[^|]*+\|\s*+[+-]?\d{1,9}\s*+\|[^|]*+")
