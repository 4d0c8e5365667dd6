"""Document table helpers and column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def select_id_and_text(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Select the id, cast to ``bigint``, and the text, replacing null text with an empty string."""
    return df.select(F.col(id_column).cast("bigint"), text_or_empty().alias("text"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop rows of ``docs`` whose ``doc_id`` is in ``excluded`` with a null-safe anti join, preserving all columns."""
    all_docs = docs.alias("kept")
    excluded_ids = excluded.select("doc_id").distinct().alias("dropped")
    return all_docs.join(
        excluded_ids,
        F.col("kept.doc_id").eqNullSafe(F.col("dropped.doc_id")),
        "left_anti",
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for every array element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
