"""Transformations for logged artist search responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.documents import (
    JSON_OBJECT,
    parse_json_document,
    extract_records,
)
from tallyloom.operators.changes import update_where
from tallyloom.operators.records import with_parsed_json
from tallyloom.plans.api import responses
from tallyloom.sources.schemas import BIGINT, STRING, build_schema

SEARCH_SCHEMA = build_schema(count=BIGINT)
ARTISTS_PATH = ("artists",)
ARTIST_SCHEMA = build_schema(
    id=STRING, name=STRING, type=STRING, score=BIGINT, area=build_schema(name=STRING)
)


def parse_searches(calls_df: DataFrame) -> DataFrame:
    """Return the successful searches with their parsed ``document``."""
    return responses.parse_responses(calls_df, "artist", JSON_OBJECT)


def extract_artists(calls_df: DataFrame) -> DataFrame:
    """Return one row per search and matching artist."""
    artists_df = responses.explode_records(
        parse_searches(calls_df), ARTISTS_PATH, ARTIST_SCHEMA, "call_id", "call_target"
    )
    return artists_df.select(
        "call_id",
        "item_no",
        F.col("call_target").alias("search_word"),
        F.col("id").alias("artist_id"),
        F.col("name").alias("artist_name"),
        F.col("type").alias("artist_type"),
        "score",
        F.col("area.name").alias("area_name"),
    )


def summarize_searches(calls_df: DataFrame) -> DataFrame:
    """Return one row per search, including failed searches, with its hit count and first artist."""
    searches_df = calls_df.filter(responses.is_get("artist"))
    cleaned_df = update_where(
        searches_df, ~responses.is_ok(), {"response_body": F.lit(None)}
    )
    document = F.col("document")
    return (
        with_parsed_json(cleaned_df, "response_body", JSON_OBJECT)
        .select(
            "call_id",
            F.col("call_target").alias("search_word"),
            "status_code",
            parse_json_document(document, SEARCH_SCHEMA)["count"].alias("total_hits"),
            F.get(extract_records(document, ARTISTS_PATH, ARTIST_SCHEMA), 0)[
                "name"
            ].alias("first_artist"),
        )
        .distinct()
    )
