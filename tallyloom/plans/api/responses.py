"""Filter and parse responses from the call log. The log may repeat an entry, but only as an exact duplicate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.functions.documents import JSON_ARRAY, extract_records
from tallyloom.operators.deduplication import last_per_key
from tallyloom.operators.records import with_parsed_json

HTTP_OK = 200


def is_get(*endpoints: str) -> Column:
    """Check whether a call is a GET request to one of the endpoints."""
    return (F.col("http_method") == "GET") & F.col("endpoint").isin(*endpoints)


def is_ok() -> Column:
    """Check whether a call returned HTTP 200."""
    return F.col("status_code").eqNullSafe(HTTP_OK)


def get_successful_responses(calls: DataFrame, *endpoints: str) -> DataFrame:
    """Return the successful GET responses from the endpoints, deduplicated for batch input.

    Parsing a body costs more than shuffling it, so duplicates are dropped first. Streaming input is not
    deduplicated, because that would require unbounded state.
    """
    responses = calls.filter(is_get(*endpoints) & is_ok()).select(
        "call_id", "endpoint", "call_target", "response_body"
    )
    return responses if calls.isStreaming else responses.distinct()


def parse_responses(calls: DataFrame, endpoint: str, json_type: str) -> DataFrame:
    """Parse an endpoint's successful GET responses into a ``document`` column, which is null for malformed bodies."""
    return with_parsed_json(
        get_successful_responses(calls, endpoint), "response_body", json_type
    )


def filter_malformed(responses: DataFrame) -> DataFrame:
    """Return the rows from ``parse_responses`` whose body could not be parsed."""
    return responses.filter(F.col("document").isNull()).drop("document")


def explode_records(
    responses: DataFrame,
    path: Sequence[str],
    schema: StructType,
    *passthrough_cols: str
) -> DataFrame:
    """Explode the array at ``path`` into rows with ``passthrough_cols``, a 1-based ``item_no`` and the schema fields."""
    exploded_col = F.posexplode(extract_records(F.col("document"), path, schema)).alias(
        "index", "record"
    )
    records = responses.select(*passthrough_cols, exploded_col)
    return records.select(
        *passthrough_cols, (F.col("index") + 1).alias("item_no"), "record.*"
    )


def get_latest_records(
    calls: DataFrame, endpoint: str, schema: StructType
) -> DataFrame:
    """Return the latest record per ``id``, with its ``call_id``, from an endpoint that returns a JSON array."""
    latest_records = last_per_key(
        extract_record_versions(calls, endpoint, schema), ["id"], ["call_id", "item_no"]
    )
    return latest_records.select(*schema.names, "call_id")


def extract_record_versions(
    calls: DataFrame, endpoint: str, schema: StructType
) -> DataFrame:
    """Return every listed record that has an integer ``id``, with its source ``call_id`` and ``item_no``."""
    return explode_records(
        parse_responses(calls, endpoint, JSON_ARRAY), (), schema, "call_id"
    ).filter(F.col("id").isNotNull())
