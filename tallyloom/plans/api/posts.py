"""Build the posts table from listings and from logged POST, PATCH and DELETE calls.

Replaying a post's calls in order would require all of them in one task. Instead, max aggregations find each post's
latest listing, latest POST or DELETE, and latest patch per field. Because max is order-independent and idempotent,
the same aggregation works for batch and streaming input, even with duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import first_failed_check, null_as_false
from tallyloom.functions.documents import JSON_ARRAY, JSON_OBJECT, parse_json_document
from tallyloom.functions.parsing import cast_if_matches
from tallyloom.operators.records import with_parsed_json
from tallyloom.plans.api import responses
from tallyloom.sources.schemas import BIGINT, STRING, build_schema

POST = build_schema(id=BIGINT, userId=BIGINT, title=STRING, body=STRING)
FIELDS = ("user_id", "title", "body")

_COLUMN_RENAMES = {"id": "post_id", "userId": "user_id"}


def extract_post_versions(calls: DataFrame) -> DataFrame:
    """Return every post from every listing, with its source ``call_id`` and ``item_no``."""
    return responses.extract_record_versions(calls, "posts", POST).withColumnsRenamed(
        _COLUMN_RENAMES
    )


def get_latest_posts(calls: DataFrame) -> DataFrame:
    """Return the latest listed version of each post."""
    return responses.get_latest_records(calls, "posts", POST).withColumnsRenamed(
        _COLUMN_RENAMES
    )


def unreadable_listings(calls: DataFrame) -> DataFrame:
    """Return the successful listing calls whose body is not a complete JSON array."""
    return responses.filter_malformed(
        responses.parse_responses(calls, "posts", JSON_ARRAY)
    )


def extract_change_events(calls: DataFrame) -> DataFrame:
    """Return the successful calls that modify a post, with its id, the payload fields and a ``skip_reason`` if invalid."""
    method = F.col("http_method")
    successful_calls = calls.filter(
        (F.col("endpoint") == "posts")
        & method.isin("POST", "PATCH", "DELETE")
        & F.col("status_code").between(200, 299)
    ).withColumn("response_body", F.when(method == "POST", F.col("response_body")))
    parsed = with_parsed_json(successful_calls, "request_body", JSON_OBJECT, "request")
    parsed = with_parsed_json(parsed, "response_body", JSON_OBJECT, "response")
    created_id = parse_json_document(F.col("response"), build_schema(id=BIGINT))["id"]
    post_id = F.when(method == "POST", created_id).otherwise(
        cast_if_matches(F.col("call_target"), r"\d++", BIGINT)
    )
    skip_reason = first_failed_check(
        {
            "no_id": F.col("post_id").isNotNull(),
            "unreadable_body": (method == "DELETE") | F.col("request").isNotNull(),
        }
    )
    return parsed.withColumns(
        {"post_id": post_id, "sent": parse_json_document(F.col("request"), POST)}
    ).select(
        "call_id",
        "http_method",
        "post_id",
        F.col("sent.userId").alias("user_id"),
        "sent.title",
        "sent.body",
        skip_reason.alias("skip_reason"),
    )


def get_skipped_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct events from ``extract_change_events`` that cannot be applied."""
    return changes.filter(F.col("skip_reason").isNotNull()).distinct()


def merge(versions: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the events from ``extract_change_events``, in call order, to the latest listed version of each post.

    Returns one row per post id, with ``last_call_id``. ``is_absent`` flags posts that were deleted or that have so
    far appeared only in PATCH calls.
    """
    method = F.col("http_method")
    call_id = F.col("call_id")
    events = versions.withColumn("http_method", F.lit("GET")).unionByName(
        changes.filter(F.col("skip_reason").isNull()), allowMissingColumns=True
    )
    # Change events sort after all listings, regardless of call id.
    is_change = method != "GET"
    snapshot = F.struct(
        is_change.alias("is_change"), call_id, "item_no", method, *FIELDS
    )

    def get_latest_patch(name: str) -> Column:
        updates_field = (method == "PATCH") & F.col(name).isNotNull()
        return F.max(
            F.when(updates_field, F.struct(call_id, F.col(name).alias("value")))
        ).alias(f"{name}_patch")

    aggregated = events.groupBy("post_id").agg(
        F.max(F.when(method != "PATCH", snapshot)).alias("base"),
        *map(get_latest_patch, (*FIELDS, "call_id")),
    )
    overwrite_call_id = F.when(F.col("base.is_change"), F.col("base.call_id"))

    def apply_patch(name: str, base_value: Column) -> Column:
        patch = F.col(f"{name}_patch")
        return F.coalesce(
            F.when(
                ~null_as_false(patch["call_id"] < overwrite_call_id), patch["value"]
            ),
            base_value,
        )

    return aggregated.select(
        "post_id",
        *(apply_patch(name, F.col("base")[name]).alias(name) for name in FIELDS),
        apply_patch("call_id", overwrite_call_id).alias("last_call_id"),
        (~null_as_false(F.col("base.http_method") != "DELETE")).alias("is_absent"),
    )
