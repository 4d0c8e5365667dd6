"""Audits of the API call log: response health metrics and field profiles of the returned records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.documents import (
    JSON_OBJECT_OR_ARRAY,
    JSON_OBJECT_TYPE,
    json_type,
    blank_string_values,
    extract_records,
)
from tallyloom.operators.records import explode_map_entries, with_parsed_json
from tallyloom.plans.api import artists, open_data, responses

# JSON path to the array of records in each endpoint's response.
RECORD_PATHS = {
    "posts": (),
    "users": (),
    "todos": (),
    "artist": artists.ARTISTS_PATH,
    "datastore_search": open_data.RECORDS_PATH,
}


def summarize_response_health(calls_df: DataFrame) -> DataFrame:
    """Count calls, unparseable bodies and returned records per HTTP method, endpoint and status code.

    Metrics are computed before deduplication to avoid shuffling the response bodies.
    """
    group_cols = ["http_method", "endpoint", "status_code"]
    document = F.col("document")
    metrics_df = with_parsed_json(
        calls_df, "response_body", JSON_OBJECT_OR_ARRAY
    ).select(
        "call_id",
        *group_cols,
        document.isNull().alias("is_unreadable"),
        F.coalesce(F.json_array_length(document), F.lit(0)).alias("records"),
    )
    return (
        metrics_df.distinct()
        .groupBy(*group_cols, responses.is_ok().alias("is_ok"))
        .agg(
            F.count("*").alias("calls"),
            F.count_if("is_unreadable").alias("unreadable"),
            F.sum("records").alias("records"),
        )
    )


def profile_fields(calls_df: DataFrame) -> DataFrame:
    """Return the occurrence count, non-null count and JSON type of every top-level record field, however rare."""
    records = F.coalesce(
        *(
            F.when(
                F.col("endpoint") == endpoint,
                extract_records(
                    blank_string_values(F.col("document")), path, JSON_OBJECT_TYPE
                ),
            )
            for endpoint, path in RECORD_PATHS.items()
        )
    )
    documents_df = with_parsed_json(
        responses.get_successful_responses(calls_df, *RECORD_PATHS),
        "response_body",
        JSON_OBJECT_OR_ARRAY,
    )
    fields_df = explode_map_entries(
        documents_df.withColumn("record", F.explode(records)),
        "record",
        keep=["endpoint"],
    )
    type_counts_df = fields_df.groupBy(
        "endpoint", "name", json_type(F.col("value")).alias("kind")
    ).count()
    return type_counts_df.groupBy("endpoint", F.col("name").alias("field_name")).agg(
        F.sum("count").alias("present"),
        F.sum(F.when(F.col("kind").isNull(), 0).otherwise(F.col("count"))).alias(
            "filled"
        ),
        F.when(F.count("kind") > 1, "mixed")
        .otherwise(F.max("kind"))
        .alias("json_type"),
    )
