"""Parse open-data catalog responses. Each dataset lists resources, and each resource's records are paginated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import null_as_false
from tallyloom.functions.documents import (
    JSON_OBJECT,
    blank_string_values,
    parse_json_document,
    extract_records,
)
from tallyloom.functions.text import empty_as_null, fold_ascii_case
from tallyloom.operators.deduplication import last_per_key
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.ranking import group_key
from tallyloom.operators.records import with_parsed_json
from tallyloom.plans.api import responses
from tallyloom.session import materialize
from tallyloom.sources.schemas import BIGINT, STRING, build_schema

SEARCH_RESULTS_PATH = ("result", "results")
RESOURCES_PATH = ("result", "resources")
RECORDS_PATH = ("result", "records")

SEARCH_SCHEMA = build_schema(result=build_schema(count=BIGINT))
SEARCH_RESULT_SCHEMA = build_schema(title=STRING)
RESOURCE_SCHEMA = build_schema(id=STRING, name=STRING, format=STRING)
INCIDENT_SCHEMA = build_schema(
    _id=BIGINT, district=STRING, street=STRING, occurred_on=STRING, injured=BIGINT
)
EXPORT_SCHEMA = build_schema(
    dataset_id=STRING,
    record_id=BIGINT,
    resource_id=STRING,
    district=STRING,
    street=STRING,
    occurred_on=STRING,
    injured=BIGINT,
)

SUPPORTED_FORMATS = ("csv", "json")


def extract_search_results(calls: DataFrame) -> DataFrame:
    """Return one row per catalog search result, with the search term and its total hit count."""
    results = searches(calls).select(
        "*", F.posexplode("titles").alias("index", "title")
    )
    return results.select(
        "call_id",
        "search_word",
        "total_hits",
        (F.col("index") + 1).alias("item_no"),
        "title",
    )


def searches(calls: DataFrame) -> DataFrame:
    """Return deduplicated catalog searches, including failed ones. Non-string JSON values in ``titles`` become null."""
    body = F.when(responses.is_ok(), F.col("response_body")).alias("body")
    document = F.col("document")
    search_calls = (
        calls.filter(responses.is_get("package_search"))
        .select("call_id", "call_target", body)
        .distinct()
    )
    results, blanked_results = (
        extract_records(doc, SEARCH_RESULTS_PATH, SEARCH_RESULT_SCHEMA)
        for doc in (document, blank_string_values(document))
    )
    return with_parsed_json(search_calls, "body", JSON_OBJECT).select(
        "call_id",
        F.col("call_target").alias("search_word"),
        document.isNotNull().alias("is_answered"),
        parse_json_document(document, SEARCH_SCHEMA)["result"]["count"].alias(
            "total_hits"
        ),
        F.zip_with(
            results,
            blanked_results,
            lambda result, blanked: F.when(blanked["title"] == "", result["title"]),
        ).alias("titles"),
    )


def explode_titles(parsed_searches: DataFrame) -> DataFrame:
    """Explode the output of ``searches`` into one row per non-null title, with its call id and search term."""
    return parsed_searches.select(
        "call_id", "search_word", F.explode(F.array_compact("titles")).alias("title")
    )


def summarize_search_terms(parsed_searches: DataFrame) -> DataFrame:
    """Aggregate ``searches`` by term: total and successful searches, latest hit count and distinct title count."""
    term_key = group_key(["search_word"]).alias("word")
    search_stats = parsed_searches.groupBy(term_key).agg(
        F.count("*").alias("searches"),
        F.count_if("is_answered").alias("answered"),
        F.max_by("total_hits", F.when(F.col("is_answered"), F.col("call_id"))).alias(
            "latest_count"
        ),
    )
    title_counts = (
        explode_titles(parsed_searches)
        .groupBy(term_key)
        .agg(F.count_distinct("title").alias("titles_found"))
    )
    return (
        search_stats.join(title_counts, "word", "left")
        .fillna({"titles_found": 0})
        .select("word.*", "*")
        .drop("word")
    )


def get_first_resources(calls: DataFrame) -> DataFrame:
    """Return the first resource of each dataset's latest well-formed catalog entry, with a ``usable`` flag."""
    entries = responses.parse_responses(calls, "package_show", JSON_OBJECT).dropna(
        subset=["call_target", "document"]
    )
    first_resources = entries.withColumn(
        "resources", extract_records(F.col("document"), RESOURCES_PATH, RESOURCE_SCHEMA)
    ).select(
        F.col("call_target").alias("dataset_id"),
        "call_id",
        F.coalesce(F.array_size("resources"), F.lit(0)).alias("resource_count"),
        F.get("resources", 0).alias("resource"),
    )
    is_usable = F.col("resource.id").isNotNull() & fold_ascii_case(
        F.col("resource.format")
    ).isin(*SUPPORTED_FORMATS)
    return last_per_key(first_resources, ["dataset_id"], ["call_id"]).select(
        "dataset_id",
        "resource_count",
        *(
            F.col("resource")[name].alias(f"resource_{name}")
            for name in RESOURCE_SCHEMA.names
        ),
        null_as_false(is_usable).alias("usable"),
    )


def dataset_records(calls: DataFrame) -> DataFrame:
    """Return the records of each usable first resource, keeping the latest version of a record when pages overlap."""
    datasets = materialize(
        get_first_resources(calls).filter("usable").select("dataset_id", "resource_id"),
        "datasets",
    )
    pages = responses.parse_responses(
        calls, "datastore_search", JSON_OBJECT
    ).withColumnRenamed("call_target", "resource_id")
    records = responses.explode_records(
        pages, RECORDS_PATH, INCIDENT_SCHEMA, "resource_id", "call_id"
    )
    latest_records = last_per_key(
        records.filter(F.col("_id").isNotNull()),
        ["resource_id", "_id"],
        ["call_id", "item_no"],
    )
    return join_lookup(latest_records, datasets, ["resource_id"], "inner").select(
        "dataset_id",
        F.col("_id").alias("record_id"),
        "resource_id",
        *(
            empty_as_null(F.col(name)).alias(name)
            for name in ("district", "street", "occurred_on")
        ),
        "injured",
    )
