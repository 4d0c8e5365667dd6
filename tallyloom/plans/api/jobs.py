"""Entry points that build tables from the stored REST API call log.

Only bodies that are complete, valid JSON are parsed: no data is extracted from a truncated body.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyloom.plans.api import artists, audit, open_data, posts, responses
from tallyloom.plans.report_runs import Report, ReportRun
from tallyloom.session import materialize
from tallyloom.sources.csv_files import CsvFormat
from tallyloom.sources.schemas import BIGINT, BOOLEAN, STRING, build_schema
from tallyloom.sources.store import Outputs
from tallyloom.sources.tables import read_table

USER_SCHEMA = build_schema(id=BIGINT, name=STRING, address=build_schema(city=STRING))
TODO_ITEM_SCHEMA = build_schema(id=BIGINT, title=STRING, completed=BOOLEAN)


def api_response_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count calls, malformed bodies and returned records by method, endpoint and status."""
    return audit.summarize_response_health(_read_calls(spark, input_dir))


def api_field_inventory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the field names and types of each endpoint's records, to help define a schema."""
    return audit.profile_fields(_read_calls(spark, input_dir))


def api_posts_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest version of each post to ``listed_posts`` and malformed listings to ``unreadable_listings``."""
    calls = _read_calls(spark, input_dir)
    return Outputs(spark, output_dir).replace(
        listed_posts=posts.get_latest_posts(calls),
        unreadable_listings=posts.unreadable_listings(calls),
    )["listed_posts"]


def api_posts_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the logged inserts, updates and deletes into the listed posts and write the ``posts`` table.

    Calls without a valid id or body are written to ``skipped_post_changes``.
    """
    outputs = Outputs(spark, output_dir)
    listed_posts = api_posts_table(spark, input_dir, outputs.root).withColumn(
        "item_no", F.lit(1)
    )
    changes = posts.extract_change_events(_read_calls(spark, input_dir))
    active_posts = (
        posts.merge(listed_posts, changes).filter(~F.col("is_absent")).drop("is_absent")
    )
    return outputs.replace(
        posts=active_posts, skipped_post_changes=posts.get_skipped_changes(changes)
    )["posts"]


def api_users_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest record for each user from the stored listings."""
    users = responses.get_latest_records(
        _read_calls(spark, input_dir), "users", USER_SCHEMA
    )
    return users.select(F.col("id").alias("user_id"), "name", "address.city", "call_id")


def api_todos_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest record for each to-do item from the stored listings."""
    return responses.get_latest_records(
        _read_calls(spark, input_dir), "todos", TODO_ITEM_SCHEMA
    ).withColumnRenamed("id", "todo_id")


def artist_search_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the artist searches into one row per artist found. Writes ``unreadable_artist_searches``."""
    calls = _read_calls(spark, input_dir)
    Outputs(spark, output_dir).replace(
        unreadable_artist_searches=responses.filter_malformed(
            artists.parse_searches(calls)
        )
    )
    return artists.extract_artists(calls)


def artist_search_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the hit count and the first artist for each search."""
    return artists.summarize_searches(_read_calls(spark, input_dir))


def catalog_search_results(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the dataset titles returned by each catalog search, for dataset discovery."""
    return open_data.extract_search_results(_read_calls(spark, input_dir))


def catalog_search_words(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the successful searches and the datasets found for each catalog search term.

    Writes every returned title, with its call id and search term, to ``catalog_titles``.
    """
    searches = materialize(
        open_data.searches(_read_calls(spark, input_dir)), "searches"
    )
    Outputs(spark, output_dir).table("catalog_titles").replace(
        open_data.explode_titles(searches)
    )
    return open_data.summarize_search_terms(searches)


def catalog_first_resource(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each catalogued dataset's first resource and whether it is CSV or JSON."""
    return open_data.get_first_resources(_read_calls(spark, input_dir))


def open_data_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the records of each dataset's first resource to ``open_data_csv``, then read back and return the export."""
    records = open_data.dataset_records(_read_calls(spark, input_dir))
    csv_format = CsvFormat()
    export_path = (
        Outputs(spark, output_dir)
        .folder("open_data_csv")
        .publish(partial(csv_format.write, records))
    )
    return csv_format.read(spark, export_path, records.schema)


def api_report_run(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all audits, tables and exports from the call log, and return the manifest.

    Rerunning with the same ``output_dir`` recomputes only the incomplete outputs.
    """
    run = ReportRun(spark, output_dir, job="api_report_run", input_dir=input_dir)
    root = run.outputs.root
    get_records = open_data.dataset_records
    return run.write(
        [
            Report(
                "api_response_audit",
                "calls",
                partial(api_response_audit, spark, input_dir),
            ),
            Report(
                "api_field_inventory",
                "filled",
                partial(api_field_inventory, spark, input_dir),
            ),
            Report(
                "api_posts_merge",
                "user_id",
                partial(api_posts_merge, spark, input_dir, root),
            ),
            Report(
                "artist_search_summary",
                "total_hits",
                partial(artist_search_summary, spark, input_dir),
            ),
            Report(
                "artist_search_table",
                "score",
                partial(artist_search_table, spark, input_dir, root),
            ),
            Report(
                "catalog_search_words",
                "titles_found",
                partial(catalog_search_words, spark, input_dir, root),
            ),
            Report(
                "catalog_first_resource",
                "resource_count",
                partial(catalog_first_resource, spark, input_dir),
            ),
            Report(
                "open_data_export",
                "injured",
                lambda: get_records(_read_calls(spark, input_dir)),
                open_data.EXPORT_SCHEMA,
            ),
        ],
        total_type=DecimalType(38, 0),
    )


def _read_calls(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "api_calls")
