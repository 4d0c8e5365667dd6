"""Entry points for the streaming jobs. Each returns its output table once the stream terminates.

``batches`` is the target number of micro-batches for processing the existing data. With ``follow`` the job keeps
running and waits for new files or appends. Rerunning a job with the same ``output_dir`` resumes from its checkpoints.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.numbers import money_total
from tallyloom.plans.api import posts
from tallyloom.plans.leagues import standings
from tallyloom.plans.payments.reports import volume_class
from tallyloom.plans.sales.baskets import first_purchases
from tallyloom.plans.scoring import candidates
from tallyloom.sources.tables import read_table
from tallyloom.sources.text_files import LINE_COLUMNS, LINE_KEY
from tallyloom.streaming.arrivals import (
    DEFAULT_NUM_BATCHES,
    StreamRun,
    iter_stream_runs,
)
from tallyloom.streaming.sinks import KeyedTable, MonthlyPaymentSink
from tallyloom.streaming.totals import maintain_running_totals


def stream_transactions_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
    follow: bool = False,
) -> DataFrame:
    """Ingest payments into ``transactions_by_month`` exactly once, despite duplicate deliveries and restarts."""
    for run in iter_stream_runs(spark, output_dir, batches, follow):
        raw_df = run.read(input_dir, "card_transactions")
        sink = MonthlyPaymentSink(
            spark, run.outputs.path("transactions_by_month"), raw_df.schema
        )
        run.write("transactions_by_month", raw_df, sink.add_new)
    return sink.read().select(
        "transaction_id", "paid_month", "company_id", "paid_at", "amount"
    )


def stream_daily_revenue(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
    follow: bool = False,
) -> DataFrame:
    """Maintain daily payment counts, declines and revenue in ``daily_revenue``. Late rows update their day's totals."""
    for run in iter_stream_runs(spark, output_dir, batches, follow):
        dated_df = run.read(input_dir, "card_transactions").filter(
            F.col("paid_at").isNotNull()
        )
        paid_on = F.to_date("paid_at").alias("paid_on")
        payments_df = dated_df.select(
            "transaction_id", "paid_at", "declined", "amount", paid_on
        )
        aggregations = {
            "transactions": F.count("*"),
            "declines": F.count_if("declined"),
            "revenue": money_total("amount"),
        }
        table = maintain_running_totals(
            run, "daily_revenue", payments_df, "paid_on", aggregations
        )
    return table.read()


def stream_company_summary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
    follow: bool = False,
) -> DataFrame:
    """Maintain each known company's payment count, mean amount and volume class in ``company_summary``."""
    countries_df = read_table(spark, input_dir, "companies").select(
        "company_id", "country"
    )

    def add_summary_columns(totals_df: DataFrame) -> DataFrame:
        return totals_df.join(countries_df, "company_id").withColumns(
            {
                "mean_amount": F.try_divide(
                    F.col("revenue").cast("double"), "known_amounts"
                ),
                "volume_class": volume_class(F.col("transactions")),
            }
        )

    for run in iter_stream_runs(spark, output_dir, batches, follow):
        sales_df = run.read(input_dir, "card_transactions").filter(
            F.col("company_id").isNotNull()
        )
        payments_df = sales_df.select(
            "transaction_id", "paid_at", "company_id", "amount"
        )
        aggregations = {
            "transactions": F.count("*"),
            "known_amounts": F.count("amount"),
            "revenue": money_total("amount"),
        }
        table = maintain_running_totals(
            run,
            "company_summary",
            payments_df,
            "company_id",
            aggregations,
            add_summary_columns,
        )
    return table.read().select(
        "company_id", "country", "transactions", "mean_amount", "volume_class"
    )


def stream_first_purchases(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
    follow: bool = False,
) -> DataFrame:
    """Maintain each user's first payment in ``first_purchases``, updating it when an earlier one arrives late."""
    for run in iter_stream_runs(spark, output_dir, batches, follow):
        first_purchases_df = first_purchases(run.read(input_dir, "card_transactions"))
        table = _upsert_stream(run, "first_purchases", first_purchases_df, "user_id")
    return table.read()


def stream_candidate_admission(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    quota: int = candidates.QUOTA,
    batches: int = DEFAULT_NUM_BATCHES,
    follow: bool = False,
) -> DataFrame:
    """Maintain the first ``quota`` valid applications per vacancy, with their scores, in ``admitted_candidates``.

    A late application with a lower ID displaces the last one admitted. Invalid applications are written to
    ``rejected_applications``.
    """
    for run in iter_stream_runs(spark, output_dir, batches, follow):
        applications_df = run.read(input_dir, "applications")
        _upsert_stream(
            run,
            "rejected_applications",
            candidates.find_invalid_applications(applications_df),
            "application_id",
        )
        valid_df = candidates.score_applications(applications_df).select(
            "application_id", "vacancy_id", "score", "tier"
        )
        table = KeyedTable(
            run.outputs.table("admitted_candidates"),
            ["vacancy_id", "application_id"],
            valid_df.schema,
        )

        def upsert_admissions(batch_df: DataFrame, batch_id: int) -> None:
            admitted_df = table.read(among=batch_df.select("vacancy_id").distinct())
            table.upsert(
                candidates.compute_admission_changes(admitted_df, batch_df, quota),
                batch_id,
            )

        run.write("admitted_candidates", valid_df, upsert_admissions)
    return table.read()


def stream_league_standings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
    follow: bool = False,
) -> DataFrame:
    """Maintain each team's goals and points in ``team_totals``. Invalid lines go to ``rejected_match_lines``."""
    for run in iter_stream_runs(spark, output_dir, batches, follow):
        lines_df = (
            run.read(input_dir, "inbox_lines")
            .filter(F.col("feed") == "matches")
            .select(*LINE_COLUMNS)
        )
        _upsert_stream(
            run,
            "rejected_match_lines",
            standings.get_rejected_lines(lines_df),
            *LINE_KEY,
        )
        table = _upsert_stream(
            run,
            "team_totals",
            standings.compute_team_totals(lines_df).drop("first_seen"),
            "file_name",
            "team",
        )
    return table.read()


def stream_posts_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
    follow: bool = False,
) -> DataFrame:
    """Maintain ``current_posts`` from list, create, patch and delete events that may arrive out of order.

    Changes are applied in the order they were sent. A patch is deferred until its post arrives, and late events
    never restore a deleted post.
    """
    for run in iter_stream_runs(spark, output_dir, batches, follow):
        calls_df = run.read(input_dir, "api_calls")
        merged_df = posts.merge(
            posts.extract_post_versions(calls_df), posts.extract_change_events(calls_df)
        )
        table = _upsert_stream(run, "current_posts", merged_df, "post_id")
    return table.read()


def _upsert_stream(
    run: StreamRun, name: str, stream_df: DataFrame, *keys: str
) -> KeyedTable:
    table = KeyedTable(run.outputs.table(name), keys, stream_df.schema)
    run.write(name, stream_df, table.upsert)
    return table
