"""Entry points for the card payment reports.

All reports include declined payments, and duplicate payments are counted once.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.ranking import deterministic_sample
from tallyloom.plans.payments import decline_model, reports
from tallyloom.plans.report_runs import Report, ReportRun
from tallyloom.sources.store import Outputs
from tallyloom.sources.tables import (
    read_raw_transactions,
    read_raw_transactions_covering_days,
    read_table,
    read_transactions,
)


def selling_countries(spark: SparkSession, input_dir: str) -> DataFrame:
    """List and count the countries whose companies have sales."""
    return reports.selling_countries(
        read_raw_transactions(spark, input_dir),
        read_table(spark, input_dir, "companies"),
    )


def inactive_companies(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the companies with no payments, as candidates for removal."""
    return reports.inactive_companies(
        read_raw_transactions(spark, input_dir),
        read_table(spark, input_dir, "companies"),
    )


def top_company_by_average(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the company name with the highest average payment amount."""
    transactions = read_transactions(spark, input_dir, "company_id", "amount")
    return reports.top_company_by_average(
        transactions, read_table(spark, input_dir, "companies")
    )


def transactions_of_country(
    spark: SparkSession, input_dir: str, *, country: str = reports.COUNTRY
) -> DataFrame:
    """List the payments made to companies in the given country."""
    companies = read_table(spark, input_dir, "companies")
    return reports.transactions_of_country(
        read_raw_transactions(spark, input_dir), companies, country
    )


def companies_above_average(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the companies with at least one payment above the overall average."""
    transactions = read_transactions(spark, input_dir, "company_id", "amount")
    return reports.companies_above_average(
        transactions, read_table(spark, input_dir, "companies")
    )


def frequent_users(
    spark: SparkSession, input_dir: str, *, above: int = reports.FREQUENT_THRESHOLD
) -> DataFrame:
    """List the users whose payment count exceeds the given threshold."""
    transactions = read_transactions(spark, input_dir, "user_id")
    return reports.frequent_users(
        transactions, read_table(spark, input_dir, "cardholders"), above
    )


def average_amount_by_iban(
    spark: SparkSession, input_dir: str, *, company_name: str = reports.COMPANY_NAME
) -> DataFrame:
    """Return a company's average payment amount per payer IBAN, in descending order."""
    companies = read_table(spark, input_dir, "companies")
    cards = _read_accounts(spark, input_dir)
    return reports.average_amount_by_iban(
        read_raw_transactions(spark, input_dir), companies, cards, company_name
    )


def top_days_by_revenue(
    spark: SparkSession, input_dir: str, *, days: int = reports.TOP_DAYS
) -> DataFrame:
    """Find the days with the highest revenue."""
    return reports.top_days_by_revenue(
        read_transactions(spark, input_dir, "paid_at", "amount"), days
    )


def amounts_in_range_on_dates(
    spark: SparkSession,
    input_dir: str,
    *,
    above: Decimal = reports.LOW_AMOUNT,
    below: Decimal = reports.HIGH_AMOUNT,
    dates: Sequence[date] = reports.REPORT_DATES,
) -> DataFrame:
    """List the sales on the given dates with an amount strictly between the bounds, including seller details."""
    raw_transactions = read_raw_transactions_covering_days(spark, input_dir, dates)
    companies = read_table(spark, input_dir, "companies")
    return reports.amounts_in_range_on_dates(
        raw_transactions, companies, above, below, dates
    )


def company_volume_class(
    spark: SparkSession,
    input_dir: str,
    *,
    threshold: int = reports.HIGH_VOLUME_THRESHOLD,
) -> DataFrame:
    """Count payments per company and flag high-volume sellers, for capacity planning."""
    transactions = read_transactions(spark, input_dir, "company_id")
    return reports.company_volume_class(
        transactions, read_table(spark, input_dir, "companies"), threshold
    )


def marketing_view(
    spark: SparkSession, input_dir: str, *, view: str = "marketing_view"
) -> DataFrame:
    """Register a session-scoped temporary view of each seller's contact details and average purchase amount."""
    transactions = read_transactions(spark, input_dir, "company_id", "amount")
    reports.marketing_contacts(
        transactions, read_table(spark, input_dir, "companies")
    ).createOrReplaceTempView(view)
    return spark.table(view).orderBy(F.desc_nulls_last("mean_amount"), "company_id")


def transaction_id_search(
    spark: SparkSession, input_dir: str, *, pattern: str = "%a7_c%"
) -> DataFrame:
    """Find the payments whose id matches a SQL ``LIKE`` pattern."""
    return reports.search_by_id(read_raw_transactions(spark, input_dir), pattern)


def transaction_sample(
    spark: SparkSession, input_dir: str, *, size: int = 100, seed: int = 42
) -> DataFrame:
    """Sample payments for inspection. The sample is deterministic for a given seed."""
    transactions = read_transactions(
        spark, input_dir, "company_id", "paid_at", "amount"
    )
    return deterministic_sample(transactions, "transaction_id", size, seed)


def payments_report_run(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all payment reports, each to its own folder, and return their manifest.

    Rerunning with the same ``output_dir`` recomputes only the incomplete reports.
    """
    companies = read_table(spark, input_dir, "companies")
    cardholders = read_table(spark, input_dir, "cardholders")
    cards = _read_accounts(spark, input_dir)
    transactions = read_transactions(
        spark, input_dir, "card_id", "company_id", "user_id", "paid_at", "amount"
    )
    run = ReportRun(spark, output_dir, job="payments_report_run", input_dir=input_dir)
    facts = run.shared("transactions", lambda: transactions)
    return run.write(
        [
            Report(
                "selling_countries",
                "country_count",
                lambda: reports.selling_countries(facts, companies),
            ),
            Report(
                "top_company_by_average",
                "mean_amount",
                lambda: reports.top_company_by_average(facts, companies),
            ),
            Report(
                "transactions_of_country",
                None,
                lambda: reports.transactions_of_country(facts, companies),
            ),
            Report(
                "companies_above_average",
                None,
                lambda: reports.companies_above_average(facts, companies),
            ),
            Report(
                "inactive_companies",
                None,
                lambda: reports.inactive_companies(facts, companies),
            ),
            Report(
                "frequent_users",
                "transactions",
                lambda: reports.frequent_users(facts, cardholders),
            ),
            Report(
                "average_amount_by_iban",
                "mean_amount",
                lambda: reports.average_amount_by_iban(facts, companies, cards),
            ),
            Report(
                "top_days_by_revenue",
                "revenue",
                lambda: reports.top_days_by_revenue(facts),
            ),
            Report(
                "amounts_in_range_on_dates",
                "amount",
                lambda: reports.amounts_in_range_on_dates(facts, companies),
            ),
            Report(
                "company_volume_class",
                "transactions",
                lambda: reports.company_volume_class(facts, companies),
            ),
        ]
    )


def decline_risk_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    score_from: date = date(2024, 1, 1),
    retrain: bool = False,
) -> DataFrame:
    """Train a decline risk model on payments before ``score_from``, and score the payments on or after that date.

    The model is saved under that cutoff date and reused by later runs unless ``retrain`` is set. Writes
    ``decline_risk`` and ``decline_risk_quality``.
    """
    transactions = read_transactions(
        spark, input_dir, "declined", *decline_model.INPUTS
    )
    in_scoring_period = F.to_date("paid_at") >= score_from
    outputs = Outputs(spark, output_dir)
    model_folder = outputs.folder(f"decline_model_before_{score_from}")
    model = decline_model.load_or_train(
        model_folder, transactions.filter(~in_scoring_period), retrain
    )
    predictions = decline_model.with_risk(model, transactions.filter(in_scoring_period))
    risk_scores = outputs.table("decline_risk").replace(
        predictions.select("transaction_id", "declined", "risk")
    )
    outputs.table("decline_risk_quality").replace(decline_model.quality(risk_scores))
    return risk_scores


def _read_accounts(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "credit_cards", "card_id", "iban")
