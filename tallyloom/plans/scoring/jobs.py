"""Entry points for rule-based scoring. Rows that cannot be scored are quarantined, never dropped."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.integrity import require_empty
from tallyloom.plans.scoring import candidates, clients, triage
from tallyloom.sources.store import Outputs
from tallyloom.sources.tables import read_table
from tallyloom.sources.text_files import read_feed


def candidate_selection(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    quota: int = candidates.QUOTA,
) -> DataFrame:
    """Admit the first ``quota`` valid applications per vacancy, then score, classify and rank them.

    Writes ``candidate_ranking`` and ``invalid_applications``, and returns the status of every application.
    """
    applications = read_table(spark, input_dir, "applications")
    written = Outputs(spark, output_dir).replace(
        candidate_ranking=candidates.ranking(applications, quota).sortWithinPartitions(
            "vacancy_id", "place"
        ),
        invalid_applications=candidates.find_invalid_applications(applications),
    )
    return candidates.classify_applications(applications, written["candidate_ranking"])


def cart_abandonment_risk(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    behaviours: Mapping[int, clients.ShopperBehaviour] = clients.BEHAVIOURS,
    age_factors: Mapping[str, Decimal] = clients.AGE_FACTORS,
    strict: bool = False,
) -> DataFrame:
    """Score each client's cart abandonment risk and rank the clients for retargeting.

    Writes ``cart_risks`` and ``cart_risks_quarantine``. With ``strict``, an unknown code fails the run instead.
    """
    profiles = read_table(spark, input_dir, "client_profiles")
    risks, rejected = clients.score_abandonment_risk(profiles, behaviours, age_factors)
    if strict:
        require_empty(
            rejected, "Some clients have an unknown behaviour code or age group"
        )
    return Outputs(spark, output_dir).replace(
        cart_risks=risks, cart_risks_quarantine=rejected
    )["cart_risks"]


def insurance_pricing(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tiers: Mapping[int, clients.RiskTier] = clients.RISK_TIERS,
    strict: bool = False,
) -> DataFrame:
    """Price each client's insurance by tier and age, and rank all clients for manual fraud review.

    Writes ``insurance_prices`` in rank order, and ``insurance_quarantine``. With ``strict``, an unknown code fails
    the run instead.
    """
    prices, rejected = clients.insurance_prices(
        read_table(spark, input_dir, "client_profiles"), tiers
    )
    if strict:
        require_empty(
            rejected.filter(F.col("reason") == "unknown_tier"),
            "Some clients have an unknown insurance code",
        )
    outputs = Outputs(spark, output_dir)
    return outputs.replace(insurance_prices=prices, insurance_quarantine=rejected)[
        "insurance_prices"
    ]


def patient_triage(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
    weights: Mapping[str, int] = triage.SYMPTOM_WEIGHTS,
) -> DataFrame:
    """Rank the patients in each clinic queue by symptom risk score.

    Writes ``triage_queues`` in order of urgency, and malformed lines to ``triage_quarantine``.
    """
    lines = read_feed(spark, input_dir, "triage", folder)
    return Outputs(spark, output_dir).replace(
        triage_queues=triage.build_queues(lines, weights),
        triage_quarantine=triage.find_invalid_lines(lines),
    )["triage_queues"]


def access_code_audit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    min_length: int = clients.MIN_CODE_LENGTH,
) -> DataFrame:
    """Check every stored access code for length and character classes. Codes are never included in the output.

    Writes the number of entries per violation to ``access_code_violations``.
    """
    checked = clients.access_code_violations(
        read_table(spark, input_dir, "client_profiles"), min_length
    )
    counts = (
        checked.select(F.explode("violations").alias("violation"))
        .groupBy("violation")
        .count()
    )
    Outputs(spark, output_dir).replace(
        access_code_violations=counts.withColumnRenamed("count", "entries")
    )
    passed = F.array_size("violations") == 0
    return checked.select(
        "entry_id",
        F.array_join("violations", ",").alias("violations"),
        passed.alias("passed"),
    )
