"""Validation, admission and scoring of job applications."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyloom.functions.columns import first_failed_check, null_as_false
from tallyloom.functions.numbers import bin_by_lower_edges, weighted_sum
from tallyloom.operators.ranking import top_per_group

QUOTA = 10
LEVEL_COLUMNS = ("language_level", "spreadsheet_level", "degree_level")
MAX_LEVEL = 3
SCORE_TYPE = DecimalType(12, 1)

# Points per year of experience and per unit of each level column.
SCORE_WEIGHTS = {"experience": Decimal("1.5"), **dict.fromkeys(LEVEL_COLUMNS, 1)}

# Minimum score for each tier. Scores below every threshold get LOWEST_TIER.
TIER_THRESHOLDS = {"Candidat/da adequat/da": 8, "Prioritat alta": 12}
LOWEST_TIER = "No prioritat"


def with_rejection_reason(applications: DataFrame) -> DataFrame:
    """Add ``reason``: the first column that is missing or out of range, or null for a valid application."""
    checks = {
        "experience": F.col("experience") >= 0,
        **{level: F.col(level).between(0, MAX_LEVEL) for level in LEVEL_COLUMNS},
        "vacancy_id": F.col("vacancy_id").isNotNull(),
    }
    return applications.withColumn("reason", first_failed_check(checks))


def find_invalid_applications(applications: DataFrame) -> DataFrame:
    """Return the applications that fail validation, with their rejection ``reason``."""
    return with_rejection_reason(applications).filter(F.col("reason").isNotNull())


def score_applications(applications: DataFrame) -> DataFrame:
    """Return the valid applications with their ``score`` and ``tier``."""
    return (
        with_rejection_reason(applications)
        .filter(F.col("reason").isNull())
        .drop("reason")
        .withColumn("score", weighted_sum(SCORE_WEIGHTS).cast(SCORE_TYPE))
        .withColumn(
            "tier",
            F.coalesce(
                bin_by_lower_edges(F.col("score"), TIER_THRESHOLDS), F.lit(LOWEST_TIER)
            ),
        )
    )


def select_earliest_candidates(candidates: DataFrame, quota: int = QUOTA) -> DataFrame:
    """Select the first ``quota`` candidates per vacancy by application ID, regardless of score."""
    return top_per_group(candidates, ["vacancy_id"], ["application_id"], quota).drop(
        "place"
    )


def compute_admission_changes(
    existing: DataFrame, incoming: DataFrame, quota: int = QUOTA
) -> DataFrame:
    """Return newly admitted ``incoming`` candidates, plus displaced ``existing`` ones flagged with ``is_absent``."""
    candidates = existing.withColumn("is_held", F.lit(True)).join(
        select_earliest_candidates(incoming, quota), existing.columns, "full_outer"
    )
    # Each window partition has at most 2 * quota rows.
    arrival_rank = F.row_number().over(
        Window.partitionBy("vacancy_id").orderBy("application_id")
    )
    flagged = candidates.withColumn("is_absent", arrival_rank > quota)
    return flagged.filter(null_as_false(F.col("is_held")) == F.col("is_absent")).drop(
        "is_held"
    )


def ranking(applications: DataFrame, quota: int = QUOTA) -> DataFrame:
    """Rank admitted candidates by score, adding ``place``. Each vacancy partition has at most ``quota`` rows."""
    score_window = Window.partitionBy("vacancy_id").orderBy(
        F.desc("score"), "application_id"
    )
    return select_earliest_candidates(
        score_applications(applications), quota
    ).withColumn("place", F.row_number().over(score_window).cast("bigint"))


def classify_applications(applications: DataFrame, admitted: DataFrame) -> DataFrame:
    """Assign each application a ``status``: admitted, over_quota or invalid."""
    status = (
        F.when(F.col("reason").isNotNull(), "invalid")
        .when(F.col("place").isNotNull(), "admitted")
        .otherwise("over_quota")
    )
    return (
        with_rejection_reason(applications)
        .join(
            admitted.select("application_id", "score", "tier", "place"),
            "application_id",
            "left",
        )
        .select(
            "application_id",
            "vacancy_id",
            status.alias("status"),
            "reason",
            "score",
            "tier",
            "place",
        )
    )
