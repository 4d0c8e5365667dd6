"""Cart abandonment risk, insurance prices and access code checks for clients."""

from collections.abc import Mapping
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyloom.functions.columns import first_failed_check, map_lookup
from tallyloom.functions.numbers import MONEY, decimal_literal
from tallyloom.functions.text import password_violations
from tallyloom.operators.deduplication import last_per_key
from tallyloom.operators.ranking import sort_with_rank, with_rank
from tallyloom.session import materialize

FACTOR_TYPE = DecimalType(3, 2)
RISK_TYPE = DecimalType(5, 4)
MIN_CODE_LENGTH = 10


class ShopperBehaviour(NamedTuple):
    """A purchase funnel segment and its cart abandonment risk factor."""

    segment: str
    factor: Decimal


class RiskTier(NamedTuple):
    """An insurance risk class."""

    category: str
    base_price: Decimal
    fraud_rate: Decimal


# Shopping behaviour by behaviour code.
BEHAVIOURS = {
    0: ShopperBehaviour("Navega però no afegeix productes", Decimal("0.10")),
    1: ShopperBehaviour("Afegeix productes però no checkout", Decimal("0.25")),
    2: ShopperBehaviour("Arriba al checkout però no paga", Decimal("0.50")),
    3: ShopperBehaviour("Cistella abandonada <24h", Decimal("0.75")),
    4: ShopperBehaviour("Cistella abandonada >24h", Decimal("0.90")),
}

# Abandonment risk multiplier by age group.
AGE_FACTORS = {
    "18-25": Decimal("1.20"),
    "26-40": Decimal("1.00"),
    "41-60": Decimal("0.85"),
    "60+": Decimal("0.70"),
}

# Insurance tiers by insurance code.
RISK_TIERS = {
    0: RiskTier("Baix risc", Decimal(120), Decimal("0.01")),
    1: RiskTier("Risc mitjà", Decimal(200), Decimal("0.05")),
    2: RiskTier("Risc alt", Decimal(350), Decimal("0.15")),
    3: RiskTier("Risc crític", Decimal(500), Decimal("0.30")),
}


def get_latest_profiles(profiles: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns from each client's latest entry and materialize the result."""
    entries = profiles.select("client_id", "entry_id", *columns)
    return materialize(last_per_key(entries, ["client_id"], ["entry_id"]), "clients")


def score_abandonment_risk(
    profiles: DataFrame,
    behaviours: Mapping[int, ShopperBehaviour] = BEHAVIOURS,
    age_factors: Mapping[str, Decimal] = AGE_FACTORS,
) -> tuple[DataFrame, DataFrame]:
    """Return scored clients ranked by descending risk, and rejected clients with their ``reason``."""
    behaviour_lookup = {
        code: F.struct(
            F.lit(segment).alias("segment"),
            decimal_literal(factor, FACTOR_TYPE).alias("behaviour_factor"),
        )
        for code, (segment, factor) in behaviours.items()
    }
    age_factor_lookup = {
        group: decimal_literal(factor, FACTOR_TYPE)
        for group, factor in age_factors.items()
    }
    valid, rejected = _split_valid_invalid(
        get_latest_profiles(profiles, "behaviour_code", "age_group"),
        unknown_behaviour=F.col("behaviour_code").isin(*behaviours),
        unknown_age_group=F.col("age_group").isin(*age_factors),
    )
    risks = (
        valid.withColumn(
            "behaviour", map_lookup(F.col("behaviour_code"), behaviour_lookup)
        )
        .select(
            "client_id",
            "behaviour.*",
            map_lookup(F.col("age_group"), age_factor_lookup).alias("age_factor"),
        )
        .withColumn(
            "risk", (F.col("behaviour_factor") * F.col("age_factor")).cast(RISK_TYPE)
        )
    )
    return with_rank(risks, [F.desc("risk"), "client_id"]), rejected


def insurance_prices(
    profiles: DataFrame, tiers: Mapping[int, RiskTier] = RISK_TIERS
) -> tuple[DataFrame, DataFrame]:
    """Return priced clients ranked for fraud review, and rejected clients with their ``reason``.

    The price is the tier's base price plus one percent for each year of age.
    """
    tier_lookup = {
        code: F.struct(
            F.lit(category).alias("category"),
            decimal_literal(base_price, MONEY).alias("base_price"),
            decimal_literal(fraud_rate, FACTOR_TYPE).alias("fraud_rate"),
        )
        for code, (category, base_price, fraud_rate) in tiers.items()
    }
    valid, rejected = _split_valid_invalid(
        get_latest_profiles(profiles, "insurance_code", "age"),
        unknown_tier=F.col("insurance_code").isin(*tiers),
        no_age=F.col("age").isNotNull(),
    )
    price = F.col("base_price") * (F.col("age").cast("bigint") + 100) * Decimal("0.01")
    priced = (
        valid.withColumn("tier", map_lookup(F.col("insurance_code"), tier_lookup))
        .select("client_id", "entry_id", "age", "tier.*")
        .withColumn("price", price.cast(MONEY))
        .drop("age")
    )
    return (
        sort_with_rank(
            priced, [F.desc("fraud_rate"), F.desc("price"), "entry_id"]
        ).drop("entry_id"),
        rejected,
    )


def access_code_violations(
    profiles: DataFrame, min_length: int = MIN_CODE_LENGTH
) -> DataFrame:
    """Return an array of access code rule violations per entry, excluding the code itself."""
    return profiles.select(
        "entry_id",
        password_violations(F.col("access_code"), min_length).alias("violations"),
    )


def _split_valid_invalid(
    clients: DataFrame, **checks: Column
) -> tuple[DataFrame, DataFrame]:
    checked = clients.withColumn("reason", first_failed_check(checks))
    return checked.filter(F.col("reason").isNull()).drop("reason"), checked.filter(
        F.col("reason").isNotNull()
    )
