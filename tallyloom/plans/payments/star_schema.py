"""The star schema: a fact table of payments with companies, cardholders and cards as its dimensions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.columns import category_position
from tallyloom.functions.parsing import parse_short_date
from tallyloom.operators.changes import flag_new_keys
from tallyloom.operators.integrity import require_empty
from tallyloom.operators.joins import join_lookups
from tallyloom.operators.reshaping import stack_columns, union_tagged
from tallyloom.plans.payments.files import DUPLICATE
from tallyloom.session import materialize
from tallyloom.sources.store import Outputs, VersionedTable
from tallyloom.sources.tables import read_table

FACT_TABLE = "card_transactions"
FACT_KEY = "transaction_id"
MIGRATED_COLUMN = "new_date"
STATUS_INSERTED = "inserted"

# The primary key of each dimension. The fact table's foreign key column has the same name.
DIMENSION_KEYS = {
    "companies": "company_id",
    "cardholders": "user_id",
    "credit_cards": "card_id",
}

# The human-readable label column of each dimension.
DIMENSION_DETAILS = {
    "companies": "company_name",
    "cardholders": "surname",
    "credit_cards": "iban",
}

# The rejection reason for each violated foreign key. The first reason that applies is reported.
REJECTION_REASONS = {
    "company_id": "unknown_company",
    "user_id": "unknown_user",
    "card_id": "unknown_card",
}


def get_table(outputs: Outputs, name: str) -> VersionedTable:
    """Return a star schema table by name. The fact table is partitioned by month."""
    return outputs.table(name, by_month_of="paid_at" if name == FACT_TABLE else None)


def read_dimensions(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    """Read the three dimension tables from the input, keyed by table name."""
    return {name: read_table(spark, input_dir, name) for name in DIMENSION_KEYS}


def read_current_dimensions(outputs: Outputs, input_dir: str) -> dict[str, DataFrame]:
    """Read the stored dimensions, falling back to the input for any that do not exist yet."""
    tables = {name: outputs.table(name) for name in DIMENSION_KEYS}
    return {
        name: (
            table.read()
            if table.exists()
            else read_table(outputs.spark, input_dir, name)
        )
        for name, table in tables.items()
    }


def migrate_cards(cards: DataFrame) -> DataFrame:
    """Drop the card number and add the parsed expiry date."""
    return cards.drop("pan").withColumn(
        MIGRATED_COLUMN, parse_short_date(F.col("expiring_date"))
    )


def find_fact_key_violations(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Each null or repeated id and each foreign key without a parent: ``key_name``, ``key_value`` and ``rows``.

    All four keys are found in one scan, and each value meets its dimension once, however many facts hold it.
    """
    key_columns = {
        key: {"key_value": F.col(key).cast("string")}
        for key in (FACT_KEY, *REJECTION_REASONS)
    }
    unpivoted = stack_columns(facts, key_columns, label="key_name")
    key_counts = unpivoted.groupBy("key_name", "key_value").agg(
        F.count("*").alias("rows")
    )
    is_null = F.col("key_value").isNull()
    is_candidate = F.when(
        F.col("key_name") == FACT_KEY, is_null | (F.col("rows") > 1)
    ).otherwise(~is_null)
    parents = {
        key: dimensions[name].select(F.col(key).cast("string"))
        for name, key in DIMENSION_KEYS.items()
    }
    parent_keys = union_tagged(
        {key: df.toDF("key_value") for key, df in parents.items()}, "key_name"
    )
    return key_counts.filter(is_candidate).join(
        parent_keys, ["key_name", "key_value"], "left_anti"
    )


def with_rejection_reason(facts: DataFrame, violations: DataFrame) -> DataFrame:
    """Add each fact's rejection ``reason``, or null, given the materialized result of ``find_fact_key_violations``.

    The facts are not shuffled as long as few keys are missing.
    """
    missing_keys = {}
    for key, reason in REJECTION_REASONS.items():
        value = F.col("key_value").try_cast(facts.schema[key].dataType)
        missing_keys[key] = violations.filter(F.col("key_name") == key).select(
            value.alias(key), F.lit(reason).alias(reason)
        )
    return join_lookups(facts, missing_keys).select(
        *facts.columns, F.coalesce(*REJECTION_REASONS.values()).alias("reason")
    )


def check_foreign_keys(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Validate foreign keys against ``dimensions`` and add a rejection ``reason``, which is null for valid facts."""
    return with_rejection_reason(
        facts, materialize(find_fact_key_violations(facts, dimensions), "broken-keys")
    )


def classify_incoming_facts(
    existing: DataFrame,
    batches: Mapping[str, DataFrame],
    dimensions: Mapping[str, DataFrame],
) -> DataFrame:
    """Union batches of incoming facts and add ``origin`` and ``status`` columns.

    ``batches`` is keyed by origin, in priority order, and ids must be unique within each batch. A fact is a duplicate
    if its id already exists or is inserted by an earlier batch. Otherwise it is marked as rejected or inserted.
    """
    incoming = check_foreign_keys(union_tagged(batches, "origin"), dimensions)
    batch_rank = category_position(F.col("origin"), list(batches))
    first_valid_rank = F.min(F.when(F.col("reason").isNull(), batch_rank)).over(
        Window.partitionBy(FACT_KEY)
    )
    status = F.when(
        ~F.col("is_new") | (first_valid_rank < batch_rank), DUPLICATE
    ).otherwise(F.coalesce("reason", F.lit(STATUS_INSERTED)))
    classified = flag_new_keys(existing, incoming, FACT_KEY).withColumn(
        "status", status
    )
    return materialize(classified.drop("reason", "is_new"), "offers")


def require_fact_keys(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> None:
    """Raise ``KeyViolation`` if the facts violate their primary key or any of their three foreign keys."""
    violations = find_fact_key_violations(facts, dimensions).select(
        F.concat_ws(" ", "key_name", "key_value")
    )
    require_empty(
        violations, "Facts have a null or repeated id, or a key without a parent"
    )
