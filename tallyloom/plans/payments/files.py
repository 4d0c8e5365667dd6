"""Parsers for the payment, user, company, card, correction and deletion input files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.functions.columns import Order, category_position
from tallyloom.functions.delimited import split_plain
from tallyloom.functions.parsing import parse_digits
from tallyloom.functions.text import fold_ascii_case, matches_whole
from tallyloom.operators.deduplication import flag_first, last_per_key
from tallyloom.operators.records import parse_delimited_lines
from tallyloom.operators.reshaping import union_tagged
from tallyloom.session import materialize, repartition_small_input
from tallyloom.sources.schemas import CARD_TRANSACTIONS, CARDHOLDERS, INPUT_TABLES
from tallyloom.sources.text_files import LINE_KEY, read_feed

LOADED = "loaded"
DUPLICATE = "duplicate"
MALFORMED = "malformed"

# User feed for each region. If an id appears in both regions, the one listed first takes precedence.
USER_FEEDS = {"American": "users_american", "European": "users_european"}

_USER_FILE_SCHEMA = StructType(
    [field for field in CARDHOLDERS if field.name != "user_region"]
)


def classify_lines(lines: DataFrame, schema: StructType, separator: str) -> DataFrame:
    """Parse each non-header line into typed columns and add a ``status``: loaded, duplicate or malformed.

    The first column is the deduplication key. The earliest well-formed line for each key is marked as loaded.
    """
    return _with_status(
        parse_delimited_lines(_skip_header(lines), schema, separator),
        schema.names[0],
        LINE_KEY,
    )


def classify_payment_lines(lines: DataFrame) -> DataFrame:
    """Apply ``classify_lines`` to the semicolon-delimited payment files."""
    return classify_lines(lines, CARD_TRANSACTIONS, separator=";")


def read_user_lines(
    spark: SparkSession, input_dir: str, *folders: str | None
) -> DataFrame:
    """Read and classify the lines of the ``USER_FEEDS``, or of one override folder per feed, tagged with ``user_region``."""
    feeds = [
        read_feed(spark, input_dir, feed, folder)
        for feed, folder in zip(USER_FEEDS.values(), folders)
    ]
    lines = _skip_header(
        union_tagged(dict(zip(USER_FEEDS, feeds, strict=True)), "user_region")
    )
    parsed = parse_delimited_lines(
        lines, _USER_FILE_SCHEMA, separator=",", parsers={"user_id": parse_digits}
    )
    return _with_status(parsed, "user_id", [region_precedence(), *LINE_KEY])


def region_precedence() -> Column:
    """Return the sort key for a user's region. Lower values take precedence."""
    return category_position(F.col("user_region"), list(USER_FEEDS))


def read_dimension_lines(
    spark: SparkSession, input_dir: str, table_name: str, folder: str | None
) -> DataFrame:
    """Read and classify the lines of the company or card files. A card's ``user_id`` must contain only digits."""
    lines = read_feed(spark, input_dir, table_name, folder, table="dimension_lines")
    schema = INPUT_TABLES[table_name]
    parsers = {"user_id": parse_digits} if "user_id" in schema.names else None
    return _with_status(
        parse_delimited_lines(_skip_header(lines), schema, ",", parsers),
        schema.names[0],
        LINE_KEY,
    )


def get_loaded_payments(lines: DataFrame) -> DataFrame:
    """Return the well-formed payments, deduplicated by id and materialized."""
    loaded = classify_payment_lines(lines).filter(F.col("status") == LOADED)
    return materialize(loaded.select(*CARD_TRANSACTIONS.names), "payments")


def iban_corrections(lines: DataFrame) -> DataFrame:
    """Parse ``card_id;iban`` lines and keep the last one for each card. Lines without both fields are ignored."""
    fields = split_plain(F.col("line_text"), ";")
    corrections = lines.filter(
        matches_whole(F.col("line_text"), "[^;]++;[^;]++")
    ).select(
        *LINE_KEY, F.get(fields, 0).alias("card_id"), F.get(fields, 1).alias("iban")
    )
    return last_per_key(corrections, ["card_id"], LINE_KEY).select("card_id", "iban")


def parse_ids_to_delete(lines: DataFrame) -> DataFrame:
    """Return the trimmed, lowercased transaction id from each non-blank line."""
    ids = lines.select(fold_ascii_case(F.trim("line_text")).alias("transaction_id"))
    return ids.filter(F.col("transaction_id") != "")


def _skip_header(lines: DataFrame) -> DataFrame:
    return repartition_small_input(lines.filter(F.col("line_no") != 1), *LINE_KEY)


def _with_status(parsed: DataFrame, key: str, order_by: Order) -> DataFrame:
    """Add ``status``. The parsed lines and the small set of duplicates are materialized to avoid recomputation."""
    valid_key = F.when(F.col("well_formed"), F.col(key))
    keyed = materialize(
        parsed.withColumn("usable_key", valid_key).drop("well_formed"), "parsed"
    )
    flagged = flag_first(
        keyed.dropna(subset=["usable_key"]),
        ["usable_key"],
        order_by,
        LINE_KEY,
        "is_first",
    )
    duplicates = flagged.filter(~F.col("is_first")).select(
        *LINE_KEY, F.lit(DUPLICATE).alias("status")
    )
    status = F.when(F.col("usable_key").isNull(), MALFORMED).otherwise(
        F.coalesce("status", F.lit(LOADED))
    )
    joined = keyed.join(materialize(duplicates, "duplicates"), list(LINE_KEY), "left")
    return joined.withColumn("status", status).drop("usable_key")
