"""Entry points that load and maintain the stored payment tables.

A job that modifies a table uses the one in ``output_dir``, initializing it from the input if it does not exist.
Every change is published atomically, and an interrupted job is safe to rerun. Any database in which these tables
are registered is refreshed as well.

With ``check_keys``, a job rejects payments whose company, user or card is not in the stored dimensions.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.functions.text import fold_ascii_case
from tallyloom.operators.changes import (
    flag_new_keys,
    filter_by_keys,
    get_rows_to_insert,
    update_from,
)
from tallyloom.operators.deduplication import first_per_key
from tallyloom.operators.integrity import ForeignKey, require_primary_key
from tallyloom.operators.joins import join_lookups
from tallyloom.operators.reshaping import clean_column_names, union_tagged
from tallyloom.plans.payments import files, star_schema
from tallyloom.plans.payments.line_loads import (
    insert_new_rows,
    load_lines,
    quarantine_lines,
)
from tallyloom.plans.payments.star_schema import (
    DIMENSION_DETAILS,
    DIMENSION_KEYS,
    FACT_KEY,
    FACT_TABLE,
    get_table,
)
from tallyloom.session import map_concurrently, materialize
from tallyloom.sources import filesystem
from tallyloom.sources.catalog import refresh_databases, register_database
from tallyloom.sources.csv_files import CsvFormat
from tallyloom.sources.schemas import CARD_TRANSACTIONS, CARDHOLDERS, INPUT_TABLES
from tallyloom.sources.store import Outputs, VersionedTable
from tallyloom.sources.tables import (
    read_raw_transactions,
    read_table,
    read_transactions,
    create_single_row_df,
)
from tallyloom.sources.text_files import LINE_KEY, read_feed

# The columns populated when a payment is inserted; the others stay null.
INSERTED_COLUMNS = (
    "transaction_id",
    "card_id",
    "company_id",
    "user_id",
    "lat",
    "longitude",
    "amount",
    "declined",
)

CONTACT_TEXT_COLUMNS = ("first_name", "surname", "city", "address")


def payments_star_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    database: str | None = None,
) -> DataFrame:
    """Load the raw payment tables into a star schema, quarantining facts that violate a foreign key.

    Each table is published only after the keys of its written data are validated, and all four are registered in
    ``database`` at the end. It defaults to ``payments``, or ``payments_trial`` for a load without ``output_dir``, whose
    files are temporary. Rejected facts go to ``transactions_quarantine``, and ``transaction_copies`` holds the row
    count of each duplicated payment. Returns the load status of each payment.
    """
    raw_transactions = read_raw_transactions(spark, input_dir)
    sources = star_schema.read_dimensions(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    tasks = [
        partial(
            materialize,
            star_schema.find_fact_key_violations(raw_transactions, sources),
            "broken-keys",
        ),
        *(
            partial(
                outputs.table(name).replace,
                sources[name],
                partial(require_primary_key, key=key),
            )
            for name, key in DIMENSION_KEYS.items()
        ),
    ]
    violations, *dimensions = map_concurrently(spark, lambda task: task(), tasks)

    checked = star_schema.with_rejection_reason(raw_transactions, violations)
    is_rejected = F.col("reason").isNotNull()
    duplicate_ids = (
        violations.filter(F.col("key_name") == FACT_KEY)
        .select("key_value", "rows")
        .toDF(FACT_KEY, "copies")
    )
    validate_keys = partial(
        star_schema.require_fact_keys, dimensions=dict(zip(DIMENSION_KEYS, dimensions))
    )
    quarantined, duplicate_counts = outputs.replace(
        transactions_quarantine=checked.filter(is_rejected).distinct(),
        transaction_copies=duplicate_ids,
    ).values()
    facts = get_table(outputs, FACT_TABLE).replace(
        checked.filter(~is_rejected).drop("reason").distinct(), validate_keys
    )
    register_database(
        outputs, _resolve_database(database, output_dir), [*DIMENSION_KEYS, FACT_TABLE]
    )

    outcomes = facts.withColumn("reason", F.lit(files.LOADED)).unionByName(quarantined)
    with_counts = outcomes.join(duplicate_counts, FACT_KEY, "left").fillna(
        {"copies": 1}
    )
    return with_counts.select(
        FACT_KEY, F.col("reason").alias("status"), "copies", "amount"
    )


def payments_star_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    database: str | None = None,
    delivery_folder: str | None = None,
) -> DataFrame:
    """Incrementally load companies, users, cards and payments into the star schema, preserving its key constraints.

    New dimension rows are appended first; existing rows never change. The facts in ``transactions_quarantine`` are
    then retried, ahead of the incoming ones. Facts that are still orphaned stay quarantined until the next load.
    Every rejection is recorded in ``refused_facts`` or ``<table>_rejected_lines``. If given, ``delivery_folder``
    contains the files, in one subfolder per feed.

    Returns every existing, retried and incoming fact with its origin, status and dimension labels.
    """
    outputs = Outputs(spark, output_dir)
    database = _resolve_database(database, output_dir)
    table = get_table(outputs, FACT_TABLE)
    if not table.exists():
        payments_star_load(spark, input_dir, outputs.root, database=database)

    def get_feed_folder(feed: str) -> str | None:
        return delivery_folder and filesystem.join(delivery_folder, feed)

    def ingest(name: str) -> DataFrame:
        if name == FACT_TABLE:
            lines = files.classify_payment_lines(
                read_feed(spark, input_dir, "payments", get_feed_folder("payments"))
            )
            quarantine_lines(
                outputs, name, lines.filter(F.col("status") != files.LOADED)
            )
            return lines.filter(F.col("status") == files.LOADED).select(
                *CARD_TRANSACTIONS.names
            )
        if name == "cardholders":
            lines = files.read_user_lines(
                spark, input_dir, *map(get_feed_folder, files.USER_FEEDS.values())
            )
        else:
            lines = files.read_dimension_lines(
                spark, input_dir, name, get_feed_folder(name)
            )
        load_lines(outputs, name, lines, INPUT_TABLES[name])
        return outputs.table(name).read()

    incoming, *updated_dimensions = map_concurrently(
        spark, ingest, [FACT_TABLE, *DIMENSION_KEYS]
    )
    dimensions = dict(zip(DIMENSION_KEYS, updated_dimensions))
    existing = table.read()
    quarantine = outputs.table("transactions_quarantine")
    quarantined = quarantine.read_or_create(
        lambda: existing.withColumn("reason", F.lit("")).limit(0)
    ).drop("reason")
    classified = star_schema.classify_incoming_facts(
        existing, {"quarantine": quarantined, "delivery": incoming}, dimensions
    )
    is_inserted = F.col("status") == star_schema.STATUS_INSERTED
    rejected = classified.filter(~is_inserted).withColumnRenamed("status", "reason")
    insert_new_rows(
        outputs.table("refused_facts"), rejected, FACT_KEY, "origin", "reason"
    )
    table.append(classified.filter(is_inserted).select(*existing.columns))
    orphans = rejected.filter(F.col("reason") != files.DUPLICATE).join(
        classified.filter(is_inserted), FACT_KEY, "left_anti"
    )
    quarantine.replace(
        first_per_key(orphans, [FACT_KEY], [F.col("origin") == "delivery"]).drop(
            "origin"
        )
    )
    register_database(outputs, database, [*DIMENSION_KEYS, FACT_TABLE])

    facts = existing.withColumns(
        {"origin": F.lit("stored"), "status": F.lit("kept")}
    ).unionByName(classified)
    facts = facts.select(
        FACT_KEY, "origin", "status", "amount", *DIMENSION_KEYS.values()
    )
    lookups = {
        key: dimensions[name].select(key, DIMENSION_DETAILS[name])
        for name, key in DIMENSION_KEYS.items()
    }
    return join_lookups(facts, lookups).select(
        FACT_KEY, "origin", "status", "amount", *DIMENSION_DETAILS.values()
    )


def payments_csv_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
    check_keys: bool = False,
) -> DataFrame:
    """Load semicolon-separated payment files into ``card_transactions``. A new line with an existing id is a duplicate.

    Rejected lines go to ``card_transactions_rejected_lines``. Returns the status of every line, with the parsed values
    of the loaded ones.
    """
    outputs = Outputs(spark, output_dir)
    lines = files.classify_payment_lines(
        read_feed(spark, input_dir, "payments", folder)
    )
    if check_keys:
        rejection_reason = F.when(F.col("status") == files.LOADED, F.col("reason"))
        checked = star_schema.check_foreign_keys(
            lines, star_schema.read_current_dimensions(outputs, input_dir)
        )
        lines = checked.withColumn("status", F.coalesce(rejection_reason, "status"))
    return _select_line_statuses(
        load_lines(outputs, FACT_TABLE, lines, CARD_TRANSACTIONS), CARD_TRANSACTIONS
    )


def regional_users_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    american_folder: str | None = None,
    european_folder: str | None = None,
) -> DataFrame:
    """Append the American and European user files to ``cardholders``, tagging each user with their region.

    The first line per id is kept, and American lines take precedence over European ones even if they arrive in a later
    load. The others go to ``cardholders_rejected_lines``.
    """
    outputs = Outputs(spark, output_dir)
    lines = files.read_user_lines(spark, input_dir, american_folder, european_folder)
    load_lines(outputs, "cardholders", lines, CARDHOLDERS, files.region_precedence())
    return outputs.table("cardholders").read()


def dimension_csv_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    company_folder: str | None = None,
    card_folder: str | None = None,
) -> DataFrame:
    """Load comma-separated company and card files into ``companies`` and ``credit_cards``, mapping columns by position.

    Malformed lines and those with a duplicate key go to ``<table>_rejected_lines``. Returns the status of every line,
    with the parsed values of the loaded ones.
    """
    outputs = Outputs(spark, output_dir)
    folders = {"companies": company_folder, "credit_cards": card_folder}

    def load_dimension(name: str) -> DataFrame:
        lines = files.read_dimension_lines(spark, input_dir, name, folders[name])
        outcomes = _select_line_statuses(
            load_lines(outputs, name, lines, INPUT_TABLES[name]), INPUT_TABLES[name]
        )
        return outcomes.select(
            *LINE_KEY, F.lit(name).alias("feed"), "status", *INPUT_TABLES[name].names
        )

    companies, cards = map_concurrently(spark, load_dimension, folders)
    return companies.unionByName(cards, allowMissingColumns=True)


def keyed_csv_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    table: str,
    folder: str,
) -> DataFrame:
    """Load the comma-separated files in ``folder`` into any table with a declared schema, such as ``products``.

    Columns are mapped by position, and the first is the primary key. Rejected lines go to ``<table>_rejected_lines``.
    """
    outputs = Outputs(spark, output_dir)
    schema = INPUT_TABLES[table]
    load_lines(
        outputs,
        table,
        files.classify_lines(read_feed(spark, input_dir, table, folder), schema, ","),
        schema,
    )
    return outputs.table(table).read()


def csv_table_import(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    table: str,
    separator: str = ",",
    charset: str = "utf-8",
    keep_as_text: Sequence[str] = (),
    multiline: bool = False,
) -> DataFrame:
    """Import ``<table>.csv``, a file or a folder, as a table with column names from the header and inferred types.

    Spaces in column names become ``_``. The columns in ``keep_as_text`` are read as strings. Enable
    ``multiline`` only if fields contain line breaks, because each file is then read by a single task.
    """
    source_path = filesystem.join(input_dir, f"{table}.csv")
    df = CsvFormat(separator, charset, multiline).read_inferred(
        spark, source_path, keep_as_text
    )
    return Outputs(spark, output_dir).table(table).replace(clean_column_names(df))


def card_table_migration(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Migrate ``credit_cards``: add the parsed expiry date, apply the IBAN corrections and drop the card number.

    ``iban_corrections`` records the original and latest IBAN of every card ever corrected. Earlier versions of
    ``credit_cards`` still contain the card numbers until those versions are expired.
    """
    outputs = Outputs(spark, output_dir)
    table = outputs.table("credit_cards")
    audit_table = outputs.table("iban_corrections")
    cards = (
        table.read() if table.exists() else read_table(spark, input_dir, "credit_cards")
    )
    corrections = materialize(
        files.iban_corrections(read_feed(spark, input_dir, "iban_fixes", folder)),
        "corrections",
    )
    current_ibans = cards.select("card_id", F.col("iban").alias("iban_before"))
    corrected = current_ibans.join(
        corrections.withColumnRenamed("iban", "iban_after"), "card_id"
    )
    if audit_table.exists():
        previously_corrected = audit_table.read()
        newly_corrected = corrected.join(previously_corrected, "card_id", "left_anti")
        corrected = update_from(
            previously_corrected, corrected.drop("iban_before"), "card_id"
        ).unionByName(newly_corrected)
    audit_table.replace(corrected)
    migrated = table.replace(
        update_from(star_schema.migrate_cards(cards), corrections, "card_id")
    )
    refresh_databases(outputs, "credit_cards")
    return migrated


def transactions_append(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
    check_keys: bool = False,
) -> DataFrame:
    """Append the ``INSERTED_COLUMNS`` of incoming payments to ``card_transactions``, without rewriting the table.

    Rows whose id already exists go to ``refused_inserts``. Returns the table, flagging the rows inserted by this run.
    """
    outputs = Outputs(spark, output_dir)
    table, existing = _read_or_create_facts(outputs, input_dir)
    incoming = _read_incoming_payments(outputs, input_dir, folder, check_keys).select(
        *INSERTED_COLUMNS
    )
    flagged = flag_new_keys(existing, incoming, FACT_KEY)
    outputs.replace(refused_inserts=flagged.filter(~F.col("is_new")).drop("is_new"))
    inserted = table.append(get_rows_to_insert(existing, flagged))
    refresh_databases(outputs, FACT_TABLE)
    return existing.withColumn("inserted", F.lit(False)).union(
        inserted.withColumn("inserted", F.lit(True))
    )


def transactions_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
    check_keys: bool = False,
) -> DataFrame:
    """Upsert incoming payment files into ``card_transactions``: update existing ids and insert new ones.

    An empty field keeps the existing value. Only the upserted rows are written. Returns the table with each row's
    ``outcome``.
    """
    outputs = Outputs(spark, output_dir)
    table, existing = _read_or_create_facts(outputs, input_dir)
    changes = _read_incoming_payments(outputs, input_dir, folder, check_keys)
    # Ids are never null here, but Spark would infer this filter for the update only, preventing reuse of the insert's scan.
    changes = changes.filter(F.col(FACT_KEY).isNotNull())
    matched_rows = materialize(existing.join(changes, FACT_KEY, "left_semi"), "touched")
    flagged = flag_new_keys(matched_rows, changes, FACT_KEY, matched=True)
    upserts = update_from(matched_rows, changes, FACT_KEY).union(
        get_rows_to_insert(matched_rows, flagged)
    )
    merged = table.change(matched_rows.select(FACT_KEY), upserts)
    refresh_databases(outputs, FACT_TABLE)
    outcome = F.when(F.col("is_new"), "inserted").otherwise("updated")
    outcomes = flagged.select(FACT_KEY, outcome.alias("outcome"))
    return merged.join(outcomes, FACT_KEY, "left").fillna({"outcome": "untouched"})


def transactions_delete(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Delete the listed payments from ``card_transactions``, ignoring ASCII case when matching ids.

    Only the deleted ids are written; the rows stay in the data files until the table is compacted. Row counts are
    recorded in ``deletion_counts``. Returns the remaining payments.
    """
    outputs = Outputs(spark, output_dir)
    table, existing = _read_or_create_facts(outputs, input_dir)
    ids_to_delete = files.parse_ids_to_delete(
        read_feed(spark, input_dir, "deletions", folder)
    )
    deleted = materialize(
        filter_by_keys(
            existing.select(FACT_KEY), fold_ascii_case(F.col(FACT_KEY)), ids_to_delete
        ),
        "deleted",
    )
    remaining = table.change(deleted, existing.limit(0))
    refresh_databases(outputs, FACT_TABLE)
    count_before = existing.count()
    count_after = remaining.count()
    outputs.table("deletion_counts").replace(
        create_single_row_df(
            spark,
            rows_before=count_before,
            rows_deleted=count_before - count_after,
            rows_after=count_after,
        )
    )
    return remaining.select(FACT_KEY, "paid_at", "amount")


def parent_stub_backfill(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append key-only stub rows to the three dimensions, so that every payment satisfies its foreign keys.

    Returns all dimension rows, flagging the stubs that this run added.
    """
    raw_transactions = read_raw_transactions(spark, input_dir)
    outputs = Outputs(spark, output_dir)

    def backfill_dimension(name: str) -> DataFrame:
        table = outputs.table(name)
        key = DIMENSION_KEYS[name]
        existing = table.read_or_create(lambda: read_table(spark, input_dir, name))
        stubs = table.append(ForeignKey(key, existing).stubs(raw_transactions))
        dimension = existing.withColumn("is_stub", F.lit(False)).union(
            stubs.withColumn("is_stub", F.lit(True))
        )
        ForeignKey(key, dimension).require(raw_transactions)
        refresh_databases(outputs, name)
        detail = F.col(DIMENSION_DETAILS[name])
        return dimension.select(
            F.col(key).cast("string").alias("parent_id"),
            "is_stub",
            detail.alias("detail"),
        )

    backfilled = dict(
        zip(DIMENSION_KEYS, map_concurrently(spark, backfill_dimension, DIMENSION_KEYS))
    )
    return union_tagged(backfilled, "table_name").select(
        "table_name", "parent_id", "is_stub", "detail"
    )


def latin1_csv_round_trip(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    separator: str = ";",
    charset: str = "latin1",
) -> DataFrame:
    """Export the cardholders' addresses as CSV in a legacy character set, and read the files back.

    Rows that cannot be encoded in ``charset`` go to ``contacts_not_encodable`` instead of being corrupted.
    """
    contacts = read_table(spark, input_dir, "cardholders").select(
        "user_id", *CONTACT_TEXT_COLUMNS
    )
    csv_format = CsvFormat(separator, charset)
    outputs = Outputs(spark, output_dir)
    is_encodable = csv_format.can_encode(contacts)
    outputs.table("contacts_not_encodable").replace(contacts.filter(~is_encodable))
    export_path = outputs.folder("contacts_csv").publish(
        lambda folder: csv_format.write(contacts.filter(is_encodable), folder)
    )
    # Cast back to bigint because small ids are inferred as int.
    return csv_format.read_inferred(
        spark, export_path, CONTACT_TEXT_COLUMNS
    ).withColumn("user_id", F.col("user_id").cast("bigint"))


def _resolve_database(database: str | None, output_dir: str | None) -> str:
    return database or ("payments" if output_dir else "payments_trial")


def _read_or_create_facts(
    outputs: Outputs, input_dir: str
) -> tuple[VersionedTable, DataFrame]:
    table = get_table(outputs, FACT_TABLE)
    return table, table.read_or_create(
        lambda: read_transactions(outputs.spark, input_dir)
    )


def _read_incoming_payments(
    outputs: Outputs, input_dir: str, folder: str | None, check_keys: bool
) -> DataFrame:
    """Read payments from the incoming files. With ``check_keys``, orphaned payments go to ``payments_without_parent``."""
    payments = files.get_loaded_payments(
        read_feed(outputs.spark, input_dir, "payments", folder)
    )
    if not check_keys:
        return payments
    checked = star_schema.check_foreign_keys(
        payments, star_schema.read_current_dimensions(outputs, input_dir)
    )
    insert_new_rows(
        outputs.table("payments_without_parent"),
        checked.dropna(subset=["reason"]),
        FACT_KEY,
        "reason",
    )
    return checked.filter(F.col("reason").isNull()).drop("reason")


def _select_line_statuses(lines: DataFrame, schema: StructType) -> DataFrame:
    value_columns = [
        F.when(F.col("status") == files.LOADED, F.col(name)).alias(name)
        for name in schema.names
    ]
    return lines.select(*LINE_KEY, "status", *value_columns)
