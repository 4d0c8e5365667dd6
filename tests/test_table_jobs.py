"""Tests for table load and maintenance jobs: side outputs, idempotency and folder-based input."""

import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyloom.cli import JOBS_BY_NAME
from tallyloom.expected_sql import load_expected_sql
from tallyloom.operators.integrity import KeyViolation
from tallyloom.plans.payments import table_jobs
from tallyloom.sources import store
from tallyloom.sources.schemas import CARD_TRANSACTIONS, CARDHOLDERS
from tallyloom.sources.store import Outputs
from tests.awkward_tables import (
    DIMENSION_LINES,
    LINES,
    POLICIES,
    make_payment_line,
    make_user_line,
)
from tests.support import (
    assert_same_table,
    make_file_lines,
    create_df,
    collect_sorted_rows,
    run_sql,
    read_output_table,
    write_inputs,
)


@pytest.fixture(scope="module")
def inbox(tmp_path_factory):
    """Write the edge-case feeds to files and return their root folder. Missing lines are written as blank lines."""
    root, files = tmp_path_factory.mktemp("inbox"), {}
    for line in LINES + DIMENSION_LINES:
        files.setdefault(line["file_name"], {})[line["line_no"]] = line["line_text"]
    for policy in POLICIES:
        files[f"policies/raises_{policy['policy_year']}.json"] = {
            1: policy["policy_json"]
        }
    for name, lines in files.items():
        (root / name).parent.mkdir(exist_ok=True)
        (root / name).write_text(
            "".join(lines.get(n + 1, "") + "\n" for n in range(max(lines))),
            encoding="utf-8",
        )
    return root


@pytest.mark.parametrize(
    ("name", "folders"),
    [
        ("payments_csv_load", {"folder": "payments"}),
        (
            "regional_users_load",
            {"american_folder": "users_american", "european_folder": "users_european"},
        ),
        (
            "dimension_csv_load",
            {"company_folder": "companies", "card_folder": "credit_cards"},
        ),
        ("survey_sheet_load", {"folder": "sheets"}),
        ("salary_policy_rates", {"policy_folder": "policies"}),
        ("league_standings", {"folder": "matches"}),
        ("trip_mileage", {"folder": "trips", "matrix_folder": "distances"}),
    ],
)
def test_folder_and_table_inputs_produce_same_result(
    spark, awkward_dir, empty_dir, inbox, name, folders
):
    result_df = JOBS_BY_NAME[name](
        spark,
        empty_dir,
        **{option: str(inbox / feed) for option, feed in folders.items()},
    )
    assert_same_table(
        result_df.toArrow(), run_sql(awkward_dir, load_expected_sql(name))
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("payments_csv_load", "card_transactions"),
        ("regional_users_load", "cardholders"),
        ("regional_users_load", "cardholders_rejected_lines"),
        ("dimension_csv_load", "companies_rejected_lines"),
        ("card_table_migration", "credit_cards"),
        ("transactions_append", "card_transactions"),
        ("transactions_upsert", "card_transactions"),
        ("transactions_delete", "card_transactions"),
        ("parent_stub_backfill", "credit_cards"),
        ("api_posts_merge", "posts"),
    ],
)
def test_job_is_idempotent(spark, awkward_dir, output_dir, name, table):
    JOBS_BY_NAME[name](spark, awkward_dir, output_dir)
    snapshot = read_output_table(spark, output_dir, table).toArrow()
    JOBS_BY_NAME[name](spark, awkward_dir, output_dir)
    assert snapshot.num_rows > 0
    assert_same_table(read_output_table(spark, output_dir, table).toArrow(), snapshot)


def test_star_schema_is_queryable_and_reflects_reload(
    spark, awkward_dir, empty_dir, output_dir
):
    table_jobs.payments_star_load(spark, empty_dir, output_dir, database="reloaded")
    assert spark.table("reloaded.card_transactions").count() == 0
    status_df = table_jobs.payments_star_load(
        spark, awkward_dir, output_dir, database="reloaded"
    )
    table_names = {
        table.name
        for table in spark.catalog.listTables("reloaded")
        if not table.isTemporary
    }
    assert table_names == {
        "card_transactions",
        "companies",
        "cardholders",
        "credit_cards",
    }
    assert (
        spark.table("reloaded.card_transactions").count()
        == status_df.filter("status = 'loaded'").count()
        > 0
    )
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "transactions_quarantine").select(
            "transaction_id", "reason"
        )
    ) == [
        ("huge", "unknown_company"),
        ("no-card", "unknown_card"),
        ("no-user", "unknown_user"),
        ("undated", "unknown_user"),
    ]


def test_star_schema_with_duplicate_key_is_not_published(spark, tmp_path, output_dir):
    input_dir = write_inputs(tmp_path / "input", companies=[{"company_id": "c1"}] * 2)
    with pytest.raises(KeyViolation, match="company_id"):
        table_jobs.payments_star_load(spark, input_dir, output_dir, database="refused")
    assert not spark.catalog.databaseExists("refused")
    assert not Outputs(spark, output_dir).table("companies").exists()


def test_append_upsert_and_delete_are_cumulative_and_report_affected_rows(
    spark, awkward_dir, output_dir
):
    appended_df = table_jobs.transactions_append(spark, awkward_dir, output_dir)
    assert collect_sorted_rows(
        appended_df.filter("inserted").select("transaction_id", "channel")
    ) == [("NEW", None), ("new", None)]
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "refused_inserts").select("transaction_id")
    ) == [("upper-bound",)]

    merged_df = table_jobs.transactions_upsert(spark, awkward_dir, output_dir)
    assert collect_sorted_rows(
        merged_df.filter("transaction_id = 'new'").select("outcome", "channel")
    ) == [("updated", " web ")]

    table_jobs.transactions_delete(spark, awkward_dir, output_dir)
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "deletion_counts")
    ) == [(merged_df.count(), 2, merged_df.count() - 2)]


def test_rejected_lines_retain_raw_text(spark, awkward_dir, output_dir):
    table_jobs.regional_users_load(spark, awkward_dir, output_dir)
    rejected_df = read_output_table(spark, output_dir, "cardholders_rejected_lines")
    assert collect_sorted_rows(
        rejected_df.select(F.substring_index("line_text", ",", 2), "status")
    ) == [
        ("+3,Ona", "malformed"),
        ("1,Again", "duplicate"),
        ("1,Europe", "duplicate"),
        ("1" * 19 + ",Ona", "malformed"),
        ("4,Ona", "malformed"),
        ("6,short", "malformed"),
    ]


def test_dimension_loads_incrementally_from_files(
    spark, empty_dir, tmp_path, output_dir
):
    for day, lines in {
        "first": '1,"Mug, blue",$4\nx,Bad,$1\n',
        "second": "1,Renamed,$5\n2,,$6\n",
    }.items():
        (tmp_path / day).mkdir()
        (tmp_path / day / "products.csv").write_text("id,name,price\n" + lines)
        loaded_df = table_jobs.keyed_csv_load(
            spark, empty_dir, output_dir, table="products", folder=tmp_path / day
        )
    assert collect_sorted_rows(loaded_df) == [(1, "Mug, blue", "$4"), (2, None, "$6")]
    rejected_df = read_output_table(
        spark, output_dir, "products_rejected_lines"
    ).select("line_text", "status")
    assert collect_sorted_rows(rejected_df) == [
        ("1,Renamed,$5", "duplicate"),
        ("x,Bad,$1", "malformed"),
    ]


def test_duplicate_and_empty_lines_are_rejected_when_existing_table_has_no_lineage(
    spark, tmp_path, output_dir
):
    Outputs(spark, output_dir).table("cardholders").replace(
        create_df(spark, CARDHOLDERS.toDDL(), [(1,)])
    )
    # The users are synthetic test data.
    lines = make_file_lines(
        "users_american",
        "1.csv",
        "header",
        make_user_line(1),
        make_user_line(2),
        make_user_line(2),
        make_user_line(""),
        "",
    )
    input_dir = write_inputs(
        tmp_path / "input",
        inbox_lines=[*lines, {**lines[0], "line_no": 7, "line_text": None}],
    )
    assert collect_sorted_rows(
        table_jobs.regional_users_load(spark, input_dir, output_dir).select("user_id")
    ) == [(1,), (2,)]
    rejected_df = read_output_table(
        spark, output_dir, "cardholders_rejected_lines"
    ).select("line_no", "status")
    assert collect_sorted_rows(rejected_df) == [
        (2, "duplicate"),
        (4, "duplicate"),
        *((line_no, "malformed") for line_no in (5, 6, 7)),
    ]
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "cardholders_loaded_lines").select(
            "origin.line_no"
        )
    ) == [(3,)]


def test_late_line_with_existing_id_is_duplicate_even_if_its_file_sorts_first(
    spark, tmp_path, output_dir
):
    initial_lines = make_file_lines(
        "payments", "b.csv", "header", make_payment_line("T1", amount="1.00")
    )
    late_lines = make_file_lines(
        "payments",
        "a.csv",
        "header",
        make_payment_line("T1", amount="99.00"),
        make_payment_line("T2"),
    )
    for run_index, lines in enumerate(
        [initial_lines, initial_lines + late_lines, late_lines + initial_lines]
    ):
        input_dir = write_inputs(tmp_path / str(run_index), inbox_lines=lines)
        result_df = table_jobs.payments_csv_load(spark, input_dir, output_dir)
    assert collect_sorted_rows(
        result_df.select("file_name", "line_no", "status", "amount")
    ) == [
        ("payments/a.csv", 2, "duplicate", None),
        ("payments/a.csv", 3, "loaded", 1.5),
        ("payments/b.csv", 2, "loaded", 1),
    ]
    transactions_df, rejected_df = (
        read_output_table(spark, output_dir, f"card_transactions{suffix}")
        for suffix in ("", "_rejected_lines")
    )
    assert collect_sorted_rows(transactions_df.select("transaction_id", "amount")) == [
        ("T1", 1),
        ("T2", 1.5),
    ]
    assert collect_sorted_rows(rejected_df) == [
        ("payments/a.csv", 2, late_lines[1]["line_text"], "duplicate")
    ]


def test_american_record_overrides_previously_loaded_european_record(
    spark, tmp_path, output_dir
):
    european_lines = make_file_lines(
        "users_european",
        "1.csv",
        "header",
        make_user_line(7, "Europe"),
        make_user_line(8, "Stays"),
    )
    american_lines = make_file_lines(
        "users_american", "1.csv", "header", make_user_line(7, "America")
    )
    for run_index, lines in enumerate(
        [european_lines, american_lines, european_lines + american_lines]
    ):
        input_dir = write_inputs(tmp_path / str(run_index), inbox_lines=lines)
        users_df = table_jobs.regional_users_load(spark, input_dir, output_dir)
        if run_index:
            assert collect_sorted_rows(users_df.select("user_id", "first_name")) == [
                (7, "America"),
                (8, "Stays"),
            ]
            rejected_df = read_output_table(
                spark, output_dir, "cardholders_rejected_lines"
            )
            assert collect_sorted_rows(rejected_df) == [
                ("users_european/1.csv", 2, make_user_line(7, "Europe"), "duplicate")
            ]


def test_catalog_tables_expose_declared_schema_and_current_rows_after_each_change(
    spark, awkward_dir, output_dir
):
    table_jobs.payments_star_load(spark, awkward_dir, output_dir, database="current")
    table_by_job = {
        "transactions_append": "card_transactions",
        "transactions_upsert": "card_transactions",
        "transactions_delete": "card_transactions",
        "card_table_migration": "credit_cards",
        "dimension_csv_load": "credit_cards",
        "parent_stub_backfill": "cardholders",
    }
    for job_name, table_name in table_by_job.items():
        rows_before = collect_sorted_rows(spark.table(f"current.{table_name}"))
        JOBS_BY_NAME[job_name](spark, awkward_dir, output_dir)
        assert repr(collect_sorted_rows(spark.table(f"current.{table_name}"))) != repr(
            rows_before
        )
        assert_same_table(
            spark.table(f"current.{table_name}").toArrow(),
            read_output_table(spark, output_dir, table_name).toArrow(),
        )
    assert spark.table("current.card_transactions").schema == CARD_TRANSACTIONS
    cards_df = spark.table("current.credit_cards")
    assert "pan" not in cards_df.columns and cards_df.filter(
        "card_id = 'k9'"
    ).first().new_date == date(2069, 1, 2)


def test_upsert_and_delete_write_only_changed_rows(spark, awkward_dir, output_dir):
    table_jobs.transactions_upsert(spark, awkward_dir, output_dir)
    table_jobs.transactions_delete(spark, awkward_dir, output_dir)
    _, *change_folders = (
        Outputs(spark, output_dir).table("card_transactions").current_folders()
    )
    assert [spark.read.parquet(folder).count() for folder in change_folders] == [3, 0]


def test_upsert_handles_missing_and_duplicate_ids_and_empty_lines(
    spread_spark, tmp_path
):
    # The payments are synthetic test data.
    facts = [
        {"transaction_id": key, "card_id": "k1", "channel": "web"}
        for key in ("copied", "copied", "left", None)
    ]
    changes = [
        ("copied", "app"),
        ("copied", "late"),
        ("new", ""),
        ("new", "late"),
        ("", "no id"),
    ]
    lines = [make_payment_line(key, channel=channel) for key, channel in changes]
    inbox_lines = make_file_lines("payments", "1.csv", "header", *lines, "", None)
    input_dir = write_inputs(
        tmp_path / "input", card_transactions=facts, inbox_lines=inbox_lines
    )
    merged_df = table_jobs.transactions_upsert(spread_spark, input_dir)
    assert collect_sorted_rows(
        merged_df.select("transaction_id", "card_id", "channel", "outcome")
    ) == [
        (None, "k1", "web", "untouched"),
        ("copied", "k1", "app", "updated"),
        ("left", "k1", "web", "untouched"),
        ("new", None, None, "inserted"),
    ]


def test_changes_are_applied_in_order_and_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "COMPACT_AFTER", 2)
    table = store.VersionedTable(spark, tmp_path / "v7")
    schema = "id int, value string"
    table.replace(create_df(spark, schema, [(1, "a"), (2, "b")]))
    steps = [
        (1, [], [(2, "b")]),
        (2, [(1, "c"), (2, "d")], [(1, "c"), (2, "d")]),
        (1, [(1, "e")], [(1, "e"), (2, "d")]),
    ]
    for deleted_id, inserted_rows, expected in steps:
        assert (
            collect_sorted_rows(
                table.change(
                    create_df(spark, "id int", [(deleted_id,)]),
                    create_df(spark, schema, inserted_rows),
                )
            )
            == expected
        )
    assert len(table.current_folders()) == 1


@pytest.mark.parametrize(
    "name", ["payments_csv_load", "transactions_append", "transactions_upsert"]
)
def test_check_keys_enforces_foreign_keys_on_insert(spark, tmp_path, output_dir, name):
    lines = [
        make_payment_line("known", company_id="c1"),
        make_payment_line("orphan", company_id="c1", user_id="5"),
    ]
    tables = {
        "companies": [{"company_id": "c1"}],
        "inbox_lines": make_file_lines("payments", "1.csv", "header", *lines),
    }
    JOBS_BY_NAME[name](
        spark, write_inputs(tmp_path / "input", **tables), output_dir, check_keys=True
    )
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "card_transactions").select(
            "transaction_id"
        )
    ) == [("known",)]
    side_output = (
        "card_transactions_rejected_lines"
        if name == "payments_csv_load"
        else "payments_without_parent"
    )
    assert [
        row[-1] for row in read_output_table(spark, output_dir, side_output).collect()
    ] == ["unknown_user"]


def test_line_is_released_from_quarantine_once_parent_exists(
    spark, tmp_path, output_dir
):
    lines = make_file_lines(
        "payments", "1.csv", "header", make_payment_line("early", company_id="c1")
    )
    for companies in ([], [{"company_id": "c1"}]):
        input_dir = write_inputs(
            tmp_path / str(len(companies)), companies=companies, inbox_lines=lines
        )
        table_jobs.payments_csv_load(spark, input_dir, output_dir, check_keys=True)
        assert read_output_table(spark, output_dir, "card_transactions").count() == len(
            companies
        )
        assert read_output_table(
            spark, output_dir, "card_transactions_rejected_lines"
        ).count() == 1 - len(companies)


def test_refresh_loads_facts_with_late_arriving_dimensions_and_is_idempotent(
    spark, awkward_dir, inbox, output_dir
):
    result_df = table_jobs.payments_star_refresh(
        spark, awkward_dir, output_dir, database="fresh"
    )
    assert collect_sorted_rows(
        result_df.filter("origin != 'stored'").select(
            "transaction_id", "status", "company_name"
        )
    ) == [
        ("NEW", "inserted", None),
        ("huge", "unknown_user", 'Late, "Ltd"'),
        ("new", "unknown_user", None),
        ("no-card", "inserted", "Quorvane Market Ltd"),
        ("no-user", "unknown_user", None),
        ("undated", "unknown_user", "Quorvane Market Ltd\n"),
        ("upper-bound", "duplicate", None),
    ]
    assert read_output_table(spark, output_dir, "refused_facts").count() == 5
    quarantined_rows = read_output_table(
        spark, output_dir, "transactions_quarantine"
    ).collect()
    assert sorted(row.transaction_id for row in quarantined_rows) == [
        "huge",
        "new",
        "no-user",
        "undated",
    ]
    snapshots = {
        name: spark.table(f"fresh.{name}").toArrow()
        for name in ("card_transactions", "companies", "cardholders")
    }
    assert (
        snapshots["card_transactions"].num_rows
        == result_df.filter("status in ('kept', 'inserted')").count()
    )
    table_jobs.payments_star_refresh(
        spark, awkward_dir, output_dir, database="fresh", delivery_folder=str(inbox)
    )
    for name, snapshot in snapshots.items():
        assert_same_table(spark.table(f"fresh.{name}").toArrow(), snapshot)


def test_external_csv_import_derives_column_names_from_header(spark, tmp_path):
    (tmp_path / "towns.csv").write_text(
        "town name;postal code;cost\nPeñarel;007;1.5\n", encoding="latin-1"
    )
    options = {
        "table": "towns",
        "separator": ";",
        "charset": "latin1",
        "keep_as_text": ["postal code"],
    }
    imported_df = table_jobs.csv_table_import(spark, str(tmp_path), **options)
    assert imported_df.first().asDict() == {
        "town_name": "Peñarel",
        "postal_code": "007",
        "cost": 1.5,
    }


def test_load_output_can_be_used_as_report_input(spark, awkward_dir, output_dir):
    table_jobs.payments_csv_load(spark, awkward_dir, output_dir)
    assert collect_sorted_rows(JOBS_BY_NAME["sales_totals"](spark, output_dir)) == [
        (3, 3, 1.5)
    ]


def test_raises_are_computed_end_to_end_from_raw_files(spark, tmp_path, output_dir):
    header = ",first name,surnames,national id,city,birth day,birth month,birth year,job group"
    sections = {
        "base_increment_by_group": "A",
        "children_adjustment": "no_children",
        "age_adjustment": "30-44",
    }
    policy = {
        section: {key: 0.01}
        for section, key in {**sections, "cost_of_living_adjustment": "low"}.items()
    }
    input_files = {
        "sheets/office.csv": f"Staff\n\n\n{header}\n"
        + "1,Ona,Prova,N1,Alfa,1,1,1990,A\n" * 2,
        "policies/2026.json": json.dumps(policy, indent=2),
        "city_context.csv/cities.csv": "city,country,cost index,transport score,climate\nAlfa,Nord,50.5,1.5,fred\n",
    }
    for name, text in input_files.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text(text)
    JOBS_BY_NAME["survey_sheet_load"](
        spark, str(tmp_path), output_dir, folder=tmp_path / "sheets"
    )
    JOBS_BY_NAME["csv_table_import"](
        spark, str(tmp_path), output_dir, table="city_context"
    )
    raises_df = JOBS_BY_NAME["salary_increment"](
        spark, output_dir, policy_folder=tmp_path / "policies"
    )
    assert collect_sorted_rows(raises_df.select("row_id", "total_rate")) == [
        (1, Decimal("0.04"))
    ]


def test_reports_run_on_migrated_star_schema(spark, awkward_dir, output_dir):
    table_jobs.payments_star_load(spark, awkward_dir, output_dir, database="migrated")
    table_jobs.card_table_migration(spark, awkward_dir, output_dir)
    assert ("c2", "last") in collect_sorted_rows(
        JOBS_BY_NAME["average_amount_by_iban"](spark, output_dir).select(
            "company_id", "iban"
        )
    )


def test_migration_reports_iban_corrections_and_preserves_report_on_rerun(
    spark, awkward_dir, output_dir
):
    for _ in range(2):
        table_jobs.card_table_migration(spark, awkward_dir, output_dir)
        corrections_df = read_output_table(spark, output_dir, "iban_corrections")
        assert collect_sorted_rows(corrections_df) == [
            ("k1", "ZZ1", "last"),
            ("k3", None, " padded"),
        ]


def test_unencodable_rows_are_quarantined(spark, awkward_dir, output_dir):
    table_jobs.latin1_csv_round_trip(spark, awkward_dir, output_dir)
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "contacts_not_encodable").select(
            "first_name"
        )
    ) == [("Łucja",)]
