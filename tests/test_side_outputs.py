"""Tests for the side outputs and options of the analysis jobs."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tallyloom.cli import JOBS_BY_NAME
from tallyloom.operators.integrity import KeyViolation
from tallyloom.sources.schemas import STAFF_SURVEY
from tallyloom.sources.store import Outputs
from tests.awkward_tables import FORMS, make_api_call, make_form, payment
from tests.support import (
    make_file_lines,
    collect_sorted_rows,
    read_output_table,
    write_inputs,
)


def test_cleaning_audits_removed_forms_and_null_counts(spark, awkward_dir, output_dir):
    clean_df = JOBS_BY_NAME["survey_clean"](spark, awkward_dir, output_dir)
    removed_rows = collect_sorted_rows(
        read_output_table(spark, output_dir, "removed_forms").select(
            "row_id", "resolution", "kept_row_id"
        )
    )
    expected_rejected = [(row_id, "rejected", None) for row_id in (6, 7, 8)]
    assert removed_rows == [
        (1, "copy", 3),
        (2, "superseded", 3),
        (4, "copy", 5),
        *expected_rejected,
    ]
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "cleaning_row_counts")
    ) == [(len(FORMS), len(FORMS) - len(removed_rows))]
    salary_null_counts = (
        read_output_table(spark, output_dir, "cleaning_null_counts")
        .where("column_name = 'salary'")
        .first()
    )
    assert (
        salary_null_counts.nulls_before - 1
        == salary_null_counts.nulls_after
        == clean_df.where("salary IS NULL").count()
    )


def test_children_imputation_is_recorded_in_both_audits(spark, tmp_path, output_dir):
    forms = [make_form(1, num_children=0), make_form(2), make_form(3, num_children=2)]
    input_dir = write_inputs(tmp_path / "input", staff_survey=forms)
    assert collect_sorted_rows(JOBS_BY_NAME["filled_values"](spark, input_dir)) == [
        (2, "children", "constant", 0.0)
    ]
    assert collect_sorted_rows(
        JOBS_BY_NAME["survey_clean"](spark, input_dir, output_dir).select("children")
    ) == [(0,), (0,), (2,)]
    assert ("children", 1, 0) in collect_sorted_rows(
        read_output_table(spark, output_dir, "cleaning_null_counts")
    )


def test_value_counts_include_all_string_values(spark, tmp_path):
    counts_df = JOBS_BY_NAME["value_counts"](
        spark, write_inputs(tmp_path / "input", staff_survey=[make_form(1)])
    )
    assert collect_sorted_rows(counts_df) == sorted(
        (name, value, 1)
        for name, value in make_form(1).items()
        if isinstance(value, str)
    )


def test_cleaning_accepts_custom_spellings_and_number_words(
    spark, tmp_path, output_dir
):
    forms = [make_form(1, "N", city="ALFA"), make_form(2, "N", monthly_salary="mil")]
    forms.append(make_form(3, gender="F", monthly_salary="dos mil"))
    options = {
        "spellings": {"city": {"ALFA": "Alfa"}, "gender": {"D": "dona"}},
        "number_words": {"mil": 1000},
    }
    clean_df = JOBS_BY_NAME["survey_clean"](
        spark,
        write_inputs(tmp_path / "input", staff_survey=forms),
        output_dir,
        **options,
    )
    assert collect_sorted_rows(clean_df.select("row_id", "gender", "salary")) == [
        (2, "dona", 1000),
        (3, "dona", 2000),
    ]
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "removed_forms").select(
            "row_id", "kept_row_id"
        )
    ) == [(1, 2)]


def test_recode_rules_apply_once_and_only_to_target_column(spark, tmp_path, output_dir):
    input_dir = write_inputs(
        tmp_path / "input",
        staff_survey=[make_form(1, surnames="Alfa"), make_form(2, city="Beta")],
    )
    rules = {"city": {"Alfa": "Beta", "Beta": None}, "surnames": {"Prova": "Prova"}}
    changes_df = JOBS_BY_NAME["survey_recode_rules"](
        spark, input_dir, output_dir, rules=rules
    )
    assert collect_sorted_rows(changes_df) == [
        (1, "city", "Alfa", "Beta"),
        (2, "city", "Beta", None),
    ]
    assert read_output_table(spark, output_dir, "recoded_survey").schema == STAFF_SURVEY
    expected_values = [
        ("city", "Beta", 1),
        ("surnames", "Alfa", 1),
        ("surnames", "Prova", 1),
    ]
    assert (
        collect_sorted_rows(read_output_table(spark, output_dir, "recoded_values"))
        == expected_values
    )
    with pytest.raises(KeyViolation, match="birth_day"):
        JOBS_BY_NAME["survey_recode_rules"](
            spark, input_dir, rules={"birth_day": {"1": "2"}}
        )


def test_crosstab_over_10k_columns_is_complete_in_long_and_wide_formats(
    spark, tmp_path, output_dir
):
    forms = [
        make_form(n, job_group=f"g{n:05d}", job_title=f"t{n % 2}")
        for n in range(10_001)
    ]
    crosstab_df = JOBS_BY_NAME["job_group_crosstab"](
        spark, write_inputs(tmp_path / "input", staff_survey=forms), output_dir
    )
    assert collect_sorted_rows(crosstab_df.groupBy("employees").count()) == [
        (0, 10_001),
        (1, 10_001),
    ]
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "job_group_table_pages")
    ) == [(11,)]
    last_page_df = read_output_table(spark, output_dir, "job_group_table_page_11")
    assert last_page_df.columns == ["job_title", "g10000"] and collect_sorted_rows(
        last_page_df
    ) == [("t0", 1), ("t1", 0)]


def test_recency_uses_as_of_date_and_writes_distribution(spark, tmp_path, output_dir):
    purchases = {
        "a": (1, "2024-03-12 23:59:59"),
        "b": (1, "2024-03-13 00:00:00"),
        "c": (2, "2024-02-11 00:00:00"),
    }
    payments = [
        payment(transaction_id, user_id=user_id, paid_at=paid_at)
        for transaction_id, (user_id, paid_at) in purchases.items()
    ]
    input_dir = write_inputs(
        tmp_path / "input", card_transactions=payments * 2, cardholders=[{"user_id": 3}]
    )
    recency_df = JOBS_BY_NAME["user_purchase_recency"](
        spark, input_dir, output_dir, as_of=date(2024, 3, 13)
    )
    assert collect_sorted_rows(recency_df.drop("last_paid_at")) == [
        (1, 1, 1),
        (2, 1, 31),
        (3, 0, None),
    ]
    expected_buckets = [("1-30", 1, 1), ("31-90", 1, 1), ("never", 1, 0)]
    assert (
        collect_sorted_rows(
            read_output_table(spark, output_dir, "recency_distribution")
        )
        == expected_buckets
    )


def test_pending_raises_are_reported_without_salary_adjustment(
    spark, awkward_dir, output_dir
):
    payroll_rows = JOBS_BY_NAME["payroll_after_raise"](
        spark, awkward_dir, output_dir
    ).collect()
    pending_df = read_output_table(spark, output_dir, "pending_raises")
    assert pending_df.count() == sum(row.pending for row in payroll_rows) > 0
    assert pending_df.where("adjusted_salary is not null").isEmpty()
    assert read_output_table(spark, output_dir, "adjusted_salaries").count() == sum(
        row.employees for row in payroll_rows
    )


def test_json_parsing_preserves_rate_precision_and_rejects_forged_end_marker(
    spark, tmp_path
):
    policy = '{"s": {"a:1": 0.12345649999999999999, "b": "", ":2": 1e-2, "c": "7"}}'
    # Deliberately corrupted for the test.
    malformed_call = make_api_call(
        1, "GET", "posts", '[{"id": 1, "title": "x"}],"end of document"] <html>'
    )
    tables = {
        "salary_policies": [{"policy_year": 1, "policy_json": policy}],
        "api_calls": [malformed_call],
    }
    input_dir = write_inputs(tmp_path / "input", **tables)
    rates_df = JOBS_BY_NAME["salary_policy_rates"](spark, input_dir).select(
        "rate_key", "rate"
    )
    assert collect_sorted_rows(rates_df) == [
        (":2", Decimal("0.01")),
        ("a:1", Decimal("0.123456")),
    ]
    assert JOBS_BY_NAME["api_posts_table"](spark, input_dir).isEmpty()


def test_cleaning_parses_cents_with_explicit_decimal_mark(spark, awkward_dir):
    assert (
        JOBS_BY_NAME["survey_clean"](spark, awkward_dir, decimal_mark=",")
        .where("row_id = 10")
        .first()
        .salary
        == 1800.5
    )


def test_employees_with_shared_id_are_flagged_for_review(
    spark, awkward_dir, output_dir
):
    JOBS_BY_NAME["survey_resolve_duplicates"](spark, awkward_dir, output_dir)
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "shared_ids").select("first_name")
    ) == [("Núria",), ("Élise",)]


def test_enrichment_uses_as_of_date_and_aliases_and_preserves_cleaned_columns(
    spark, awkward_dir, output_dir
):
    JOBS_BY_NAME["survey_enrich"](
        spark, awkward_dir, output_dir, as_of=date(2040, 6, 1), aliases={"alfa": "Alfa"}
    )
    employee = (
        read_output_table(spark, output_dir, "survey_enrich")
        .where("row_id = 16")
        .first()
    )
    assert (
        employee.age,
        employee.cost_index,
        employee.reported_city,
        employee.gender,
    ) == (10, 50.0, "alfa", "X")


def test_employees_without_raise_are_flagged_for_review(spark, awkward_dir, output_dir):
    null_rate_df = JOBS_BY_NAME["salary_increment"](
        spark, awkward_dir, output_dir
    ).where("total_rate IS NULL")
    review_df = read_output_table(spark, output_dir, "raises_to_review")
    assert (
        collect_sorted_rows(review_df.select("row_id"))
        == collect_sorted_rows(null_rate_df.select("row_id"))
        != []
    )


def test_group_export_overwrites_previous_partitions(
    spark, awkward_dir, tmp_path, output_dir
):
    JOBS_BY_NAME["survey_group_export"](spark, awkward_dir, output_dir)
    JOBS_BY_NAME["survey_group_export"](
        spark, write_inputs(tmp_path / "input", staff_survey=FORMS[13:15]), output_dir
    )
    files = sorted(
        Path(Outputs(spark, output_dir).folder("staff_by_group_csv").location()).rglob(
            "*.csv"
        )
    )
    assert [file.parent.name.split("-")[0] for file in files] == [
        "group_folder=Grup_A",
        "group_folder=no_group",
    ]
    for file in files:
        header = file.read_text(encoding="utf-8").splitlines()[0].split(",")
        assert header[0] == "row_id" and "job_group" in header


def test_crosstab_and_pivot_are_also_written_in_wide_format(
    spark, small_dir, output_dir
):
    counts = collect_sorted_rows(
        JOBS_BY_NAME["job_group_crosstab"](spark, small_dir, output_dir)
    )
    wide_df = read_output_table(spark, output_dir, "job_group_table")
    assert (
        sorted(
            (row[0], group, row[group])
            for row in wide_df.collect()
            for group in wide_df.columns[1:]
        )
        == counts
    )

    grand_mean_row = (
        JOBS_BY_NAME["salary_pivot_margins"](spark, small_dir, output_dir)
        .where("cell_kind = 'grand'")
        .first()
    )
    last_row = read_output_table(spark, output_dir, "salary_pivot").collect()[-1]
    assert (last_row[0], last_row[-1]) == ("Mitjana", grand_mean_row.mean_salary)


def test_sheet_load_accepts_custom_preamble_and_writes_rejected_lines(
    spark, tmp_path, output_dir
):
    lines = make_file_lines(
        "sheets", "a.csv", "Title", ",first name", "1,Ona", "footer"
    )
    input_dir = write_inputs(
        tmp_path / "input", inbox_lines=lines + make_file_lines("sheets", "b.csv", "x")
    )
    loaded_df = JOBS_BY_NAME["survey_sheet_load"](
        spark, input_dir, output_dir, preamble_lines=1
    )
    assert collect_sorted_rows(loaded_df.select("row_id", "first_name")) == [(1, "Ona")]
    rejected_df = read_output_table(spark, output_dir, "sheet_rejected_lines").select(
        "line_text", "rejection"
    )
    assert collect_sorted_rows(rejected_df) == [
        ("footer", "wrong_fields"),
        ("x", "no_header"),
    ]


def test_malformed_json_is_written_to_side_outputs(spark, awkward_dir, output_dir):
    for job_name in ("salary_policy_rates", "api_posts_merge", "artist_search_table"):
        JOBS_BY_NAME[job_name](spark, awkward_dir, output_dir)

    def collect_first_column(table_name):
        return [
            row[0]
            for row in collect_sorted_rows(
                read_output_table(spark, output_dir, table_name)
            )
        ]

    assert collect_first_column("unreadable_policies") == [2020, 2021, 2022]
    assert collect_first_column("unreadable_listings") == [4, 5, 6, 7, 27, 28]
    assert collect_first_column("skipped_post_changes") == [17, 18, 19]
    assert collect_first_column("unreadable_artist_searches") == [32]


def test_typology_supports_median_and_writes_thresholds(spark, small_dir, output_dir):
    typology_pdf = JOBS_BY_NAME["product_typology"](
        spark, small_dir, output_dir, centre="median"
    ).toPandas()
    thresholds = dict(
        collect_sorted_rows(read_output_table(spark, output_dir, "typology_thresholds"))
    )
    assert thresholds["new_users"] == typology_pdf.new_users.median()
    is_high_revenue = typology_pdf.typology.isin(["Captador", "Recurrent"])
    assert is_high_revenue.equals(
        typology_pdf.basket_revenue > thresholds["basket_revenue"]
    )
    assert is_high_revenue.sum() == len(typology_pdf) // 2
    assert (
        dict(
            collect_sorted_rows(read_output_table(spark, output_dir, "typology_counts"))
        )
        == typology_pdf.typology.value_counts().to_dict()
    )


def test_marketing_view_registers_sql_view_and_sorts_by_mean_descending(
    spark, awkward_dir
):
    means = [
        row.mean_amount
        for row in JOBS_BY_NAME["marketing_view"](
            spark, awkward_dir, view="sellers"
        ).collect()
    ]
    assert means == [*sorted(means[:-2], reverse=True), None, None]
    assert spark.sql("SELECT count(*) FROM sellers").first()[0] == len(means)
