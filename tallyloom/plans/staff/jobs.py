"""Entry points that load, clean and enrich the employee forms, compute raises and export the result."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyloom.operators.imputation import GroupFill, impute_nulls
from tallyloom.operators.profiling import null_profile, profile, value_counts
from tallyloom.operators.recoding import CHANGES_COLUMN, apply_rules, build_rule_table
from tallyloom.plans.report_runs import Report, ReportRun
from tallyloom.plans.staff import cleaning, enrichment, raises, salary_model, summaries
from tallyloom.plans.staff.enrichment import DEFAULT_AS_OF_DATE, CITY_ALIASES
from tallyloom.plans.staff.inputs import (
    read_enriched_employees,
    read_survey_forms,
    read_policies,
    read_reported_employees,
)
from tallyloom.session import materialize
from tallyloom.sources.csv_files import (
    GROUP_FOLDER_COLUMN,
    CsvFormat,
    build_group_folder_name,
)
from tallyloom.sources.schemas import STAFF_SURVEY
from tallyloom.sources.sheets import parse_sheets
from tallyloom.sources.store import Outputs
from tallyloom.sources.tables import read_any_table, read_table, create_single_row_df
from tallyloom.sources.text_files import LINE_COLUMNS, LINE_KEY, read_feed

# Strip accents, uppercase single-letter gender codes, and convert spelled-out salaries to digits.
RECODE_RULES = {
    "first_name": {"Nèvia": "Nevia"},
    "origin_country": {"Valdòria": "Valdoria"},
    "city": {"Brünvald": "Brunvald", "Solència": "Solencia", "Peñarel": "Penarel"},
    "gender": {"d": "D", "h": "H"},
    "monthly_salary": {
        "mil vuit-cents": "1800",
        "dos mil": "2000",
        "tres mil": "3000",
        "a convenir": "n/d",
    },
}
NO_ADDITIONS = {}

# Sheet exports leave the first column header empty and corrupt the fifteenth.
SHEET_HEADER_FIXES = {1: "row_id", 15: "job_title"}


def survey_sheet_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
    preamble_lines: int = 3,
) -> DataFrame:
    """Load sheet exports of employee forms into ``staff_survey``, skipping the preamble before each header.

    Lines that do not match their file's header are written to ``sheet_rejected_lines``. Duplicate lines are all
    loaded; deduplication happens during cleaning.
    """
    lines = read_feed(spark, input_dir, "sheets", folder)
    parsed = parse_sheets(lines, STAFF_SURVEY, preamble_lines, SHEET_HEADER_FIXES)
    is_rejected = F.col("rejection").isNotNull()
    return Outputs(spark, output_dir).replace(
        staff_survey=parsed.filter(~is_rejected).select(*LINE_KEY, *STAFF_SURVEY.names),
        sheet_rejected_lines=parsed.filter(is_rejected).select(
            *LINE_COLUMNS, "rejection"
        ),
    )["staff_survey"]


def survey_text_repair(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fix text encoding errors in the forms, and normalize genders and job titles."""
    normalized = cleaning.normalize_text(read_survey_forms(spark, input_dir))
    return normalized.select(
        "row_id",
        "first_name",
        "surnames",
        "origin_country",
        "city",
        "gender",
        "job_title",
    )


def survey_recode_rules(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rules: Mapping[str, Mapping[str, str]] = RECODE_RULES,
    rules_from: str | None = None,
) -> DataFrame:
    """Apply user-defined recode rules to the normalized forms, and return every changed value.

    ``rules`` maps text columns to ``{old: new}`` replacements. For large rule sets, use ``rules_from`` to name an input
    table with ``column_name``, ``old_value`` and ``new_value`` columns. Writes ``recoded_survey``, and
    ``recoded_values`` with the resulting value counts of each column that has rules.
    """
    outputs = Outputs(spark, output_dir)
    forms = cleaning.normalize_text(read_survey_forms(spark, input_dir))
    rule_table = (
        read_any_table(spark, input_dir, rules_from)
        if rules_from
        else build_rule_table(spark, rules)
    )
    recoded, recoded_columns = apply_rules(forms, rule_table)
    recoded = materialize(recoded, "recoded")
    outputs.table("recoded_survey").replace(recoded.drop(CHANGES_COLUMN))
    if recoded_columns:
        outputs.table("recoded_values").replace(value_counts(recoded, recoded_columns))
    return recoded.select("row_id", F.inline(CHANGES_COLUMN))


def survey_salary_parse(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    number_words: Mapping[str, int] = NO_ADDITIONS,
    decimal_mark: str | None = None,
) -> DataFrame:
    """Parse free-text salaries into numeric amounts. Writes unparseable values to ``unreadable_salaries``."""
    cleaning_rules = cleaning.CleaningRules(
        number_words=number_words, decimal_mark=decimal_mark
    )
    parsed = cleaning.parse_salaries(
        read_survey_forms(spark, input_dir), cleaning_rules
    )
    Outputs(spark, output_dir).replace(
        unreadable_salaries=cleaning.find_unparsed_salary_phrases(parsed)
    )
    return parsed.select("row_id", "salary", "status")


def unreadable_salaries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the salary phrases that cannot be parsed, with the number of forms that use each."""
    return cleaning.find_unparsed_salary_phrases(
        cleaning.parse_salaries(read_survey_forms(spark, input_dir))
    )


def survey_resolve_duplicates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each form as invalid, a duplicate, a superseded version or the record to keep.

    Different people who share a national id are all kept, and written to ``shared_ids`` for review.
    """
    forms = read_survey_forms(spark, input_dir)
    deduplicated = cleaning.deduplicate_forms(forms)
    flagged = cleaning.flag_shared_ids(deduplicated)
    Outputs(spark, output_dir).replace(
        shared_ids=flagged.filter("shares_id").select(*forms.columns)
    )
    resolution = F.when(F.col("shares_id"), "kept_shared_id").otherwise("kept")
    resolutions = flagged.select(
        "row_id", resolution.alias("resolution"), F.col("row_id").alias("kept_row_id")
    )
    return resolutions.union(
        cleaning.removed_forms(forms, deduplicated).select(*resolutions.columns)
    )


def survey_clean(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    spellings: Mapping[str, Mapping[str, str]] = NO_ADDITIONS,
    number_words: Mapping[str, int] = NO_ADDITIONS,
    decimal_mark: str | None = None,
) -> DataFrame:
    """Build ``survey_clean`` from the submitted forms, with one row per employee and missing values imputed.

    Also writes ``removed_forms``, ``cleaning_row_counts`` and ``cleaning_null_counts``. Salaries are parsed as
    whole numbers unless ``decimal_mark`` specifies the decimal separator. ``spellings``, which maps text
    columns to ``{old: new}`` replacements, and ``number_words`` extend the built-in mappings.
    """
    cleaning_rules = cleaning.CleaningRules(spellings, number_words, decimal_mark)
    return _write_clean_tables(
        Outputs(spark, output_dir), read_survey_forms(spark, input_dir), cleaning_rules
    )


def filled_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every imputed value in the clean table for auditing."""
    return cleaning.filled_values(read_reported_employees(spark, input_dir))


def survey_enrich(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = DEFAULT_AS_OF_DATE,
    aliases: Mapping[str, str] = CITY_ALIASES,
) -> DataFrame:
    """Add city context and age to every employee, and return the new columns.

    Writes the new columns together with all clean columns to ``survey_enrich`` for downstream jobs.
    """
    cities = read_table(spark, input_dir, "city_context")
    enriched = enrichment.enrich_employees(
        cleaning.clean_forms(read_survey_forms(spark, input_dir)),
        cities,
        as_of,
        aliases,
    )
    stored = Outputs(spark, output_dir).table("survey_enrich").replace(enriched)
    return stored.select("row_id", "city", *enrichment.ENRICHMENT_COLUMNS)


def unmatched_cities(
    spark: SparkSession, input_dir: str, *, aliases: Mapping[str, str] = CITY_ALIASES
) -> DataFrame:
    """Count the employees whose city has no match in ``city_context``, before and after the spelling fixes."""
    cities = read_table(spark, input_dir, "city_context")
    return enrichment.unmatched_cities(
        read_reported_employees(spark, input_dir), cities, aliases
    )


def survey_melt(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unpivot the salary, mobility and context measures of every employee from wide to long format."""
    return enrichment.unpivot_measures(read_enriched_employees(spark, input_dir))


def survey_ratio_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive family, mobility and cost-of-living ratios per employee. Writes ``ratio_null_counts``."""
    return _write_missing_inputs_and_select_ratios(
        Outputs(spark, output_dir), read_enriched_employees(spark, input_dir)
    )


def salary_policy_rates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    policy_folder: str | None = None,
) -> DataFrame:
    """Flatten the JSON raise policies into a rate table. Writes malformed policies to ``unreadable_policies``.

    In this and the other raise jobs, ``policy_folder`` can supply the policies as JSON files named with their year.
    """
    policies = read_policies(spark, input_dir, policy_folder)
    Outputs(spark, output_dir).replace(
        unreadable_policies=raises.unreadable_policies(policies)
    )
    return raises.extract_policy_rates(policies)


def salary_increment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = DEFAULT_AS_OF_DATE,
    policy_folder: str | None = None,
) -> DataFrame:
    """Compute each employee's raise under the latest policy. Writes rows with a null rate to ``raises_to_review``."""
    return _write_review_and_select_raises(
        Outputs(spark, output_dir),
        _read_employees_with_raise_rates(spark, input_dir, as_of, policy_folder),
    )


def payroll_after_raise(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = DEFAULT_AS_OF_DATE,
    policy_folder: str | None = None,
) -> DataFrame:
    """Apply the raises to the clean salaries and return each job group's monthly payroll before and after.

    Writes ``adjusted_salaries``. Employees without a salary or a rate get no raise and go to ``pending_raises``.
    """
    outputs = Outputs(spark, output_dir)
    employees_with_rates = _read_employees_with_raise_rates(
        spark, input_dir, as_of, policy_folder, cleaning.SALARY_FILL
    )
    adjusted = outputs.table("adjusted_salaries").replace(
        raises.adjusted_salaries(employees_with_rates)
    )
    outputs.table("pending_raises").replace(adjusted.filter("is_pending"))
    return raises.summarize_payroll_by_group(adjusted)


def raise_gap_attribution(
    spark: SparkSession,
    input_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF_DATE,
    policy_folder: str | None = None,
) -> DataFrame:
    """Count missing raise rates by the input that caused them, and list the offending values."""
    return raises.count_missing_rates_by_input(
        _read_employees_with_raise_rates(spark, input_dir, as_of, policy_folder)
    )


def survey_group_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = DEFAULT_AS_OF_DATE,
) -> DataFrame:
    """Export the enriched employees as CSV partitioned by job group, and return a summary of the groups.

    Writes ``staff_by_group_csv`` and ``group_summary_csv``. A rerun overwrites both.
    """
    return _export_job_groups(
        Outputs(spark, output_dir),
        materialize(read_enriched_employees(spark, input_dir, as_of), "staff"),
    )


def salary_imputation_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    retrain: bool = False,
) -> DataFrame:
    """Predict every employee's salary from job and city, even where group median imputation leaves a null.

    The model is saved as ``salary_model`` and reused by later runs unless ``retrain`` is set. ``salary_model_errors``
    compares it with a median baseline on held-out employees.
    """
    employees = salary_model.with_split_roles(read_reported_employees(spark, input_dir))
    outputs = Outputs(spark, output_dir)
    model_table = outputs.table("salary_model")
    if retrain or not model_table.exists():
        model_table.replace(
            salary_model.train(employees.filter(F.col("row_role") == "train"))
        )
    predictions = salary_model.with_predictions(model_table.read(), employees)
    outputs.replace(salary_model_errors=salary_model.compute_test_mae(predictions))
    return predictions.select(
        "row_id",
        "row_role",
        F.col("salary").alias("reported_salary"),
        "predicted_salary",
    )


def survey_report_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = DEFAULT_AS_OF_DATE,
    policy_folder: str | None = None,
    spellings: Mapping[str, Mapping[str, str]] = NO_ADDITIONS,
    number_words: Mapping[str, int] = NO_ADDITIONS,
) -> DataFrame:
    """Profile, clean and enrich the submitted forms, compute raises, export the results and return the manifest.

    All steps downstream of cleaning use the same stored clean table. Rerunning with the same
    ``output_dir`` recomputes only the incomplete outputs.
    """
    forms = read_survey_forms(spark, input_dir)
    cities = read_table(spark, input_dir, "city_context")
    policies = read_policies(spark, input_dir, policy_folder)
    cleaning_rules = cleaning.CleaningRules(spellings, number_words)
    settings = {
        "input_dir": input_dir,
        "as_of": as_of,
        "policy": policy_folder,
        **vars(cleaning_rules),
    }
    run = ReportRun(spark, output_dir, job="survey_report_run", **settings)
    outputs = run.outputs
    clean_table = run.outputs.table("survey_clean")
    employees = (
        clean_table.read()
        if clean_table.exists()
        else _write_clean_tables(outputs, forms, cleaning_rules)
    )
    enriched = outputs.table("survey_enrich").read_or_create(
        lambda: enrichment.enrich_employees(employees, cities, as_of)
    )
    employees_with_rates = run.shared(
        "rated_staff", lambda: raises.with_raise_rates(enriched, policies)
    )
    return run.write(
        [
            Report("survey_profile", "null_count", lambda: profile(forms)),
            Report("survey_clean", "salary", lambda: employees),
            Report(
                "salary_by_gender",
                "max_salary",
                lambda: summaries.salary_by_gender(employees),
            ),
            Report("survey_enrich", "age", lambda: enriched),
            Report(
                "unmatched_cities",
                "rows_after",
                lambda: enrichment.unmatched_cities(employees, cities),
            ),
            Report(
                "salary_increment",
                "total_rate",
                lambda: _write_review_and_select_raises(outputs, employees_with_rates),
            ),
            Report(
                "raise_gap_attribution",
                "employees",
                lambda: raises.count_missing_rates_by_input(employees_with_rates),
            ),
            Report("survey_melt", None, lambda: enrichment.unpivot_measures(enriched)),
            Report(
                "survey_ratio_features",
                None,
                lambda: _write_missing_inputs_and_select_ratios(outputs, enriched),
            ),
            Report(
                "survey_group_export",
                "headcount",
                lambda: _export_job_groups(outputs, enriched),
            ),
        ],
        total_type=DecimalType(32, 6),
    )


def _read_employees_with_raise_rates(
    spark: SparkSession,
    input_dir: str,
    as_of: date,
    policy_folder: str | None,
    *fills: GroupFill,
) -> DataFrame:
    cities = read_table(spark, input_dir, "city_context")
    policies = read_policies(spark, input_dir, policy_folder)
    employees = impute_nulls(
        read_reported_employees(spark, input_dir), [cleaning.CHILDREN_FILL, *fills]
    )
    return raises.with_raise_rates(
        enrichment.enrich_employees(employees, cities, as_of), policies
    )


def _write_clean_tables(
    outputs: Outputs, forms: DataFrame, cleaning_rules: cleaning.CleaningRules
) -> DataFrame:
    """Write ``survey_clean`` and its audit tables. It is published last, so if it exists, the audit tables do too."""
    deduplicated = cleaning.deduplicate_forms(forms, cleaning_rules)
    reported = cleaning.reported_answers(deduplicated)

    def write_audit_tables(cleaned: DataFrame) -> None:
        rows_before, rows_after = (
            df.agg(F.count("*")).scalar() for df in (forms, cleaned)
        )
        outputs.replace(
            removed_forms=cleaning.removed_forms(forms, deduplicated, cleaning_rules),
            cleaning_row_counts=create_single_row_df(
                outputs.spark, rows_before=rows_before, rows_after=rows_after
            ),
            cleaning_null_counts=cleaning.build_null_fill_report(reported, cleaned),
        )

    return outputs.table("survey_clean").replace(
        impute_nulls(reported, cleaning.FILLS), audit=write_audit_tables
    )


def _write_review_and_select_raises(
    outputs: Outputs, employees_with_rates: DataFrame
) -> DataFrame:
    outputs.replace(
        raises_to_review=employees_with_rates.filter(F.col("total_rate").isNull())
    )
    return employees_with_rates.select(*raises.RAISE_COLUMNS)


def _write_missing_inputs_and_select_ratios(
    outputs: Outputs, enriched: DataFrame
) -> DataFrame:
    features = enrichment.compute_ratio_features(enriched)
    outputs.replace(
        ratio_null_counts=null_profile(features.drop("row_id", "missing_inputs"))
    )
    return features.drop(*enrichment.RATIO_INPUTS)


def _export_job_groups(outputs: Outputs, enriched: DataFrame) -> DataFrame:
    spark, csv = outputs.spark, CsvFormat()
    export_folder = outputs.folder("staff_by_group_csv").publish(
        partial(csv.write_by_group, enriched, "job_group")
    )
    exported_counts = (
        csv.read_by_group(spark, export_folder, enriched.schema)
        .groupBy(GROUP_FOLDER_COLUMN)
        .count()
    )
    summary = (
        summaries.summarize_job_groups(enriched)
        .join(
            exported_counts,
            build_group_folder_name(F.col("job_group")) == F.col(GROUP_FOLDER_COLUMN),
            "left",
        )
        .withColumn("exported_rows", F.coalesce("count", F.lit(0)))
        .drop(GROUP_FOLDER_COLUMN, "count")
    )
    summary_folder = outputs.folder("group_summary_csv").publish(
        partial(csv.write, summary)
    )
    # The summary has no null job_group, so a null read back from the CSV was originally an empty string.
    return csv.read(spark, summary_folder, summary.schema).fillna({"job_group": ""})
