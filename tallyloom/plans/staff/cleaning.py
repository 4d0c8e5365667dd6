"""Clean and deduplicate submitted employee forms into one row per employee."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import first_failed_check
from tallyloom.functions.parsing import parse_free_text_amount, strip_currency
from tallyloom.functions.text import contains_letter, recode, repair_mojibake
from tallyloom.operators.changes import delete_where
from tallyloom.operators.deduplication import flag_duplicate_keys, last_per_key
from tallyloom.operators.imputation import ConstantFill, GroupFill, impute_nulls
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.profiling import null_profile, replace_nan_with_null
from tallyloom.operators.reshaping import stack_columns
from tallyloom.session import materialize, repartition_small_input

MOJIBAKE_COLUMNS = ("first_name", "surnames", "origin_country", "city", "job_title")

# Spelling variants mapped to their canonical values.
GENDER_SPELLINGS = {"Dona": "D", "F": "D", "Home": "H", "M": "H"}
JOB_TITLE_SPELLINGS = {
    "Data Analyst": "Data analyst",
    "Analyst": "Analista",
    "Admin.": "Administratiu",
    "Cap de Projecte": "Cap de projecte",
    "Project lead": "Cap de projecte",
}

# Tokens in free-text salaries: euro markers (including the mojibake form) and Catalan number words.
CURRENCY_MARKERS = ("â‚¬", "€", "euros")
SALARY_WORDS = {"mil vuit-cents": 1800, "dos mil": 2000, "tres mil": 3000}
NO_ANSWER = "n/d"

REQUIRED_FIELDS = ("national_id", "first_name", "surnames", "birth_year")
PLACEHOLDER_NAME = "???"

# Composite deduplication key. The national ID alone is not unique, since different people can share one.
PERSON_KEY = (
    "national_id",
    "first_name",
    "birth_day",
    "birth_month",
    "birth_year",
    "city",
)

# Both flags can be derived from the number of children.
REDUNDANT_COLUMNS = ("has_children", "no_children")

SALARY_FILL = GroupFill("salary", "median", by=("job_title", "job_group"), decimals=0)
CHILDREN_FILL = ConstantFill("children", 0)
FILLS = (
    CHILDREN_FILL,
    GroupFill("annual_km", "mean", by=("city",), decimals=2, only_if_known="fuel_use"),
    GroupFill("city_temperature", "mean", by=("city",)),
    SALARY_FILL,
)


@dataclass(frozen=True)
class CleaningRules:
    """User-defined additions to the built-in cleaning rules.

    ``spellings`` maps text columns to value replacements, applied after validation and built-in normalization.
    ``number_words`` extends ``SALARY_WORDS``, and ``decimal_mark`` is the decimal separator used in salaries.
    """

    spellings: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    number_words: Mapping[str, int] = field(default_factory=dict)
    decimal_mark: str | None = None


DEFAULT_RULES = CleaningRules()


def clean_forms(forms: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Run the full cleaning pipeline: normalize text, deduplicate by person, parse salaries and impute nulls."""
    return impute_nulls(reported_answers(deduplicate_forms(forms, rules)), FILLS)


def normalize_text(forms: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Repair mojibake, normalize gender and job title spellings, then apply user-defined replacements."""
    decoded = forms.withColumns(
        {name: repair_mojibake(F.col(name)) for name in MOJIBAKE_COLUMNS}
    )
    normalized = decoded.withColumns(
        {
            "gender": recode(F.col("gender"), GENDER_SPELLINGS),
            "job_title": recode(F.col("job_title"), JOB_TITLE_SPELLINGS),
        }
    )
    return normalized.withColumns(
        {
            name: recode(F.col(name), replacements)
            for name, replacements in rules.spellings.items()
        }
    )


def parse_salaries(forms: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Add the parsed ``salary`` and its parse ``status``: digits, words, missing or unreadable."""
    raw_salary = F.col("monthly_salary")
    stripped_salary = F.col("bare_salary")
    number_words = {**SALARY_WORDS, **rules.number_words}
    status = (
        F.when(raw_salary.isNull() | (raw_salary == NO_ANSWER), "missing")
        .when(stripped_salary.isin(*number_words), "words")
        .when(F.col("salary").isNotNull(), "digits")
        .otherwise("unreadable")
    )
    return (
        forms.withColumn("bare_salary", strip_currency(raw_salary, CURRENCY_MARKERS))
        .withColumn(
            "salary",
            parse_free_text_amount(stripped_salary, number_words, rules.decimal_mark),
        )
        .withColumn("status", status)
        .drop("bare_salary")
    )


def find_unparsed_salary_phrases(parsed: DataFrame) -> DataFrame:
    """Find candidate number words: distinct unparsed salaries that contain letters outside their currency marker."""
    unparsed_counts = (
        parsed.filter(F.col("status") == "unreadable")
        .groupBy("monthly_salary")
        .agg(F.count("*").alias("forms"))
    )
    return unparsed_counts.filter(
        contains_letter(strip_currency(F.col("monthly_salary"), CURRENCY_MARKERS))
    )


def rejection_reason() -> Column:
    """Return the first identity check that a form fails, or null if it passes them all."""
    not_null_checks = {
        f"no_{name}": F.col(name).isNotNull() for name in REQUIRED_FIELDS
    }
    return first_failed_check(
        {**not_null_checks, "junk": F.col("first_name") != PLACEHOLDER_NAME}
    )


def deduplicate_forms(
    forms: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Materialize the latest normalized form per person, with its parsed ``salary`` and ``versions`` count."""
    valid = delete_where(
        repartition_small_input(forms, "row_id"), rejection_reason().isNotNull()
    )
    latest = last_per_key(
        normalize_text(replace_nan_with_null(valid), rules),
        PERSON_KEY,
        ["row_id"],
        versions=F.count("*"),
    )
    return materialize(parse_salaries(latest, rules).drop("status"), "kept-forms")


def removed_forms(
    forms: DataFrame, deduplicated: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the forms missing from ``deduplicated``, with a ``resolution`` and the ``kept_row_id`` replacing them.

    The resolution is rejected, copy or superseded. Only removed forms are normalized, and the lookup side of the
    join is limited to people with multiple versions.
    """
    answers = F.struct(*(name for name in forms.columns if name != "row_id"))
    person_key = F.struct(*PERSON_KEY)
    latest_versions = deduplicated.filter(F.col("versions") > 1).select(
        person_key.alias("person"),
        answers.alias("kept_answers"),
        F.col("row_id").alias("kept_row_id"),
    )
    # Row IDs may repeat across sheets loaded together, so the join key also includes the national ID.
    removed = forms.join(
        deduplicated, ["row_id", "national_id"], "left_anti"
    ).withColumn("is_junk", rejection_reason().isNotNull())
    normalized = normalize_text(replace_nan_with_null(removed), rules).select(
        "*", F.when(~F.col("is_junk"), person_key).alias("person")
    )
    resolution = F.when(F.col("is_junk"), "rejected").when(
        answers == F.col("kept_answers"), "copy"
    )
    resolved = join_lookup(normalized, latest_versions, ["person"]).withColumn(
        "resolution", resolution.otherwise("superseded")
    )
    return resolved.select(*forms.columns, "resolution", "kept_row_id")


def flag_shared_ids(deduplicated: DataFrame) -> DataFrame:
    """Add ``shares_id``, true where different people reported the same national ID."""
    return flag_duplicate_keys(deduplicated, "national_id", "shares_id")


def reported_answers(deduplicated: DataFrame) -> DataFrame:
    """Project deduplicated forms onto the clean table's schema, without imputing nulls."""
    return (
        deduplicated.withColumn("monthly_salary", F.col("salary"))
        .drop(*REDUNDANT_COLUMNS, "versions", "salary")
        .withColumnsRenamed({"monthly_salary": "salary", "num_children": "children"})
    )


def filled_values(reported: DataFrame) -> DataFrame:
    """Return one row per imputed value: ``row_id, column_name, statistic, filled_value``."""
    with_null_flags = reported.withColumn(
        "gaps",
        F.struct(*(F.col(fill.column).isNull().alias(fill.column) for fill in FILLS)),
    )
    imputation_columns = {
        fill.column: {
            "statistic": F.lit(fill.statistic),
            "filled_value": F.when(
                F.col("gaps")[fill.column], F.col(fill.column).cast("double")
            ),
        }
        for fill in FILLS
    }
    return stack_columns(
        impute_nulls(with_null_flags, FILLS), imputation_columns, keep=["row_id"]
    ).filter(F.col("filled_value").isNotNull())


def build_null_fill_report(reported: DataFrame, imputed: DataFrame) -> DataFrame:
    """Count nulls per column before and after imputation. Only columns with an imputation rule are scanned twice."""
    before, after = (
        null_profile(df).select("column_name", F.col("null_count").alias(name))
        for name, df in (
            ("gaps", reported.select(*(fill.column for fill in FILLS))),
            ("nulls_after", imputed),
        )
    )
    nulls_before = F.coalesce("gaps", "nulls_after").alias("nulls_before")
    return after.join(before, "column_name", "left").select(
        "column_name", nulls_before, "nulls_after"
    )
