"""Compute salary raises from a JSON policy whose sections map keys to rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyloom.functions.documents import (
    JSON_OBJECT,
    JSON_OBJECT_TYPE,
    json_type,
    blank_string_values,
    parse_json_document,
    preserve_number_precision,
)
from tallyloom.functions.numbers import bin_by_lower_edges, bin_by_upper_edges
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.profiling import find_null_causes
from tallyloom.operators.quantiles import compute_quantile_edges
from tallyloom.operators.records import explode_map_entries, with_parsed_json
from tallyloom.session import materialize

RATE_TYPE = DecimalType(12, 6)
TOTAL_RATE_TYPE = DecimalType(13, 6)
PAYROLL_TYPE = DecimalType(38, 2)

# Lower bound of each age band. Ages at or above AGE_LIMIT indicate an invalid birth date.
AGE_BANDS = {"18-29": 18, "30-44": 30, "45-59": 45, "60+": 60}
AGE_LIMIT = 150

COST_LEVELS = ("low", "medium", "high")

# Maps each rate component to its policy section and the employee column used as the join key.
RATE_SOURCES = {
    "group_rate": ("base_increment_by_group", "job_group"),
    "children_rate": ("children_adjustment", "family_status"),
    "age_rate": ("age_adjustment", "age_band"),
    "cost_rate": ("cost_of_living_adjustment", "cost_level"),
}

# The survey columns that each rate is derived from.
RATE_INPUTS = {
    "group_rate": ("job_group",),
    "children_rate": ("children",),
    "age_rate": ("birth_day", "birth_month", "birth_year"),
    "cost_rate": ("city",),
}

RAISE_COLUMNS = ("row_id", "age_band", "cost_level", *RATE_SOURCES, "total_rate")


def extract_policy_rates(policies: DataFrame) -> DataFrame:
    """Return one row per policy year, section and key with a numeric value. All other content is ignored."""
    value = F.col("value")
    sanitized_json = preserve_number_precision(blank_string_values(F.col("document")))
    documents = _parse_policies(policies).withColumn(
        "sections", parse_json_document(sanitized_json, JSON_OBJECT_TYPE)
    )
    sections = explode_map_entries(documents, "sections", keep=["policy_year"]).filter(
        json_type(value) == "object"
    )
    rates = sections.select(
        "policy_year",
        F.col("name").alias("section"),
        parse_json_document(value, JSON_OBJECT_TYPE).alias("rates"),
    )
    numeric_entries = explode_map_entries(
        rates, "rates", keep=["policy_year", "section"]
    ).filter(json_type(value) == "number")
    return numeric_entries.select(
        "policy_year",
        "section",
        F.col("name").alias("rate_key"),
        value.try_cast(RATE_TYPE).alias("rate"),
    )


def unreadable_policies(policies: DataFrame) -> DataFrame:
    """Return the policies that are not complete, valid JSON objects."""
    return _parse_policies(policies).filter(F.col("document").isNull()).drop("document")


def with_raise_rates(enriched: DataFrame, policies: DataFrame) -> DataFrame:
    """Add the four rates from the latest policy and their sum, which is null if any rate is null.

    Cost levels are terciles computed over employees rather than cities, so cities are weighted by headcount.
    """
    latest_policy = policies.filter(
        F.col("policy_year") == policies.agg(F.max("policy_year")).scalar()
    )
    rates = materialize(extract_policy_rates(latest_policy), "rates")
    cost_edges = compute_quantile_edges(enriched, "cost_index", len(COST_LEVELS))
    employee_rates = enriched.withColumns(
        {
            "family_status": F.when(F.col("children") > 0, "has_children").otherwise(
                "no_children"
            ),
            "age_band": bin_by_lower_edges(F.col("age"), AGE_BANDS, below=AGE_LIMIT),
            "cost_level": bin_by_upper_edges(
                F.col("cost_index"), cost_edges, COST_LEVELS
            ),
        }
    )
    for rate_column, (section, join_key) in RATE_SOURCES.items():
        section_rates = (
            rates.filter(F.col("section") == section)
            .select("rate_key", "rate")
            .toDF(join_key, rate_column)
        )
        employee_rates = join_lookup(employee_rates, section_rates, [join_key])
    return employee_rates.withColumn(
        "total_rate", sum(map(F.col, RATE_SOURCES)).cast(TOTAL_RATE_TYPE)
    )


def adjusted_salaries(employee_rates: DataFrame) -> DataFrame:
    """Compute each raise (rounded half to even) and new salary. Rows missing a salary or rate are marked pending."""
    raise_amount = F.bround(F.col("salary") * F.col("total_rate"), 2)
    return employee_rates.select(
        "row_id", "job_group", "salary", "total_rate"
    ).withColumns(
        {
            "raise_amount": raise_amount,
            "adjusted_salary": F.col("salary") + raise_amount,
            "is_pending": raise_amount.isNull(),
        }
    )


def summarize_payroll_by_group(adjusted_salaries: DataFrame) -> DataFrame:
    """Aggregate monthly payroll per job group before and after raises. Pending raises count as zero."""
    payroll_before, raise_cost = (
        F.zeroifnull(F.sum(column)) for column in ("salary", "raise_amount")
    )
    return adjusted_salaries.groupBy("job_group").agg(
        F.count("*").alias("employees"),
        F.count_if("is_pending").alias("pending"),
        payroll_before.cast(PAYROLL_TYPE).alias("payroll_before"),
        raise_cost.cast(PAYROLL_TYPE).alias("raise_cost"),
        (payroll_before + raise_cost).cast(PAYROLL_TYPE).alias("payroll_after"),
    )


def count_missing_rates_by_input(employee_rates: DataFrame) -> DataFrame:
    """Count the employees missing each rate, grouped by that rate's input values."""
    null_causes = find_null_causes(
        employee_rates.withColumn("city", F.col("reported_city")), RATE_INPUTS
    )
    return null_causes.withColumnsRenamed(
        {"result_column": "rate_name", "row_count": "employees"}
    )


def _parse_policies(policies: DataFrame) -> DataFrame:
    return with_parsed_json(policies, "policy_json", JSON_OBJECT)
