"""Input readers for the staff jobs: employee forms at each cleaning stage, and raise policies."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.imputation import impute_nulls
from tallyloom.plans.staff import cleaning, enrichment
from tallyloom.plans.staff.enrichment import DEFAULT_AS_OF_DATE
from tallyloom.sources.schemas import SALARY_POLICIES
from tallyloom.sources.tables import read_table
from tallyloom.sources.text_files import read_documents


def read_survey_forms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the raw employee forms."""
    return read_table(spark, input_dir, "staff_survey")


def read_reported_employees(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row of reported answers per employee, for jobs that do not need imputation."""
    return cleaning.reported_answers(
        cleaning.deduplicate_forms(read_survey_forms(spark, input_dir))
    )


def read_employees_with_salaries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read employees with salaries imputed as in the clean table, for jobs that need no other imputed column."""
    return impute_nulls(
        read_reported_employees(spark, input_dir), [cleaning.SALARY_FILL]
    )


def read_enriched_employees(
    spark: SparkSession, input_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Read fully cleaned employee records, enriched with city context and age."""
    cities = read_table(spark, input_dir, "city_context")
    return enrichment.enrich_employees(
        cleaning.clean_forms(read_survey_forms(spark, input_dir)), cities, as_of
    )


def read_policies(
    spark: SparkSession, input_dir: str, folder: str | None = None
) -> DataFrame:
    """Read raise policies from the table or, if ``folder`` is set, from JSON files with the year in their names."""
    if not folder:
        return read_table(spark, input_dir, "salary_policies")
    year = F.regexp_extract("file_name", r"\d{4}", 0).try_cast("int")
    missing_year_error = F.raise_error(
        F.concat(F.lit("No year in the name of the policy file "), "file_name")
    )
    return (
        read_documents(spark, folder)
        .select(F.coalesce(year, missing_year_error), "document")
        .toDF(*SALARY_POLICIES.names)
    )
