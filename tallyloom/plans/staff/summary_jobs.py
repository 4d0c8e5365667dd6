"""Entry points that summarize the cleaned employee data.

Very wide tables are paginated by column into ``<name>``, ``<name>_page_2``, etc. ``<name>_pages`` stores the page count.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.imputation import with_group_statistic
from tallyloom.operators.reshaping import crosstab, pivot_in_pages
from tallyloom.plans.staff import enrichment, summaries
from tallyloom.plans.staff.inputs import (
    read_enriched_employees,
    read_reported_employees,
    read_employees_with_salaries,
)
from tallyloom.session import materialize
from tallyloom.sources.store import Outputs
from tallyloom.sources.tables import create_single_row_df


def salary_by_gender(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the mean, median, min and max salary across genders."""
    return summaries.salary_by_gender(read_employees_with_salaries(spark, input_dir))


def salary_pivot_margins(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot the mean salary by gender and country of origin, with margins averaged over employees.

    Returns the long format and writes the wide format to ``salary_pivot``.
    """
    salary_cube = materialize(
        summaries.build_salary_cube(read_employees_with_salaries(spark, input_dir)),
        "cells",
    )
    pages = pivot_in_pages(
        salary_cube,
        "gender",
        "origin_country",
        "mean_salary",
        margin=summaries.MARGIN_LABEL,
    )
    _write_pages(Outputs(spark, output_dir), "salary_pivot", pages)
    return summaries.label_margins(salary_cube)


def salary_describe_by_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize reported salaries by job title and group, to spot outliers before imputation."""
    return summaries.describe_salaries(
        read_reported_employees(spark, input_dir), ["job_title", "job_group"]
    )


def salary_describe_by_city(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize reported salaries by city, to check whether location explains pay as well as the job does."""
    return summaries.describe_salaries(
        read_reported_employees(spark, input_dir), ["city"]
    )


def salary_beside_job_median(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each employee's reported salary with the median for their job title and group."""
    job_columns = ["job_title", "job_group"]
    salaries = read_reported_employees(spark, input_dir).select(
        "row_id", *job_columns, "salary"
    )
    salaries_with_median = with_group_statistic(
        salaries, "salary", "median", job_columns, "job_median"
    )
    return salaries_with_median.withColumn(
        "job_median", F.col("job_median").cast("double")
    )


def job_group_crosstab(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the employees by job title and job group, including combinations with no employees.

    Returns the long format and writes the wide format to ``job_group_table``.
    """
    counts = crosstab(
        read_reported_employees(spark, input_dir), "job_title", "job_group", "employees"
    )
    pages = pivot_in_pages(counts, "job_title", "job_group", "employees")
    _write_pages(Outputs(spark, output_dir), "job_group_table", pages)
    return counts


def survey_long_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute summary statistics for every numeric employee measure."""
    return enrichment.describe_measures(read_enriched_employees(spark, input_dir))


def _write_pages(outputs: Outputs, name: str, pages: Iterable[DataFrame]) -> None:
    for page_number, page in enumerate(pages, start=1):
        outputs.table(
            name if page_number == 1 else f"{name}_page_{page_number}"
        ).replace(page)
    outputs.table(f"{name}_pages").replace(
        create_single_row_df(outputs.spark, pages=page_number)
    )
