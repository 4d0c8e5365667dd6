"""Salary and headcount summaries. All of them exclude employees with a null grouping key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import unrounded_mean
from tallyloom.operators.quantiles import describe, compute_medians
from tallyloom.operators.reshaping import with_margins

MARGIN_LABEL = "Mitjana"

_SALARY_STATISTICS = {
    "value_count": "salary_count",
    "mean_value": "mean_salary",
    "std_value": "std_salary",
    "min_value": "min_salary",
    "max_value": "max_salary",
}


def describe_salaries(employees: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Compute the salary count, mean, standard deviation, min, max and exact quartiles per group."""
    return describe(
        employees.dropna(subset=list(group_columns)), "salary", group_columns
    ).withColumnsRenamed(_SALARY_STATISTICS)


def salary_by_gender(employees: DataFrame) -> DataFrame:
    """Compute the mean, median, min and max salary per gender, sorted by descending mean."""
    return (
        describe_salaries(employees, ["gender"])
        .select(
            "gender",
            "mean_salary",
            F.col("q2").alias("median_salary"),
            "min_salary",
            "max_salary",
        )
        .orderBy(F.desc_nulls_last("mean_salary"), "gender")
    )


def build_salary_cube(employees: DataFrame) -> DataFrame:
    """Compute the mean salary by gender and country of origin. Rolled-up dimensions are null in margin rows."""
    employees_with_salary = employees.dropna(subset=["salary"])
    return with_margins(
        employees_with_salary,
        "gender",
        "origin_country",
        employees=F.count("*"),
        mean_salary=unrounded_mean("salary"),
    )


def label_margins(salary_cube: DataFrame) -> DataFrame:
    """Add ``cell_kind`` to the output of ``build_salary_cube`` and replace null dimensions with ``MARGIN_LABEL``."""
    has_gender = F.col("gender").isNotNull()
    has_country = F.col("origin_country").isNotNull()
    cell_kind = (
        F.when(has_gender & has_country, "cell")
        .when(has_gender, "gender_margin")
        .when(has_country, "country_margin")
        .otherwise("grand")
    )
    return salary_cube.select(cell_kind.alias("cell_kind"), "*").fillna(
        MARGIN_LABEL, ["gender", "origin_country"]
    )


def summarize_job_groups(enriched: DataFrame) -> DataFrame:
    """Compute the headcount, mean salary and exact median age per job group."""
    employees_with_group = enriched.dropna(subset=["job_group"])
    group_stats = employees_with_group.groupBy("job_group").agg(
        F.count("*").alias("headcount"), unrounded_mean("salary").alias("mean_salary")
    )
    return group_stats.join(
        compute_medians(employees_with_group, "age", ["job_group"], "median_age").drop(
            "value_count"
        ),
        "job_group",
        "left",
    )
