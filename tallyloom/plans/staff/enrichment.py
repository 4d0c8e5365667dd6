"""City context, age and derived measures for the clean employee table."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import true_condition_names
from tallyloom.functions.dates import age_in_years, date_from_parts
from tallyloom.functions.numbers import safe_ratio
from tallyloom.functions.text import recode
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.profiling import replace_nan_with_null
from tallyloom.operators.quantiles import describe
from tallyloom.operators.reshaping import melt

DEFAULT_AS_OF_DATE = date(2026, 1, 1)

# Accented city names mapped to the unaccented spellings in the context table.
CITY_ALIASES = {"Brünvald": "Brunvald", "Solència": "Solencia", "Peñarel": "Penarel"}

CITY_CONTEXT_COLUMNS = ("city_country", "cost_index", "transport_score", "climate")
ENRICHMENT_COLUMNS = (*CITY_CONTEXT_COLUMNS, "birth_date", "age")

MEASURE_FAMILIES = {
    "salary_family": ("salary", "children"),
    "mobility": ("has_car", "annual_km", "fuel_use", "transport_score"),
    "context": ("city_temperature", "cost_index", "climate"),
}
RATIO_INPUTS = ("salary", "annual_km", "city_temperature", "cost_index")


def enrich_employees(
    employees: DataFrame,
    cities: DataFrame,
    as_of: date = DEFAULT_AS_OF_DATE,
    aliases: Mapping[str, str] = CITY_ALIASES,
) -> DataFrame:
    """Add city context, birth date and age to the clean table. Employees with no matching city are retained.

    ``city`` is normalized to the context table's spelling, and ``reported_city`` preserves the original value.
    """
    city_lookup = (
        replace_nan_with_null(cities)
        .withColumnRenamed("country", "city_country")
        .select("city", *CITY_CONTEXT_COLUMNS)
    )
    normalized = employees.withColumns(
        {"reported_city": F.col("city"), "city": recode(F.col("city"), aliases)}
    )
    birth_date = date_from_parts(
        F.col("birth_year"), F.col("birth_month"), F.col("birth_day")
    )
    return (
        join_lookup(normalized, city_lookup, ["city"])
        .withColumn("birth_date", birth_date)
        .withColumn("age", age_in_years(F.col("birth_date"), as_of))
        .select(*normalized.columns, *ENRICHMENT_COLUMNS)
    )


def unmatched_cities(
    employees: DataFrame, cities: DataFrame, aliases: Mapping[str, str] = CITY_ALIASES
) -> DataFrame:
    """For each city missing from the context table, count unmatched employees before and after applying aliases."""
    headcounts = employees.groupBy("city").agg(F.count("*").alias("rows_before"))
    known_cities = cities.select(F.col("city").alias("known_city"))
    return (
        headcounts.join(cities, "city", "left_anti")
        .join(
            known_cities, recode(F.col("city"), aliases) == F.col("known_city"), "left"
        )
        .withColumn(
            "rows_after",
            F.when(F.col("known_city").isNull(), F.col("rows_before")).otherwise(0),
        )
        .drop("known_city")
    )


def unpivot_measures(enriched: DataFrame) -> DataFrame:
    """Unpivot to one row per employee and measure, keeping gender and job group as dimensions."""
    melted = melt(enriched, ["row_id", "gender", "job_group"], MEASURE_FAMILIES)
    return melted.select(
        "row_id", "measure", "family", "gender", "job_group", "value_num", "value_str"
    )


def describe_measures(enriched: DataFrame) -> DataFrame:
    """Compute descriptive statistics for each numeric measure."""
    string_columns = [name for name, dtype in enriched.dtypes if dtype == "string"]
    return describe(
        unpivot_measures(enriched).filter(~F.col("measure").isin(string_columns)),
        "value_num",
        ["measure", "family"],
    )


def compute_ratio_features(enriched: DataFrame) -> DataFrame:
    """Return three ratio features per employee, along with their inputs and the names of any null inputs."""
    missing_inputs = true_condition_names(
        {name: F.col(name).isNull() for name in RATIO_INPUTS}
    )
    return enriched.select(
        "row_id",
        safe_ratio(F.col("salary"), F.col("children") + 1.0).alias("dependency_index"),
        safe_ratio(F.col("annual_km"), F.col("city_temperature")).alias(
            "mobility_index"
        ),
        safe_ratio(F.col("salary"), F.col("cost_index")).alias("salary_cost_ratio"),
        F.array_join(missing_inputs, ",").alias("missing_inputs"),
        *RATIO_INPUTS,
    )
