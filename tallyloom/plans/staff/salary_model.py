"""A median-based salary model: a base salary per job plus an adjustment per city.

Manually entered salaries contain extreme outliers, and medians are robust to them where least squares is not. The
model is a table with one row per ``level`` and ``key``, so training and scoring use aggregations and joins at any scale.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import all_of
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.quantiles import compute_medians
from tallyloom.operators.reshaping import stack_columns
from tallyloom.session import materialize

# Grouping levels in fallback order. The base salary is the median from the first level with a matching key.
BASE_LEVELS = {
    "job": ("job_title", "job_group"),
    "group": ("job_group",),
    "title": ("job_title",),
    "overall": (),
}
CITY_LEVEL = {"city": ("city",)}

# Shrinkage constant: a city with this many known salaries gets half of its raw adjustment; smaller samples get less.
CITY_HALF_WEIGHT = 20

# Employees born in these months are held out as the test set.
TEST_MONTHS = (11, 12)


def with_split_roles(employees: DataFrame) -> DataFrame:
    """Add ``row_role``: ``train`` or ``test`` for employees who reported a salary, and ``fill`` otherwise."""
    role = (
        F.when(F.col("salary").isNull(), "fill")
        .when(F.col("birth_month").isin(*TEST_MONTHS), "test")
        .otherwise("train")
    )
    return employees.withColumn("row_role", role)


def train(employees: DataFrame) -> DataFrame:
    """Fit the model to the salaries of ``employees`` and return it as a table of ``level, key, amount``."""
    training_data = employees.withColumn("salary", F.col("salary").cast("double"))
    base_medians = materialize(
        _compute_level_medians(training_data, "salary", BASE_LEVELS).drop(
            "value_count"
        ),
        "salary-bases",
    )
    residuals = _with_level_amounts(
        training_data, base_medians, BASE_LEVELS
    ).withColumn("residual", F.col("salary") - _coalesce_base_amount())
    weight = F.col("value_count") / (F.col("value_count") + CITY_HALF_WEIGHT)
    city_adjustments = _compute_level_medians(
        residuals, "residual", CITY_LEVEL
    ).withColumn("amount", F.col("amount") * weight)
    return base_medians.unionByName(city_adjustments.drop("value_count"))


def with_predictions(model: DataFrame, employees: DataFrame) -> DataFrame:
    """Add ``predicted_salary`` and ``baseline_salary`` (the job median, falling back to the overall median)."""
    return _with_level_amounts(employees, model, BASE_LEVELS | CITY_LEVEL).select(
        *employees.columns,
        (_coalesce_base_amount() + F.coalesce("city_amount", F.lit(0.0))).alias(
            "predicted_salary"
        ),
        F.coalesce("job_amount", "overall_amount").alias("baseline_salary"),
    )


def compute_test_mae(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the model and of the baseline on the test set."""
    return predictions.filter(F.col("row_role") == "test").agg(
        F.count("*").alias("test_rows"),
        F.avg(F.abs(F.col("predicted_salary") - F.col("salary"))).alias("model_error"),
        F.avg(F.abs(F.col("baseline_salary") - F.col("salary"))).alias(
            "baseline_error"
        ),
    )


def _compute_level_medians(
    df: DataFrame, value_column: str, levels: dict[str, tuple[str, ...]]
) -> DataFrame:
    keys_by_level = {
        level: {"key": _key(key_columns)} for level, key_columns in levels.items()
    }
    stacked = stack_columns(
        df, keys_by_level, keep=[value_column], label="level"
    ).filter(F.col("key").isNotNull())
    return compute_medians(stacked, value_column, ["level", "key"], "amount")


def _with_level_amounts(
    df: DataFrame, model: DataFrame, levels: dict[str, tuple[str, ...]]
) -> DataFrame:
    for level, key_columns in levels.items():
        amount_column = f"{level}_amount"
        amounts = model.filter(F.col("level") == level).select(
            "key", F.col("amount").alias(amount_column)
        )
        if key_columns:
            df = join_lookup(
                df.withColumn("key", _key(key_columns)), amounts, ["key"]
            ).drop("key")
        else:
            df = df.withColumn(amount_column, amounts.select(amount_column).scalar())
    return df


def _key(key_columns: tuple[str, ...]) -> Column:
    values = F.array(*key_columns).cast("array<string>")
    return F.when(all_of(F.col(name).isNotNull() for name in key_columns), values)


def _coalesce_base_amount() -> Column:
    return F.coalesce(*(f"{level}_amount" for level in BASE_LEVELS))
