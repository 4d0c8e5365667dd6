"""A logistic regression model that predicts the probability of a payment being declined.

It uses only features available before the bank's authorization response: amount, hour, channel, device, distance
and whether the payment is international.
"""

import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import alias_columns
from tallyloom.operators.changes import conform_to_schema
from tallyloom.session import materialize
from tallyloom.sources import filesystem
from tallyloom.sources.store import VersionedFolder
from tallyloom.sources.tables import create_single_row_df

INPUTS = (
    "amount",
    "paid_at",
    "channel",
    "device_type",
    "is_international",
    "distance_km",
)

# Feature hashing avoids building a vocabulary and needs no special handling for unseen categories.
NUM_HASH_FEATURES = 2048

# L2 regularization strength as an equivalent number of payments, so its effect shrinks as the training set grows.
REGULARIZATION_IN_PAYMENTS = 100

# Amounts and distances are log-transformed, then discretized into this many bins per log unit.
BINS_PER_LOG_UNIT = 4


def train(history: DataFrame) -> LogisticRegressionModel:
    """Fit the model to the labelled payments in ``history``.

    All features are discrete, so identical examples are first aggregated into weighted rows. The history is scanned
    once, and the optimizer iterates over a table whose size is bounded by the number of feature combinations.
    """
    known_outcomes = history.filter(F.col("declined").isNotNull()).select(
        "declined", *INPUTS
    )
    # Add one placeholder row with null inputs per class, so the fit is defined even if the history lacks a class.
    placeholders = create_single_row_df(
        history.sparkSession, declined=F.explode(F.lit([True, False]))
    )
    labelled = known_outcomes.union(
        conform_to_schema(placeholders, known_outcomes.schema)
    ).withColumn("label", F.col("declined").cast("double"))
    examples = materialize(
        labelled.groupBy("label", *alias_columns(_feature_columns())).count(),
        "examples",
    )
    payment_count = examples.agg(F.sum("count")).first()[0]
    estimator = LogisticRegression(
        weightCol="count",
        regParam=REGULARIZATION_IN_PAYMENTS / payment_count,
        maxIter=50,
        tol=1e-3,
    )
    return estimator.fit(
        _with_feature_vector(examples, examples.drop("label", "count").columns)
    )


def load_or_train(
    model_folder: VersionedFolder, history: DataFrame, retrain: bool = False
) -> LogisticRegressionModel:
    """Load the saved model, or train and save a new one if none exists or ``retrain`` is set."""
    if model_folder.exists() and not retrain:
        return LogisticRegressionModel.load(
            filesystem.join(model_folder.location(), "model")
        )
    model = train(history)
    model_folder.publish(lambda folder: model.save(filesystem.join(folder, "model")))
    return model


def with_risk(model: LogisticRegressionModel, transactions: DataFrame) -> DataFrame:
    """Add ``risk``, the predicted probability of a decline. It is never null, even when inputs are missing."""
    features = _feature_columns()
    predictions = model.transform(
        _with_feature_vector(transactions.withColumns(features), list(features))
    )
    return predictions.select(
        *transactions.columns, vector_to_array("probability")[1].alias("risk")
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row of evaluation metrics for ``risk`` on labelled rows. ROC AUC is null unless both classes occur."""
    labelled = predictions.filter(F.col("declined").isNotNull()).withColumn(
        "label", F.col("declined").cast("double")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0).evaluate(
        labelled
    )
    return labelled.agg(
        F.count("*").alias("known_outcomes"),
        F.count_if("declined").alias("declines"),
        F.when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
        F.avg((F.col("risk") - F.col("label")) ** 2).alias("brier_score"),
    )


def _feature_columns() -> dict[str, Column]:
    hour = F.hour("paid_at")
    distance = F.when(F.col("distance_km") < math.inf, F.col("distance_km"))
    return {
        "of_channel": _categorical_feature(F.col("channel")),
        "of_abroad": _categorical_feature(F.col("is_international")),
        "of_channel_abroad": _categorical_feature(
            F.col("channel"), F.col("is_international")
        ),
        "of_device": _categorical_feature(F.col("device_type")),
        "of_three_hours": _categorical_feature(F.floor(hour / 3)),
        "of_day_quarter": _categorical_feature(F.floor(hour / 6)),
        "of_gaps": _categorical_feature(F.col("amount").isNull(), distance.isNull()),
        "log_amount": _binned_log(F.col("amount")),
        "log_distance": _binned_log(distance),
    }


def _with_feature_vector(df: DataFrame, feature_cols: list[str]) -> DataFrame:
    return FeatureHasher(
        numFeatures=NUM_HASH_FEATURES, inputCols=feature_cols, outputCol="features"
    ).transform(df)


def _binned_log(number: Column) -> Column:
    return (
        F.rint(F.log1p(F.greatest(number, F.lit(0))) * BINS_PER_LOG_UNIT)
        / BINS_PER_LOG_UNIT
    )


def _categorical_feature(*cols: Column) -> Column:
    return F.concat_ws(
        "|", *(F.coalesce(col.cast("string"), F.lit("(unknown)")) for col in cols)
    )
