"""Logistic and Poisson regression helpers shared by the predictive models.

Identical training rows are first aggregated into one weighted row, so each optimiser iteration scans a
small table.
"""

from collections.abc import Callable, Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, lit

from tillroll.functions.money import total
from tillroll.session import checkpoint_to_shared_dir

Features = Mapping[str, Column]
# Adds the prediction to a DataFrame, under the given column name.
Predictor = Callable[[DataFrame, str], DataFrame]

# Categorical values are hashed, so model size does not depend on the cardinality of campaigns or codes.
NUM_HASHED_FEATURES = 1 << 14
# The ridge penalty, as the precision of a normal prior on each coefficient. It shrinks the coefficients of
# rare categories, and has less effect as the training set grows.
PRIOR_PRECISION = 4.0
# Every iteration scans the training rows, and a tighter tolerance does not improve predictions.
TOLERANCE = 1e-4


def fit_logistic_regression(
    history: DataFrame, features: Features, label: Column
) -> Predictor:
    """Fit a logistic regression on a boolean label. String features are categorical; nulls are ignored.

    If either class is missing from ``history``, predict the Laplace-smoothed positive rate for every row.
    """
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES,
        inputCols=_feature_column_names(features),
        outputCol="features",
    )
    training_df, num_rows, num_positives = _build_weighted_training_set(
        history, features, label
    )
    if not 0 < num_positives < num_rows:
        return lambda df, output_col: df.withColumn(
            output_col, lit((num_positives + 1) / (num_rows + 2))
        )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=PRIOR_PRECISION / num_rows,
        standardization=False,
        tol=TOLERANCE,
    )
    model = estimator.fit(hasher.transform(training_df))

    def predict(df: DataFrame, output_col: str) -> DataFrame:
        scored = model.transform(hasher.transform(_with_feature_columns(df, features)))
        return scored.select(
            *df.columns, vector_to_array(col("probability"))[1].alias(output_col)
        )

    return predict


def fit_poisson_regression(
    history: DataFrame, features: Features, label: Column
) -> Predictor | None:
    """Fit a Poisson regression of a count on numeric features. Return None if ``history`` has no events."""
    feature_vector = array_to_vector(array(*_feature_column_names(features)))
    training_df, _, num_events = _build_weighted_training_set(history, features, label)
    if not num_events:
        return None
    estimator = GeneralizedLinearRegression(
        family="poisson",
        weightCol="weight",
        regParam=PRIOR_PRECISION / num_events,
        tol=TOLERANCE,
    )
    model = estimator.fit(training_df.withColumn("features", feature_vector))

    def predict(df: DataFrame, output_col: str) -> DataFrame:
        scored = model.transform(
            _with_feature_columns(df, features).withColumn("features", feature_vector)
        )
        return scored.select(*df.columns, col("prediction").alias(output_col))

    return predict


def _build_weighted_training_set(
    history: DataFrame, features: Features, label: Column
) -> tuple[DataFrame, int, float]:
    """Return the distinct training rows with their weights, the input row count, and the sum of the label."""
    labelled = _with_feature_columns(history, features).withColumn(
        "label", label.cast("double")
    )
    columns = [*_feature_column_names(features), "label"]
    # Sort so that floating-point sums, and therefore the model, do not depend on input row order.
    weighted = (
        labelled.groupBy(*columns)
        .agg(count("*").alias("weight"))
        .sortWithinPartitions(*columns)
    )
    training_df = checkpoint_to_shared_dir(weighted)
    return (
        training_df,
        *training_df.agg(total("weight"), total(col("weight") * col("label"))).first(),
    )


def _feature_column_names(features: Features) -> list[str]:
    return [f"feature_{name}" for name in features]


def _with_feature_columns(df: DataFrame, features: Features) -> DataFrame:
    return df.withColumns(
        dict(zip(_feature_column_names(features), features.values(), strict=True))
    )
