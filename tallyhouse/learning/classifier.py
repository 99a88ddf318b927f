"""Logistic regression classifier for risk scoring."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import alias_columns
from tallyhouse.sources.scratch import materialize, create_scratch_folder

_NUM_HASH_FEATURES = 2048


def score_risk(
    examples: DataFrame,
    id_column: str,
    label_column: str,
    features: Mapping[str, Column],
    is_past: Column,
) -> DataFrame:
    """Train a binary classifier on the rows matching `is_past`; return id, label and `risk` for the remaining rows.

    String and boolean features are treated as categorical. Feature hashing keeps the model size fixed
    and handles unseen categories.
    """
    dataset = materialize(
        examples.select(
            id_column, label_column, is_past.alias("is_past"), *alias_columns(features)
        )
    )
    train_df = dataset.filter("is_past")
    test_df = dataset.filter(~F.col("is_past"))

    train_count, positive_count = train_df.select(
        F.count("*"), F.count_if(label_column)
    ).first()
    if positive_count in (0, train_count):
        # The training set is empty or has a single class, so fall back to the Laplace-smoothed base rate.
        return test_df.select(
            id_column,
            label_column,
            F.lit((positive_count + 1) / (train_count + 2)).alias("risk"),
        )

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    # Regularization acts as a fixed prior on the weights: it stabilizes rare categories and weakens as data grows.
    estimator = LogisticRegression(
        family="binomial",
        regParam=3 / train_count,
        standardization=False,
        maxIter=25,
        tol=1e-4,
    )
    model = estimator.fit(
        hasher.transform(train_df).select(
            "features", F.col(label_column).cast("double").alias("label")
        )
    )

    # A newly fitted model references its session, which Spark cannot serialize for executors once it has
    # observed a write. Saving and reloading the model keeps only the weights.
    model_path = f"{create_scratch_folder(dataset.sparkSession)}/model"
    model.save(model_path)
    predictions = LogisticRegressionModel.load(model_path).transform(
        hasher.transform(test_df)
    )
    return predictions.select(
        id_column, label_column, vector_to_array("probability")[1].alias("risk")
    )


def smoothed_log_odds(
    positives: str, trials: str, prior_rate: float, prior_weight: int = 4
) -> Column:
    """Return the log odds of a rate, smoothed towards `prior_rate` with `prior_weight` pseudo-observations."""
    negatives = F.col(trials) - F.col(positives)
    return F.ln(
        (F.zeroifnull(positives) + prior_rate * prior_weight)
        / (F.zeroifnull(negatives) + (1 - prior_rate) * prior_weight)
    )
