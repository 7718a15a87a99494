"""Classify visitors as robots or humans from behavioural features, using manually labelled visitors for training."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, log, log1p, signum

from logtally.models.behaviour import compute_behaviour_features
from logtally.storage import materialize

_RATIO_FEATURES = (
    "pages",
    "embedded",
    "heads",
    "posts",
    "cached",
    "refused",
    "not_found",
)
_COUNT_FEATURES = ("requests", "active_minutes", "peak_per_minute", "pages", "embedded")
# Strong enough that a few mislabelled examples among a few dozen cannot invert the model.
_REGULARIZATION = 0.03


def compute_robot_scores(
    requests: DataFrame, labels: DataFrame, labelled_before: date | None = None
) -> DataFrame:
    """Return each visitor's ``requests`` count and a logistic regression ``robot_score`` from 0 to 1.

    Labels reviewed on or after ``labelled_before`` are ignored. If the training data does not contain
    both classes, every visitor scores 0.5.
    """
    valid_labels_df = labels.filter(col("is_robot").isNotNull())
    if labelled_before:
        valid_labels_df = valid_labels_df.filter(col("reviewed_on") < labelled_before)
    features_df = materialize(
        compute_behaviour_features(requests, ["visitor"])
        .select("visitor", "requests", _build_features().alias("features"))
        .join(
            valid_labels_df.select(
                "visitor", col("is_robot").cast("double").alias("label")
            ),
            "visitor",
            "left",
        )
    ).withColumn("features", array_to_vector("features"))

    train_df = features_df.filter(col("label").isNotNull()).select("features", "label")
    if train_df.select("label").distinct().count() < 2:
        return features_df.select("visitor", "requests", lit(0.5).alias("robot_score"))
    model = LogisticRegression(regParam=_REGULARIZATION).fit(train_df)
    score = vector_to_array("probability")[1]
    return model.transform(features_df).select(
        "visitor", "requests", score.alias("robot_score")
    )


def _build_features() -> Column:
    request_count = col("requests")
    return array(
        *(col(feature) / request_count for feature in _RATIO_FEATURES),
        *(log1p(feature) for feature in _COUNT_FEATURES),
        signum("robots_txt"),
        signum("embedded"),
        log(request_count / col("active_minutes")),
    )
