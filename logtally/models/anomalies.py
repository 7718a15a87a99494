"""Unsupervised anomaly detection on visitor-days, to identify abuse without labels."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    greatest,
    lit,
    log1p,
    monotonically_increasing_id,
    sqrt,
    struct,
)

from logtally.models.behaviour import compute_behaviour_features
from logtally.storage import materialize

SIGNALS = (
    "requests",
    "peak_per_minute",
    "active_minutes",
    "pages",
    "not_found",
    "refused",
    "posts",
    "heads",
    "bytes",
)

# Outliers beyond this distance are excluded from the second fit, so that abuse does not skew the baseline.
_MAX_INLIER_DISTANCE = 6.0
# Added to every variance, so that a single request of a rare type is not flagged as anomalous.
_VARIANCE_FLOOR = 0.05


def detect_anomalous_visitor_days(requests: DataFrame, n: int = 100) -> DataFrame:
    """Return the top ``n`` anomalous visitor-days with their ``rank``, counts and most deviant signal (``reason``).

    The baseline is a multivariate Gaussian over log-transformed counts. ``score`` is the Mahalanobis distance
    from it, which captures unusual combinations as well as unusual volumes. Only the moments are collected.
    """
    log_cols = (log1p(signal).alias(f"log_{signal}") for signal in SIGNALS)
    features_df = materialize(
        compute_behaviour_features(requests, ["visitor", "day"]).select(
            "visitor", "day", *SIGNALS, *log_cols
        )
    )
    mean, covariance = _fit_gaussian(features_df)
    mean, covariance = _fit_gaussian(
        features_df.filter(
            _mahalanobis_distance(mean, covariance) <= _MAX_INLIER_DISTANCE
        )
    )

    stddev = np.sqrt(np.diag(covariance))
    z_scores = [
        struct(
            F.abs((col(f"log_{signal}") - float(mean[i])) / float(stddev[i])),
            lit(signal).alias("signal"),
        )
        for i, signal in enumerate(SIGNALS)
    ]
    scored_df = features_df.withColumn(
        "score", F.round(_mahalanobis_distance(mean, covariance), 6)
    )
    # orderBy followed by limit produces a single partition, so the ids are consecutive from zero.
    rank = (monotonically_increasing_id() + 1).cast("int").alias("rank")
    return (
        scored_df.orderBy(desc("score"), "visitor", "day")
        .limit(n)
        .select(
            rank,
            "visitor",
            "day",
            "score",
            greatest(*z_scores)["signal"].alias("reason"),
            *SIGNALS,
        )
    )


def _fit_gaussian(features_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    num_signals = len(SIGNALS)
    pairs = list(combinations_with_replacement(range(num_signals), 2))
    log_cols = [f"log_{signal}" for signal in SIGNALS]
    moments = features_df.selectExpr(
        *(f"avg({x})" for x in log_cols),
        *(f"avg({log_cols[i]} * {log_cols[j]})" for i, j in pairs),
    ).first()
    moments = np.array([moment or 0.0 for moment in moments])
    mean = moments[:num_signals]
    covariance = np.eye(num_signals) * _VARIANCE_FLOOR
    for (i, j), second_moment in zip(pairs, moments[num_signals:]):
        covariance[i, j] += second_moment - mean[i] * mean[j]
        covariance[j, i] = covariance[i, j]
    return mean, covariance


def _mahalanobis_distance(mean: np.ndarray, covariance: np.ndarray) -> Column:
    whitening = np.linalg.inv(np.linalg.cholesky(covariance))
    squared_terms = []
    for weights, offset in zip(whitening, whitening @ mean):
        weighted_sum = " + ".join(
            f"{weight:.17e} * log_{signal}"
            for weight, signal in zip(weights, SIGNALS)
            if weight
        )
        squared_terms.append(f"pow({weighted_sum} - ({offset:.17e}), 2)")
    return sqrt(expr(" + ".join(squared_terms)))
