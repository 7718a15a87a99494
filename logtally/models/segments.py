"""Cluster visitors by the site sections that they view."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    from_json,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructType

from logtally.functions import addresses
from logtally.operators.numbering import with_row_numbers
from logtally.storage import materialize, stored

_MAX_FIT_ATTEMPTS = 5


@stored
def visitor_segments(
    views: DataFrame, segments: int = 8, min_views: int = 5, seed: int = 1
) -> DataFrame:
    """Assign a ``segment`` to each visitor with at least ``min_views`` page ``views`` in sections.

    Runs k-means on ``section_profiles``. The profiles are sparse, so only the centroids grow with dimensionality.
    """
    profiles_df = section_profiles(views, min_views)
    num_clusters = profiles_df.select("profile").distinct().limit(segments).count()
    if num_clusters < 2 or segments < 2:
        return profiles_df.select("visitor", "views", lit(0).alias("segment"))
    # Spark has no built-in function to construct a sparse vector, so round-trip through JSON.
    features = from_json(
        to_json(struct("profile")), StructType().add("profile", VectorUDT())
    )["profile"]
    features_df = materialize(
        profiles_df.select("visitor", "views", features.alias("features"))
    )
    return (
        _fit_kmeans(features_df, num_clusters, seed)
        .transform(features_df)
        .drop("features")
    )


@stored
def section_profiles(views: DataFrame, min_views: int = 5) -> DataFrame:
    """Return each visitor's ``views`` and ``profile``, a sparse vector struct of the fraction of views per section.

    A section with multiple visitors gets its own dimension. Sections exclusive to one visitor are collapsed
    into a single dimension for that visitor, which holds their L2 norm. This preserves distances between
    profiles and their means, and a scanner that probes a million nonexistent sections adds only one dimension.
    """
    counts_df = materialize(
        views.groupBy("visitor", addresses.section_of(col("page")).alias("section"))
        .count()
        .filter(col("section").isNotNull())
    )
    dimensions_df = with_row_numbers(
        _build_feature_dimensions(counts_df), ["section"], "dimension"
    )
    entry = expr(
        "struct(int(dimension) AS dimension, coalesce(own_length, count) AS length)"
    )
    profile = struct(
        lit(0).alias("type"),
        lit(dimensions_df.count()).alias("size"),
        col("read.dimension").alias("indices"),
        transform("read.length", lambda length: length / col("views")).alias("values"),
    )
    return (
        counts_df.join(dimensions_df, "section")
        .groupBy("visitor")
        .agg(
            F.sum(coalesce("own_views", "count")).alias("views"),
            sort_array(collect_list(entry)).alias("read"),
        )
        .filter(col("views") >= min_views)
        .select("visitor", "views", profile.alias("profile"))
    )


def _build_feature_dimensions(counts_df: DataFrame) -> DataFrame:
    """Return one row per shared ``section``, plus one per visitor with exclusive sections.

    The latter holds the first exclusive section, with the total views (``own_views``) and
    L2 norm (``own_length``) across all of that visitor's exclusive sections.
    """
    sections_df = counts_df.groupBy("section").agg(
        count("*").alias("readers"),
        F.min("visitor").alias("visitor"),
        F.sum("count").alias("views"),
    )
    exclusive_df = (
        sections_df.filter("readers = 1")
        .groupBy("visitor")
        .agg(
            F.min("section").alias("section"),
            F.sum("views").alias("own_views"),
            sqrt(F.sum(F.pow("views", 2))).alias("own_length"),
        )
    )
    return exclusive_df.drop("visitor").unionByName(
        sections_df.filter("readers > 1").select("section"), allowMissingColumns=True
    )


def _fit_kmeans(features_df: DataFrame, segments: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a different seed if any cluster is empty."""
    for attempt in range(_MAX_FIT_ATTEMPTS):
        model = KMeans(
            k=segments,
            seed=seed + attempt,
            maxIter=100,
            tol=1e-3,
            predictionCol="segment",
        ).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == segments:
            break
    return model
