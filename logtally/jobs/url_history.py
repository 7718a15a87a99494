"""Track the version history of each URL (SCD Type 2), detecting changes by response size.

Transfers can be truncated, so a size is confirmed only after two distinct visitors have received it. New
requests can therefore confirm a much older size and revise past versions. To support this without
rereading earlier requests, the job stores aggregated observations per URL, size and day.
"""

from __future__ import annotations

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from logtally.sources.versioned import VersionedTable

# Only the min and max 64-bit visitor hashes are stored; they differ once there are two distinct visitors.
_OBSERVATIONS_SCHEMA = (
    "url string, bytes bigint, day date, lowest bigint, highest bigint"
)
_VERSIONS_SCHEMA = (
    "url string, version int, bytes bigint, valid_from date, valid_to date"
)


class UrlHistory:
    """Persistent version history, bucketed by URL hash. ``num_buckets`` must never change for a given folder."""

    def __init__(self, spark: SparkSession, folder: str, num_buckets: int = 8):
        bucket = pmod(xxhash64("url"), lit(num_buckets))
        self._sightings = VersionedTable(
            spark,
            posixpath.join(folder, "sightings"),
            _OBSERVATIONS_SCHEMA,
            bucket,
            _combine,
        )
        self._versions = VersionedTable(
            spark, posixpath.join(folder, "versions"), _VERSIONS_SCHEMA, bucket
        )

    def merge(self, requests_df: DataFrame, load: str) -> None:
        """Merge new requests from any days and recompute the affected buckets.

        Rerunning a completed load writes nothing, and rerunning an interrupted load completes it.
        Replaying the same requests under a different load name does not change any version.
        """
        served_df = requests_df.filter(
            "method = 'GET' AND status = 200 AND bytes IS NOT NULL AND NOT contains(url, '?')"
        )
        observations_df = served_df.selectExpr(
            "url",
            "bytes",
            "day",
            "xxhash64(visitor) AS lowest",
            "xxhash64(visitor) AS highest",
        )
        self._sightings.append(load, _combine(observations_df))
        self._versions.follow(self._sightings, _versions)

    def read(self) -> DataFrame:
        """Return the ``bytes`` per ``url`` and 1-based ``version``. ``valid_to`` is the next version's ``valid_from``."""
        return self._versions.read()

    def as_of(self, day: date) -> DataFrame:
        """Return the version of each URL that was valid on ``day``."""
        return self.read().filter(
            (col("valid_from") <= day) & coalesce(col("valid_to") > day, lit(True))
        )


def _combine(sightings: DataFrame) -> DataFrame:
    visitor_hash_aggs = F.min("lowest").alias("lowest"), F.max("highest").alias(
        "highest"
    )
    return sightings.groupBy("url", "bytes", "day").agg(*visitor_hash_aggs)


def _versions(sightings: DataFrame) -> DataFrame:
    """Derive versions from each day's largest confirmed size. Windows hold one row per day, even for hot URLs."""
    size_window = Window.partitionBy("url", "bytes")
    url_window = Window.partitionBy("url").orderBy("valid_from")
    return (
        sightings.withColumn(
            "is_confirmed",
            F.min("lowest").over(size_window) < F.max("highest").over(size_window),
        )
        .filter("is_confirmed")
        .groupBy("url", col("day").alias("valid_from"))
        .agg(F.max("bytes").alias("bytes"))
        .withColumn("before", lag("bytes").over(url_window))
        .filter("NOT bytes <=> before")
        .withColumns(
            {
                "version": row_number().over(url_window),
                "valid_to": lead("valid_from").over(url_window),
            }
        )
        .select("url", "version", "bytes", "valid_from", "valid_to")
    )
