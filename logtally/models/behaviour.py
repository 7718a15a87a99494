"""Behavioural features that do not depend on a visitor's identity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, substring_index

from logtally.functions import addresses, times

# Static assets that a browser fetches automatically to render a page.
_ASSET_EXTENSIONS = (
    "gif",
    "jpg",
    "jpeg",
    "png",
    "svg",
    "webp",
    "ico",
    "css",
    "js",
    "woff",
    "woff2",
)


def compute_behaviour_features(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate request counts by type, bytes, active minutes and peak requests per minute, grouped by ``keys``.

    Requests are pre-aggregated per minute, which also mitigates skew by spreading a hot visitor over many tasks.
    """
    path = addresses.path_of(col("url"))
    status = col("status")
    conditions = {
        "pages": addresses.is_page(path),
        "embedded": substring_index(path, ".", -1).isin(*_ASSET_EXTENSIONS),
        "robots_txt": path == "/robots.txt",
        "heads": col("method") == "HEAD",
        "posts": col("method") == "POST",
        "cached": status == 304,
        "refused": status.isin(400, 401, 403),
        "not_found": status == 404,
    }
    per_minute_df = requests.groupBy(*keys, times.slot(col("ts"), times.MINUTE)).agg(
        count("*").alias("requests"),
        F.sum("bytes").alias("bytes"),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    return per_minute_df.groupBy(*keys).agg(
        *(
            coalesce(F.sum(column), lit(0)).alias(column)
            for column in ("requests", "bytes", *conditions)
        ),
        count("*").alias("active_minutes"),
        F.max("requests").alias("peak_per_minute"),
    )
