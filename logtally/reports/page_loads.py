"""Page weight report: bytes transferred per page, including its images, stylesheets and scripts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from logtally.functions import addresses
from logtally.operators.parsing import is_served
from logtally.operators.timelines import join_latest_event
from logtally.storage import materialize, stored

ASSET_EXTENSIONS = (".gif", ".jpg", ".png", ".ico", ".css", ".js")


@stored
def page_weights(
    requests: DataFrame,
    max_delay: int = 10,
    asset_endings: Sequence[str] = ASSET_EXTENSIONS,
) -> DataFrame:
    """Compute ``views``, ``page_bytes``, ``assets``, ``asset_bytes`` and ``bytes_per_view`` per ``page``.

    Each asset is attributed to the same visitor's latest page view at most ``max_delay`` seconds earlier.
    Ties within a second are broken by line id and then page, both descending. Unmatched assets are
    aggregated into one row with a null page. Duplicate requests are all counted; null sizes count as 0.
    """
    path = col("path")
    is_asset = lit(False)
    for extension in asset_endings:
        is_asset |= path.endswith(extension)
    events = materialize(
        requests.filter(is_served())
        .withColumn("path", addresses.path_of(col("url")))
        .filter(addresses.is_page(path) | is_asset)
        .groupBy("visitor", "ts", when(addresses.is_page(path), path).alias("page"))
        .agg(
            *map(
                expr,
                [
                    "count(*) AS requests",
                    "sum(coalesce(bytes, 0)) AS bytes",
                    "max(line_id) AS line_id",
                ],
            )
        )
    )
    views = events.filter("page IS NOT NULL")
    assets = events.filter("page IS NULL").drop("page", "line_id")
    attributed_assets = join_latest_event(
        assets, views, "visitor", ["line_id", "page"], -max_delay, 0
    )
    return (
        views.selectExpr(
            "page",
            "requests AS views",
            "bytes AS page_bytes",
            "0 AS assets",
            "0 AS asset_bytes",
        )
        .union(
            attributed_assets.selectExpr("latest.page", "0", "0", "requests", "bytes")
        )
        .groupBy("page")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("views", "page_bytes", "assets", "asset_bytes")
            )
        )
        .selectExpr(
            "*", "try_divide(page_bytes + asset_bytes, views) AS bytes_per_view"
        )
    )
