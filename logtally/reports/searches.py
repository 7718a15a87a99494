"""Site search report: search volume and abandonment by term."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    count,
    count_distinct,
    explode,
    expr,
    some,
    split,
    translate,
    when,
)

from logtally.functions import addresses
from logtally.operators.parsing import is_page_view
from logtally.operators.timelines import join_latest_event
from logtally.reports.sessions import SESSION_GAP
from logtally.storage import materialize, stored


@stored
def search_terms(
    requests: DataFrame,
    search_path: str = "/search",
    parameter: str = "q",
    patience: int = SESSION_GAP,
) -> DataFrame:
    """Count ``searches``, distinct ``visitors`` and ``abandoned`` searches per ``term``.

    A search is any request for ``search_path`` with a query string. Its terms are the distinct words in
    ``parameter`` after URL decoding and ASCII lowercasing. A search is abandoned if the visitor has no page
    view 1 to ``patience`` seconds later. Duplicate requests are all counted.
    """
    url = col("url")
    is_search = url.startswith(f"{search_path}?")
    events = materialize(
        requests.filter(is_search | is_page_view())
        .groupBy(
            "visitor",
            "ts",
            when(is_search, addresses.get_query_parameter(url, parameter)).alias(
                "phrase"
            ),
        )
        .agg(count("*").alias("searches"), some(is_page_view()).alias("is_view"))
    )
    searches = events.filter("phrase != ''").drop("is_view")
    return (
        join_latest_event(
            searches, events.filter("is_view"), "visitor", [], 1, patience
        )
        .withColumn("term", explode(_extract_search_terms(col("phrase"))))
        .groupBy("term")
        .agg(
            F.sum("searches").alias("searches"),
            count_distinct("visitor").alias("visitors"),
            expr("sum(if(latest IS NULL, searches, 0)) AS abandoned"),
        )
    )


def _extract_search_terms(phrase: Column) -> Column:
    decoded = addresses.percent_decode(translate(phrase, "+", " "))
    return array_remove(array_distinct(split(addresses.lower_ascii(decoded), " ")), "")
