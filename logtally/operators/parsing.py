"""Parse raw log lines into records, requests and page views.

Every function takes a batch or streaming DataFrame with the line in ``value`` and passes its
other columns through. None of them shuffles or fails on malformed input.

* A *record* is a line of 9 or 10 tokens whose fields can be extracted. The fields are unvalidated strings.
* A *request* is a record with a valid timestamp. It adds ``day``, ``ts``, ``status``, ``bytes``.
* A *page view* is a successful GET of a page. It adds ``page``.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, get, isnotnull, size, when

from logtally.functions import addresses, times
from logtally.functions import lines as line

RECORD_COLUMNS = ("visitor", "date", "method", "url", "response_code")


def tokenize(lines: DataFrame) -> DataFrame:
    """Add ``tokens`` and ``token_count``."""
    return _with_tokens(lines).withColumn("token_count", size("tokens"))


def classify(lines: DataFrame) -> DataFrame:
    """Keep every line, adding ``tokens``, ``line_class`` and, for records, the record's fields."""
    return _with_tokens(lines).withColumns(_class_columns())


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse the records of both log formats into one DataFrame in a single pass."""
    return (
        _with_tokens(lines)
        .filter(_is_record())
        .withColumns(_record_columns())
        .drop("value", "tokens")
    )


def parse_requests(lines: DataFrame) -> DataFrame:
    """Parse the records with a valid timestamp. ``day`` is the date as logged, not converted to UTC."""
    records = _with_tokens(lines).filter(_is_record())
    requests = _with_column_evaluated_once(records, "day", _request_day()).filter(
        col("day").isNotNull()
    )
    return (
        requests.withColumns(_record_columns())
        .withColumns(_request_columns())
        .drop("value", "tokens")
    )


def with_request_columns(lines: DataFrame) -> DataFrame:
    """Keep every line, adding ``tokens`` and the request columns. ``day`` is non-null only for requests."""
    parsed_df = _with_column_evaluated_once(
        _with_tokens(lines), "day", when(_is_record(), _request_day())
    )
    for columns in (_record_columns(), _request_columns()):
        parsed_df = parsed_df.withColumns(
            {name: when(isnotnull("day"), value) for name, value in columns.items()}
        )
    return parsed_df


def page_views(requests: DataFrame) -> DataFrame:
    """Filter requests to page views and add ``page``."""
    return requests.filter(is_page_view()).withColumn(
        "page", addresses.path_of(col("url"))
    )


def is_served() -> Column:
    """Return whether a request is a GET with status 200 (OK) or 304 (Not Modified)."""
    return (col("method") == "GET") & col("response_code").isin("200", "304")


def is_page_view() -> Column:
    """Return whether a request is a page view."""
    return is_served() & addresses.is_page(addresses.path_of(col("url")))


def with_day(df: DataFrame) -> DataFrame:
    """Parse the ``date`` string into ``day`` and drop rows with an invalid date.

    The filter is not pushed down, so applying it after an aggregation parses each date only once
    per group.
    """
    return _with_column_evaluated_once(df, "day", times.day_of(col("date"))).filter(
        col("day").isNotNull()
    )


def get_corrupt_entries(lines: DataFrame) -> DataFrame:
    """Return the lines with too few tokens, formatted as ``<token count> - <line>`` in ``value``."""
    tokens = col("tokens")
    return (
        _with_tokens(lines)
        .filter(line.is_corrupt(tokens))
        .select(line.format_corrupt_entry(tokens).alias("value"))
    )


def _with_tokens(lines: DataFrame) -> DataFrame:
    return _with_column_evaluated_once(lines, "tokens", _tokens())


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    # Catalyst inlines a projected expression into each filter that references it, which would tokenize
    # every line many times. A generator, even a single-row one, acts as an optimization barrier.
    return df.withColumn(name, explode(array(value)))


# The expressions below take hundreds of JVM calls to build, so they are cached.


@cache
def _tokens() -> Column:
    return line.split_tokens(col("value"))


@cache
def _is_record() -> Column:
    return line.is_record(col("tokens"))


@cache
def _record_columns() -> dict[str, Column]:
    return line.extract_record_fields(col("tokens"))


@cache
def _class_columns() -> dict[str, Column]:
    fields = {
        name: when(_is_record(), value) for name, value in _record_columns().items()
    }
    return {"line_class": line.line_class(col("tokens")), **fields}


@cache
def _request_day() -> Column:
    return times.parse_log_date(get("tokens", line.STAMP), get("tokens", line.ZONE))


@cache
def _request_columns() -> dict[str, Column]:
    return {
        "ts": times.parse_log_timestamp(
            col("day"), get("tokens", line.STAMP), get("tokens", line.ZONE)
        ),
        "status": line.status(col("response_code")),
        "bytes": line.parse_response_size(col("tokens")),
    }
