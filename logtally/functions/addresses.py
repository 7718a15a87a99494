"""Column expressions for parsing and normalizing URLs and visitor addresses."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    translate,
    try_url_decode,
    when,
)

_REPLACEMENT_CHARACTER = "\ufffd"


def path_of(url: Column) -> Column:
    """Strip the query string and fragment from a URL."""
    return substring_index(substring_index(url, "?", 1), "#", 1)


def get_query_parameter(url: Column, name: str) -> Column:
    """Return the first value of a query parameter without decoding it, or an empty string if it is absent."""
    return regexp_extract(url, rf"^[^?#]*\?(?:[^#]*?&)??{re.escape(name)}=([^&#]*)", 1)


def is_page(path: Column) -> Column:
    """Check whether a path refers to a page rather than an embedded asset."""
    return path.endswith("/") | path.endswith(".html")


def section_of(path: Column) -> Column:
    """Return the top-level directory of an absolute path, or null if it has none."""
    parts = split(path, "/", 3)
    return when(path.startswith("/") & (size(parts) == 3), get(parts, 1))


def directory_of(path: Column) -> Column:
    """Return the path up to and including its last slash."""
    return left(path, length(path) - length(substring_index(path, "/", -1)))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def percent_decode(text: Column) -> Column:
    """Decode percent escapes once as UTF-8, preserving ``+``. Return the input unchanged if any escape is invalid."""
    escaped = replace(text, lit("+"), lit("%2B"))
    # The decoder replaces invalid UTF-8 with U+FFFD, so mask existing occurrences before checking for it.
    trial_decoded = try_url_decode(
        regexp_replace(escaped, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}", "x")
    )
    is_decodable = (
        text.contains("%")
        & ~text.rlike(r"%(?!\p{XDigit}{2})")
        & ~trial_decoded.contains(_REPLACEMENT_CHARACTER)
    )
    return when(is_decodable, try_url_decode(escaped)).otherwise(text)


def normalize_url(url: Column) -> Column:
    """Canonicalize URLs that differ only in query, escapes, case, host, repeated slashes or ``index.html``."""
    normalized = lower_ascii(percent_decode(path_of(url)))
    normalized = regexp_replace(normalized, r"^https?://[^/]*", "")
    normalized = regexp_replace(normalized, "//+", "/")
    return regexp_replace(normalized, r"/index\.html\z", "/")


def network_of(visitor: Column) -> Column:
    """Return the /24 prefix of an IPv4 address, the first three groups of an IPv6 address, or a hostname's domain."""
    return (
        when(
            visitor.rlike(r"^\d{1,3}(?:\.\d{1,3}){3}\z"),
            substring_index(visitor, ".", 3),
        )
        .when(visitor.contains(":"), substring_index(visitor, ":", 3))
        .otherwise(substring_index(visitor, ".", -2))
    )
