"""Column expressions for tokenizing and parsing lines in Common Log Format.

Fields are extracted by position, so lines are classified mainly by token count::

    0       1     2    3                     4      5    6     7         8      9
    visitor ident user [dd/MMM/yyyy:HH:mm:ss +HHMM] "GET /path HTTP/1.0" status bytes
    visitor ident user [dd/MMM/yyyy:HH:mm:ss +HHMM] "GET /path" status   bytes
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    get,
    instr,
    left,
    length,
    lit,
    regexp_replace,
    rtrim,
    size,
    split,
    substr,
    substring,
    substring_index,
    when,
)

TOKENS_WITH_PROTOCOL = 10
TOKENS_WITHOUT_PROTOCOL = 9
VISITOR, STAMP, ZONE, METHOD, URL = 0, 3, 4, 5, 6

# ASCII control characters and space (U+0000 to U+0020).
_WHITESPACE_AND_CONTROL_CHARS = "".join(map(chr, range(ord(" ") + 1)))


def split_tokens(line: Column) -> Column:
    """Split on single spaces, dropping only trailing empty tokens.

    An empty or null line yields one empty token; a line containing only spaces yields none.
    """
    line = coalesce(line, lit(""))
    trimmed = rtrim(line)
    is_only_spaces = (trimmed == "") & (line != "")
    return when(is_only_spaces, array().cast("array<string>")).otherwise(
        split(trimmed, " ")
    )


def trim_whitespace(text: Column) -> Column:
    """Remove spaces and control characters from both ends."""
    # Fast path: few fields need trimming, and checking both ends is much cheaper than a general trim.
    is_trimmed = (text >= "!") & (substring(text, -1, 1) >= "!")
    return when(is_trimmed, text).otherwise(
        btrim(text, lit(_WHITESPACE_AND_CONTROL_CHARS))
    )


def is_corrupt(tokens: Column) -> Column:
    """Check whether the line has too few tokens to contain a request."""
    return size(tokens) < TOKENS_WITHOUT_PROTOCOL


def has_extra_tokens(tokens: Column) -> Column:
    """Check whether the line has more tokens than either layout allows."""
    return size(tokens) > TOKENS_WITH_PROTOCOL


def has_date(tokens: Column) -> Column:
    """Check whether the timestamp token has text before its first colon."""
    return instr(get(tokens, STAMP), ":") > 1


def is_record(tokens: Column) -> Column:
    """Check whether the line matches one of the two layouts closely enough to extract its fields."""
    num_tokens = size(tokens)
    matches_layout = (num_tokens == TOKENS_WITH_PROTOCOL) | (
        (num_tokens == TOKENS_WITHOUT_PROTOCOL) & (get(tokens, URL) != "")
    )
    return matches_layout & has_date(tokens) & (get(tokens, METHOD) != "")


def line_class(tokens: Column) -> Column:
    """Classify the line as corrupt, overlong, malformed, with_protocol or without_protocol."""
    return (
        when(is_corrupt(tokens), "corrupt")
        .when(has_extra_tokens(tokens), "overlong")
        .when(~is_record(tokens), "malformed")
        .when(size(tokens) == TOKENS_WITH_PROTOCOL, "with_protocol")
        .otherwise("without_protocol")
    )


def extract_record_fields(tokens: Column) -> dict[str, Column]:
    """Return the five string fields of a record, keyed by name. Values are not validated."""
    num_tokens = size(tokens)
    url = get(tokens, URL)
    url_without_quote = left(url, length(url) - 1)
    return {
        "visitor": get(tokens, VISITOR),
        "date": _drop_first_char(substring_index(get(tokens, STAMP), ":", 1)),
        "method": _drop_first_char(get(tokens, METHOD)),
        "url": when(num_tokens == TOKENS_WITH_PROTOCOL, trim_whitespace(url)).otherwise(
            url_without_quote
        ),
        "response_code": trim_whitespace(get(tokens, num_tokens - 2)),
    }


def status(response_code: Column) -> Column:
    """Cast a three-digit response code to int; return null for any other value."""
    return when(response_code.rlike(r"^\d{3}\z"), response_code.cast("int"))


def parse_response_size(tokens: Column) -> Column:
    """Cast the last token to bigint if it is one to twelve digits; otherwise return null."""
    last_token = get(tokens, size(tokens) - 1)
    return when(last_token.rlike(r"^\d{1,12}\z"), last_token.cast("bigint"))


def format_corrupt_entry(tokens: Column) -> Column:
    """Format a corrupt line as ``<token count> - <line>``, without trailing whitespace."""
    return trim_whitespace(
        concat(size(tokens).cast("string"), lit(" - "), array_join(tokens, " "))
    )


def shape(line: Column) -> Column:
    """Replace each run of characters other than spaces, quotes and brackets with a single ``x``."""
    return regexp_replace(line, r'[^ "\[\]]+', "x")


def _drop_first_char(text: Column) -> Column:
    return substr(text, lit(2))
