"""Slow, pure-Python reference implementations used to verify the library's results."""

from __future__ import annotations

import gzip
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from itertools import pairwise
from typing import NamedTuple

from tests.support import MONTHS

TRIM_CHARS = "".join(map(chr, range(0x21)))


class Record(NamedTuple):
    visitor: str
    date: str
    method: str
    url: str
    response_code: str


class Request(NamedTuple):
    visitor: str
    method: str
    url: str
    day: date
    ts: datetime
    status: int | None
    bytes: int | None


def tokens(line: str) -> list[str]:
    parts = line.split(" ")
    while line and parts and not parts[-1]:
        parts.pop()
    return parts


def line_class(line: str) -> str:
    parts = tokens(line)
    if len(parts) not in (9, 10):
        return "corrupt" if len(parts) < 9 else "overlong"
    if parts[3].find(":") < 1 or not parts[5] or (len(parts) == 9 and not parts[6]):
        return "malformed"
    return "with_protocol" if len(parts) == 10 else "without_protocol"


def format_corrupt_entry(line: str) -> str:
    return f"{len(tokens(line))} - {line}".rstrip(TRIM_CHARS)


def record(line: str) -> Record | None:
    if not line_class(line).endswith("_protocol"):
        return None
    visitor, _, _, timestamp, _, method, url, *rest = tokens(line)
    url = url.strip(TRIM_CHARS) if len(rest) == 3 else url[:-1]
    return Record(
        visitor,
        timestamp.partition(":")[0][1:],
        method[1:],
        url,
        rest[-2].strip(TRIM_CHARS),
    )


def records(lines: Iterable[str]) -> list[Record]:
    return list(filter(None, map(record, lines)))


def day(text: str) -> date | None:
    match = re.fullmatch(r"([0-9]{2})/(...)/([0-9]{4})", text)
    try:
        return (
            date(int(match[3]), MONTHS.index(match[2]) + 1, int(match[1]))
            if 1970 <= int(match[3]) <= 2099
            else None
        )
    except (TypeError, ValueError):
        return None


def request(line: str) -> Request | None:
    fields = record(line)
    if not fields or not (log_date := day(fields.date)):
        return None
    parts = tokens(line)
    time_match = re.fullmatch(
        rf"\[{fields.date}:([0-9]{{2}}):([0-5][0-9]):([0-5][0-9])", parts[3]
    )
    offset_match = re.fullmatch(r"([+-])([0-9]{2})([0-5][0-9])\]", parts[4])
    if (
        not time_match
        or not offset_match
        or int(time_match[1]) > 23
        or int(offset_match[2] + offset_match[3]) > 1800
    ):
        return None
    utc_offset = timedelta(
        hours=int(offset_match[2]), minutes=int(offset_match[3])
    ) * int(f"{offset_match[1]}1")
    ts = (
        datetime(
            log_date.year,
            log_date.month,
            log_date.day,
            *map(int, time_match.groups()),
            tzinfo=UTC,
        )
        - utc_offset
    )
    status = (
        int(fields.response_code)
        if re.fullmatch("[0-9]{3}", fields.response_code)
        else None
    )
    size = int(parts[-1]) if re.fullmatch("[0-9]{1,12}", parts[-1]) else None
    return Request(
        fields.visitor, fields.method, fields.url, log_date, ts, status, size
    )


def requests(lines: Iterable[str]) -> list[Request]:
    return list(filter(None, map(request, lines)))


def page_views(rows: Iterable[dict]) -> list[tuple[str, datetime, int, str]]:
    """Return sorted (visitor, timestamp, line ID, page) tuples for the page views in ``access_log`` rows."""
    views = []
    for row in rows:
        if (
            (req := request(row["value"]))
            and req.method == "GET"
            and req.status in (200, 304)
        ):
            path = re.split("[?#]", req.url)[0]
            if path.endswith(("/", ".html")):
                views.append((req.visitor, req.ts, row["line_id"], path))
    return sorted(views)


def moves(
    views: list[tuple[str, datetime, int, str]],
) -> list[tuple[str, str, datetime]]:
    """Return (source page, target page, timestamp) for each page transition."""
    return [
        (page, next_page, next_ts)
        for (visitor, ts, _, page), (next_visitor, next_ts, _, next_page) in pairwise(
            views
        )
        if visitor == next_visitor
        and page != next_page
        and next_ts - ts <= timedelta(seconds=1800)
    ]


def sessions(
    parsed_requests: Iterable[Request],
) -> list[tuple[str, datetime, datetime, int]]:
    """Return (visitor, start time, end time, request count) for each session."""
    result = []
    for visitor, ts in sorted((req.visitor, req.ts) for req in parsed_requests):
        if (
            result
            and result[-1][0] == visitor
            and ts - result[-1][2] <= timedelta(seconds=1800)
        ):
            result[-1] = (visitor, result[-1][1], ts, result[-1][3] + 1)
        else:
            result.append((visitor, ts, ts, 1))
    return result


def top(counts: Mapping[tuple, int], n: int) -> list[tuple]:
    """Return (item, group, count, dense rank) for the ``n`` highest distinct counts in each group."""
    distinct_counts = defaultdict(set)
    for (_, group), count in counts.items():
        distinct_counts[group].add(count)
    ranked = [
        (*key, count, 1 + sum(other > count for other in distinct_counts[key[1]]))
        for key, count in counts.items()
    ]
    return [row for row in ranked if row[-1] <= n]


def both_reports(
    lines: Iterable[str], n: int = 10, excluded: tuple[str, ...] = ("304", "400")
) -> list[tuple]:
    """Return (report, item, date, count, dense rank) rows for the top visitors and top URLs reports."""
    parsed_records = records(lines)
    visitor_counts = Counter((rec.visitor, rec.date) for rec in parsed_records)
    url_counts = Counter(
        (rec.url, rec.date)
        for rec in parsed_records
        if rec.response_code not in excluded
    )
    return [("visitors", *row) for row in top(visitor_counts, n)] + [
        ("urls", *row) for row in top(url_counts, n)
    ]


def read_file_lines(name: str, content: bytes | None) -> list[str] | None:
    """Return the lines of a file, or None if it is unreadable."""
    if content is None:
        return None
    try:
        data = gzip.decompress(content) if name.endswith(".gz") else content
    except (OSError, EOFError, zlib.error):
        return None
    lines = re.split("\r\n|\r|\n", data.decode(errors="replace").removeprefix("\ufeff"))
    return lines if lines[-1] else lines[:-1]
