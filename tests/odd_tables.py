"""Small test tables made up mostly of edge cases. All data, including the corrupt records, is synthetic."""

from __future__ import annotations

import gzip
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from logtally.operators.parsing import RECORD_COLUMNS
from tests.support import make_arrow_table, at, format_log_date, make_log_line

SECONDS_PER_DAY = 86400
PROXY_HOST = "proxy.example.net"
LOG_LINE_PREFIX = "a - - [01/Jan/2024:00:00:01 -0400]"

VISITORS = [
    *(f"host{i}.dept{i % 3}.example.com" for i in range(12)),
    *(
        "HOST1.Dept1.Example.com",
        "192.0.2.1",
        "192.0.2.17",
        "1234.0.2.1",
        "2001:db8:0:1::9",
        "2001:DB8:0:2::1",
        "::1",
    ),
    *(
        "localhost",
        "",
        "É.example.org",
        "é.example.org",
        "e\u0301.example.org",
        "😀.example.org",
        "\uffee.example.org",
    ),
    *(
        'quo"te,comma',
        "back\\slash",
        "\ttabbed",
        "#hash",
        "\\N",
        "null",
        "ends.with.dot.",
    ),
]
PAGES = [
    "/",
    "/docs/",
    *(f"/{section}/{i}.html" for section in ("docs", "news", "shop") for i in range(4)),
]
EDGE_CASE_URLS = [
    *PAGES,
    *(
        "/logo.gif",
        "/docs/index.html",
        "/DOCS//Index.html?x=1",
        "http://Example.com/docs/",
        "HTTPS://example.com",
    ),
    *(
        "/%64ocs/",
        "/%C3%A9/",
        "/É/",
        "/%E9/",
        "/%zz%41",
        "/a+b%2B%20",
        "/%EF%BF%BD",
        "/%2541",
        "/%-1",
        "/😀/#top?q",
    ),
    *(
        "",
        "?",
        "//a",
        "/a/../b/",
        '/q"uote',
        "/com,ma",
        "/slash\\",
        '/both\\"',
        "\t/padded\x01",
        "/" + "long" * 3000,
    ),
]
STATUS_CODES = [200] * 8 + [
    304,
    304,
    206,
    400,
    404,
    404,
    500,
    503,
    "-",
    "0200",
    "\t304",
    "२००",
    "099",
]
RESPONSE_SIZES = [
    0,
    1,
    17,
    512,
    2048,
    5_000_000_000,
    999_999_999_999,
    1_000_000_000_000,
    "-",
    "-5",
    "1e3",
    "007",
]
SERVERS = ["east/web-01", "east/web-02", "west/web-01", "e_st/%", "", None]
UTC_OFFSETS_MINUTES = [0, -240, 330, 825, -1080]

MALFORMED_LINES = [
    *(
        "",
        " ",
        "     ",
        "\t",
        "junk",
        'junk, "quoted" \\ and\ttabbed \x01',
        "\ufeffmarked junk",
        f'{LOG_LINE_PREFIX} "" 400 -',
    ),
    *(
        f'{LOG_LINE_PREFIX} "GET /x y HTTP/1.0" 200 1',
        f'{LOG_LINE_PREFIX} "GET /x HTTP/1.1" 404 1 "-" "Agent/1.0 (X)"',
    ),
    *(
        f'{LOG_LINE_PREFIX} "GET /x "y HTTP/1.0" 200 1',
        f'{LOG_LINE_PREFIX} "GET /x y z" 2000 1',
        f'{LOG_LINE_PREFIX} GET /x y z" 200 1',
    ),
    *(
        f'{LOG_LINE_PREFIX} "GET  HTTP/1.0 HTTP/1.0" 200 1',
        f'{LOG_LINE_PREFIX} "GET /a b c d e',
        f'{LOG_LINE_PREFIX} "GET /a b c " 200',
    ),
    *(
        f'{LOG_LINE_PREFIX} "GET /x HTTP/1.0" 200',
        f'{LOG_LINE_PREFIX}  "GET /x" 200 1',
        f' {LOG_LINE_PREFIX} "GET /x" 200 1',
        f'{LOG_LINE_PREFIX} "GET  200 1',
    ),
    *(
        f'{LOG_LINE_PREFIX} "GET  HTTP/1.0" 200 1',
        f'{LOG_LINE_PREFIX} "GET /x HTTP/1.0" 200 1   ',
        f"{LOG_LINE_PREFIX} 😀GET /x😀 200 1",
    ),
    *(
        f'b - - {timestamp} "GET /docs/ HTTP/1.0" 200 1'
        for timestamp in (
            *(
                "[01/Jan/2024 -0400]",
                ":00:00:01 -0400]",
                "[:00:00:01 -0400]",
                "(01/Jan/2024:00:00:01 -0400]",
            ),
            *(
                "[30/Feb/2024:00:00:01 +0000]",
                "[29/Feb/2023:00:00:01 +0000]",
                "[01/JAN/2024:00:00:01 +0000]",
            ),
            *(
                "[1/Jan/2024:00:00:01 +0000]",
                "[31/Dec/1969:23:59:59 +0000]",
                "[01/Jan/2100:00:00:00 +0000]",
            ),
            *(
                "[01/Jan/2024:24:00:00 +0000]",
                "[01/Jan/2024:23:59:60 +0000]",
                "[01/Jan/2024:00:00 +0000]",
            ),
            *(
                "[01/Jan/2024:00:00:01 +1801]",
                "[01/Jan/2024:00:00:01 +0060]",
                "[01/Jan/2024:00:00:01 UTC]",
            ),
            *(
                "[01/Jan/1970:00:00:00 +1800]",
                "[31/Dec/2099:23:59:59 -1800]",
                "[29/Feb/2024:12:00:00 -0000]",
            ),
        )
    ),
]


def write_edge_case_tables(output_dir: Path) -> None:
    """Write all five tables to ``output_dir`` as Parquet files."""
    string_type = pa.string()
    timestamp_type = pa.timestamp("us", "UTC")
    tables = {
        "access_log": (
            access_log(),
            {
                "line_id": pa.int64(),
                "server": string_type,
                "received_at": timestamp_type,
                "value": string_type,
            },
        ),
        "log_files": (
            log_files(),
            {
                "file_id": pa.int64(),
                "file_name": string_type,
                "modified_at": timestamp_type,
                "content": pa.binary(),
            },
        ),
        "request_archive": (
            request_archive(),
            dict.fromkeys(RECORD_COLUMNS, string_type),
        ),
        "report_settings": (
            report_settings(),
            {
                "settings_id": pa.int64(),
                "number_of_results": pa.int32(),
                "write_corrupt": pa.bool_(),
                "filter_response_codes": pa.list_(string_type),
                "log_location": string_type,
            },
        ),
        "visitor_labels": (
            visitor_labels(),
            {
                "visitor": string_type,
                "is_robot": pa.bool_(),
                "reviewed_on": pa.date32(),
            },
        ),
    }
    for name, (rows, columns) in tables.items():
        pq.write_table(
            make_arrow_table(rows, pa.schema(columns)), output_dir / f"{name}.parquet"
        )


def access_log() -> list[tuple]:
    """Return log rows for sessions around New Year, a third of them from a single proxy.

    Gaps between requests and arrival delays fall on both sides of each threshold.
    """
    rng = random.Random(1)
    lines = []
    for _ in range(260):
        visitor = PROXY_HOST if rng.random() < 1 / 3 else rng.choice(VISITORS)
        event_seconds = rng.randrange(-3 * SECONDS_PER_DAY, 3 * SECONDS_PER_DAY)
        for _ in range(rng.choice([1, 1, 2, 5, 9, 14])):
            event_seconds += rng.choice(
                [0, 0, 1, 59, 60, 599, 600, 1799, 1800, 1800, 1801, 3600, 3601]
            )
            url = rng.choice(PAGES if rng.random() < 0.6 else EDGE_CASE_URLS)
            method = rng.choice(["GET"] * 6 + ["HEAD", "POST", "get"])
            fields = (
                url,
                rng.choice(STATUS_CODES),
                rng.choice(RESPONSE_SIZES),
                method,
                rng.random() < 0.8,
            )
            lines.append(
                (
                    event_seconds,
                    make_log_line(
                        visitor,
                        at(event_seconds),
                        *fields,
                        rng.choice(UTC_OFFSETS_MINUTES),
                    ),
                )
            )
    for visitor, start, step, code in (
        (PROXY_HOST, -100, 1.5, 404),
        ("burst", 3570, 1, 503),
        ("steady", SECONDS_PER_DAY - 150, 2, 200),
    ):
        lines += [
            (start + i * step, make_log_line(visitor, at(start + i * step), code=code))
            for i in range(100)
        ]
    lines += [
        (i * 1800, make_log_line("monitor", at(i * 1800), "/ping"))
        for i in range(-60, 60)
    ]
    for visitor, num_paths in (("scanner", 13), ("almost", 9)):
        probe_urls = ["/docs/", *(f"/{i}.php" for i in range(num_paths))]
        lines += [
            (SECONDS_PER_DAY, make_log_line(visitor, at(SECONDS_PER_DAY), url, 404))
            for url in probe_urls * 2
        ]
    lines += [(0, line) for line in MALFORMED_LINES * 2]

    rows = []
    for line_id, (event_seconds, line) in enumerate(lines):
        delay = rng.choice(
            [
                -0.0005,
                0,
                0.25,
                2,
                2,
                3600,
                3600.001,
                SECONDS_PER_DAY,
                SECONDS_PER_DAY + 0.000001,
                3 * SECONDS_PER_DAY,
            ]
        )
        rows.append((line_id, rng.choice(SERVERS), at(event_seconds + delay), line))
    for line_id, server, received_at, line in rng.sample(rows, 120):
        redelivered_at = received_at + timedelta(days=rng.choice([0, 0, 4]))
        rows.append(
            (
                line_id,
                rng.choice([server, *SERVERS]),
                redelivered_at,
                rng.choice([line] * 4 + [f"{line}0"]),
            )
        )
    rng.shuffle(rows)
    return rows


def request_archive() -> list[tuple]:
    """Return records with nulls in any column, invalid dates, and a chain of visitors with overlapping page sets."""
    rng = random.Random(2)
    dates = [
        format_log_date(at(day * SECONDS_PER_DAY))
        for day in (-45, -30, -29, -28, -27, -22, -21, -9, -3, -2)
    ] * 3
    dates += [None, "", " 05/Nov/2023", "2023-11-05", "31/Nov/2023", "05/nov/2023"]
    visitors = [*VISITORS, None, *[PROXY_HOST] * 16]
    urls = [*EDGE_CASE_URLS, None, *["/logo.gif"] * 12]
    codes = [*map(str, STATUS_CODES), None, " 304", ""]
    rows = [
        tuple(
            map(
                rng.choice,
                (visitors, dates, ["GET", "GET", "POST", "", None], urls, codes),
            )
        )
        for _ in range(2500)
    ]
    page_sets = {f"chain{i}": range(4 * i, 4 * i + 12) for i in range(6)}
    page_sets |= {f"twin{i}": range(100, 160) for i in range(3)}
    page_sets |= {
        "half": range(100, 130),
        "under-half": range(131, 160),
        "few1": range(9),
        "few2": range(9),
    }
    for visitor, pages in page_sets.items():
        rows += [
            (visitor, rng.choice(dates), "GET", f"/archive/{page}.html", "200")
            for page in pages
        ]
    return rows + rows[::7]


def log_files() -> list[tuple]:
    """Return files covering line endings, encoding errors, corrupt transfers and duplicates in different formats."""
    lines = [
        make_log_line(
            VISITORS[i % 7], at(i * 4000), EDGE_CASE_URLS[i % 19], STATUS_CODES[i % 11]
        )
        for i in range(60)
    ] + MALFORMED_LINES
    text = "\n".join(lines).encode() + b"\n"
    compressed = gzip.compress(text)
    line_suffix = make_log_line(".example.com").encode()
    files = {
        "plain.log": text,
        "zipped.log.gz": compressed,
        "members.log.gz": gzip.compress(text[:1001])
        + gzip.compress(b"")
        + gzip.compress(text[1001:]),
        "windows.log": b"\xef\xbb\xbf" + text.replace(b"\n", b"\r\n"),
        "no last line end.log": text.replace(b"\n", b"\r")[:-1],
        "reversed+%20.log": "\n".join(reversed(lines)).encode(),
        "invalid.log": b"x\xff"
        + line_suffix
        + b"\nx\xfe"
        + line_suffix
        + b"\r\n\r\rx\xe2\x82"
        + line_suffix
        + b"\n\xed\xa0\x80\n\xf0\x9f",
        "separators.log": "a\x0bb\x0cc\x1cd\x85e\u2028f\n".encode(),
        "two-marks.log.gz": gzip.compress("\ufeff\ufeffjunk\n".encode()),
        "one-empty-line.log": b"\n",
        "only-a-mark.log": b"\xef\xbb\xbf",
        "empty.log": b"",
        "empty.log.gz": b"",
        "zipped-nothing.log.gz": gzip.compress(b""),
        "cut.log.gz": compressed[: len(compressed) // 2],
        "no-trailer.log.gz": compressed[:-3],
        "wrong-checksum.log.gz": compressed[:-8] + bytes(4) + compressed[-4:],
        "junk-after.log.gz": compressed + b"junk",
        "not-zipped.log.gz": text,
        "failed.log": None,
        "failed.log.gz": None,
    }
    return [
        (100 - i * 7 % 23, name, at(i % 5 * 9 * SECONDS_PER_DAY), content)
        for i, (name, content) in enumerate(files.items())
    ]


def report_settings() -> list[tuple]:
    """Return valid settings with edge-case filter lists and locations, plus one row per kind of invalid setting."""
    valid_rows = [
        (2, True, ["304", None, "304", "-"], "east/"),
        (5000, False, [], "e_st/%"),
        (1, True, [None], "west/web-01"),
        (3, True, ["200"], "nowhere/"),
    ]
    invalid_rows = [
        (0, True, [], "e"),
        (None, True, [], "e"),
        (1, None, [], "e"),
        (1, True, None, "e"),
    ]
    invalid_rows += [(1, True, [], ""), (1, True, [], None)]
    return [
        (settings_id, *row)
        for settings_id, row in enumerate(valid_rows + invalid_rows, 1)
    ]


def visitor_labels() -> list[tuple]:
    """Return robot, human and null labels, including one for a visitor that is absent from the logs."""
    labels = [True, False, False, None]
    return [
        (visitor, labels[i % 4], date(2024, 1, 22) + timedelta(days=i % 15))
        for i, visitor in enumerate([PROXY_HOST, *VISITORS[1:], "never-came"])
    ]
