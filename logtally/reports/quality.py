"""What is wrong with the logs, and what can be saved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    get,
    left,
    length,
    lit,
    nullif,
    position,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    substr,
    substring_index,
    when,
    xxhash64,
)

from logtally.functions import lines as line
from logtally.operators.parsing import classify, parse_records, tokenize
from logtally.sources.log_files import LARGE_FILE_BYTES
from logtally.sources.unpacking import unpack_files
from logtally.storage import materialize

# From the URL on: text without a quote, the closing quote, and a status as the next token.
_URL_AND_STATUS_PATTERN = r'^([^"]*)" (\d{3})(?: |\z)'
_TRAILING_PROTOCOL_PATTERN = r" HTTP/\d\.\d\z"


def line_class_counts(lines: DataFrame, source: str = "server") -> DataFrame:
    """The number of ``lines`` of each class from each source. Every line is counted once."""
    return classify(lines).groupBy(source, "line_class").agg(count("*").alias("lines"))


def rejected_line_shapes(lines: DataFrame) -> DataFrame:
    """The lines that give no record, grouped by shape, with when and where each shape was seen."""
    return (
        classify(lines)
        .filter(~line.is_record(col("tokens")))
        .groupBy("line_class", line.shape(col("value")).alias("shape"))
        .agg(
            count("*").alias("lines"),
            count_distinct("server").alias("servers"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            F.min("value").alias("example"),
        )
    )


def recover_overlong_lines(lines: DataFrame) -> DataFrame:
    """Read the lines with too many tokens by their quotes instead of by position.

    That recovers URLs with spaces and lines with extra fields, such as referrer and user agent.
    Where ``recovered`` is false the record's fields are null. Other columns pass through.
    """
    tokens = col("tokens")
    rest = array_join(F.slice(tokens, line.URL + 1, size(tokens)), " ")
    recovered = (
        line.has_date(tokens)
        & get(tokens, line.METHOD).startswith('"')
        & rest.rlike(_URL_AND_STATUS_PATTERN)
    )
    fields = line.extract_record_fields(tokens) | {
        "url": regexp_replace(
            regexp_extract(rest, _URL_AND_STATUS_PATTERN, 1),
            _TRAILING_PROTOCOL_PATTERN,
            "",
        ),
        "response_code": regexp_extract(rest, _URL_AND_STATUS_PATTERN, 2),
    }
    return (
        tokenize(lines)
        .filter(line.has_extra_tokens(tokens))
        .withColumn("recovered", recovered)
        .withColumns(
            {name: when(col("recovered"), value) for name, value in fields.items()}
        )
        .drop("value", "tokens", "token_count")
    )


def recover_torn_writes(lines: DataFrame) -> DataFrame:
    """The records in lines that break off and then start over, as after a failed write.

    Such a line is rejected, though its second attempt is whole. That attempt begins where the first
    token comes again, and repeats the ``torn_length`` characters before it. Other columns pass through.
    """
    value = col("value")
    torn_length = col("torn_length")
    first_token = concat(substring_index(value, " ", 1), lit(" "))
    second_attempt = substr(value, torn_length + 1)
    rejected = (
        tokenize(lines)
        .filter(~line.is_record(col("tokens")))
        .drop("tokens", "token_count")
    )
    return parse_records(
        rejected.withColumn(
            "torn_length", position(first_token, value, length(first_token) + 1) - 1
        )
        .filter((torn_length > 0) & second_attempt.startswith(left(value, torn_length)))
        .withColumn("value", second_attempt)
    )


def deduplicate_deliveries(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``: its earliest delivery, and the number of ``deliveries``.

    Equal text under different ids is different requests and stays. As this is an aggregate, a line
    that was delivered countless times is reduced before the shuffle.
    """
    delivery = struct(
        "received_at", "value", col("server").isNull().alias("unknown_server"), "server"
    )
    return (
        lines.groupBy("line_id")
        .agg(F.min(delivery).alias("first"), count("*").alias("deliveries"))
        .select(
            "line_id", "first.server", "first.received_at", "first.value", "deliveries"
        )
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Per ``file_id``, whether the file is readable, what it holds, and which earlier file it copies.

    Copies are recognised by a 128-bit fingerprint of the numbered lines, so name, compression and
    line ends do not matter. Files without lines are never copies.
    """
    tokens = col("tokens")
    has_line = col("value").isNotNull()
    counts = {
        "lines": has_line,
        "records": line.is_record(tokens),
        "corrupt_lines": has_line & line.is_corrupt(tokens),
    }
    halves = {
        f"half_{seed}": xxhash64(lit(seed), "line_number", "value") for seed in (1, 2)
    }
    # One row group can hold a great many files. They are cheap to deal out while still zipped.
    spread = files.select("file_id", "file_name", "content").repartition("file_id")
    lines = unpack_files(spread, is_large=length("content") > LARGE_FILE_BYTES)
    summaries = materialize(
        tokenize(lines)
        .groupBy("file_id", "readable")
        .agg(
            *(count_if(condition).alias(name) for name, condition in counts.items()),
            *(bit_xor(value).alias(name) for name, value in halves.items()),
        )
    )
    fingerprint = ["lines", *halves]
    originals = (
        summaries.filter(col("lines") > 0)
        .groupBy(fingerprint)
        .agg(F.min("file_id").alias("original"))
    )
    return summaries.join(originals, fingerprint, "left").select(
        "file_id",
        "readable",
        *(when(col("readable"), col(name)).alias(name) for name in counts),
        nullif(col("original"), col("file_id")).alias("copy_of"),
    )
