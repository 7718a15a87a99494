"""Queries that parse raw log lines and report on parse failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logtally.operators import parsing
from logtally.plans.inputs import log_lines, log_records, build_query_with_inputs
from logtally.reports import quality
from logtally.sources.tables import read_table


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens and token count of each line."""
    return parsing.tokenize(log_lines(spark, data_dir)).select(
        "line_id", "token_count", "tokens"
    )


TOKENIZE_LINES_SQL = build_query_with_inputs(
    "SELECT line_id, len(t)::INTEGER AS token_count, t AS tokens FROM tokenized"
)


def line_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, corrupt, overlong and malformed lines per server."""
    return quality.line_class_counts(log_lines(spark, data_dir))


LINE_CLASS_COUNTS_SQL = build_query_with_inputs(
    "SELECT server, line_class, count(*) AS lines FROM classified GROUP BY ALL"
)


def access_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records parsed from both line formats, with and without a protocol."""
    return log_records(spark, data_dir).select("line_id", *parsing.RECORD_COLUMNS)


_RECORDS_SQL = "SELECT line_id, visitor, date, method, url, response_code FROM records"
ACCESS_RECORDS_SQL = build_query_with_inputs(_RECORDS_SQL)


def records_with_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records parsed from ten-token lines, which include a protocol."""
    return _read_records_by_line_class(spark, data_dir, "with_protocol")


RECORDS_WITH_PROTOCOL_SQL = build_query_with_inputs(f"{_RECORDS_SQL} WHERE len(t) = 10")


def records_without_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records parsed from nine-token lines, which omit the protocol."""
    return _read_records_by_line_class(spark, data_dir, "without_protocol")


RECORDS_WITHOUT_PROTOCOL_SQL = build_query_with_inputs(
    f"{_RECORDS_SQL} WHERE len(t) = 9"
)


def corrupt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with too few tokens, each prefixed with its token count."""
    return parsing.get_corrupt_entries(log_lines(spark, data_dir))


CORRUPT_LINES_SQL = build_query_with_inputs("SELECT entry AS value FROM corrupt")


def rejected_line_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rejected lines by structural pattern to help diagnose parse failures."""
    return quality.rejected_line_shapes(log_lines(spark, data_dir))


REJECTED_LINE_SHAPES_SQL = build_query_with_inputs(
    r"""
    SELECT line_class, regexp_replace(value, '[^ "\[\]]+', 'x', 'g') AS shape, count(*) AS lines,
           count(DISTINCT server) AS servers, make_timestamp(epoch_us(min(received_at))) AS first_received,
           make_timestamp(epoch_us(max(received_at))) AS last_received, min(value) AS example
    FROM classified WHERE line_class IN ('corrupt', 'overlong', 'malformed') GROUP BY line_class, shape"""
)


def overlong_line_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover requests dropped from the reports because of spaces in the URL or extra fields."""
    return quality.recover_overlong_lines(
        log_lines(spark, data_dir).select("line_id", "value")
    )


OVERLONG_LINE_RECOVERY_SQL = build_query_with_inputs(r"""
    WITH closed AS (
        SELECT *, 6 + list_position([contains(token, '"') FOR token IN t[7:]], true) AS k
        FROM classified WHERE line_class = 'overlong'),
    judged AS (
        SELECT *, coalesce(instr(t[4], ':') > 1 AND t[6] LIKE '"%' AND regexp_full_match(t[k], '[^"]*"')
                           AND regexp_full_match(t[k + 1], '\d{3}'), false) AS recovered
        FROM closed)
    SELECT line_id, recovered,
           if(recovered, t[1], NULL) AS visitor,
           if(recovered, substr(split_part(t[4], ':', 1), 2), NULL) AS date,
           if(recovered, substr(t[6], 2), NULL) AS method,
           if(recovered, regexp_replace(left(array_to_string(t[7:k], ' '), -1), ' HTTP/\d\.\d$', ''), NULL) AS url,
           if(recovered, t[k + 1], NULL) AS response_code
    FROM judged""")


def torn_write_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover requests dropped from the reports because a partial write was retried on the same line."""
    return quality.recover_torn_writes(
        log_lines(spark, data_dir).select("line_id", "value")
    )


def log_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's readability, valid line count and duplicate status."""
    return quality.audit_files(read_table(spark, data_dir, "log_files"))


def _read_records_by_line_class(
    spark: SparkSession, data_dir: str, line_class: str
) -> DataFrame:
    classified_lines = parsing.classify(log_lines(spark, data_dir))
    return classified_lines.filter(col("line_class") == line_class).select(
        "line_id", *parsing.RECORD_COLUMNS
    )
