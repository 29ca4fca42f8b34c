"""Parse and summarize service console logs in the format `service | {json}`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    instr,
    isnotnull,
    lit,
    regexp_extract,
    sha2,
    struct,
    substr,
    substring_index,
    timestamp_micros,
    timestamp_millis,
    to_json,
    trim,
    try_divide,
    try_multiply,
    unix_millis,
    when,
)

from hailstat.functions.clock import whole_millis
from hailstat.functions.json_text import parse_object
from hailstat.operators.ordered import with_ordered_window
from hailstat.session import checkpointed

LOG_RECORD_SCHEMA = {
    "ts": "double",
    "level": "string",
    "stage": "string",
    "message": "string",
}
ALERT_MESSAGE_PATTERN = r"(?s)\AALERT\[(.*)\]\z"


def decode_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a typed row. Plain text, such as stack traces, has `structured` false."""
    line = col("line")
    message = col("document.message")
    has_prefix = line.contains("|") & ~line.startswith("{")
    body = when(has_prefix, substr(line, instr(line, "|") + 1)).otherwise(line)
    is_structured = isnotnull("document")
    logged_at = timestamp_micros(try_multiply(whole_millis("document.ts"), lit(1000)))
    rule = when(
        message.rlike(ALERT_MESSAGE_PATTERN),
        regexp_extract(message, ALERT_MESSAGE_PATTERN, 1),
    )
    return parse_object(lines, body, LOG_RECORD_SCHEMA).select(
        "line_id",
        when(has_prefix, trim(substring_index(line, "|", 1))).alias("service"),
        is_structured.alias("structured"),
        logged_at.alias("logged_at"),
        "document.level",
        when(is_structured, coalesce("document.stage", lit("unknown"))).alias("stage"),
        message,
        rule.alias("alert_rule"),
    )


def compute_log_cadence(parsed_logs: DataFrame) -> DataFrame:
    """Count each message per service and compute the mean and maximum gap between occurrences."""
    group_cols = ["service", "stage", "level", "message"]
    line_counts = checkpointed(
        parsed_logs.filter(isnotnull("logged_at"))
        .groupBy(*group_cols, unix_millis("logged_at").alias("millis"))
        .agg(count("*").alias("lines"))
        # Message length is unbounded, so hot keys are sampled using a fixed-size digest.
        .withColumn("digest", sha2(to_json(struct(*group_cols)), 256))
    )
    first_ms = F.min("millis")
    last_ms = F.max("millis")
    gap_count = F.sum("lines") - 1
    max_gap_ms = coalesce(F.max(col("millis") - col("previous.millis")), lit(0))
    return (
        with_ordered_window(line_counts, ["digest"], ["millis"], previous=["millis"])
        .groupBy(*group_cols)
        .agg(
            F.sum("lines").alias("line_count"),
            timestamp_millis(first_ms).alias("first_at"),
            timestamp_millis(last_ms).alias("last_at"),
            try_divide(last_ms - first_ms, gap_count).alias("mean_gap_ms"),
            when(gap_count > 0, max_gap_ms).alias("max_gap_ms"),
        )
    )
