"""Idle-vehicle and no-data alert rules, evaluated in message arrival order."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    ceil,
    col,
    count,
    format_string,
    lit,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
)

from hailstat.functions.clock import MICROS, epoch_seconds
from hailstat.operators import decode, idle, silence
from hailstat.schemas import ARRIVAL_ORDER
from hailstat.session import checkpointed

# Rule names, their duration keys in `detail`, and the placeholder vehicle ID for no-data alerts.
IDLE_RULE = "vehicle_idle_threshold"
IDLE_DETAIL = "idle_seconds"
NO_DATA_RULE = "no_data"
NO_DATA_DETAIL = "elapsed_seconds"
WHOLE_SYSTEM = "system"


@dataclass(frozen=True)
class AlertRules:
    """Alert thresholds and check intervals in seconds. Alerts fire only strictly above a threshold.

    The no-data check runs `first_check_seconds` after a message, then every `check_every_seconds`.
    Every check past the threshold fires, so an ongoing outage is reported repeatedly.
    """

    idle_seconds: float = idle.IDLE_THRESHOLD_SECONDS
    silence_seconds: float = silence.SILENCE_LIMIT_SECONDS
    first_check_seconds: int = 11
    check_every_seconds: int = 6

    @property
    def first_alarm_micros(self) -> int:
        """The delay in microseconds from a message to the first check past the threshold."""
        remaining_seconds = self.silence_seconds - self.first_check_seconds
        passing_checks = max(
            0, math.floor(remaining_seconds / self.check_every_seconds) + 1
        )
        return (
            self.first_check_seconds + passing_checks * self.check_every_seconds
        ) * MICROS


def replay_alerts(messages: DataFrame, rules: AlertRules = AlertRules()) -> DataFrame:
    """Compute in one batch all alerts that the streaming job would raise for recorded `messages`."""
    status_events = checkpointed(decode.timestamped_events(messages, "status"))
    breaches = idle.find_threshold_breaches(
        status_events, ARRIVAL_ORDER, rules.idle_seconds
    )
    outage_alerts = silence_alerts(checkpointed(arrival_spans(messages, rules)), rules)
    return idle_alerts(breaches).unionByName(outage_alerts)


def idle_alerts(breaches: DataFrame) -> DataFrame:
    """Convert idle threshold breaches to alerts, timestamped at the triggering message's arrival."""
    return _build_alerts(
        breaches, IDLE_RULE, IDLE_DETAIL, col("arrived_at"), col("idle_seconds")
    )


def arrival_spans(messages: DataFrame, rules: AlertRules) -> DataFrame:
    """Aggregate arrival times into the activity spans used by `silence_alerts`."""
    return silence.compute_activity_spans(
        messages, unix_micros("arrived_at"), rules.first_alarm_micros
    )


def silence_alerts(
    spans: DataFrame, rules: AlertRules, end_micros: int | None = None
) -> DataFrame:
    """Return one alert for each check past the threshold that runs before the next message.

    If given, `end_micros` (epoch microseconds, inclusive) extends checks beyond the last message.
    """
    gap_start = col("since")
    gaps = silence.find_gaps(spans, rules.first_alarm_micros)
    if end_micros is not None:
        gaps = gaps.union(spans.agg(F.max("last"), lit(end_micros + 1)))
    checks = silence.explode_range(
        gaps,
        first=gap_start + rules.first_alarm_micros,
        last=col("until") - 1,
        size=rules.check_every_seconds * MICROS,
    )
    return no_data_alerts(
        checks, timestamp_micros("step"), (col("step") - gap_start) / MICROS
    )


def outages(messages: DataFrame, rules: AlertRules = AlertRules()) -> DataFrame:
    """Return one row per gap that triggers alerts, with its alert count. Payloads are not read."""
    spans = checkpointed(arrival_spans(messages, rules))
    gap_micros = col("until") - col("since")
    n_alerts = ceil(
        (gap_micros - rules.first_alarm_micros) / (rules.check_every_seconds * MICROS)
    )
    return silence.find_gaps(spans, rules.first_alarm_micros).select(
        timestamp_micros("since").alias("silent_since"),
        timestamp_micros("until").alias("resumed_at"),
        (gap_micros / MICROS).alias("silent_seconds"),
        n_alerts.alias("alerts"),
    )


def no_data_alerts(
    checks: DataFrame, checked_at: Column, elapsed_seconds: Column
) -> DataFrame:
    """Convert failed no-data checks to alerts."""
    checks = checks.withColumn("vehicle_id", lit(WHOLE_SYSTEM))
    return _build_alerts(
        checks, NO_DATA_RULE, NO_DATA_DETAIL, checked_at, bround(elapsed_seconds, 1)
    )


def summarize_alerts(alerts: DataFrame) -> DataFrame:
    """Return the alert count and the first and last alert times per rule and vehicle."""
    return alerts.groupBy("rule", "vehicle_id").agg(
        count("*").alias("alerts"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def to_log_lines(alerts: DataFrame, stage: str) -> DataFrame:
    """Format each alert as a JSON log line for a log shipper or `operators.logs`."""
    record = struct(
        epoch_seconds("created_at").cast("decimal(20, 3)").alias("ts"),
        lit("WARNING").alias("level"),
        lit(stage).alias("stage"),
        format_string("ALERT[%s]", "rule").alias("message"),
        lit(True).alias("alert"),
        "rule",
        "vehicle_id",
        "seconds",
    )
    return alerts.select(to_json(record).alias("line"))


def _build_alerts(
    df: DataFrame, rule: str, detail_key: str, created_at: Column, seconds: Column
) -> DataFrame:
    return df.select(
        lit(rule).alias("rule"),
        "vehicle_id",
        created_at.alias("created_at"),
        seconds.alias("seconds"),
        to_json(struct(seconds.alias(detail_key))).alias("detail"),
    )
