"""Streaming jobs that raise idle-vehicle and no-data alerts."""

import logging
import time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from hailstat import runlog
from hailstat.functions.clock import (
    MICROS,
    STALENESS_BUDGET_SECONDS,
    arrival_delay,
    seconds_to_timestamp,
)
from hailstat.functions.events import has_valid_timestamp
from hailstat.operators import alerts, decode, idle
from hailstat.operators.alerts import AlertRules
from hailstat.schemas import ARRIVAL_ORDER, LIVE_EVENT_ORDER
from hailstat.session import alongside, cached, create_single_row_df
from hailstat.streaming import clocks
from hailstat.streaming.ordering import WatermarkRange, unsettled_stretch
from hailstat.streaming.runner import start_stream, stopping, create_tick_stream
from hailstat.tables import (
    ALERTS,
    EVENT_TIME_IDLE_ALERTS,
    IDLE_JOURNAL,
    TOO_LATE_FOR_ALERTS,
    WATCHDOG_ALERTS,
    WATCHER_JOURNAL,
)
from hailstat.warehouse import BatchStateTable, Warehouse

# The warehouse folder that receives one JSON warning line per alert.
ALERT_LOG = "alert_log"

_OPEN_EPISODE = {"vehicle_id": "string", "idle_since": "double", "alerted": "boolean"}
WATCHED_EPISODES = BatchStateTable("carry/watched_episodes", _OPEN_EPISODE)
SETTLED_EPISODES = BatchStateTable("carry/settled_episodes", _OPEN_EPISODE)
IDLE_WATERMARK = BatchStateTable("carry/quiet_through", {"micros": "bigint"})


def start_alert_watcher(
    messages: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    rules: AlertRules = AlertRules(),
    clock: DataFrame | None = None,
) -> StreamingQuery:
    """Apply the idle and no-data rules in arrival order, writing alerts to one table and a log.

    Gaps are measured by arrival time, so a replay produces the same alerts. No-data alerts are
    written when the next message arrives or, given a `clock` from `clocks`, as soon as it passes
    the alert time. An alert invalidated by a lagging partition is retracted from the table but
    remains in the log.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        messages_df = (
            batch_df
            if clock is None
            else batch_df.filter(isnull("clock_time")).drop("clock_time")
        )
        with unsettled_stretch(
            warehouse, WATCHER_JOURNAL, messages_df, batch_id
        ) as pending_range:
            idle_watermark = (
                None
                if clock is None
                else _compute_idle_watermark(pending_range, batch_df)
            )
            episodes_df = idle.extend_episodes(
                pending_range.resumed(WATCHED_EPISODES),
                pending_range.messages().filter(
                    isnotnull("vehicle_id") & has_valid_timestamp()
                ),
                ARRIVAL_ORDER,
                rules.idle_seconds,
            )
            spans_df = alerts.arrival_spans(pending_range.all_vehicles(), rules)
            no_data_alerts_df = alerts.silence_alerts(spans_df, rules, idle_watermark)
            alerts_df = alerts.idle_alerts(
                idle.find_new_breaches(episodes_df)
            ).unionByName(no_data_alerts_df)
            open_episodes_df = idle.get_open_episodes(
                episodes_df, lambda event: pending_range.settles(event.arrived_at)
            )
            with (
                cached(episodes_df),
                cached(alerts_df),
                alongside(
                    warehouse.spark,
                    WATCHED_EPISODES.save,
                    warehouse,
                    open_episodes_df,
                    batch_id,
                ),
            ):
                new_alerts_df = pending_range.book(
                    ALERTS, alerts_df, of_feed=col("rule") == alerts.NO_DATA_RULE
                )
                _write_warnings(warehouse, new_alerts_df, batch_id)

    decoded_df = decode.decode_fields(messages, "timestamp", "status")
    if clock is None:
        return start_stream(
            "alert_watcher", decoded_df, warehouse, process_batch, every
        )
    with_ticks_df = decoded_df.unionByName(clock, allowMissingColumns=True)
    return start_stream(
        "clocked_watcher", with_ticks_df, warehouse, process_batch, every
    )


def watch_recorded_feed(
    messages: DataFrame, warehouse: Warehouse, rules: AlertRules, seconds: float
) -> None:
    """Run the alert watcher on `messages`, then fast-forward to `seconds` past the last arrival."""
    clock = clocks.ReplayClock(warehouse)
    start_query = partial(
        start_alert_watcher, messages, warehouse, rules=rules, clock=clock.readings()
    )
    start_query().awaitTermination()
    last_arrival = WATCHER_JOURNAL.newest_micros(warehouse)
    if last_arrival is not None:
        clock.set(last_arrival + round(seconds * MICROS))
        start_query().awaitTermination()


def watch_live_feed(
    messages: DataFrame, warehouse: Warehouse, rules: AlertRules, seconds: float
) -> None:
    """Run the alert watcher on wall-clock time for `seconds`, with one micro-batch per check."""
    trigger_interval = f"{rules.check_every_seconds} seconds"
    clock = clocks.wall_clock(warehouse.spark)
    with stopping(
        [start_alert_watcher(messages, warehouse, trigger_interval, rules, clock)]
    ) as (query,):
        query.awaitTermination(seconds)


def start_event_time_idle_alerts(
    messages: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    threshold: float = idle.IDLE_THRESHOLD_SECONDS,
    patience: float = STALENESS_BUDGET_SECONDS,
) -> StreamingQuery:
    """Raise idle alerts in event-time order rather than arrival order.

    `patience` is the allowed lateness in seconds; events that exceed it go to a side table. After
    every batch, the alert table reflects exactly the events accepted so far, so the stream can stop
    at any point. An alert is retracted if a late event shows that its episode had already ended.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_too_late = arrival_delay() > patience
        on_time_df = batch_df.filter(~is_too_late)
        with (
            cached(batch_df),
            TOO_LATE_FOR_ALERTS.writing(
                warehouse, batch_df.filter(is_too_late), batch_id
            ),
            unsettled_stretch(
                warehouse, IDLE_JOURNAL, on_time_df, batch_id, patience
            ) as pending_range,
        ):
            state_df = pending_range.resumed(SETTLED_EPISODES)
            events_df = pending_range.messages()
            episodes_df = idle.extend_episodes(
                state_df, events_df, LIVE_EVENT_ORDER, threshold
            )
            with cached(episodes_df):
                pending_range.book(
                    EVENT_TIME_IDLE_ALERTS, idle.find_new_breaches(episodes_df)
                )
                open_episodes_df = idle.get_open_episodes(
                    episodes_df,
                    lambda event: pending_range.settles(
                        seconds_to_timestamp(event.timestamp)
                    ),
                )
                SETTLED_EPISODES.save(warehouse, open_episodes_df, batch_id)

    timestamped_df = decode.timestamped_events(messages, "status").withColumn(
        "happened_at", seconds_to_timestamp("timestamp")
    )
    return start_stream(
        "event_time_idle_alerts", timestamped_df, warehouse, process_batch, every
    )


def start_watchdog(
    messages: DataFrame, warehouse: Warehouse, rules: AlertRules = AlertRules()
) -> StreamingQuery:
    """Raise no-data alerts based on wall-clock time, at every check until messages resume.

    An idle source triggers no micro-batches, so it is unioned with a tick stream. The only state is
    one row: the time of the last batch with a message or, if there was none, of the first batch.
    """
    batch_time = col("batch_time")
    is_message = col("heard")
    activity_df = (
        messages.select(lit(True).alias("heard"))
        .union(create_tick_stream(messages.sparkSession).select(lit(False)))
        .withColumn("batch_time", current_timestamp())
        .agg(
            coalesce(F.max(when(is_message, batch_time)), F.min(batch_time)).alias(
                "quiet_since"
            ),
            F.max(batch_time).alias("checked_at"),
        )
    )
    gap_seconds = (unix_micros("checked_at") - unix_micros("quiet_since")) / MICROS

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        overdue_df = batch_df.filter(gap_seconds > rules.silence_seconds)
        with cached(
            alerts.no_data_alerts(overdue_df, col("checked_at"), gap_seconds)
        ) as alerts_df:
            max_gap_seconds = alerts_df.agg(F.max("seconds")).first()[0]
            if max_gap_seconds is not None:
                WATCHDOG_ALERTS.write_batch(warehouse, alerts_df, batch_id)
                message = f"ALERT[{alerts.NO_DATA_RULE}]"
                runlog.record(
                    "watchdog", message, logging.WARNING, seconds=max_gap_seconds
                )

    trigger_interval = f"{rules.check_every_seconds} seconds"
    return start_stream(
        "watchdog", activity_df, warehouse, process_batch, trigger_interval
    )


def watch_until_alert(
    watchdog: StreamingQuery, warehouse: Warehouse, seconds: float | None = None
) -> None:
    """Run a watchdog until it alerts, or log a warning and stop it after a timeout of `seconds`."""
    start_time = time.monotonic()
    try:
        while (
            not watchdog.awaitTermination(0.5)
            and WATCHDOG_ALERTS.read(warehouse).isEmpty()
        ):
            if seconds is not None and time.monotonic() - start_time > seconds:
                message = "watch ended without an alert"
                runlog.record("watchdog", message, logging.WARNING, seconds=seconds)
                return
    finally:
        watchdog.stop()


def _compute_idle_watermark(
    pending_range: WatermarkRange, ticks_df: DataFrame
) -> int | None:
    """Save and return the latest clock time of a batch with no messages, in epoch microseconds.

    Ticks in other batches are ignored: while a backlog is being processed, the clock is far ahead
    of the last message read even though the feed isn't idle.
    """
    candidates_df = IDLE_WATERMARK.load(pending_range.warehouse, pending_range.batch_id)
    if pending_range.batch.isEmpty():
        candidates_df = candidates_df.union(ticks_df.select(unix_micros("clock_time")))
    watermark_micros = candidates_df.agg(F.max("micros")).first()[0]
    watermark_df = create_single_row_df(
        pending_range.warehouse.spark, micros=watermark_micros
    )
    IDLE_WATERMARK.save(pending_range.warehouse, watermark_df, pending_range.batch_id)
    return watermark_micros


def _write_warnings(warehouse: Warehouse, alerts_df: DataFrame, batch_id: int) -> None:
    """Write the alert log from the executors, since a fleet-wide stop can raise many alerts."""
    lines_df = alerts.to_log_lines(alerts_df, "alert_watcher").withColumn(
        "batch_id", lit(batch_id)
    )
    writer = lines_df.write.partitionBy("batch_id").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").text(warehouse.path(ALERT_LOG))
