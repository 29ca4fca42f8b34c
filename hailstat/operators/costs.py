"""Deduplication, version history, reconciliation and aggregation of vehicle-day cost records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    some,
    struct,
    try_divide,
    when,
)

from hailstat.functions.events import has_vehicle_day
from hailstat.functions.money import cents, from_cents
from hailstat.functions.numbers import is_quantity, sum_where
from hailstat.operators.decode import message_id
from hailstat.operators.ordered import (
    with_ordered_window,
    get_last_per_key,
    running_count,
)
from hailstat.schemas import (
    COST_AMOUNT_COLUMNS,
    COST_VALUE_COLUMNS,
    MESSAGE_KEY_SCHEMA,
    RECEIPT_ORDER,
    VEHICLE_DAY_KEY,
)
from hailstat.session import checkpointed

_TOPIC_ORDER = ("received_at", *MESSAGE_KEY_SCHEMA)


def cost_cents() -> Column:
    """Return the sum of a record's fuel and maintenance costs in whole cents."""
    return cents("fuel_cost") + cents("maintenance_cost")


def current_costs(costs: DataFrame, *value_columns: str) -> DataFrame:
    """Return `value_columns` from the most recently received record for each vehicle and day.

    A correction replaces the whole record: its nulls aren't filled from earlier versions.
    """
    keyed_costs = costs.filter(has_vehicle_day()).select(
        *VEHICLE_DAY_KEY, *value_columns, *RECEIPT_ORDER
    )
    return get_last_per_key(keyed_costs, VEHICLE_DAY_KEY, RECEIPT_ORDER).drop(
        *RECEIPT_ORDER
    )


def to_loaded_records(messages: DataFrame) -> DataFrame:
    """Convert decoded cost messages to loaded records, keeping their topic partition and offset."""
    records = messages.withColumnRenamed("arrived_at", "received_at")
    return records.withColumn("record_id", message_id())


def current_message_costs(costs: DataFrame) -> DataFrame:
    """Return the latest record from the cost topic for each vehicle and day."""
    return get_last_per_key(
        costs.filter(isnotnull("msg_offset")), VEHICLE_DAY_KEY, _TOPIC_ORDER
    )


def current_records(costs: DataFrame) -> DataFrame:
    """Return the full current record per vehicle and day, preferring messages to imported records.

    Each row includes its number of `versions`, whether its amounts are `valid`, and its `origin`:
    `kept` as imported, `updated` by a message, or `inserted` by a message.
    """
    missing_columns = {
        name: lit(None) for name in MESSAGE_KEY_SCHEMA if name not in costs.columns
    }
    records = costs.filter(has_vehicle_day()).withColumns(missing_columns)
    is_imported = ~col("from_topic")
    latest = get_last_per_key(
        records.withColumn("from_topic", isnotnull("msg_offset")),
        VEHICLE_DAY_KEY,
        ("from_topic", *_TOPIC_ORDER, "record_id"),
        count("*").alias("versions"),
        some(is_imported).alias("had_row"),
    )
    origin = (
        when(is_imported, "kept").when(col("had_row"), "updated").otherwise("inserted")
    )
    fuel_valid, maintenance_valid, distance_valid = map(
        is_quantity, COST_AMOUNT_COLUMNS
    )
    return latest.select(
        *VEHICLE_DAY_KEY,
        "record_id",
        *COST_VALUE_COLUMNS,
        "received_at",
        "versions",
        (fuel_valid & maintenance_valid & distance_valid).alias("valid"),
        origin.alias("origin"),
    )


def cost_versions(costs: DataFrame) -> DataFrame:
    """Build the SCD Type 2 cost history for each vehicle and day, ignoring unchanged resends."""
    previous_values = col("previous").dropFields("record_id")
    is_new_version = isnull("previous.record_id") | (
        struct(*COST_VALUE_COLUMNS) != previous_values
    )
    numbered = with_ordered_window(
        costs.filter(has_vehicle_day()),
        VEHICLE_DAY_KEY,
        RECEIPT_ORDER,
        previous=[*COST_VALUE_COLUMNS, "record_id"],
        revisions=running_count(is_new_version),
    )
    versions = checkpointed(
        numbered.filter(is_new_version).select(
            *VEHICLE_DAY_KEY,
            col("revisions").cast("int").alias("version_no"),
            "record_id",
            *COST_VALUE_COLUMNS,
            col("received_at").alias("valid_from"),
        )
    )
    next_versions = versions.filter(col("version_no") > 1).select(
        *VEHICLE_DAY_KEY,
        (col("version_no") - 1).alias("version_no"),
        col("valid_from").alias("valid_to"),
    )
    return versions.join(next_versions, [*VEHICLE_DAY_KEY, "version_no"], "left")


def find_source_mismatches(file_costs: DataFrame, topic_costs: DataFrame) -> DataFrame:
    """Find vehicle-days whose current file and topic costs differ or exist in only one source."""
    total = from_cents(cost_cents())
    joined = file_costs.select(*VEHICLE_DAY_KEY, total.alias("file_cost")).join(
        topic_costs.select(*VEHICLE_DAY_KEY, total.alias("topic_cost")),
        list(VEHICLE_DAY_KEY),
        "full",
    )
    mismatch_type = (
        when(isnull("topic_cost"), "file_only")
        .when(isnull("file_cost"), "topic_only")
        .when(col("file_cost") != col("topic_cost"), "different")
    )
    return joined.withColumn("verdict", mismatch_type).filter(isnotnull("verdict"))


def between_services(daily_costs: DataFrame) -> DataFrame:
    """Aggregate distance and cost per vehicle and service interval.

    An interval ends on a service day or is still open. The window is safe from skew because
    `daily_costs` has only one row per vehicle and day.
    """
    is_serviced = col("service_flag").eqNullSafe(True)
    prior_days_window = (
        Window.partitionBy("vehicle_id")
        .orderBy("sim_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fuel, maintenance, distance = (
        sum_where(is_quantity(name), name) for name in COST_AMOUNT_COLUMNS
    )
    return (
        daily_costs.withColumn(
            "interval_no",
            (count_if(is_serviced).over(prior_days_window) + 1).cast("int"),
        )
        .groupBy("vehicle_id", "interval_no")
        .agg(
            F.min("sim_day").alias("first_day"),
            F.max("sim_day").alias("last_day"),
            count("*").alias("recorded_days"),
            some(is_serviced).alias("serviced"),
            distance.alias("distance_km"),
            (fuel + maintenance).alias("total_cost"),
        )
        .withColumn("cost_per_km", try_divide("total_cost", "distance_km"))
    )
