"""Parsing, manifest generation and validation for cost files delivered by providers.

A delivery is a valid cost file if it is named `costs_day_<digits>.json` and contains a complete
JSON array of objects. The day in the file name takes precedence over the day in its records.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    exists,
    explode,
    explode_outer,
    forall,
    isnotnull,
    isnull,
    lit,
    map_contains_key,
    map_keys,
    posexplode_outer,
    regexp_extract,
    row_number,
    schema_of_variant,
    when,
)

from hailstat.functions.json_text import array_items, parse_array, typed_fields
from hailstat.functions.rules import explode_rule_violations
from hailstat.operators.days import newest_day
from hailstat.operators.ordered import (
    with_ordered_window,
    get_last_per_key,
    running_count,
)
from hailstat.schemas import (
    COST_SCHEMA,
    COST_AMOUNT_COLUMNS,
    COST_VALUE_COLUMNS,
    DELIVERY_ORDER,
    VEHICLE_DAY_KEY,
)
from hailstat.session import checkpointed

FILE_NAME_PATTERN = r"\Acosts_day_([0-9]+)\.json\z"
_OTHER_JSON_VALUE = r"\A([-0-9\[{]|true|false)"


def parse_deliveries(deliveries: DataFrame) -> DataFrame:
    """Add `file_day`, `state` and, for valid cost files, the parsed `records` to each delivery.

    A filter on `file_day` is applied before any content is parsed.
    """
    is_readable = forall("document", isnotnull).eqNullSafe(True)
    state = (
        when(isnull("file_day"), "misnamed")
        .when(~is_readable, "unreadable")
        .when(array_size("document") == 0, "empty")
        .otherwise("ok")
    )
    parsed = parse_array(
        deliveries.withColumn("file_day", _file_day()), "content", COST_SCHEMA
    )
    return parsed.select(
        *deliveries.columns,
        "file_day",
        state.alias("state"),
        when(isnotnull("file_day") & is_readable, col("document")).alias("records"),
    )


def is_cost_file() -> Column:
    """Return a predicate matching parsed deliveries that are valid cost files, even if empty."""
    return isnotnull("records")


def latest_file_day(deliveries: DataFrame) -> int | None:
    """Return the latest day with a valid cost file, or None.

    This is usually the latest day in any file name, in which case no other day's files are parsed.
    """
    valid_files = parse_deliveries(deliveries).filter(is_cost_file())
    candidate_day = newest_day(deliveries, _file_day())
    if valid_files.filter(col("file_day") == candidate_day).isEmpty():
        return newest_day(valid_files, "file_day")
    return candidate_day


def invalid_deliveries(parsed: DataFrame) -> DataFrame:
    """Return misnamed and unreadable deliveries, keeping their raw content for inspection."""
    return parsed.filter(~is_cost_file()).drop("records")


def file_records(parsed: DataFrame) -> DataFrame:
    """Return all cost file records as typed columns, numbered from 1 within each file."""
    return _explode_records(parsed).select(
        "drop_id",
        "record_no",
        "folder",
        "file_day",
        *typed_fields("record", COST_SCHEMA),
        "arrived_at",
    )


def extract_cost_records(parsed: DataFrame) -> DataFrame:
    """Return records with a non-null `vehicle_id`, using the file's day as `sim_day`."""
    return (
        file_records(parsed)
        .filter(isnotnull("vehicle_id"))
        .select(
            "vehicle_id",
            col("file_day").alias("sim_day"),
            *COST_VALUE_COLUMNS,
            *DELIVERY_ORDER,
        )
    )


def file_days(parsed: DataFrame) -> DataFrame:
    """Return the `sim_day` of each cost file."""
    return parsed.filter(is_cost_file()).select(col("file_day").alias("sim_day"))


def extract_vehicle_days(parsed: DataFrame) -> DataFrame:
    """Return each record's vehicle and file day; an empty file yields a row with a null vehicle."""
    return parsed.filter(is_cost_file()).select(
        explode_outer("records.vehicle_id").alias("vehicle_id"),
        col("file_day").alias("sim_day"),
    )


def file_versions(parsed: DataFrame) -> DataFrame:
    """Return the path, delivery metadata and `sim_day` of each cost file, including empty ones."""
    return parsed.filter(is_cost_file()).select(
        "folder", "file_name", "arrived_at", "drop_id", col("file_day").alias("sim_day")
    )


def drop_superseded_records(records: DataFrame, versions: DataFrame) -> DataFrame:
    """Keep only records from the latest entry in `file_versions` for each folder and file name."""
    latest_versions = get_last_per_key(
        versions, ["folder", "file_name"], ["arrived_at", "drop_id"]
    )
    return records.join(latest_versions.select("drop_id"), "drop_id", "left_semi")


def current_file_costs(records: DataFrame) -> DataFrame:
    """Return the most recently delivered record for each vehicle and day."""
    return get_last_per_key(records, VEHICLE_DAY_KEY, DELIVERY_ORDER)


def build_manifest(parsed: DataFrame) -> DataFrame:
    """List each delivery with its state, its sequence number per path and a latest-day flag."""
    file_stats = checkpointed(
        parsed.withColumn("records", array_size("records")).drop("content")
    )
    last_day = file_stats.filter(is_cost_file()).agg(F.max("file_day")).scalar()
    file_key = ["folder", "file_name"]
    arrival_order = ["arrived_at", "drop_id"]
    return with_ordered_window(
        file_stats, file_key, arrival_order, delivery_no=running_count()
    ).select(
        "drop_id",
        "folder",
        "file_name",
        "file_day",
        "state",
        "records",
        col("delivery_no").cast("int"),
        (is_cost_file() & (col("file_day") == last_day)).alias("newest"),
    )


def find_violations(parsed: DataFrame) -> DataFrame:
    """Return one row per record and violated rule; an unreadable file is reported as record 0."""
    record = col("record")
    vehicle_id = col("record.vehicle_id")
    # Each window partition fits in one task, since all of a file's records arrived in one row.
    occurrence_no = row_number().over(
        Window.partitionBy("drop_id", vehicle_id).orderBy("record_no")
    )
    record_rules = {
        "no_vehicle": vehicle_id.isNull(),
        **{
            f"bad_{name}": record[name].isNull() | (record[name] < 0)
            for name in COST_AMOUNT_COLUMNS
        },
        "bad_service_flag": record["service_flag"].isNull(),
        "wrong_day": ~record["sim_day"].eqNullSafe(col("file_day")),
        "unknown_key": col("has_unknown_key"),
        "repeated_vehicle": vehicle_id.isNotNull() & (col("mention") > 1),
    }
    rules = {
        name: record.isNotNull() & is_violated
        for name, is_violated in record_rules.items()
    }
    rules["unreadable_file"] = record.isNull()
    records = _explode_records(parsed, keep_unreadable=True, raw=_raw_records())
    # Check for unknown keys first to keep the raw records out of the window's shuffle.
    flagged = records.withColumn("has_unknown_key", array_size(_unknown_keys()) > 0)
    violations = explode_rule_violations(
        flagged.withColumn("mention", occurrence_no), rules
    )
    return violations.select("drop_id", "record_no", "rule", vehicle_id)


def schema_drift(parsed: DataFrame) -> DataFrame:
    """Summarize missing, mistyped and unknown fields per depot, with counts and day ranges."""
    # Any JSON value can be read as text, so only a variant shows whether a vehicle id was a string.
    # That needs an extra parse, which is skipped unless an id in the file looks like another type.
    has_ambiguous_id = exists(
        "records.vehicle_id", lambda text: text.rlike(_OTHER_JSON_VALUE)
    )
    variants = array_items("content", "struct<vehicle_id: variant>")
    ids = when(has_ambiguous_id, variants).otherwise(F.array())
    invalid_by_field = {name: isnull(f"record.{name}") for name in COST_SCHEMA}
    invalid_by_field["vehicle_id"] |= schema_of_variant("id.vehicle_id") != "STRING"
    candidate_fields = F.array(
        *(when(is_invalid, name) for name, is_invalid in invalid_by_field.items())
    )

    name = col("field_name")
    kind = (
        when(~name.isin(*COST_SCHEMA), "unknown")
        .when(~map_contains_key("raw", name), "missing")
        .when(col("raw")[name].isNotNull(), "wrong_type")
    )
    return (
        _explode_records(parsed, raw=_raw_records(), id=ids)
        .withColumn("field_name", explode(concat(candidate_fields, _unknown_keys())))
        .withColumn("kind", kind)
        .filter(name.isNotNull() & isnotnull("kind"))
        .groupBy("folder", "field_name", "kind")
        .agg(
            count("*").alias("records"),
            count_distinct("drop_id").alias("files"),
            F.min("file_day").alias("first_day"),
            F.max("file_day").alias("last_day"),
        )
    )


def _explode_records(
    parsed: DataFrame, keep_unreadable: bool = False, **extra_arrays: Column
) -> DataFrame:
    """Explode files into one row per `record`, zipped with the elements of `extra_arrays`."""
    files = parsed.filter(
        col("state").isin("ok", "unreadable" if keep_unreadable else "ok")
    )
    arrays = [
        array.alias(name)
        for name, array in {"record": col("records"), **extra_arrays}.items()
    ]
    elements = files.select(
        "drop_id",
        "folder",
        "file_day",
        "arrived_at",
        posexplode_outer(arrays_zip(*arrays)).alias("position", "element"),
    )
    record_no = coalesce(col("position") + 1, lit(0)).alias("record_no")
    return elements.select("*", record_no, "element.*").drop("position", "element")


def _file_day() -> Column:
    return regexp_extract("file_name", FILE_NAME_PATTERN, 1).try_cast("int")


def _raw_records() -> Column:
    return array_items("content", "map<string, string>")


def _unknown_keys() -> Column:
    return array_except(map_keys("raw"), lit(list(COST_SCHEMA)))
