"""Business-day filters that allow Spark to prune partitions."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, max_by

from hailstat.functions.numbers import ColumnOrName

MAX_LISTED_DAYS = 10_000


def filter_by_day(rows: DataFrame, day: int | None) -> DataFrame:
    """Return rows whose `sim_day` equals `day`; a null `sim_day` never matches."""
    return rows.filter(col("sim_day") == lit(day))


def is_in_days(days: Sequence[int | None]) -> Column:
    """Return a predicate matching rows whose `sim_day` is in `days`, where None matches null."""
    matches_day = col("sim_day").isin([day for day in days if day is not None])
    return matches_day | isnull("sim_day") if None in days else matches_day


def collect_distinct_days(rows: DataFrame) -> list[int | None] | None:
    """Collect the distinct `sim_day` values to the driver.

    Return None if there are more than `MAX_LISTED_DAYS`, which can happen with corrupt data.
    """
    distinct_days = [
        day for (day,) in rows.select("sim_day").distinct().take(MAX_LISTED_DAYS + 1)
    ]
    return distinct_days if len(distinct_days) <= MAX_LISTED_DAYS else None


def filter_by_matching_days(rows: DataFrame, reference: DataFrame) -> DataFrame:
    """Return rows whose `sim_day` occurs in `reference`, using null-safe matching.

    Uses a literal filter for partition pruning, and falls back to a semi join if there are too
    many days to collect.
    """
    distinct_days = collect_distinct_days(reference)
    if distinct_days is not None:
        return rows.filter(is_in_days(distinct_days))
    days = reference.select(col("sim_day").alias("wanted_day")).distinct()
    return rows.join(days, col("sim_day").eqNullSafe(col("wanted_day")), "left_semi")


def newest_day(rows: DataFrame, day: ColumnOrName = "sim_day") -> int | None:
    """Return the latest day in `rows`, or None if there is none."""
    return rows.agg(F.max(day)).first()[0]


def freshness(**feeds: DataFrame) -> DataFrame:
    """Return each feed's latest day, that day's row count and the number of distinct days.

    Feeds with no non-null `sim_day` are omitted.
    """
    labelled_feeds = (
        rows.select(lit(name).alias("feed"), "sim_day") for name, rows in feeds.items()
    )
    return (
        reduce(DataFrame.union, labelled_feeds)
        .filter(isnotnull("sim_day"))
        .groupBy("feed", "sim_day")
        .count()
        .groupBy("feed")
        .agg(
            F.max("sim_day").alias("newest_day"),
            max_by("count", "sim_day").alias("newest_day_rows"),
            count("*").alias("days"),
        )
    )
