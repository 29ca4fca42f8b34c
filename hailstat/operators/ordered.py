"""Skew-resistant window functions and first/last row selection per key.

A window partitioned by vehicle is as slow as its largest partition, and a shared factory ID can
account for a third of all reports. `with_ordered_window` therefore range-partitions hot keys into
slices of similar size, evaluates the window within each slice, and carries state between slices:

* Each boundary row is replicated to both adjacent slices, so every row can read its predecessor.
* Running aggregates are merged with the totals of the key's preceding slices (one row per slice).

Boundaries are randomly sampled rows, so unlike fixed-width buckets they adapt to hot keys, bursts
and ties. They affect only how work is distributed, never the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    greatest,
    lag,
    least,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from hailstat.functions.numbers import ColumnOrName, column, coalesce_zero
from hailstat.operators.skew import HotKeys, find_hot_keys


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate per key, with a function that merges two partial results."""

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Return a running sum of `value`."""
    return RunningAggregate(
        column(value), F.sum, lambda acc, x: coalesce_zero(acc) + coalesce_zero(x)
    )


def running_count(condition: Column | None = None) -> RunningAggregate:
    """Return a running count of rows, optionally only those matching `condition`."""
    return running_sum(lit(1) if condition is None else when(condition, 1).otherwise(0))


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Return a running maximum of `value`, ignoring nulls."""
    return RunningAggregate(column(value), F.max, greatest)


def running_min(value: ColumnOrName) -> RunningAggregate:
    """Return a running minimum of `value`, ignoring nulls."""
    return RunningAggregate(column(value), F.min, least)


def with_ordered_window(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    previous: Sequence[str] = (),
    keep: Column | None = None,
    **running_aggs: RunningAggregate,
) -> DataFrame:
    """Add lagged columns and running aggregates per key, sorted ascending by `order_cols`.

    `order_cols` must be unique within a key. The columns named in `previous` are lagged by one row
    into a `previous` struct and are null for a key's first row. Rows are then filtered by `keep`,
    and each of `running_aggs` is computed over the remaining rows. Both may reference `previous`.

    `df` is evaluated up to three times. Checkpoint or cache anything costlier than a table scan.
    """
    hot_keys = find_hot_keys(df, key_cols, sampled=[*key_cols, *order_cols])
    window = Window.partitionBy(*key_cols, "_slice").orderBy(*order_cols)

    def prepare_slices(input_df: DataFrame) -> DataFrame:
        sliced = _assign_slices(input_df, hot_keys, overlap=bool(previous))
        if previous:
            previous_row = struct(
                *(lag(name).over(window).alias(name) for name in previous)
            )
            sliced = sliced.withColumn("previous", previous_row).filter("_copy = 0")
        return sliced if keep is None else sliced.filter(keep)

    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    windowed = prepare_slices(df).withColumns(
        {
            name: spec.aggregate(spec.value).over(running_window)
            for name, spec in running_aggs.items()
        }
    )
    if running_aggs and hot_keys.pieces:
        windowed = _merge_preceding_slices(
            windowed,
            prepare_slices(df.filter(hot_keys.is_hot())),
            key_cols,
            running_aggs,
        )
    return windowed.select(
        *df.columns, *(["previous"] if previous else []), *running_aggs
    )


def get_last_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Return the last row per key by `order_cols`, along with any per-key `aggregates`.

    Uses an aggregation rather than a window, so each task shuffles only one row per key.
    """
    return _select_one_per_key(max_by, df, key_cols, order_cols, aggregates)


def get_first_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Return the first row per key by `order_cols`; see `get_last_per_key`."""
    return _select_one_per_key(min_by, df, key_cols, order_cols, aggregates)


def _select_one_per_key(
    selector: Callable[[Column, Column], Column],
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key_cols]
    selected_row = selector(struct(*value_cols), struct(*order_cols)).alias("_chosen")
    return (
        df.groupBy(*key_cols)
        .agg(selected_row, *aggregates)
        .select("*", "_chosen.*")
        .drop("_chosen")
    )


def _assign_slices(df: DataFrame, hot_keys: HotKeys, overlap: bool) -> DataFrame:
    """Assign each hot-key row a `_slice` by binary search over the sampled boundaries.

    All other keys stay in slice 0. With `overlap`, each boundary row is duplicated as the first
    row of the next slice and flagged with `_copy`.
    """
    df = df.withColumns({"_slice": lit(0), "_copy": lit(0)})
    if not hot_keys.pieces:
        return df

    # A scalar subquery sends the boundaries to each task once; a literal would overload the planner.
    sort_key = struct(*hot_keys.sample.column_names)
    sample = df.sparkSession.createDataFrame(hot_keys.sample).coalesce(1)
    boundaries = sample.agg(sort_array(collect_list(sort_key))).scalar()
    df = df.withColumns(
        {"_here": when(hot_keys.is_hot(), sort_key), "_cuts": boundaries}
    )
    for step in (
        2**bit for bit in reversed(range(hot_keys.sample.num_rows.bit_length()))
    ):
        next_slice_sql = (
            f"_slice + if(_here > get(_cuts, _slice + {step - 1}), {step}, 0)"
        )
        df = df.withColumn("_slice", expr(next_slice_sql))

    if not overlap:
        return df
    copy_index = expr("explode(if(_here = get(_cuts, _slice), array(0, 1), array(0)))")
    return df.withColumn("_copy", copy_index).withColumn(
        "_slice", expr("_slice + _copy")
    )


def _merge_preceding_slices(
    windowed: DataFrame,
    hot_rows: DataFrame,
    key_cols: Sequence[str],
    running_aggs: dict[str, RunningAggregate],
) -> DataFrame:
    """Merge the totals of each hot key's preceding slices into its aggregates in `windowed`."""
    # This yields one row per slice, so the sample size bounds both the window and the broadcast.
    totals = (
        spec.aggregate(spec.value).alias(name) for name, spec in running_aggs.items()
    )
    per_slice = hot_rows.groupBy(*key_cols, "_slice").agg(*totals)

    window = (
        Window.partitionBy(*key_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_aggs = (
        spec.aggregate(name).over(window).alias(name)
        for name, spec in running_aggs.items()
    )
    preceding_totals = per_slice.select(
        struct("_slice", *key_cols, *preceding_aggs).alias("_earlier")
    )
    join_condition = [
        col(name).eqNullSafe(col("_earlier")[name]) for name in ("_slice", *key_cols)
    ]
    return windowed.join(
        broadcast(preceding_totals), join_condition, "left"
    ).withColumns(
        {
            name: spec.combine(col("_earlier")[name], col(name))
            for name, spec in running_aggs.items()
        }
    )
