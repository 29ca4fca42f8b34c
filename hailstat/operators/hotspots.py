"""Idle hotspots: connected components of grid cells with many idle reports.

Components are merged tile by tile. Each pass processes the edges inside each map tile, and the next
uses larger tiles to process only the edges that crossed tile boundaries. The tile size bounds the
work per task, and a component of any size is merged in at most four passes.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    shiftright,
)

from hailstat.functions.events import is_idle
from hailstat.functions.geo import (
    BLOCK_CELLS_PER_DEGREE,
    grid_index,
    has_valid_position,
)
from hailstat.operators.skew import lookup_join
from hailstat.session import checkpointed

# A cell id packs two offset 20-bit indexes into one integer that sorts by row, then column.
_AXIS_BITS = 20
_AXIS_OFFSET = 1 << (_AXIS_BITS - 1)
_ROW_STRIDE = 1 << _AXIS_BITS
_FORWARD_NEIGHBOUR_OFFSETS = (1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1)

# Tile side lengths as base-2 exponents. The largest tile covers the whole globe.
TILE_BITS = (8, 12, 16, _AXIS_BITS)


def find_idle_hotspots(
    telemetry: DataFrame, tile_bits: Sequence[int] = TILE_BITS
) -> DataFrame:
    """Group adjacent cells with at least the mean number of idle reports into hotspots.

    Diagonal neighbours count as adjacent. A hotspot is identified by its south-westernmost cell.
    """
    y, x = (
        grid_index(axis, BLOCK_CELLS_PER_DEGREE).cast("bigint")
        for axis in ("lat", "lon")
    )
    cells = checkpointed(
        telemetry.filter(is_idle() & has_valid_position())
        .groupBy(((y + _AXIS_OFFSET) * _ROW_STRIDE + x + _AXIS_OFFSET).alias("cell"))
        .agg(count("*").alias("idle_events"))
    )
    mean_idle_events = cells.agg(avg("idle_events")).first()[0]
    labelled = _label_connected_components(
        cells.filter(col("idle_events") >= lit(mean_idle_events)), tile_bits
    )
    totals = labelled.groupBy("area").agg(
        count("*").alias("hotspot_cells"), F.sum("idle_events").alias("hotspot_events")
    )
    return lookup_join(labelled, totals, ["area"], spread_by="cell").select(
        *_unpack_cell_indexes("cell", "cell"),
        "idle_events",
        *_unpack_cell_indexes("area", "hotspot"),
        "hotspot_cells",
        "hotspot_events",
    )


def _label_connected_components(
    dense_cells: DataFrame, tile_bits: Sequence[int]
) -> DataFrame:
    """Add `area`, the minimum cell id in each cell's connected component."""
    neighbour = explode(
        array(*(col("cell") + offset for offset in _FORWARD_NEIGHBOUR_OFFSETS))
    )
    edges = checkpointed(
        dense_cells.select("cell", neighbour.alias("neighbour"))
        .join(
            dense_cells.select(col("cell").alias("neighbour")), "neighbour", "left_semi"
        )
        .withColumns({"one": col("cell"), "other": col("neighbour")})
    )
    labelled = dense_cells.withColumn("area", col("cell"))
    for bits in tile_bits:
        if edges.isEmpty():
            break
        in_same_tile = _tile_id("cell", bits) == _tile_id("neighbour", bits)
        label_mapping = checkpointed(
            _merge_components_per_tile(
                edges.filter(in_same_tile), _tile_id("cell", bits)
            )
        )
        labelled = _remap_labels(labelled, "area", label_mapping)
        cross_tile_edges = _remap_labels(
            _remap_labels(edges.filter(~in_same_tile), "one", label_mapping),
            "other",
            label_mapping,
        )
        edges = checkpointed(cross_tile_edges.filter(col("one") != col("other")))
    return checkpointed(labelled)


def _merge_components_per_tile(edges: DataFrame, tile: Column) -> DataFrame:
    """Map each component label to the minimum label it is connected to within its tile."""

    def union_find(tile_edges: pa.Table) -> pa.Table:
        endpoints = np.stack(
            [tile_edges["one"].to_numpy(), tile_edges["other"].to_numpy()]
        )
        labels, endpoints = np.unique(endpoints, return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(labels))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root != root[root]).any():
                root = root[root]
        return pa.table({"old": labels, "new": labels[root]})

    tiles = edges.select(tile.alias("tile"), "one", "other").groupBy("tile")
    return tiles.applyInArrow(union_find, "old bigint, new bigint").filter("old != new")


def _remap_labels(
    df: DataFrame, label_column: str, label_mapping: DataFrame
) -> DataFrame:
    """Apply `label_mapping` to a column, spreading large components across tasks to avoid skew."""
    joined = lookup_join(
        df,
        label_mapping.withColumnRenamed("old", label_column),
        [label_column],
        "cell",
        "left",
    )
    return joined.withColumn(label_column, coalesce("new", label_column)).drop("new")


def _tile_id(cell_column: str, bits: int) -> Column:
    axis_mask = (1 << bits) - 1
    return col(cell_column).bitwiseAND(~(axis_mask * _ROW_STRIDE + axis_mask))


def _unpack_cell_indexes(cell_column: str, prefix: str) -> list[Column]:
    return [
        (shiftright(cell_column, _AXIS_BITS) - _AXIS_OFFSET)
        .cast("int")
        .alias(f"{prefix}_y"),
        (col(cell_column).bitwiseAND(_ROW_STRIDE - 1) - _AXIS_OFFSET)
        .cast("int")
        .alias(f"{prefix}_x"),
    ]
