"""Nearest-neighbour search over the reports in the tiles assigned to one task.

Each tile is recursively split into a k-d tree of cells, which pickups traverse from the root. A
cell's bounding box gives a lower bound on the distance to its reports, and a few representative
reports give an upper bound on the nearest match. Cells that cannot improve on a pickup's current
best match are pruned, and only small leaf cells are scanned in full.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hailstat.functions.geo import EARTH_RADIUS_KM

EARTH_RADIUS_METRES = EARTH_RADIUS_KM * 1000

_PAIRS_PER_BATCH = 1 << 14


class _PositionArrays:
    """Position columns as NumPy arrays.

    Tiles and vehicles are encoded as the index of their first row in `reports`, or -1 if absent.
    `point` holds east-north-up coordinates in metres, oriented at the tile's first report, so that
    bounding boxes align with the ground and stay tight.
    """

    def __init__(self, rows: pa.Table, reports: pa.Table) -> None:
        self.lat, self.lon, self.time = (
            rows[name].to_numpy().astype(float) for name in ("lat", "lon", "timestamp")
        )
        tile, vehicle = (
            pc.index_in(rows[name], reports[name]) for name in ("tile", "vehicle_id")
        )
        self.tile, self.vehicle = (
            codes.fill_null(-1).to_numpy() for codes in (tile, vehicle)
        )
        ref_lat, ref_lon = (
            np.radians(reports[name].take(tile).to_numpy().astype(float))
            for name in ("lat", "lon")
        )
        lat = np.radians(self.lat)
        lon = np.radians(self.lon) - ref_lon
        self.narrowing = np.cos(lat)
        radial = self.narrowing * np.cos(lon)
        east = self.narrowing * np.sin(lon)
        polar = np.sin(lat)
        north = polar * np.cos(ref_lat) - radial * np.sin(ref_lat)
        up = polar * np.sin(ref_lat) + radial * np.cos(ref_lat)
        self.point = EARTH_RADIUS_METRES * np.column_stack((east, north, up))


class _Cells(NamedTuple):
    """The cells of one tree level; each holds the reports in `members[start:start + size]`."""

    members: np.ndarray
    start: np.ndarray
    size: np.ndarray
    low: np.ndarray
    high: np.ndarray
    earliest: np.ndarray
    latest: np.ndarray
    lowest: np.ndarray
    # The lowest-id report from a different vehicle than `lowest`, or `lowest` if there is none.
    rival: np.ndarray
    # Index of the cell's first child in the next level, or -1 for a leaf.
    half: np.ndarray


def find_closest_reports(
    pickups: pa.Table,
    reports: pa.Table,
    max_metres: int,
    max_age_seconds: float,
    leaf_size: int,
) -> pa.Table:
    """Find the closest in-range report from another vehicle in each pickup's `tile`, if any."""
    sort_keys = [("id", "ascending"), ("vehicle_id", "ascending")]
    reports, num_reports = reports.sort_by(sort_keys, null_placement="at_start"), max(
        len(reports), 1
    )
    queries = _PositionArrays(pickups, reports)
    candidates = _PositionArrays(reports, reports)
    levels = list(_levels(candidates, max(leaf_size, 1)))
    # Matches are encoded as metres * num_reports + report index, so they sort by distance, then id.
    no_match = (int(max_metres) + 1) * num_reports
    best = np.full(len(pickups), no_match)
    comparisons = np.zeros(len(pickups), np.int64)

    def update_best(query_idx: np.ndarray, report_idx: np.ndarray) -> None:
        age = queries.time[query_idx] - candidates.time[report_idx]
        is_eligible = (
            (age >= 0)
            & (age <= max_age_seconds)
            & (queries.vehicle[query_idx] != candidates.vehicle[report_idx])
        )
        query_idx = query_idx[is_eligible]
        report_idx = report_idx[is_eligible]
        np.minimum.at(
            best,
            query_idx,
            _haversine_metres(queries, query_idx, candidates, report_idx) * num_reports
            + report_idx,
        )

    def search_level(level: int, query_idx: np.ndarray, cell_idx: np.ndarray) -> None:
        if len(query_idx) > _PAIRS_PER_BATCH:
            for batch in zip(np.array_split(query_idx, 2), np.array_split(cell_idx, 2)):
                search_level(level, *batch)
            return
        cells = levels[level]
        np.add.at(comparisons, query_idx, 1)
        earliest = cells.earliest[cell_idx]
        latest = cells.latest[cell_idx]
        min_id_idx = cells.lowest[cell_idx]
        min_id_idx = np.where(
            queries.vehicle[query_idx] == candidates.vehicle[min_id_idx],
            cells.rival[cell_idx],
            min_id_idx,
        )
        for report_idx in (earliest, latest, min_id_idx):
            update_best(query_idx, report_idx)
        lower_bound = _min_distance_to_box(
            queries.point[query_idx], cells.low[cell_idx], cells.high[cell_idx]
        )
        can_improve = (
            (lower_bound * num_reports + min_id_idx < best[query_idx])
            & (queries.time[query_idx] >= candidates.time[earliest])
            & (queries.time[query_idx] - candidates.time[latest] <= max_age_seconds)
            & (queries.vehicle[query_idx] != candidates.vehicle[min_id_idx])
        )
        should_scan = can_improve & (cells.half[cell_idx] < 0)
        should_descend = can_improve & (cells.half[cell_idx] >= 0)
        start = cells.start[cell_idx[should_scan]]
        size = cells.size[cell_idx[should_scan]]
        np.add.at(comparisons, query_idx[should_scan], size)
        member_idx = np.arange(size.sum()) + np.repeat(
            start - (size.cumsum() - size), size
        )
        update_best(query_idx[should_scan].repeat(size), cells.members[member_idx])
        if should_descend.any():
            children = cells.half[cell_idx[should_descend], None] + np.arange(2)
            search_level(
                level + 1, query_idx[should_descend].repeat(2), children.ravel()
            )

    tiles = np.unique(candidates.tile)
    has_vehicle_id = pickups["vehicle_id"].is_valid().to_numpy()
    searchable_idx = np.flatnonzero(np.isin(queries.tile, tiles) & has_vehicle_id)
    if len(searchable_idx):
        search_level(
            0, searchable_idx, tiles.searchsorted(queries.tile[searchable_idx])
        )

    distance, match_idx = (
        pa.array(values, mask=best == no_match)
        for values in np.divmod(best, num_reports)
    )
    return pa.table(
        {
            "trip_id": pickups["trip_id"],
            "vehicle_id": pickups["vehicle_id"],
            "metres": distance.cast(pa.int32()),
            "id": reports["id"].take(match_idx),
            "other": reports["vehicle_id"].take(match_idx),
            "compared": comparisons,
        }
    )


def _levels(candidates: _PositionArrays, leaf_size: int) -> Iterator[_Cells]:
    """Yield tree levels, starting with the sorted tiles and splitting cells above `leaf_size`."""
    time_order = candidates.time.argsort(kind="stable")
    time_rank = time_order.argsort()
    members, size = (
        candidates.tile.argsort(kind="stable"),
        np.unique(candidates.tile, return_counts=True)[1],
    )
    is_time_level = False
    while len(members):
        start, should_split = size.cumsum() - size, size > leaf_size
        (low, high), (first_rank, last_rank), (min_id_idx, _) = (
            (np.minimum.reduceat(values, start), np.maximum.reduceat(values, start))
            for values in (candidates.point[members], time_rank[members], members)
        )
        is_other_vehicle = candidates.vehicle[members] != candidates.vehicle[
            min_id_idx
        ].repeat(size)
        sentinel = len(time_order)
        fallback_idx = np.minimum.reduceat(
            np.where(is_other_vehicle, members, sentinel), start
        )
        representatives = (
            time_order[first_rank],
            time_order[last_rank],
            min_id_idx,
            np.where(fallback_idx == sentinel, min_id_idx, fallback_idx),
        )
        first_child = np.where(should_split, 2 * should_split.cumsum() - 2, -1)
        yield _Cells(members, start, size, low, high, *representatives, first_child)

        # Below a metre, distances tie and ids break the tie, so alternate levels split on time.
        width = (high - low).max(axis=1)
        axis = (high - low).argmax(axis=1)
        split_on_time = width <= (1 if is_time_level else 0)
        members, size = members[should_split.repeat(size)], size[should_split]
        cell_idx = np.flatnonzero(should_split).repeat(size)
        split_key = np.where(
            split_on_time[cell_idx],
            candidates.time[members],
            candidates.point[members, axis[cell_idx]],
        )
        members = members[np.lexsort((split_key, cell_idx))]
        size = np.column_stack((size // 2, size - size // 2)).ravel()
        is_time_level = not is_time_level


def _haversine_metres(
    queries: _PositionArrays,
    query_idx: np.ndarray,
    candidates: _PositionArrays,
    report_idx: np.ndarray,
) -> np.ndarray:
    """Return the haversine distance, rounded to whole metres."""
    sin_half_dlat = np.sin(
        np.radians(candidates.lat[report_idx] - queries.lat[query_idx]) / 2
    )
    sin_half_dlon = np.sin(
        np.radians(candidates.lon[report_idx] - queries.lon[query_idx]) / 2
    )
    half_chord = np.sqrt(
        sin_half_dlat**2
        + queries.narrowing[query_idx]
        * candidates.narrowing[report_idx]
        * sin_half_dlon**2
    )
    km = np.arcsin(np.minimum(half_chord, 1)) * (2 * EARTH_RADIUS_KM)
    return np.floor(km * 1000 + 0.5).astype(np.int64)


def _min_distance_to_box(
    point: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return a lower bound, in whole metres, on the distance from a point to a bounding box."""
    gap = point - point.clip(low, high)
    # A chord is never longer than its arc, and a one-micrometre tolerance covers rounding errors.
    return np.floor(np.linalg.norm(gap, axis=1) + 0.499999).astype(np.int64)
