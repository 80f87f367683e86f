"""Vectorized k-nearest-neighbour search over a bounding box hierarchy of unit vectors.

Runs inside a task, on a bounded number of boxes. Targets are ranked by distance in whole metres,
then by ID. Each probe (query point) has an upper bound, a (distance, ID) pair that at least k
targets are known to satisfy. A box whose lower bound exceeds it contains none of the k nearest
neighbours and can be pruned.
"""

from typing import NamedTuple

import numpy as np

from toposift.functions.geo import EARTH_RADIUS_M

# Sentinel distance and ID for a bound that prunes nothing. Also pads short ID lists.
UNBOUNDED = np.iinfo(np.int64).max

_BRANCHING_FACTOR = 4
_PROBE_BATCH_SIZE = 512


class BoundingBoxes(NamedTuple):
    """The min and max corners of each box (one row per axis) and the k smallest IDs it contains."""

    low: np.ndarray
    high: np.ndarray
    first_ids: np.ndarray


class Probes(NamedTuple):
    """The position of each probe (one row per axis) and its (distance, ID) upper bound."""

    at: np.ndarray
    bar_m: np.ndarray
    bar_id: np.ndarray


def kd_tree_order(points: np.ndarray) -> np.ndarray:
    """Return k-d tree order, splitting on the widest axis so aligned blocks do not overlap."""
    num_points = points.shape[1]
    padded_size = 1 << (num_points - 1).bit_length()
    padded = np.pad(
        points, ((0, 0), (0, padded_size - num_points)), constant_values=np.nan
    )
    blocks = np.arange(padded_size)[None]
    while blocks.shape[1] > _BRANCHING_FACTOR:
        block_points = padded[:, blocks]
        split_axis = (
            np.fmax.reduce(block_points, axis=2) - np.fmin.reduce(block_points, axis=2)
        ).argmax(axis=0)
        order = np.argsort(
            block_points[split_axis, np.arange(len(blocks))], kind="stable"
        )
        blocks = np.take_along_axis(blocks, order, 1).reshape(2 * len(blocks), -1)
    return blocks.ravel()[:num_points]


def build_box_hierarchy(boxes: BoundingBoxes) -> list[BoundingBoxes]:
    """Group consecutive boxes into parents and return the levels, from the top to the leaves."""
    num_boxes, k = boxes.first_ids.shape
    if num_boxes <= _BRANCHING_FACTOR:
        return [boxes]
    starts = np.arange(0, num_boxes, _BRANCHING_FACTOR)
    ids = np.vstack(
        [boxes.first_ids, np.full((-num_boxes % _BRANCHING_FACTOR, k), UNBOUNDED)]
    )
    parents = BoundingBoxes(
        np.minimum.reduceat(boxes.low, starts, axis=1),
        np.maximum.reduceat(boxes.high, starts, axis=1),
        np.sort(ids.reshape(len(starts), -1))[:, :k],
    )
    return [*build_box_hierarchy(parents), boxes]


def _offsets_to_metres(offsets: np.ndarray) -> np.ndarray:
    x, y, z = offsets
    half_angle = np.arcsin(np.minimum(np.sqrt(x * x + y * y + z * z) / 2, 1))
    return (half_angle * (2 * EARTH_RADIUS_M) + 0.5).astype(np.int64)


def _tighten_bounds(
    probes: Probes, probe_idx: np.ndarray, metres: np.ndarray, ids: np.ndarray
) -> None:
    probes.bar_id[probe_idx[metres < probes.bar_m[probe_idx]]] = UNBOUNDED
    np.minimum.at(probes.bar_m, probe_idx, metres)
    ties = metres == probes.bar_m[probe_idx]
    np.minimum.at(probes.bar_id, probe_idx[ties], ids[ties])


def set_initial_bounds(levels: list[BoundingBoxes], probes: Probes) -> None:
    """Initialize each probe's bound from a small block of nearby points. Leaves must be points."""
    points = levels[-1].low
    k = levels[-1].first_ids.shape[1]
    block_size = _BRANCHING_FACTOR ** len(levels)
    box_idx = np.zeros(len(probes.bar_m), np.int64)
    positions = probes.at[:, :, None]
    probe_idx = np.arange(len(box_idx))
    for low, high, first_ids in levels:
        if block_size < 2 * k * _BRANCHING_FACTOR:
            break
        child_idx = np.minimum(
            box_idx[:, None] * _BRANCHING_FACTOR + np.arange(_BRANCHING_FACTOR),
            len(first_ids) - 1,
        )
        offsets = np.maximum(
            np.maximum(
                low.take(child_idx, 1) - positions, positions - high.take(child_idx, 1)
            ),
            0,
        )
        block_size = block_size // _BRANCHING_FACTOR
        box_idx = child_idx[probe_idx, (offsets * offsets).sum(axis=0).argmin(axis=1)]
    block_size = min(block_size, points.shape[1])
    if block_size >= k:
        for batch in _batch_probes(probe_idx):
            nearby_idx = np.minimum(
                box_idx[batch] * block_size, points.shape[1] - block_size
            )[:, None] + np.arange(block_size)
            kth_distance = np.sort(
                _offsets_to_metres(points.take(nearby_idx, 1) - positions[:, batch])
            )[:, k - 1]
            _tighten_bounds(probes, batch, kth_distance, np.full(len(batch), UNBOUNDED))


def _batch_probes(probe_idx: np.ndarray) -> list[np.ndarray]:
    return np.split(
        probe_idx, range(_PROBE_BATCH_SIZE, len(probe_idx), _PROBE_BATCH_SIZE)
    )


def _traverse_hierarchy(
    levels: list[BoundingBoxes], probes: Probes, probe_idx: np.ndarray
) -> np.ndarray:
    box_idx = np.zeros_like(probe_idx)
    for low, high, first_ids in levels:
        probe_idx = probe_idx.repeat(_BRANCHING_FACTOR)
        box_idx = (
            box_idx[:, None] * _BRANCHING_FACTOR + np.arange(_BRANCHING_FACTOR)
        ).ravel()
        exists = box_idx < len(first_ids)
        probe_idx = probe_idx[exists]
        box_idx = box_idx[exists]
        positions = probes.at.take(probe_idx, axis=1)
        below = low.take(box_idx, axis=1) - positions
        above = positions - high.take(box_idx, axis=1)
        min_distance = _offsets_to_metres(np.maximum(np.maximum(below, above), 0))
        kth_id = first_ids[box_idx, -1]
        full_idx = np.flatnonzero(
            (kth_id != UNBOUNDED) & (min_distance <= probes.bar_m[probe_idx])
        )
        max_distance = _offsets_to_metres(
            np.minimum(below.take(full_idx, axis=1), above.take(full_idx, axis=1))
        )
        _tighten_bounds(probes, probe_idx[full_idx], max_distance, kth_id[full_idx])
        loses_tiebreak = first_ids[box_idx, 0] > probes.bar_id[probe_idx]
        candidate_idx = np.flatnonzero(
            min_distance + loses_tiebreak <= probes.bar_m[probe_idx]
        )
        probe_idx = probe_idx[candidate_idx]
        box_idx = box_idx[candidate_idx]
        min_distance = min_distance[candidate_idx]
    return np.stack([probe_idx, box_idx, min_distance])


def find_candidate_boxes(
    levels: list[BoundingBoxes], probes: Probes, probe_idx: np.ndarray
) -> np.ndarray:
    """Tighten the bounds of the probes in `probe_idx` and find the leaf boxes within each bound.

    Returns three rows: probe indices, box indices and the distances between them in metres.
    """
    return np.hstack(
        [
            _traverse_hierarchy(levels, probes, batch)
            for batch in _batch_probes(probe_idx)
        ]
    )
