"""Join strings on many fine-grained keys while shuffling on only a few coarse blocking keys.

Spark groups rows that share a blocking key (the *anchor*) into a *tile* of bounded size. The
fine-grained keys are computed and matched within each tile, so they are never shuffled.
"""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toposift.operators.joins import spread

# Approximate size limit for each side of a tile, in code points, including a per-row overhead.
TILE_CHARS = 2_000_000
_ROW_OVERHEAD_CHARS = 16

# Blocking keys are hashed into this many slots, which bounds the statistics sent to the driver.
_HASH_SLOTS = 1 << 16

_PAIR_BATCH_SIZE = 50_000

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings and the length of each string."""
    points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<u4")
    return points.astype(np.uint64), pc.utf8_length(texts).to_numpy().astype(np.int64)


def places(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its offset within that run."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) - (np.cumsum(lengths) - lengths)[run_idx]


def iter_matching_indices(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the left and right indices of all pairs of equal values, in bounded batches."""
    if not len(left):
        return
    order = np.argsort(left)
    sorted_left = left[order]
    lower_bounds = np.searchsorted(sorted_left, right)
    matched_right = np.flatnonzero(sorted_left.take(lower_bounds, mode="clip") == right)
    upper_bounds = np.searchsorted(sorted_left, right[matched_right], "right")
    run_ends = np.cumsum(upper_bounds - lower_bounds[matched_right])
    for start in range(0, run_ends.max(initial=0), _PAIR_BATCH_SIZE):
        pair_idx = np.arange(start, min(start + _PAIR_BATCH_SIZE, run_ends[-1]))
        run_idx = np.searchsorted(run_ends, pair_idx, "right")
        yield order[
            upper_bounds[run_idx] - run_ends[run_idx] + pair_idx
        ], matched_right[run_idx]


def _compute_split_counts(sides: DataFrame) -> np.ndarray:
    """Return the number of splits per bucket of hash slots, for the right side and the left."""
    total_chars = F.sum(F.length("text") + _ROW_OVERHEAD_CHARS)
    slot_stats = (
        sides.groupBy(F.col("is_left").cast("int"), "slot").agg(total_chars).toArrow()
    )
    side, slot, chars = (column.to_numpy() for column in slot_stats.columns)
    slot_sizes = np.zeros((2, _HASH_SLOTS), np.int64)
    slot_sizes[side, slot] = chars
    num_buckets = min(
        1 << int(2 * slot_sizes.sum(axis=1).max() // TILE_CHARS).bit_length(),
        _HASH_SLOTS,
    )
    return slot_sizes.reshape(2, -1, num_buckets).sum(axis=1) // TILE_CHARS + 1


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    anchor: Column,
    match_func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `match_func` to each tile, in which `is_left` marks the side each row came from.

    Both sides must have the same columns, including `text`. Any left and right row with the same
    `anchor` share exactly one tile; a hot key is salted across as many tiles as needed.
    """

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from match_func(pa.concat_batches(list(batches)))

    tagged = left.withColumn("is_left", F.lit(True)), right.withColumn(
        "is_left", F.lit(False)
    )
    sides = DataFrame.unionByName(*tagged).withColumn(
        "slot", F.pmod(anchor, F.lit(_HASH_SLOTS))
    )
    split_counts = _compute_split_counts(sides)
    bucket = (F.col("slot") % split_counts.shape[1]).cast("int")
    salted = sides.withColumn("bucket", bucket).drop("slot")
    for salt_col, is_left, counts in zip(
        ("right_share", "left_share"), (False, True), split_counts
    ):
        num_splits = F.from_json(F.lit(str(counts.tolist())), "array<int>")[
            F.col("bucket")
        ]
        salt = F.when(
            F.col("is_left") == is_left, F.array(F.pmod(F.hash("text"), num_splits))
        )
        salted = salted.withColumn(
            salt_col, F.explode(salt.otherwise(F.sequence(F.lit(0), num_splits - 1)))
        )
    tile_keys = ["bucket", "left_share", "right_share"]
    return (
        spread(salted, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(process_tile, schema)
    )
