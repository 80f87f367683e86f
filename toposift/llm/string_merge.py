"""Front coding and loser-tree merging for sorted runs of fixed-width byte strings.

Strings are stored as the rows of a byte matrix. Each has an `lcp`, the length of its longest
common prefix (LCP) with the preceding string.
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from toposift.llm.batches import offsets_to_row_indices, run_start_mask

# Maximum number of runs merged by one tree. More runs require multiple passes.
FAN_IN = 128

_OVERSAMPLING = 32


def as_byte_strings(keys: np.ndarray) -> np.ndarray:
    """View the rows as fixed-width byte strings, which numpy compares lexicographically."""
    return np.ascontiguousarray(keys).view(f"S{keys.shape[1]}").ravel()


def common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each pair of corresponding rows in two matrices."""
    mismatches = np.ones((len(left), left.shape[1] + 1), bool)
    np.not_equal(left, right, out=mismatches[:, :-1])
    return mismatches.argmax(axis=1)


def compute_lcp_array(keys: np.ndarray) -> np.ndarray:
    """Return each row's LCP with the previous row, or 0 for the first row."""
    lcps = np.zeros(len(keys), np.int64)
    lcps[1:] = common_prefix_lengths(keys[:-1], keys[1:])
    return lcps


def front_encode(keys: np.ndarray, lcps: np.ndarray) -> np.ndarray:
    """Drop the prefix each string shares with its predecessor and concatenate the remaining bytes."""
    return keys[np.arange(keys.shape[1], dtype=lcps.dtype) >= lcps[:, None]]


def front_decode(suffixes: np.ndarray, lcps: np.ndarray, width: int) -> np.ndarray:
    """Decode the output of `front_encode` for one run or several concatenated runs."""
    keys = np.empty((len(lcps), width), np.uint8)
    keys[np.arange(width, dtype=lcps.dtype) >= lcps[:, None]] = suffixes
    rows_to_fill = np.arange(len(lcps))
    for column in range(int(lcps.max(initial=0))):
        rows_to_fill = rows_to_fill[lcps[rows_to_fill] > column]
        is_gap_start = run_start_mask(rows_to_fill - np.arange(len(rows_to_fill)))
        keys[rows_to_fill, column] = keys[
            np.maximum.accumulate((rows_to_fill - 1) * is_gap_start), column
        ]
    return keys


class _LoserTrees:
    """Independent LCP-aware loser trees, advanced in lockstep so that comparisons are vectorised.

    Each node stores the loser of its last comparison and that string's LCP with the winner. Along
    the path of the most recently emitted string, all LCPs are relative to that string, as is the
    LCP of its successor. The string with the longer LCP therefore wins without a byte comparison.
    Only ties compare bytes, starting after the known common prefix.
    """

    def __init__(
        self,
        keys: np.ndarray,
        lcps: np.ndarray,
        is_run_start: np.ndarray,
        leaf_ids: np.ndarray,
    ):
        n_keys, self._width = keys.shape
        self._from_byte = sliding_window_view(
            np.pad(keys.ravel(), (0, self._width)), self._width
        )
        self._run_first = is_run_start
        self._leaf = leaf_ids
        # An exhausted run yields the sentinel index `n_keys`, whose LCP of -1 loses every comparison.
        self._finished = n_keys
        self._successor = np.where(
            np.append(is_run_start[1:], True), n_keys, np.arange(1, n_keys + 1)
        )
        self._lcps = np.append(lcps, -1)

    def _play(
        self,
        one: np.ndarray,
        one_lcp: np.ndarray,
        other: np.ndarray,
        other_lcp: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Compare pairs and return the winners, their LCPs, the losers and their LCPs with the winners."""
        one_wins = one_lcp >= other_lcp
        loser_lcp = np.minimum(one_lcp, other_lcp)
        ties = np.flatnonzero(
            (one_lcp == other_lcp) & (loser_lcp >= 0) & (loser_lcp < self._width)
        )
        known_lcp = loser_lcp[ties]
        one_bytes = self._from_byte[one[ties] * self._width + known_lcp]
        other_bytes = self._from_byte[other[ties] * self._width + known_lcp]
        extra_lcp = common_prefix_lengths(one_bytes, other_bytes)
        mismatch_idx = np.arange(len(ties)), np.minimum(extra_lcp, self._width - 1)
        one_wins[ties] = one_bytes[mismatch_idx] <= other_bytes[mismatch_idx]
        loser_lcp[ties] = np.minimum(known_lcp + extra_lcp, self._width)
        winner = np.where(one_wins, one, other)
        return winner, np.maximum(one_lcp, other_lcp), one + other - winner, loser_lcp

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort the strings within each tree, and the LCPs in that order."""
        is_tree_start = self._run_first & (self._leaf == 0)
        starts = np.flatnonzero(is_tree_start)
        sizes = np.diff(starts, append=self._finished)
        height = int(self._leaf.max()).bit_length()
        run_heads = np.flatnonzero(self._run_first)
        winner = np.full(len(starts) << height, self._finished)
        winner[
            (np.cumsum(is_tree_start[run_heads]) - 1 << height) + self._leaf[run_heads]
        ] = run_heads
        lcp = np.where(winner == self._finished, -1, 0)

        nodes = np.empty((2, len(starts), 1 << height), np.int64)
        for level in reversed(range(height)):
            winner, lcp, *loser_state = self._play(
                winner[::2], lcp[::2], winner[1::2], lcp[1::2]
            )
            nodes[:, :, 1 << level : 2 << level] = np.reshape(
                loser_state, (2, len(starts), -1)
            )
        losers, loser_lcps = nodes.reshape(2, -1)

        order, lcps = np.empty((2, self._finished), np.int64)
        trees = np.arange(len(starts))
        for step in range(sizes.max()):
            order[starts[trees] + step], lcps[starts[trees] + step] = winner, lcp
            is_active = sizes[trees] > step + 1
            trees = trees[is_active]
            winner = winner[is_active]
            leaf_node = self._leaf[winner] + (1 << height)
            winner = self._successor[winner]
            lcp = self._lcps[winner]
            for levels_up in range(1, height + 1):
                node = (trees << height) + (leaf_node >> levels_up)
                winner, lcp, *loser_state = self._play(
                    winner, lcp, losers[node], loser_lcps[node]
                )
                losers[node], loser_lcps[node] = loser_state
        return order, lcps


def _assign_range_partitions(keys: np.ndarray) -> np.ndarray:
    """Assign strings to range partitions of roughly equal size that can be merged independently."""
    strings = as_byte_strings(keys)
    sample = np.sort(strings[:: math.isqrt(len(strings)) // _OVERSAMPLING + 1])
    return np.searchsorted(sample[_OVERSAMPLING::_OVERSAMPLING], strings, "right")


def merge_runs(
    keys: np.ndarray, lcps: np.ndarray, run_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that merge the sorted runs, and the LCPs in that order."""
    partition_ids = _assign_range_partitions(keys)
    order = np.argsort(partition_ids, kind="stable")
    lcps = lcps[order].astype(np.int64)
    is_partition_start = run_start_mask(partition_ids[order])
    is_run_start = is_partition_start | run_start_mask(
        offsets_to_row_indices(run_offsets)[order]
    )
    while (is_run_start != is_partition_start).any():
        run_ids = np.cumsum(is_run_start) - 1
        leaf_ids = (
            run_ids - np.maximum.accumulate(run_ids * is_partition_start)
        ) % FAN_IN
        merge_order, lcps = _LoserTrees(
            keys[order], lcps, is_run_start, leaf_ids
        ).merge()
        order = order[merge_order]
        is_run_start = is_run_start & (leaf_ids == 0)
    boundaries = np.flatnonzero(is_partition_start)[1:]
    lcps[boundaries] = common_prefix_lengths(
        keys[order[boundaries - 1]], keys[order[boundaries]]
    )
    return order, lcps
