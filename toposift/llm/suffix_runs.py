"""Task-level steps of repeated substring detection: sorting suffixes and merging sorted runs.

A *window* is any substring of the target length. Its *anchor* (minimizer) is the position within it
with the lowest hash, and the *seed* is the shorter substring that starts there. Equal windows have
the same anchor, and adjacent windows usually share one. It is therefore enough to sort the suffixes
at anchors, each truncated at the end of its last window and followed by the preceding bytes, in
reverse, back to the start of its first window.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from toposift.llm.batches import (
    HASH_MULTIPLIER_32,
    lengths_to_offsets,
    combine_hashes,
    concat_ranges,
    run_start_mask,
)
from toposift.llm.string_merge import (
    as_byte_strings,
    front_encode,
    front_decode,
    merge_runs,
    compute_lcp_array,
)

# A position within a tile fits in the low 16 bits of a uint32, leaving the high bits for a hash.
_TILE_SIZE = 1 << 16


def _sliding_integer_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a zero-copy view of the integer starting at each byte offset."""
    count = max(len(data) - np.dtype(dtype).itemsize + 1, 0)
    return np.ndarray(count, dtype, data, strides=(1,))


def compute_fingerprints(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return a 64-bit hash of the `length` bytes at each start. `length` must be at least 8."""
    values = _sliding_integer_view(data, "<u8")
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes = combine_hashes(hashes, values[starts + offset])
    return hashes


class Anchors(NamedTuple):
    """Anchor positions in a block of texts, with the starts of their first and last windows."""

    position: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "Anchors":
        return Anchors(*(column[indexer] for column in self))

    def n_windows(self) -> np.ndarray:
        return self.last - self.first + 1

    def one_per_window(self) -> "Anchors":
        starts = concat_ranges(self.first, self.n_windows())
        return Anchors(starts, starts, starts)


@dataclass(frozen=True)
class WindowLayout:
    """Anchor selection and suffix key layout for windows of `length` bytes.

    A key consists of `length` bytes forward from the anchor and `reach` bytes backward from it,
    both zero-padded, followed by the unpadded lengths of those two parts.
    """

    length: int

    def __post_init__(self) -> None:
        if not 18 <= self.length <= 255:
            raise ValueError("the length of a repeat must be between 18 and 255 bytes")

    @property
    def seed(self) -> int:
        """Seed length, just under half the window length.

        Longer seeds produce more anchors, while shorter ones match by chance.
        """
        return self.length * 4 // 9

    @property
    def reach(self) -> int:
        return self.length - self.seed

    @property
    def key_width(self) -> int:
        return self.length + self.reach + 2

    def _lowest(self, tile: np.ndarray) -> np.ndarray:
        """Return the anchor of each window in a tile, using a sliding minimum of doubling width."""
        values = _sliding_integer_view(tile[: len(tile) - self.seed + 8], "<u4").copy()
        hashes = (values[:-4] * HASH_MULTIPLIER_32 + values[4:]) * HASH_MULTIPLIER_32
        minima = hashes >> 16 << 16 | np.arange(len(hashes), dtype=np.uint32)
        width = 1
        while step := min(width, self.reach + 1 - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return minima.astype(np.uint16)

    def anchors(self, data: np.ndarray, text_offsets: np.ndarray) -> Anchors:
        """Return the anchors of all windows that do not cross a text boundary."""
        n_windows = len(data) - self.length + 1
        candidates = [np.empty((2, 0), np.int64)]
        for tile_start in range(0, n_windows, _TILE_SIZE - self.length + 1):
            minimizers = self._lowest(data[tile_start : tile_start + _TILE_SIZE])
            run_starts = np.flatnonzero(run_start_mask(minimizers))
            candidates.append(
                np.stack([minimizers[run_starts], run_starts]) + tile_start
            )
        candidates = np.hstack(candidates)
        position, first = candidates[:, run_start_mask(candidates[0])]
        text_idx = np.searchsorted(text_offsets, position, "right") - 1
        last = np.minimum(
            np.append(first, n_windows)[1:] - 1,
            text_offsets[text_idx + 1] - self.length,
        )
        anchors = Anchors(position, np.maximum(first, text_offsets[text_idx]), last)
        return anchors.take(anchors.n_windows() > 0)

    def keys(self, data: np.ndarray, anchors: Anchors) -> np.ndarray:
        padded = np.pad(data, (self.reach, self.length))
        context = sliding_window_view(padded, self.reach + self.length)[
            anchors.position
        ]
        forward_len = (anchors.last + self.length - anchors.position).astype(np.uint8)[
            :, None
        ]
        backward_len = (anchors.position - anchors.first).astype(np.uint8)[:, None]
        byte_idx = np.arange(self.length, dtype=np.uint8)
        forward_bytes = context[:, self.reach :] * (byte_idx < forward_len)
        backward_bytes = context[:, self.reach - 1 :: -1] * (
            byte_idx[: self.reach] < backward_len
        )
        return np.hstack([forward_bytes, backward_bytes, forward_len, backward_len])

    def offsets(self, keys: np.ndarray) -> np.ndarray:
        """Return how many bytes before the anchor each key's last and first windows start."""
        forward_len, backward_len = keys[:, -2:].astype(np.int64).T
        return np.stack([self.length - forward_len, backward_len])


class Suffixes(NamedTuple):
    """Suffix keys, each with its bucket, earliest document and occurrences in that block."""

    keys: np.ndarray
    buckets: np.ndarray
    blocks: np.ndarray
    doc_ids: np.ndarray
    n_uses: np.ndarray
    positions: np.ndarray

    def take(self, indices: np.ndarray) -> "Suffixes":
        occurrences = concat_ranges(
            lengths_to_offsets(self.n_uses)[indices], self.n_uses[indices]
        )
        return Suffixes(
            *(column[indices] for column in self[:-1]), self.positions[occurrences]
        )

    def spans(self, layout: WindowLayout, offsets: np.ndarray) -> np.ndarray:
        """Return the block, start and end of each occurrence.

        `offsets` has the format of `WindowLayout.offsets`. Keys with an offset of -1 are skipped.
        """
        blocks, min_offset, max_offset = np.repeat(
            [self.blocks, *offsets], self.n_uses, axis=1
        )
        endpoints = (
            self.positions - max_offset,
            self.positions + layout.length - min_offset,
        )
        return np.stack([blocks, *endpoints])[:, max_offset >= 0]


_COLUMN_DTYPES = ("u1", "<u2", "<i4", "<i4", "<i8", "<i4", "<i4")


def sort_suffixes(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort suffixes and separate those that exactly duplicate one in an earlier document.

    Returns the sort order of the remaining suffixes, the start of each distinct key in that order,
    and the indices of the duplicates.
    """
    order = np.argsort(as_byte_strings(keys), kind="stable")
    is_new_key = run_start_mask(as_byte_strings(keys)[order])
    min_doc_ids = np.minimum.reduceat(doc_ids[order], np.flatnonzero(is_new_key))
    key_ids = np.cumsum(is_new_key) - 1
    is_duplicate = doc_ids[order] > min_doc_ids[key_ids]
    return (
        order[~is_duplicate],
        np.flatnonzero(run_start_mask(key_ids[~is_duplicate])),
        order[is_duplicate],
    )


def partition_run(
    suffixes: Suffixes, destinations: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    """Partition sorted suffixes into one front-coded, compressed run per destination."""
    order = np.argsort(destinations, kind="stable")
    keys, *metadata, positions = partitioned = suffixes.take(order)
    offsets = lengths_to_offsets(partitioned.n_uses)
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(destinations[order])), len(order)]
    ):
        lcps = compute_lcp_array(keys[start:end]).astype(np.uint16)
        run_metadata = (column[start:end] for column in metadata)
        columns = (
            front_encode(keys[start:end], lcps),
            lcps,
            *run_metadata,
            positions[offsets[start] : offsets[end]],
        )
        buffers = [
            column.astype(dtype).tobytes()
            for column, dtype in zip(columns, _COLUMN_DTYPES)
        ]
        sizes = np.array([len(buffer) for buffer in buffers], "<i4").tobytes()
        yield int(destinations[order[start]]), zstandard.compress(
            b"".join([sizes, *buffers]), 1
        )


def _decode_columns(coded: bytes) -> list[np.ndarray]:
    payload = np.frombuffer(zstandard.decompress(coded), np.uint8)
    sizes = np.frombuffer(payload, "<i4", len(_COLUMN_DTYPES))
    buffers = np.split(payload[sizes.nbytes :], np.cumsum(sizes))
    return [
        np.frombuffer(buffer, dtype) for buffer, dtype in zip(buffers, _COLUMN_DTYPES)
    ]


def _find_partial_repeats(
    layout: WindowLayout, keys: np.ndarray, lcps: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Like `WindowLayout.offsets`, but only for windows that occur in an earlier document.

    `keys` must be sorted. Two windows at the same offset from their anchors are equal if all LCPs
    between their keys extend to the window end, and the keys also match back to the window start.
    """
    backward_bytes = keys[:, layout.length : -2]
    backward_order = np.argsort(as_byte_strings(backward_bytes))
    backward_lcps = compute_lcp_array(backward_bytes[backward_order])
    rank = np.argsort(backward_order)
    min_offset, max_offset = layout.offsets(keys)
    repeat_offsets = np.tile([[layout.length], [-1]], len(keys))
    for offset in range(layout.reach + 1):
        rows = np.flatnonzero((min_offset <= offset) & (offset <= max_offset))
        forward_group = np.cumsum(lcps < layout.length - offset)[rows]
        backward_group = np.cumsum(backward_lcps < offset)[rank[rows]]
        window_ids = np.unique(
            forward_group * (len(keys) + 1) + backward_group, return_inverse=True
        )[1]
        min_doc_ids = np.full(len(rows), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, window_ids, doc_ids[rows])
        repeats = rows[doc_ids[rows] > min_doc_ids[window_ids]]
        repeat_offsets[0, repeats], repeat_offsets[1, repeats] = (
            np.minimum(repeat_offsets[0, repeats], offset),
            offset,
        )
    return repeat_offsets


class MergedRuns:
    """A loser-tree merge of the runs that `partition_run` produced for one destination."""

    def __init__(self, coded: Sequence[bytes], layout: WindowLayout):
        columns = list(zip(*map(_decode_columns, coded)))
        tails, lcps, *other_columns = map(np.concatenate, columns)
        self._windows = layout
        self._suffixes = Suffixes(
            front_decode(tails, lcps, layout.key_width), *other_columns
        )
        run_offsets = lengths_to_offsets([len(run_lcps) for run_lcps in columns[1]])
        self._order, self._lcps = merge_runs(self._suffixes.keys, lcps, run_offsets)

        is_new_key = self._lcps < layout.key_width
        self._firsts = np.flatnonzero(is_new_key)
        self._key = np.empty(len(is_new_key), np.int64)
        self._key[self._order] = np.cumsum(is_new_key) - 1
        self._earliest = np.minimum.reduceat(
            self._suffixes.doc_ids[self._order], self._firsts
        )
        self._is_copy = self._suffixes.doc_ids > self._earliest[self._key]

    def without_copies(self) -> tuple[Suffixes, np.ndarray]:
        """Deduplicate keys at an intermediate merge stage.

        Returns one run of the keys absent from earlier documents, and the spans of the duplicates.
        """
        duplicates = self._suffixes.take(np.flatnonzero(self._is_copy))
        spans = duplicates.spans(self._windows, self._windows.offsets(duplicates.keys))
        return self._suffixes.take(self._order[~self._is_copy[self._order]]), spans

    def repeated_spans(self) -> np.ndarray:
        """Return all spans that occur in an earlier document, at a bucket's final merge stage.

        Every window of a key contains its seed, so the repeated windows together cover every byte
        between the outermost two.
        """
        keys = self._suffixes.keys
        lcps = self._lcps[self._firsts]
        same_seed = lcps >= self._windows.seed
        is_candidate = same_seed | np.append(same_seed[1:], False)
        partial_offsets = np.full((2, len(lcps)), -1)
        partial_offsets[:, is_candidate] = _find_partial_repeats(
            self._windows,
            keys[self._order[self._firsts[is_candidate]]],
            lcps[is_candidate],
            self._earliest[is_candidate],
        )
        offsets = np.where(
            self._is_copy, self._windows.offsets(keys), partial_offsets[:, self._key]
        )
        return self._suffixes.spans(self._windows, offsets)
