"""Task-local helpers for word shingling, MinHash and pairwise comparison of small groups of sets."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from toposift.llm.batches import (
    lengths_to_offsets,
    combine_hashes,
    offsets_to_row_indices,
    run_start_mask,
    word_hashes,
)

NUM_MINHASHES = 128

_MULTIPLIERS = (
    np.random.default_rng(0).integers(1 << 32, size=(NUM_MINHASHES, 1), dtype=np.uint32)
    | 1
)
_TILE_SIZE = 2048

# Shingles found in at most this many sets are counted pairwise; the rest use matrix multiplication.
_RARE_SHINGLE_THRESHOLD = 16


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one word but fewer than `shingle_size` produces a single shingle.
    """
    words, offsets = word_hashes(texts, pc.ascii_lower)
    for start, end in pairwise(offsets.tolist()):
        n_shingles = max(end - start - shingle_size + 1, 1) if end > start else 0
        hashes = np.zeros(n_shingles, np.uint64)
        for offset in range(start, min(start + shingle_size, end)):
            hashes = combine_hashes(hashes, words[offset : offset + n_shingles])
        hashes.sort()
        yield hashes[run_start_mask(hashes)]


def compute_minhash_tokens(shingles: np.ndarray) -> np.ndarray:
    """Return the minimum shingle under each of `NUM_MINHASHES` pseudo-random permutations."""
    tokens = np.zeros(NUM_MINHASHES, np.uint64)
    min_ranks = np.full(NUM_MINHASHES, 1 << 32)
    for start in range(0, len(shingles), _TILE_SIZE):
        tile = shingles[start : start + _TILE_SIZE]
        candidates = tile[(_MULTIPLIERS * tile.astype(np.uint32)).argmin(axis=1)]
        ranks = _MULTIPLIERS[:, 0] * candidates.astype(np.uint32)
        tokens = np.where(ranks < min_ranks, candidates, tokens)
        min_ranks = np.minimum(ranks, min_ranks)
    return tokens


def match_sketches(sketches: np.ndarray, min_matches: int) -> np.ndarray:
    """Return a boolean matrix of the sketch pairs that agree in at least `min_matches` positions."""
    chunk_size = max(_TILE_SIZE * 16 // len(sketches), 1)
    match_masks = (
        sketches[i : i + chunk_size, None] == sketches
        for i in range(0, len(sketches), chunk_size)
    )
    counts = [mask.view(np.uint8).sum(axis=2, dtype=np.uint8) for mask in match_masks]
    return np.vstack(counts) >= min_matches


def _intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. The diagonal is not meaningful."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    set_ids = offsets_to_row_indices(
        lengths_to_offsets([len(members) for members in sets])
    )[order]
    shingle_ids = np.cumsum(run_start_mask(shingles[order])) - 1
    is_rare = np.bincount(shingle_ids)[shingle_ids] <= _RARE_SHINGLE_THRESHOLD

    counts = np.zeros((len(sets), len(sets)), np.int64)
    entries = np.flatnonzero(is_rare)
    padded_ids = np.append(shingle_ids, -1)
    for distance in range(1, min(_RARE_SHINGLE_THRESHOLD, len(sets))):
        entries = entries[padded_ids[entries + distance] == shingle_ids[entries]]
        np.add.at(
            counts.ravel(),
            set_ids[entries] * len(sets) + set_ids[entries + distance],
            1,
        )
    counts += counts.T

    set_ids = set_ids[~is_rare]
    columns = np.cumsum(run_start_mask(shingle_ids[~is_rare])) - 1
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(columns // _TILE_SIZE)), len(columns)]
    ):
        incidence = np.zeros((len(sets), columns[end - 1] % _TILE_SIZE + 1), np.float32)
        incidence[set_ids[start:end], columns[start:end] % _TILE_SIZE] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts


def match_by_jaccard(sets: Sequence[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Return a boolean matrix of the set pairs whose Jaccard similarity is at least `threshold`.

    The diagonal is not meaningful.
    """
    intersection = _intersection_sizes(sets)
    sizes = np.array([len(members) for members in sets])
    union = sizes[:, None] + sizes - intersection
    return intersection * threshold.denominator >= union * threshold.numerator


def iter_component_masks(adjacency: np.ndarray) -> Iterator[np.ndarray]:
    """Yield a mask for each connected component of two or more nodes in a symmetric adjacency matrix."""
    np.fill_diagonal(adjacency, False)
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        component = frontier = adjacency[unvisited.argmax()]
        while (frontier := adjacency[frontier].any(axis=0) & ~component).any():
            component = component | frontier
        unvisited &= ~component
        yield component
