"""Fuzzy join on edit distance, without comparing all pairs.

Each reference string is split into segments. `k` edits can affect at most `k` of them, so for some
choice of `k` segments to skip, the rest appears unchanged in the query string, shifted by at most
one position per edit. The hash of that remainder, its signature, is the join key. It covers most
of the string, so names that only share a word such as "district" do not become candidates, and the
number of keys per string is independent of its length.

The segments are also grouped into `k + 1` parts, at least one of which every such choice leaves
intact. A reference string is shuffled once per part, and its dozens of signatures are generated
only after the shuffle, within the destination tile.
"""

import sys
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toposift.operators.tiles import (
    to_code_points,
    iter_matching_indices,
    tiled_join,
    places,
)
from toposift.sources.scratch import materialize

SEGMENTS_PER_PART = 3

# Optional bitmask column. Two strings are paired only if their masks share a set bit.
SCOPE_MASK_COLUMN = "zones"

_HASH_BASE = 0x9E3779B97F4A7C15

# Pickle the helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _enumerate_edit_patterns(
    edits: int, is_typed: bool
) -> dict[tuple[int, int, int], list[tuple]]:
    """Enumerate the combinations of skipped segments, with the shifts of the remaining substrings.

    The result is keyed by the first intact part, that part's shift, and the net change in length.
    """
    edit_patterns = {}
    for skipped in combinations(range(SEGMENTS_PER_PART * (edits + 1)), edits):
        edited_parts = [segment // SEGMENTS_PER_PART for segment in skipped]
        part = min(set(range(edits + 1)).difference(edited_parts))
        for length_deltas in product((-1, 0, 1) if is_typed else (0,), repeat=edits):
            shifts = list(accumulate(length_deltas, initial=0))
            shift = shifts[sum(edited_part < part for edited_part in edited_parts)]
            edit_patterns.setdefault((part, shift, shifts[-1]), []).append(
                (skipped, shifts)
            )
    return edit_patterns


def _compute_signatures(
    batch: pa.RecordBatch, edits: int, is_typed: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each string's remaining segments per edit pattern; return the hashes and row indices."""
    code_points, lengths = to_code_points(batch["text"])
    powers = np.cumprod(np.full(lengths.max(initial=0), _HASH_BASE, np.uint64))
    prefix_sums = np.append(
        np.uint64(0), np.cumsum(code_points * powers[places(lengths)[1]])
    )
    offsets = np.cumsum(lengths) - lengths
    num_segments = SEGMENTS_PER_PART * (edits + 1)
    part, shift, length_delta = (
        batch[name].to_numpy() for name in ("part", "shift", "growth")
    )
    signatures, row_indices = [], []
    for key, edit_patterns in _enumerate_edit_patterns(edits, is_typed).items():
        indices = np.flatnonzero(
            (part == key[0]) & (shift == key[1]) & (length_delta == key[2])
        )
        offset = offsets[indices]
        length = lengths[indices]
        boundaries = (
            np.arange(num_segments + 1)[:, None] * (length - key[2]) // num_segments
        )
        for skipped, shifts in edit_patterns:
            signature = (boundaries[-1] << 32).astype(np.uint64) + np.uint64(
                abs(hash(skipped))
            )
            starts = [0, *(segment + 1 for segment in skipped)]
            for start, end, span_shift in zip(starts, [*skipped, num_segments], shifts):
                start_sum, end_sum = prefix_sums[
                    offset + (boundaries[[start, end]] + span_shift).clip(0, length)
                ]
                signature += (end_sum - start_sum) * np.uint64(
                    pow(_HASH_BASE, -span_shift, 1 << 64)
                )
            signatures.append(signature)
            row_indices.append(indices)
    return np.concatenate(signatures), np.concatenate(row_indices)


def _match_tile(tile: pa.RecordBatch, edits: int) -> Iterator[pa.RecordBatch]:
    queries = tile.filter(tile["is_left"])
    references = tile.filter(pc.invert(tile["is_left"]))
    if not (len(queries) and len(references)):
        return
    query_signatures, query_indices = _compute_signatures(queries, edits, is_typed=True)
    reference_signatures, reference_indices = _compute_signatures(
        references, edits, is_typed=False
    )
    for left, right in iter_matching_indices(query_signatures, reference_signatures):
        left = query_indices[left]
        right = reference_indices[right]
        in_scope = (
            queries[SCOPE_MASK_COLUMN].to_numpy()[left]
            & references[SCOPE_MASK_COLUMN].to_numpy()[right]
            != 0
        )
        left, right = np.divmod(
            np.unique((left * len(references) + right)[in_scope]), len(references)
        )
        yield pa.record_batch(
            {"one": queries["text"].take(left), "other": references["text"].take(right)}
        )


def _explode_parts(texts: DataFrame, edits: int, is_typed: bool) -> DataFrame:
    texts = texts.withColumnRenamed(texts.columns[0], "text").dropna()
    if SCOPE_MASK_COLUMN not in texts.columns:
        texts = materialize(texts.distinct(), "texts").withColumn(
            SCOPE_MASK_COLUMN, F.lit(-1)
        )
    structs_sql = ", ".join(
        f"struct{key}" for key in _enumerate_edit_patterns(edits, is_typed)
    )
    exploded = texts.selectExpr(
        "text",
        SCOPE_MASK_COLUMN,
        f"inline(array({structs_sql})) AS (part, shift, growth)",
    )
    return exploded.filter("length(text) >= growth")


def edit_distance_join(
    queries: DataFrame, references: DataFrame, edits: int
) -> DataFrame:
    """Return all pairs of query and reference strings within a Levenshtein distance of `edits`.

    Each side is either a single string column, or distinct strings plus `SCOPE_MASK_COLUMN`. The
    two string columns must have different names. An edit inserts, deletes or substitutes one code
    point. The result contains both strings and their distance as `edits`.
    """
    reference_length = "(length(text) - growth)"
    start, end = (
        f"int({reference_length} * {part} DIV {edits + 1})"
        for part in ("part", "(part + 1)")
    )
    blocking_key = F.expr(
        f"xxhash64({reference_length}, part, substr(text, 1 + {start} + shift, {end} - {start}))"
    )
    sides = _explode_parts(queries, edits, True), _explode_parts(
        references, edits, False
    )
    candidates = tiled_join(
        *sides,
        blocking_key,
        partial(_match_tile, edits=edits),
        "one string, other string",
    )
    matches = candidates.withColumn(
        "edits", F.levenshtein("one", "other", edits)
    ).filter("edits >= 0")
    return matches.distinct().toDF(queries.columns[0], references.columns[0], "edits")
