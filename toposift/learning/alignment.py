"""Vectorized alignment of the symbols in names with the letters of their Latin spellings.

Each alignment of a pair is a path through a lattice. A node records how many symbols and letters
have been consumed, and an edge maps the next symbol to the next letters (a "reading"). The maximum
reading length depends on the pair's letters-per-symbol ratio, so every pair can be aligned.
"""

from collections.abc import Iterator
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LATIN_ALPHABET_SIZE = 26

# Probability mass reserved for unseen readings.
UNSEEN_READING_WEIGHT = 0.05

# An unseen reading's probability decays by this factor for each letter by which its length differs
# from the pair's letters-per-symbol ratio, and once more if it is empty.
LENGTH_DECAY = 0.4

# The maximum reading length is twice the letters-per-symbol ratio plus DRIFT. An alignment may
# deviate from the diagonal by that length plus DRIFT, which keeps the cost linear for long names.
DRIFT = 2

# Leaving the diagonal by one letter and returning costs LENGTH_DECAY twice, so a path that deviates
# by more than this weighs less than the rounding error of a diagonal path. This caps the maximum
# reading length's contribution to the band; otherwise a short name paired with a long description
# would need memory cubic in the number of letters.
MAX_BAND_WIDTH = 22

# Approximate size limit (edges plus the letters they consume) for a lattice shared by many pairs.
_LATTICE_SIZE = 2_000_000
_LATTICES_PER_BATCH = 8


class _Lattice(NamedTuple):
    """Lattice edges sorted by symbol position, plus each pair's initial and final node."""

    pair: np.ndarray
    place: np.ndarray
    start: np.ndarray
    end: np.ndarray
    source: np.ndarray
    target: np.ndarray
    origin: np.ndarray
    goal: np.ndarray


def _expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate integer ranges, returning each element's range index and value."""
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts + counts - np.cumsum(counts))[range_idx],
    )


def _split_by_lattice_size(sizes: np.ndarray) -> list[slice]:
    """Split items into consecutive slices with a total size of roughly `_LATTICE_SIZE` each."""
    starts = np.unique(np.cumsum(sizes) // _LATTICE_SIZE, return_index=True)[1]
    return [slice(*bounds) for bounds in pairwise([*starts, len(sizes)])]


def _pair_lengths(pairs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    n_symbols = pairs["symbols"].value_lengths()
    n_letters = pc.utf8_length(pairs["latin_key"])
    return n_symbols.to_numpy().astype(np.int64), n_letters.to_numpy().astype(np.int64)


def _alignment_limits(
    n_symbols: np.ndarray, n_letters: np.ndarray, drift: int
) -> np.ndarray:
    """Return each pair's maximum reading length and maximum deviation from the diagonal."""
    max_length = np.ceil(2 * n_letters / n_symbols).astype(np.int64) + drift
    return np.stack([max_length, np.minimum(max_length, MAX_BAND_WIDTH) + drift])


def _build_lattice(
    n_symbols: np.ndarray, n_letters: np.ndarray, drift: int
) -> _Lattice:
    pair, position = _expand_ranges(np.zeros_like(n_symbols), n_symbols + 1)
    is_first = position == 0
    is_last = position == n_symbols[pair]
    max_length, band_width = _alignment_limits(n_symbols, n_letters, drift)[:, pair]
    diagonal = position * n_letters[pair] // n_symbols[pair]
    slack = band_width * ~(is_first | is_last)
    low = np.maximum(diagonal - slack, 0)
    high = np.minimum(diagonal + slack, n_letters[pair])
    base = np.cumsum(high - low + 1) - high - 1

    layers = np.flatnonzero(~is_last)[np.argsort(position[~is_last], kind="stable")]
    range_idx, start = _expand_ranges(low[layers], (high - low + 1)[layers])
    layer = layers[range_idx]
    min_end = np.maximum(start, low[layer + 1])
    max_end = np.minimum(start + max_length[layer], high[layer + 1])
    range_idx, end = _expand_ranges(min_end, np.maximum(max_end - min_end + 1, 0))
    layer, start = layer[range_idx], start[range_idx]
    nodes = (
        base[layer] + start,
        base[layer + 1] + end,
        base[is_first],
        (base + high)[is_last],
    )
    return _Lattice(pair[layer], position[layer], start, end, *nodes)


def _step_letters(latin_keys: pa.Array, lattice: _Lattice) -> pa.DictionaryArray:
    """Return the letters consumed by each lattice edge."""
    data = np.frombuffer("".join(latin_keys.to_pylist()).encode(), np.uint8)
    char_starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    pair_offsets = np.append(0, np.cumsum(pc.utf8_length(latin_keys)))[lattice.pair]
    starts = char_starts[pair_offsets + lattice.start]
    ends = char_starts[pair_offsets + lattice.end]
    sizes = ends - starts
    letter_bytes = np.concatenate(
        [
            data[_expand_ranges(starts[chunk], sizes[chunk])[1]]
            for chunk in _split_by_lattice_size(sizes)
        ]
    )
    buffers = map(pa.py_buffer, (np.append(0, np.cumsum(sizes)), letter_bytes))
    return pa.LargeStringArray.from_buffers(len(starts), *buffers).dictionary_encode()


def _forward_backward(
    lattice: _Lattice, log_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total log weight of paths into (alpha) and out of (beta) each node."""
    alpha, beta = np.full((2, lattice.goal[-1] + 1), -np.inf)
    alpha[lattice.origin] = beta[lattice.goal] = 0
    layers = [
        slice(*bounds)
        for bounds in pairwise([0, *np.cumsum(np.bincount(lattice.place))])
    ]
    for edges in layers:
        np.logaddexp.at(
            alpha,
            lattice.target[edges],
            alpha[lattice.source[edges]] + log_weights[edges],
        )
    for edges in reversed(layers):
        np.logaddexp.at(
            beta,
            lattice.source[edges],
            beta[lattice.target[edges]] + log_weights[edges],
        )
    return alpha, beta


def _align(pairs: pa.RecordBatch, model: pa.Table, drift: int) -> pa.Table:
    n_symbols, n_letters = _pair_lengths(pairs)
    lattice = _build_lattice(n_symbols, n_letters, drift)

    symbols = pairs["symbols"].flatten().dictionary_encode()
    symbol_offsets = np.cumsum(n_symbols) - n_symbols
    symbol_ids = symbols.indices.to_numpy()[
        symbol_offsets[lattice.pair] + lattice.place
    ]
    letters = _step_letters(pairs["latin_key"], lattice)
    encoded = pa.array(
        symbol_ids.astype(np.int64) << 32 | letters.indices.to_numpy()
    ).dictionary_encode()
    reading_ids = encoded.indices.to_numpy()
    codes = encoded.dictionary.to_numpy()
    readings = pa.table(
        {
            "symbol": symbols.dictionary.take(codes >> 32),
            "letters": letters.dictionary.take(codes & 0xFFFFFFFF).cast(pa.string()),
        }
    )
    indexed = readings.append_column("number", pa.array(np.arange(len(codes))))
    matched = indexed.join(
        model, ["symbol", "letters"], join_type="inner", use_threads=False
    )
    log_learned = np.full(len(codes), -np.inf)
    log_learned[matched["number"]] = np.log(
        (1 - UNSEEN_READING_WEIGHT) * matched["probability"].to_numpy()
    )

    length = lattice.end - lattice.start
    length_penalty = np.abs(length - (n_letters / n_symbols)[lattice.pair]) + (
        length == 0
    )
    log_unseen = np.log(
        UNSEEN_READING_WEIGHT * (1 - LENGTH_DECAY)
    ) + length_penalty * np.log(LENGTH_DECAY)
    log_weights = np.logaddexp(
        log_learned[reading_ids] + length * np.log(LATIN_ALPHABET_SIZE), log_unseen
    )

    alpha, beta = _forward_backward(lattice, log_weights)
    log_odds = alpha[lattice.goal]
    pair_weights = pairs["weight"].to_numpy() * (
        (1 + np.tanh(log_odds / 2)) / 2 if len(model) else 1
    )
    posteriors = np.exp(
        alpha[lattice.source]
        + log_weights
        + beta[lattice.target]
        - log_odds[lattice.pair]
    )
    return readings.append_column(
        "expected", [np.bincount(reading_ids, posteriors * pair_weights[lattice.pair])]
    )


def expected_reading_counts(
    pairs: pa.RecordBatch, model: pa.Table, drift: int = DRIFT
) -> Iterator[pa.RecordBatch]:
    """Yield the `expected` count of each (`symbol`, `letters`) reading over all alignments.

    Each pair needs a non-empty `symbols` array, a `latin_key` and a `weight`. `model` holds the
    `probability` of each learned reading. Once it is non-empty, pairs that it explains worse than
    chance are down-weighted, since they are translations or other names, not transliterations.
    """
    n_symbols, n_letters = _pair_lengths(pairs)
    max_length, band_width = _alignment_limits(n_symbols, n_letters, drift)
    sizes = (
        (n_symbols + n_letters)
        * (2 * band_width + 1)
        * (np.minimum(max_length, 2 * band_width) + 1)
    )
    aligned = (
        _align(pairs[chunk], model, drift) for chunk in _split_by_lattice_size(sizes)
    )
    while tables := list(islice(aligned, _LATTICES_PER_BATCH)):
        grouped = pa.concat_tables(tables).group_by(
            ["symbol", "letters"], use_threads=False
        )
        sums = grouped.aggregate([("expected", "sum")])
        yield from sums.rename_columns({"expected_sum": "expected"}).to_batches()
