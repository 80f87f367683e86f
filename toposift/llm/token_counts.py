"""Count tokens under a unigram model, using dynamic programming over a trie of pre-tokens.

The best segmentation of a prefix does not depend on what follows it. The distinct pre-tokens of a
batch are therefore inserted into a trie, each node's forward score is computed once, and a
pre-token's count is read from its terminal node. No shuffle is required.
"""

import math
from collections.abc import Iterator, Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from toposift.llm.batches import (
    lengths_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    concat_ranges,
    row_sums,
    run_start_mask,
    slice_text_batches,
)
from toposift.llm.documents import select_texts

# Bytes of text processed per trie.
TRIE_BYTES = 4 << 20

# Penalty in nats for an out-of-vocabulary byte, relative to the rarest piece.
FALLBACK_PENALTY = 10.0

# Costs are quantized to integers so that sums and tie comparisons are exact.
UNITS_PER_NAT = 10_000

_ROOT_STATE = 0

# With this few active pre-tokens, plain Python loops are faster than a vectorized trie level.
_LOW_BRANCHING_THRESHOLD = 16


def load_sentencepiece_scores(path: str) -> dict[bytes, float]:
    """Load each piece's log probability from a SentencePiece model, decoding space markers.

    Unigram models store log probabilities directly. BPE models store only ranks, which are
    converted to probabilities using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_unknown,
        model.is_control,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        i
        for i in range(len(model))
        if not any(is_special(i) for is_special in special_checks)
    ]
    scores = model.get_score(ids)
    if all(score.is_integer() for score in scores):
        total = sum(1 / rank for rank in range(1, len(ids) + 1))
        scores = [-math.log(rank * total) for rank in range(1, len(ids) + 1)]
    pieces = (piece.replace("▁", " ").encode() for piece in model.id_to_piece(ids))
    return dict(zip(pieces, scores))


class UnigramModel:
    """A unigram vocabulary and its log probabilities, stored as an automaton over piece prefixes.

    A score is a complex number with the cost as its real part and the token count as its imaginary
    part. NumPy compares real parts first, so ties in likelihood go to the shortest segmentation.
    """

    def __init__(self, log_probabilities: Mapping[bytes, float]):
        fallback = min(log_probabilities.values(), default=0.0) - FALLBACK_PENALTY
        pieces = {bytes([byte]): fallback for byte in range(256)} | dict(
            log_probabilities
        )
        prefixes = {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        states = {prefix: state for state, prefix in enumerate(sorted_prefixes)}
        self._edges = np.array(
            [states[prefix[:-1]] * 256 + prefix[-1] for prefix in sorted_prefixes[1:]]
        )
        self._scores = np.full(len(states), np.inf, complex)
        for piece, log_probability in pieces.items():
            self._scores[states[piece]] = round(-log_probability * UNITS_PER_NAT) + 1j
        self._never_joined = np.ones(1 << 16, bool)
        self._never_joined[
            [int.from_bytes(p[-2:]) for p in sorted_prefixes if len(p) > 1]
        ] = False

    def pre_tokens(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return pre-token offsets, splitting between bytes that are never adjacent in a piece.

        No piece can span such a split, so the segmentation is unaffected.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._never_joined[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _advance(
        self, states: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the states with a transition on their byte, and their next states."""
        edge_keys = states * 256 + next_bytes
        next_states = np.searchsorted(self._edges, edge_keys, "right")
        has_transition = self._edges[next_states - 1] == edge_keys
        return has_transition, next_states[has_transition]

    @cached_property
    def _steps(self) -> dict[int, tuple[int, float]]:
        return dict(
            zip(self._edges.tolist(), enumerate(self._scores.real[1:].tolist(), 1))
        )

    def _follow_branch(
        self, suffix: bytes, states: np.ndarray, start_scores: np.ndarray
    ) -> complex:
        """Return a pre-token's final score by extending its partial matches over `suffix`."""
        matches = list(
            zip(states.tolist(), start_scores.real.tolist(), start_scores.imag.tolist())
        )
        for byte in suffix:
            best, extended = (math.inf, 0), []
            for state, cost, n_tokens in matches:
                if transition := self._steps.get(state * 256 + byte):
                    best = min(best, (cost + transition[1], n_tokens + 1))
                    extended.append((transition[0], cost, n_tokens))
            matches = [*extended, (_ROOT_STATE, *best)]
        return complex(*best)

    def terminal_scores(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the best score of each distinct pre-token, building the trie level by level.

        Each node has a list of partial piece matches, each with its automaton state and the forward
        score at its start.
        """
        data, offsets = flatten_bytes(pre_tokens)
        scores = np.empty(len(pre_tokens), complex)
        active = pc.sort_indices(pre_tokens).to_numpy().astype(np.int64)
        nodes, depth = np.zeros(len(active), np.int64), 0
        match_offsets = np.array([0, 1])
        states = np.array([_ROOT_STATE])
        start_scores = np.zeros(1, complex)
        while len(active) > _LOW_BRANCHING_THRESHOLD:
            edges = nodes * 256 + data[offsets[active] + depth]
            is_new_node = run_start_mask(edges)
            nodes = np.cumsum(is_new_node) - 1
            parents, next_bytes = np.divmod(edges[is_new_node], 256)

            n_matches = np.diff(match_offsets)[parents]
            match_idx = concat_ranges(match_offsets[parents], n_matches)
            has_transition, states = self._advance(
                states[match_idx], np.repeat(next_bytes, n_matches)
            )
            start_scores = start_scores[match_idx[has_transition]]
            match_offsets = lengths_to_offsets(has_transition)[
                lengths_to_offsets(n_matches)
            ]
            forward_scores = np.minimum.reduceat(
                start_scores + self._scores[states], match_offsets[:-1]
            )

            states = np.insert(states, match_offsets[1:], _ROOT_STATE)
            start_scores = np.insert(start_scores, match_offsets[1:], forward_scores)
            match_offsets += np.arange(len(match_offsets))

            depth += 1
            is_terminal = offsets[active] + depth == offsets[active + 1]
            scores[active[is_terminal]] = forward_scores[nodes[is_terminal]]
            active = active[~is_terminal]
            nodes = nodes[~is_terminal]

        for idx, match_slice in zip(
            active, map(slice, match_offsets[nodes], match_offsets[nodes + 1])
        ):
            suffix = data[offsets[idx] + depth : offsets[idx + 1]].tobytes()
            scores[idx] = self._follow_branch(
                suffix, states[match_slice], start_scores[match_slice]
            )
        return scores


def count_tokens(
    docs: DataFrame, model: UnigramModel, leading_space: bool = True
) -> DataFrame:
    """Count the tokens in the most likely segmentation of each full text.

    With `leading_space`, a space is prepended so that the first word is tokenized like the others;
    no other normalisation is applied. Returns `doc_id`, `n_tokens`, `n_pre_tokens` and the
    segmentation's `log_probability`. Each input row produces one output row, regardless of its id.
    Null and empty texts have no tokens, and other columns are ignored.
    """

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in slice_text_batches(batches, TRIE_BYTES):
            data, text_offsets = flatten_bytes(chunk["text"])
            split_points = model.pre_tokens(data, text_offsets)
            pre_tokens = unflatten_bytes(data, split_points).dictionary_encode()
            scores = model.terminal_scores(pre_tokens.dictionary)
            indices = pre_tokens.indices.to_numpy()
            row_offsets = np.searchsorted(split_points, text_offsets)
            costs = row_sums(scores.real.astype(np.int64)[indices], row_offsets)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": row_sums(
                        scores.imag.astype(np.int64)[indices], row_offsets
                    ),
                    "n_pre_tokens": np.diff(row_offsets),
                    "log_probability": -costs / UNITS_PER_NAT,
                }
            )

    docs = select_texts(docs)
    if leading_space:
        prefixed_text = F.when(
            F.col("text") != "", F.concat(F.lit(" "), "text")
        ).otherwise("")
        docs = docs.withColumn("text", prefixed_text)
    schema = (
        "doc_id bigint, n_tokens bigint, n_pre_tokens bigint, log_probability double"
    )
    return docs.mapInArrow(count_batch_tokens, schema)
