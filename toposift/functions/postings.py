"""Build n-gram posting lists for bounded batches of texts inside a task."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes a task buffers before indexing. A larger buffer lets more texts share a posting list.
GATHERED_BYTES = 4 << 20

# Maximum posting list length. Splitting frequent n-grams keeps rows small and lets tasks share them.
LIST_LENGTH = 256


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= GATHERED_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _flatten_code_points(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the code points of all texts as one array, and the source text index of each."""
    utf8_buffer = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")[
        0
    ].as_buffer()
    starts = np.flatnonzero(np.frombuffer(utf8_buffer, np.uint8) >> 6 != 0b10)
    offsets = pa.py_buffer(np.append(starts, len(utf8_buffer)).astype(np.int32))
    text_indices = np.arange(len(texts)).repeat(pc.utf8_length(texts).to_numpy())
    return pa.StringArray.from_buffers(len(starts), offsets, utf8_buffer), text_indices


def _build_posting_lists(
    grams: pa.Array, text_indices: np.ndarray, ids: np.ndarray
) -> pa.RecordBatch:
    encoded = grams.dictionary_encode()
    pair_keys = np.sort(
        encoded.indices.to_numpy().astype(np.int64) * len(ids) + text_indices
    )
    gram_idx, text_idx = np.divmod(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(ids)
    )
    rank = (
        np.arange(len(gram_idx))
        - np.flatnonzero(np.diff(gram_idx, prepend=-1))[gram_idx]
    )
    starts = np.flatnonzero(rank % LIST_LENGTH == 0)
    posting_lists = pa.ListArray.from_arrays(
        np.append(starts, len(gram_idx)).astype(np.int32), ids[text_idx]
    )
    return pa.record_batch(
        {"anchor": encoded.dictionary.take(gram_idx[starts]), "text_id": posting_lists}
    )


def list_by_gram(
    batches: Iterator[pa.RecordBatch], sizes: Sequence[int], marks: str
) -> Iterator[pa.RecordBatch]:
    """Invert (ID, text) batches into rows of an n-gram (`anchor`) and a posting list (`text_id`).

    Trailing trait flags (`marks`) are indexed as unigrams only, never as part of a longer n-gram.
    """
    for batch in _coalesce_batches(batches):
        ids, (code_points, text_indices) = batch[0].to_numpy(), _flatten_code_points(
            batch[1].cast(pa.string())
        )
        is_flag = np.array(pc.is_in(code_points, pa.array(list(marks))))
        for size in (size for size in sizes if size <= len(code_points)):
            num_windows, window_ends = len(code_points) - size + 1, slice(
                size - 1, None
            )
            windows = pc.binary_join_element_wise(
                *[code_points[offset:][:num_windows] for offset in range(size)], ""
            )
            is_gram = (text_indices[:num_windows] == text_indices[window_ends]) & (
                (size == 1) | ~is_flag[window_ends]
            )
            yield _build_posting_lists(
                windows.filter(is_gram), text_indices[window_ends][is_gram], ids
            )
