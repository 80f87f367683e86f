"""Deduplicate passages by hashing sliding windows of consecutive sentences."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toposift.llm.batches import (
    IS_WHITE_SPACE,
    lengths_to_offsets,
    byte_lookup_table,
    interval_mask,
    unflatten_bytes,
    flatten_bytes,
    row_sums,
    slice_text_batches,
)
from toposift.llm.documents import with_join_hint, select_unique_texts
from toposift.sources.scratch import materialize

# Batch size for the map-side combine: duplicates within a batch are found before the shuffle.
COMBINE_BYTES = 8 << 20

_IS_SENTENCE_END = byte_lookup_table(b".!?")
_IS_CLAUSE_END = byte_lookup_table(b",;:")
_IS_CLOSING_MARK = byte_lookup_table(b"\"')]")
# These terminators end a sentence even without trailing whitespace. Each is three bytes in UTF-8.
_MULTIBYTE_TERMINATORS = [int.from_bytes(mark.encode()) for mark in "。！？।"]
_WORDS_PER_SPLIT = 7


@dataclass(frozen=True)
class SpanRule:
    """Settings for splitting text into sentences and grouping them into spans.

    A span is a window of `sentences` consecutive sentences, extended as needed to reach
    `min_bytes`. Fewer sentences also form a span once they reach `long_bytes`; otherwise a passage
    of one or two long sentences could never be detected.

    A sentence ends at a line break, or at a word ending in `.`, `!` or `?`, optionally followed by
    one closing quote or bracket. Only in texts with no such terminator, lines longer than
    `run_on_bytes` are split into clauses, and clauses still over that limit are split at
    content-defined word boundaries. Whitespace is excluded from lengths and comparisons.
    """

    sentences: int = 3
    min_bytes: int = 0
    run_on_bytes: int = 80
    long_bytes: int = 160


DEFAULT_RULE = SpanRule()


def _find_multibyte_terminator_ends(data: np.ndarray) -> np.ndarray:
    lead_positions = np.flatnonzero(data >= 0xE0)
    codes = sum(
        data[lead_positions + offset].astype(np.int32) << 16 - 8 * offset
        for offset in range(3)
    )
    return lead_positions[np.isin(codes, _MULTIBYTE_TERMINATORS)] + 3


def _words(
    non_whitespace: np.ndarray, breaks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of non-whitespace runs, also splitting at `breaks`."""
    inside_word = np.zeros(len(non_whitespace) + 1, bool)
    inside_word[1:-1] = non_whitespace[:-1] & non_whitespace[1:]
    inside_word[breaks] = False
    return (
        np.flatnonzero(non_whitespace & ~inside_word[:-1]),
        np.flatnonzero(non_whitespace & ~inside_word[1:]) + 1,
    )


def _split_sentences(
    data: np.ndarray, non_whitespace: np.ndarray, offsets: np.ndarray, run_on_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sentence starts in `data` and the sentence offsets with whitespace stripped."""
    multibyte_ends = _find_multibyte_terminator_ends(data)
    breaks = np.concatenate(
        [offsets, multibyte_ends, np.flatnonzero(data == ord("\n"))]
    )
    starts, ends = _words(non_whitespace, breaks)
    last_byte = data[ends - 1]
    stripped_offsets = lengths_to_offsets(ends - starts)
    second_last_byte = data[np.maximum(ends - 2, starts)]
    is_boundary = np.append(
        True,
        _IS_SENTENCE_END[
            np.where(_IS_CLOSING_MARK[last_byte], second_last_byte, last_byte)
        ],
    )
    is_boundary[np.searchsorted(starts, multibyte_ends)] = True
    doc_word_offsets = np.searchsorted(starts, offsets)
    lacks_terminator = np.repeat(
        row_sums(is_boundary[1:], doc_word_offsets) == 0, np.diff(doc_word_offsets)
    )
    is_boundary[np.searchsorted(starts, breaks)] = True
    is_hash_split = (
        ends - starts + last_byte + second_last_byte
    ) % _WORDS_PER_SPLIT == 0
    for fallback_split in (_IS_CLAUSE_END[last_byte], is_hash_split):
        first_words = np.flatnonzero(is_boundary)
        is_too_long = np.diff(stripped_offsets[first_words]) > run_on_bytes
        is_boundary[1:] |= (
            fallback_split
            & lacks_terminator
            & np.repeat(is_too_long, np.diff(first_words))
        )
    return starts[is_boundary[:-1]], stripped_offsets[is_boundary]


def _hash_spans(docs: pa.RecordBatch, rule: SpanRule) -> pa.RecordBatch:
    """Return each span's byte range, 96-bit hash, and whether it was `seen` earlier in the batch."""
    docs = docs.sort_by("doc_id")
    data, offsets = flatten_bytes(docs["text"])
    non_whitespace = ~IS_WHITE_SPACE[data]
    starts, stripped_offsets = _split_sentences(
        data, non_whitespace, offsets, rule.run_on_bytes
    )
    doc_idx = np.searchsorted(offsets, starts, "right") - 1
    min_end, long_end = np.searchsorted(
        stripped_offsets, stripped_offsets[:-1] + [[rule.min_bytes], [rule.long_bytes]]
    )
    default_end = np.maximum(np.arange(len(starts)) + rule.sentences, min_end)
    end_idx = np.column_stack(
        [np.where(long_end < default_end, long_end, len(stripped_offsets)), default_end]
    )
    start_idx, span_kind = np.nonzero(
        end_idx <= np.searchsorted(starts, offsets)[doc_idx + 1, None]
    )
    end_idx = end_idx[start_idx, span_kind]
    doc_idx = doc_idx[start_idx]

    content = data[non_whitespace].tobytes()
    byte_ranges = zip(
        stripped_offsets[start_idx].tolist(), stripped_offsets[end_idx].tolist()
    )
    digests = b"".join(
        [xxhash.xxh3_128_digest(content[start:end]) for start, end in byte_ranges]
    )
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    seen = np.ones(len(start_idx), bool)
    seen[np.unique(np.frombuffer(digests, "S16"), return_index=True)[1]] = False
    ends = np.minimum(np.append(starts, len(data))[end_idx], offsets[doc_idx + 1])
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "start": (starts[start_idx] - offsets[doc_idx]).astype(np.int32),
            "end": (ends - offsets[doc_idx]).astype(np.int32),
            "high": high,
            "low": low.astype(np.int32),
            "seen": seen,
        }
    )


def _find_repeated_spans(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return all but the first occurrence of each span, ranked by document id and then position."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, COMBINE_BYTES, max_rows=COMBINE_BYTES):
            yield _hash_spans(batch, rule)

    schema = "doc_id bigint, start int, end int, high bigint, low int, seen boolean"
    # Salt known duplicates to avoid skew: a hot key's window receives only one row per batch.
    salt = F.when(F.col("seen"), F.hash("doc_id", "start"))
    min_doc_id = F.min("doc_id").over(Window.partitionBy("high", "low", salt))
    spans = docs.mapInArrow(hash_batches, schema).withColumn("earliest", min_doc_id)
    return spans.filter("seen OR doc_id > earliest").select("doc_id", "start", "end")


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        n_spans = (
            batch["spans"].value_lengths().fill_null(0).to_numpy().astype(np.int64)
        )
        doc_starts = np.repeat(offsets[:-1], n_spans)
        starts, ends = (
            field.to_numpy() + doc_starts
            for field in batch["spans"].flatten().flatten()
        )
        keep_mask = ~interval_mask(starts, ends, len(data))
        n_kept = row_sums(keep_mask, offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": unflatten_bytes(
                    data[keep_mask], lengths_to_offsets(n_kept)
                ).cast(pa.string()),
                "n_removed": np.diff(offsets) - n_kept,
                "n_repeated_spans": n_spans,
            }
        )


def remove_repeated_sentences(
    docs: DataFrame, rule: SpanRule = DEFAULT_RULE
) -> DataFrame:
    """Remove sentence spans that occur earlier in the same document or in one with a smaller id.

    Duplicates are detected on the original texts, and each sentence is removed with its trailing
    whitespace. Returns one row per document with `doc_id`, the remaining `text`, `n_removed` (in
    bytes) and `n_repeated_spans`. Null texts are treated as empty, and texts too short to form a
    span are unchanged. A very long text needs about twenty times its size in task memory. Null and
    duplicate ids are handled by `deduplicate_by_id`, other columns are ignored, and empty input
    returns no rows.
    """
    docs = select_unique_texts(docs)
    duplicates = materialize(_find_repeated_spans(docs, rule), "repeats")
    spans = duplicates.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    docs_with_spans = docs.join(
        with_join_hint(spans, duplicates.count()), "doc_id", "left"
    )
    schema = "doc_id bigint, text string, n_removed bigint, n_repeated_spans bigint"
    return docs_with_spans.mapInArrow(_remove_spans, schema)
