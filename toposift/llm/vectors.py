"""Shared helpers for embedding DataFrames (`vec_id`, `embedding` and any other columns)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of vector elements that a task converts to a matrix at once.
SLICE_ENTRIES = 1 << 21

_MAX_QUANTISED_MAGNITUDE = float(1 << 62)


def quantise_embedding(scale: int, offset: int = 0) -> Column:
    """Quantise each embedding element to the integer `floor(element * scale) + offset`.

    Elements that are not finite or would overflow 63 bits become null.
    """

    def quantise_element(element: Column) -> Column:
        scaled = element.cast("double") * scale
        return F.when(
            F.abs(scaled) < _MAX_QUANTISED_MAGNITUDE, F.floor(scaled) + offset
        )

    return F.transform("embedding", quantise_element)


def _is_complete() -> Column:
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    is_finite = F.forall(
        "embedding", lambda element: F.abs(element.cast("double")) < float("inf")
    )
    return (F.size("embedding") > 0) & is_finite


def most_common_length(vectors: DataFrame) -> int:
    """Return the most common length of complete vectors (largest on ties), or 0 if there are none."""
    length_counts = (
        vectors.filter(_is_complete())
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    return (
        length_counts.agg(F.max(F.struct("count", "length"))["length"]).first()[0] or 0
    )


def filter_complete_vectors(vectors: DataFrame, length: int) -> DataFrame:
    """Keep rows whose embedding has `length` elements, none of them null, NaN or infinite."""
    return vectors.filter((F.size("embedding") == length) & _is_complete())


def as_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of complete, equal-length vectors to a matrix with one row each."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    return embeddings.flatten().to_numpy().reshape(len(embeddings), -1)


def iter_vector_slices(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices of the batches, small enough to bound a task's memory usage."""
    rows_per_slice = max(SLICE_ENTRIES // max(length, 1), 1)
    for batch in batches:
        for start in range(0, batch.num_rows, rows_per_slice):
            yield batch.slice(start, rows_per_slice)
