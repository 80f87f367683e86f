"""Deduplication of streaming DataFrames."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def once_each(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream by `id_column`, keeping the first row per ID across all micro-batches.

    Streaming `dropDuplicates` shuffles all duplicates of a row to the same task, so rows are first
    deduplicated locally to limit skew. A hot key then shuffles only one row per Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_column], return_index=True)
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_column]
    )
