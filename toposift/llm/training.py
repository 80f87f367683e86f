"""Sampling of labelled documents for classifier training."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toposift.llm.batches import interval_mask, slice_text_batches
from toposift.llm.documents import deduplicate_by_id, select_texts
from toposift.llm.shingles import compute_minhash_tokens, compute_shingle_sets
from toposift.operators.joins import skew_join, spread, with_group_size
from toposift.sources.scratch import materialize

# A text is a near-duplicate of an earlier one if at least this fraction of its words is in shared passages.
COPY_OVERLAP_THRESHOLD = 0.8
PASSAGE_WORDS = 5

# Number of MinHash tokens per text. Each text is compared with the earlier text sharing the most tokens.
_NUM_MINHASH_TOKENS = 6


def assign_fold(n_folds: int) -> Column:
    """Return a document's fold: the CRC-32 of its decimal id, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _with_minhash_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        shingle_sets = compute_shingle_sets(batch["text"], PASSAGE_WORDS)
        tokens = [
            compute_minhash_tokens(shingles)[:_NUM_MINHASH_TOKENS].view(np.int64)
            for shingles in shingle_sets
        ]
        yield batch.append_column("tokens", pa.array(tokens))


def _iter_passages(words: list[str]) -> Iterator[tuple[str, ...]]:
    return zip(*(words[offset:] for offset in range(min(PASSAGE_WORDS, len(words)))))


def _extract_novel_text(text: str, earlier: str | None) -> tuple[str | None, float]:
    """Return the novel words and their smoothed fraction for a near-duplicate, else `(None, 1.0)`."""
    if not earlier:
        return None, 1.0
    words = text.split()
    earlier_passages = set(_iter_passages(earlier.lower().split()))
    starts = np.flatnonzero(
        [
            passage in earlier_passages
            for passage in _iter_passages(text.lower().split())
        ]
    )
    novel_indices = np.flatnonzero(
        ~interval_mask(starts, starts + PASSAGE_WORDS, len(words))
    )
    if len(words) - len(novel_indices) < COPY_OVERLAP_THRESHOLD * len(words):
        return None, 1.0
    return " ".join(words[i] for i in novel_indices), (len(novel_indices) + 1) / (
        len(words) + 1
    )


def _compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        novel_texts, weights = zip(
            *map(
                _extract_novel_text,
                batch["text"].to_pylist(),
                batch["earlier"].to_pylist(),
            )
        )
        result = batch.drop_columns("earlier").append_column(
            "own_text", pa.array(novel_texts, pa.string())
        )
        yield result.append_column("weight", pa.array(weights))


def _with_weights(sample: DataFrame) -> DataFrame:
    """Down-weight confirmed near-duplicates within a label so that only their novel words count."""
    schema_ddl = sample.schema.toDDL()
    hashed = materialize(
        sample.mapInArrow(_with_minhash_tokens, f"{schema_ddl}, tokens array<bigint>")
    )
    hashed = deduplicate_by_id(hashed)
    tokens = hashed.select(
        "doc_id", "label", F.posexplode("tokens").alias("at", "token")
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("label", "at", "token"))
    candidate_pairs = (
        tokens.withColumn("first", min_doc_id)
        .filter("first < doc_id")
        .groupBy("doc_id")
        .agg(F.mode("first", deterministic=True).alias("first"))
    )
    text_lookup = hashed.selectExpr("doc_id AS first", "text AS earlier")
    # The sample size is bounded, so the candidate id pairs are safe to broadcast.
    earlier_texts = text_lookup.join(F.broadcast(candidate_pairs), "first").select(
        "doc_id", "earlier"
    )
    paired = spread(hashed, "doc_id").join(earlier_texts, "doc_id", "left")
    weighted = paired.select(*sample.columns, "earlier").mapInArrow(
        _compute_weights, f"{schema_ddl}, own_text string, weight double"
    )
    return materialize(weighted, "sample").withColumn(
        "own_text", F.coalesce("own_text", "text")
    )


def _filter_valid_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    min_max_exprs = F.min("label").alias("label"), F.max("label").alias("greatest")
    label_ranges = (
        labels.select("doc_id", "label").dropna().groupBy("doc_id").agg(*min_max_exprs)
    )
    consistent_labels = label_ranges.filter("label = greatest").drop("greatest")
    return materialize(
        skew_join(consistent_labels, docs.select("doc_id").distinct(), ["doc_id"]),
        "labels",
    )


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` labelled documents, approximately balanced across labels.

    `labels` has `doc_id` and `label`. Nulls, missing documents and ids with conflicting labels are
    dropped before sampling, which is deterministic in the ids. Returns `doc_id`, `text`, `label`, the
    label's `population`, and `own_text` and `weight`, which discount near-duplicate content.
    """
    sized_labels = with_group_size(
        _filter_valid_labels(docs, labels), ["label"], "population"
    )
    sort_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 1).cast("double") * F.col(
        "population"
    )
    sampled_labels = materialize(
        sized_labels.orderBy(sort_key, "doc_id").limit(max_rows), "drawn"
    )
    return _with_weights(select_texts(docs).join(F.broadcast(sampled_labels), "doc_id"))
