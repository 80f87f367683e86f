"""Compression-based toxicity classifier: text is toxic if a toxic dictionary compresses it better.

One zstandard dictionary is trained on toxic documents and one on non-toxic documents. Each window
of a text is compressed with both, and the size difference is calibrated into a probability.

Most of a toxic text is ordinary language, so two measures reduce noise in that difference. Each
word is encoded as a fixed-width hash, so the compressor matches whole words rather than accidental
fragments. The dictionaries are also trained contrastively: each contains the discriminative words
of its class followed by the common vocabulary, which thus has the same match distances in both.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toposift.llm.batches import (
    lengths_to_offsets,
    byte_lookup_table,
    unflatten_bytes,
    flatten_bytes,
    to_list_array,
    offsets_to_row_indices,
    slice_text_batches,
    word_hashes,
)
from toposift.llm.documents import clean_text
from toposift.llm.training import sample_training_data
from toposift.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.7
MAX_TRAINING_ROWS = 12_000

# Texts are compressed in fixed-size word windows and scored by their most toxic segment of windows.
WINDOW_WORDS = 32
WINDOWS_PER_SEGMENT = 6

# Number of common words included in both dictionaries, in addition to their discriminative words.
NUM_COMMON_WORDS = 256

# A word is discriminative if it is at least MIN_RATIO times as frequent in one class as in the
# other, with a log-likelihood ratio against chance of at least MIN_EVIDENCE.
MIN_RATIO = 20
MIN_EVIDENCE = 7.0

_NUM_FOLDS = 5
_CODE_BYTES = 8
_CALIBRATION_RIDGE = 0.1

# zstandard stores a window uncompressed unless it saves enough bytes, which would hide a single
# match.
_COMPRESSIBLE_PADDING = bytes(48)

_IS_PUNCTUATION = byte_lookup_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)
_PUNCTUATION_AS_SPACE = np.where(_IS_PUNCTUATION, ord(" "), np.arange(256)).astype(
    np.uint8
)


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[\pP\pZ]+", "")


def encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of each word, ignoring case and punctuation, and the offsets of each text."""
    data, offsets = flatten_bytes(texts)
    cleaned = unflatten_bytes(_PUNCTUATION_AS_SPACE[data], offsets)
    return word_hashes(cleaned.view(pa.large_string()), _normalize_words)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Scale the window and hash table with the dictionary so that all of it can be matched.
    size_params = dict.fromkeys(
        ("window_log", "hash_log"), max(len(content).bit_length() + 1, 14)
    )
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY, search_log=4, min_match=6, **size_params
    )
    dictionary = zstandard.ZstdCompressionDict(
        _COMPRESSIBLE_PADDING + content, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw contents of the toxic and non-toxic dictionaries."""

    toxic: bytes
    ordinary: bytes

    def savings(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum per-segment bytes saved by the toxic over the other dictionary.

        Savings are normalized by the square root of the segment's word count, because the standard
        deviation of random savings grows at that rate.
        """
        hashes, word_offsets = encode_words(texts)
        window_offsets = lengths_to_offsets(
            np.maximum(-(-np.diff(word_offsets) // WINDOW_WORDS), 1)
        )
        text_idx = offsets_to_row_indices(window_offsets)
        window_idx = np.arange(len(text_idx))
        boundaries = np.append(
            word_offsets[text_idx]
            + (window_idx - window_offsets[text_idx]) * WINDOW_WORDS,
            len(hashes),
        )

        content = hashes.tobytes()
        compress_toxic = _build_compressor(self.toxic).compress
        compress_ordinary = _build_compressor(self.ordinary).compress
        windows = (
            content[start:end] + _COMPRESSIBLE_PADDING
            for start, end in pairwise((boundaries * _CODE_BYTES).tolist())
        )
        cum_savings = lengths_to_offsets(
            [
                len(compress_ordinary(window)) - len(compress_toxic(window))
                for window in windows
            ]
        )

        segment_ends = np.minimum(
            window_idx + WINDOWS_PER_SEGMENT, window_offsets[text_idx + 1]
        )
        n_words = np.minimum(np.diff(word_offsets), WINDOW_WORDS * WINDOWS_PER_SEGMENT)
        max_savings = np.maximum.reduceat(
            cum_savings[segment_ends] - cum_savings[window_idx], window_offsets[:-1]
        )
        return max_savings / np.sqrt(n_words + WINDOW_WORDS)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_calibration(
    savings: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit a weighted logistic regression by Newton's method and return its intercept and slope."""
    features = np.column_stack([np.ones(len(savings)), savings])
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = _sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (labels - probabilities))
            - _CALIBRATION_RIDGE * coefficients
        )
        hessian = (
            features.T * (weights * probabilities * (1 - probabilities))
        ) @ features
        step = np.linalg.solve(hessian + _CALIBRATION_RIDGE * np.eye(2), gradient)
        coefficients += step / max(1.0, np.abs(step).max())
    return float(coefficients[0]), max(float(coefficients[1]), 0.0)


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: CompressionDictionaries
    intercept: float
    slope: float

    def scores(self, texts: pa.Array) -> pa.Array:
        chunks = slice_text_batches([pa.record_batch({"text": texts})])
        savings = np.concatenate(
            [[], *(self.dictionaries.savings(chunk["text"]) for chunk in chunks)]
        )
        return pa.array(_sigmoid(self.intercept + self.slope * savings))


def _extract_distinct_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in slice_text_batches(batches):
        hashes, offsets = encode_words(chunk["text"])
        word_sets = [
            np.unique(words) for words in np.split(hashes.view(np.int64), offsets[1:-1])
        ]
        words = to_list_array(
            np.concatenate(word_sets),
            lengths_to_offsets([len(words) for words in word_sets]),
        )
        yield chunk.select(["fold", "label"]).append_column("words", words)


def _count_document_frequencies(sample: DataFrame) -> DataFrame:
    """Count each word's `toxic` and `ordinary` documents, per `left_out` fold and overall."""

    def count_documents(label: bool, held_out_fold: int) -> Column:
        return F.count_if((F.col("label") == label) & (F.col("fold") != held_out_fold))

    fold_counts = [
        F.struct(
            count_documents(True, k).alias("toxic"),
            count_documents(False, k).alias("ordinary"),
        )
        for k in range(_NUM_FOLDS + 1)
    ]
    word_counts = (
        sample.selectExpr("fold", "label", "own_text AS text")
        .mapInArrow(
            _extract_distinct_words, "fold bigint, label boolean, words array<bigint>"
        )
        .select("fold", "label", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.array(*fold_counts).alias("counts"))
    )
    exploded_counts = F.posexplode("counts").alias("left_out", "count")
    return (
        materialize(word_counts, "words")
        .select("word", exploded_counts)
        .select("word", "left_out", "count.*")
    )


def _select_discriminative_words(counts: DataFrame) -> DataFrame:
    """Return discriminative words with their class `label` and log-likelihood ratio `evidence`."""
    toxic = F.col("toxic")
    ordinary = F.col("ordinary")
    toxic_prior = (F.sum(toxic) + 1) / (F.sum(toxic + ordinary) + 2)
    priors_by_fold = dict(counts.groupBy("left_out").agg(toxic_prior).collect())
    prior = F.lit([priors_by_fold.get(k, 0.5) for k in range(_NUM_FOLDS + 1)])[
        F.col("left_out")
    ]
    rates = toxic / prior, ordinary / (1 - prior)
    log_likelihood_ratio = sum(
        F.zeroifnull(count * F.log(F.try_divide(rate, toxic + ordinary)))
        for count, rate in zip((toxic, ordinary), rates)
    )
    scored = counts.withColumns(
        {"label": rates[0] > rates[1], "evidence": log_likelihood_ratio}
    )
    meets_min_ratio = F.greatest(*rates) >= MIN_RATIO * F.least(*rates)
    return scored.where(meets_min_ratio & (F.col("evidence") >= MIN_EVIDENCE))


def _train_dictionaries(
    sample: DataFrame, common_words: int
) -> list[CompressionDictionaries]:
    """Train one dictionary pair per held-out fold, followed by one on the full sample.

    Only the selected words are collected to the driver.
    """
    counts = _count_document_frequencies(sample)
    discriminative = (
        _select_discriminative_words(counts)
        .toArrow()
        .to_pandas()
        .sort_values(["evidence", "word"])
    )
    min_class_count = F.least("toxic", "ordinary")
    shared_words = counts.where(
        (F.col("left_out") == _NUM_FOLDS) & (min_class_count > 0)
    )
    common_vocab = (
        shared_words.orderBy(min_class_count.desc(), "word")
        .limit(common_words)
        .toArrow()["word"]
    )
    common_vocab = common_vocab.to_numpy()[::-1]

    def build_dictionary(held_out_fold: int, label: bool) -> bytes:
        fold_words = discriminative[discriminative["left_out"] == held_out_fold]
        neutral_words = common_vocab[~np.isin(common_vocab, fold_words["word"])]
        return np.append(
            fold_words["word"][fold_words["label"] == label], neutral_words
        ).tobytes()

    return [
        CompressionDictionaries(build_dictionary(k, True), build_dictionary(k, False))
        for k in range(_NUM_FOLDS + 1)
    ]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    common_words: int = NUM_COMMON_WORDS,
) -> ToxicityModel:
    """Train on at most `max_rows` documents that appear in `labels` (`doc_id`, `toxic` 0 or 1).

    Every word in those documents is considered. Calibration uses out-of-fold savings, with each
    class reweighted to its share of all labels. Null labels, labels for missing documents and
    conflicting labels for one id are ignored. With no labels, every score is 0.5.
    """
    boolean_labels = labels.select(
        "doc_id", F.col("toxic").cast("boolean").alias("label")
    )
    sample = sample_training_data(docs, boolean_labels, max_rows)
    sample = sample.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS)))
    *fold_dictionaries, dictionaries = _train_dictionaries(sample, common_words)

    def score_out_of_fold(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in slice_text_batches(batches):
            for fold in chunk["fold"].unique().to_pylist():
                rows = chunk.filter(pc.equal(chunk["fold"], fold))
                savings = pa.array(fold_dictionaries[fold].savings(rows["text"]))
                metadata = rows.select(["label", "population", "weight"])
                yield metadata.append_column("savings", savings)

    schema = "label boolean, population bigint, weight double, savings double"
    oof_scores = (
        sample.drop("own_text")
        .mapInArrow(score_out_of_fold, schema)
        .toArrow()
        .to_pandas()
    )
    oof_scores = oof_scores.sort_values(["label", "savings", "weight"])
    class_weights = oof_scores.groupby("label")["weight"].transform("sum")
    weights = oof_scores["weight"] / class_weights * oof_scores["population"]
    columns = (oof_scores["savings"], oof_scores["label"], weights / weights.mean())
    return ToxicityModel(
        dictionaries, *fit_calibration(*(column.to_numpy(float) for column in columns))
    )


def _score_column(model: ToxicityModel) -> Column:
    def score(texts: pa.Array) -> pa.Array:
        return model.scores(texts)

    # Marked nondeterministic so that Catalyst evaluates the UDF once, not once per reference.
    return F.arrow_udf(score, "double").asNondeterministic()(clean_text())


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Score each full text, returning `doc_id`, `score` (0 to 1) and `predicted` (0 or 1).

    `predicted` is 1 when `score >= threshold`. Null and empty texts score the same as any text with
    no evidence for either class. Each input row produces one output row, regardless of its id, and
    other columns are ignored. No shuffle is required.
    """
    scored = docs.select("doc_id", _score_column(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Drop the rows that `score_toxicity` predicts as toxic, preserving all columns."""
    return docs.where(_score_column(model) < threshold)
