"""Language identification using kernel ridge regression with a string kernel.

The kernel counts the distinct character n-grams, up to a maximum length, that two texts share,
normalized by their n-gram counts. A few hundred training texts serve as Nyström landmarks: a text's
features are its kernel values against the landmarks, and one ridge regression per language weights
those features. Both steps are matrix products over a batch of texts, and scoring needs no shuffle.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toposift.llm.batches import (
    HASH_MULTIPLIER_32,
    lengths_to_offsets,
    flatten_bytes,
    offsets_to_row_indices,
    run_start_mask,
    slice_text_batches,
)
from toposift.llm.documents import select_texts
from toposift.llm.training import sample_training_data

UNDETERMINED = "und"

MAX_TRAINING_ROWS = 8_000
NUM_LANDMARKS = 256
MAX_NGRAM_LENGTH = 3
RIDGE_PENALTY = 0.1

# N-grams are hashed to this many bits, so the model has at most 2 ** 20 bits per landmark.
_NGRAM_BITS = 20
_BATCH_ROWS = 1024
_BATCH_BYTES = 1 << 20
_TILE_CHARS = 1 << 21
_TILE_GRAMS = 8192
_LETTER_PATTERN = r"\p{L}"


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[run_start_mask(values)]


def extract_ngram_sets(
    batch: pa.Array, max_ngram_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, n-gram hash) pairs as two parallel arrays.

    Each text is lowercased and padded with a space on both sides.
    """
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(batch).cast(pa.string()), "", " "
    )
    chars = np.frombuffer(
        str(flatten_bytes(padded)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    row_tags = (
        offsets_to_row_indices(
            lengths_to_offsets(pc.utf8_length(padded).to_numpy()), np.uint32
        )
        << _NGRAM_BITS
    )
    pairs = np.empty(0, np.uint32)
    for start in range(0, len(chars), _TILE_CHARS):
        tile_chars, tile_tags = (
            values[start : start + _TILE_CHARS + max_ngram_length]
            for values in (chars, row_tags)
        )
        hashes = np.ones(len(tile_chars) + 1, np.uint32)
        pair_chunks = [pairs]
        for offset in range(max_ngram_length):
            hashes = (
                (hashes ^ hashes >> 15)[:-1] + tile_chars[offset:]
            ) * HASH_MULTIPLIER_32
            within_text = tile_tags[offset:] == tile_tags[: len(hashes)]
            pair_chunks.append(
                (tile_tags[offset:] | hashes >> 32 - _NGRAM_BITS)[within_text]
            )
        pairs = _sorted_unique(np.concatenate(pair_chunks))
    return pairs >> _NGRAM_BITS, pairs & (1 << _NGRAM_BITS) - 1


class Landmarks:
    """The landmarks' n-gram sets, stored as a packed bit matrix with a row per distinct n-gram."""

    def __init__(self, ngram_sets: Sequence[np.ndarray], max_ngram_length: int):
        self._longest = max_ngram_length
        self._sizes = np.array([len(ngrams) for ngrams in ngram_sets])
        self._grams = _sorted_unique(np.concatenate(ngram_sets))
        self._bits = np.zeros((len(self._grams), -(-len(ngram_sets) // 8)), np.uint8)
        for index, ngrams in enumerate(ngram_sets):
            self._bits[np.searchsorted(self._grams, ngrams), index // 8] |= (
                0x80 >> index % 8
            )

    def _presence(self, rows: np.ndarray | slice) -> np.ndarray:
        return np.unpackbits(self._bits[rows], axis=1, count=len(self._sizes)).astype(
            np.float32
        )

    def mutual_kernel(self) -> np.ndarray:
        starts = range(0, len(self._grams), _TILE_GRAMS)
        tiles = (self._presence(slice(start, start + _TILE_GRAMS)) for start in starts)
        return sum(tile.T @ tile for tile in tiles) / np.sqrt(
            np.outer(self._sizes, self._sizes)
        )

    def kernel(self, batch: pa.Array) -> np.ndarray:
        """Compute the text-by-landmark kernel matrix, multiplying only over shared n-grams."""
        text_indices, ngrams = extract_ngram_sets(batch, self._longest)
        rows = np.flatnonzero(np.isin(self._grams, ngrams, kind="table"))
        ngram_to_column = np.full(1 << _NGRAM_BITS, -1, np.int32)
        ngram_to_column[self._grams[rows]] = np.arange(len(rows))
        columns = ngram_to_column[ngrams]
        shared_counts = np.zeros((len(batch), len(self._sizes)))
        for start in range(0, len(rows), _TILE_GRAMS):
            landmark_presence = self._presence(rows[start : start + _TILE_GRAMS])
            in_tile = (columns >= start) & (columns < start + _TILE_GRAMS)
            text_presence = np.zeros((len(batch), len(landmark_presence)), np.float32)
            text_presence[text_indices[in_tile], columns[in_tile] - start] = 1
            shared_counts += text_presence @ landmark_presence
        return shared_counts / np.sqrt(np.outer(np.bincount(text_indices), self._sizes))


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with `weights` of shape (n_landmarks, n_languages). `languages` may be empty."""

    languages: tuple[str, ...] = ()
    landmarks: Landmarks | None = None
    weights: np.ndarray | None = None

    def predict(self, batch: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's predicted language and its regression score, clipped to [0, 1]."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(batch)), np.zeros(len(batch))
        raw_scores = self.landmarks.kernel(batch) @ self.weights
        has_letter = pc.match_substring_regex(batch, _LETTER_PATTERN)
        predictions = pa.array(self.languages).take(raw_scores.argmax(axis=1))
        scores = raw_scores.max(axis=1).clip(0, 1).round(6) * has_letter.to_numpy(
            zero_copy_only=False
        )
        return pc.if_else(has_letter, predictions, UNDETERMINED), scores


def _select_landmarks(
    sample: DataFrame, count: int, max_ngram_length: int
) -> Landmarks:
    """Select landmarks round-robin across languages, with duplicate texts last.

    Their n-gram sets are collected to the driver, but not the texts themselves.
    """
    rows = sample.select(
        "doc_id", "label", "weight", F.xxhash64("text").alias("ticket")
    ).toArrow()
    rows = rows.to_pandas().sort_values(["weight", "ticket", "label"], ascending=False)
    rank_in_language = rows.groupby("label").cumcount().to_numpy()
    landmark_ids = rows["doc_id"].to_numpy()[
        np.argsort(rank_in_language, kind="stable")[:count]
    ]

    def encode_ngram_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc in slice_text_batches(batches, max_rows=1):
            is_present = (
                np.bincount(extract_ngram_sets(doc["text"], max_ngram_length)[1]) > 0
            )
            yield pa.record_batch({"grams": [zlib.compress(np.packbits(is_present))]})

    landmark_texts = sample.where(F.col("doc_id").isin(landmark_ids.tolist())).select(
        "text"
    )
    compressed_sets = sorted(
        row.grams
        for row in landmark_texts.mapInArrow(
            encode_ngram_sets, "grams binary"
        ).collect()
    )
    bit_sets = (
        np.frombuffer(zlib.decompress(compressed), np.uint8)
        for compressed in compressed_sets
    )
    return Landmarks(
        [np.flatnonzero(np.unpackbits(bits)) for bits in bit_sets], max_ngram_length
    )


def _build_normal_equations(
    sample: DataFrame, landmarks: Landmarks, languages: Sequence[str]
) -> np.ndarray:
    """Return [K'WK | K'WY], flattened, for kernel rows K, weights W and one-hot languages Y."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in slice_text_batches(batches, _BATCH_BYTES, _BATCH_ROWS):
            kernel = landmarks.kernel(batch["text"])
            language_indices = pc.index_in(
                batch["label"], pa.array(languages)
            ).to_numpy()
            weighted = kernel.T * batch["weight"].to_numpy()
            total += weighted @ np.hstack(
                [kernel, np.eye(len(languages))[language_indices]]
            )
        if np.ndim(total):
            yield pa.record_batch(
                {"cell": np.arange(total.size), "value": total.ravel()}
            )

    partial_sums = sample.mapInArrow(compute_partial_sums, "cell bigint, value double")
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return sums.sort_by("cell")["value"].to_numpy()


def fit_language_model(
    docs: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    n_landmarks: int = NUM_LANDMARKS,
    max_ngram_length: int = MAX_NGRAM_LENGTH,
    ridge: float = RIDGE_PENALTY,
) -> LanguageModel:
    """Fit a model on `text` and `lang` from at most `max_rows` documents, balanced by language.

    Rows without an id, a language or any letter are ignored, as are ids with conflicting
    languages. Allow a few dozen landmarks per language.
    """
    labels = docs.where(F.col("text").rlike(_LETTER_PATTERN)).selectExpr(
        "doc_id", "lang AS label"
    )
    sample = sample_training_data(docs, labels, max_rows).drop("own_text")
    languages = tuple(
        sorted(row.label for row in sample.select("label").distinct().collect())
    )
    if not languages:
        return LanguageModel()
    landmarks = _select_landmarks(sample, n_landmarks, max_ngram_length)
    penalty = ridge * landmarks.mutual_kernel()
    normal_equations = _build_normal_equations(sample, landmarks, languages).reshape(
        len(penalty), -1
    )
    gram_matrix, targets = np.hsplit(normal_equations, [len(penalty)])
    weights = np.linalg.lstsq(gram_matrix + penalty, targets, rcond=1e-12)[0]
    return LanguageModel(languages, landmarks, weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language from its full text.

    Returns `doc_id`, `lang_pred` and a `score` in [0, 1]. Texts that are null or contain no letters
    get `und` with score 0, as do all texts if the model has no languages. Ties go to the first
    language in the model's order. Each input row produces one output row regardless of its id, and
    other columns are ignored.
    """

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _BATCH_BYTES, _BATCH_ROWS):
            predictions, scores = model.predict(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": predictions, "score": scores}
            )

    return select_texts(docs).mapInArrow(
        predict_batches, "doc_id bigint, lang_pred string, score double"
    )
