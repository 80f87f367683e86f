"""Byte-level BPE encoding and decoding over Arrow batches, using the tokenizers library.

The library represents each byte as one printable character. Most words in a corpus repeat, so
texts are split into pieces at offsets where the split pattern is guaranteed to split them, and
each task calls the tokenizer only for pieces that are not in its cache.
"""

import base64
import os
import string
from collections.abc import Iterator
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from toposift.llm.batches import (
    IS_WHITE_SPACE,
    SLICE_BYTES,
    lengths_to_offsets,
    byte_lookup_table,
    unflatten_bytes,
    flatten_bytes,
    to_list_array,
    split_by_size,
    release_memory,
    slice_text_batches,
)
from toposift.llm.documents import select_texts

# A task clears its piece cache when the entry count or total piece size exceeds these limits.
KNOWN_PIECES = 300_000
KNOWN_BYTES = 8 << 20

_TEXT_BYTES = 1 << 19
_CALL_BYTES = 1 << 12
_REPLACEMENT_CHAR_BYTES = "�".encode()

_IS_ALPHANUMERIC = byte_lookup_table((string.ascii_letters + string.digits).encode())
_ENDS_WORD = byte_lookup_table(range(128)) & ~_IS_ALPHANUMERIC
# Every non-ASCII whitespace character starts with one of these four UTF-8 lead bytes.
_STARTS_VISIBLE = ~IS_WHITE_SPACE & ~byte_lookup_table(b"\xc2\xe1\xe2\xe3")


def bytes_to_unicode() -> list[str]:
    """Map each byte to its Latin-1 character if visible, else to a code point from U+0100 up."""
    fallback_chars = map(chr, count(256))
    latin1_chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in latin1_chars
    ]


def load_tiktoken_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a `.tiktoken` file of base64 tokens and ranks.

    Uses the default byte-level split pattern. Each merge has the rank of the token it produces.
    """
    byte_to_char = dict(enumerate(bytes_to_unicode()))
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {
        base64.b64decode(token).decode("latin-1").translate(byte_to_char): int(rank)
        for token, rank in lines
    }
    merges = [
        (token[:split_at], token[split_at:])
        for token in sorted(ranks, key=ranks.get)
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def _token_bytes_table(tokenizer: Tokenizer) -> pa.Array:
    """Build a lookup table from token id to raw bytes, with a final entry for unknown ids."""
    char_to_byte = {ord(char): byte for byte, char in enumerate(bytes_to_unicode())}
    vocab = tokenizer.get_vocab()
    token_bytes = [_REPLACEMENT_CHAR_BYTES] * (max(vocab.values()) + 2)
    for token, token_id in vocab.items():
        token_bytes[token_id] = token.translate(char_to_byte).encode("latin-1")
    return pa.array(token_bytes, pa.large_binary())


def _safe_split_offsets(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the offsets at which texts can be split without changing their pre-tokenization.

    A match of the split pattern always starts at the last whitespace before a visible character,
    and includes that character only if the whitespace is a space. A match always ends between an
    alphanumeric and a non-alphanumeric character.
    """
    is_split = np.zeros(len(data) + 1, bool)
    is_split[bounds] = True
    prev_bytes = data[:-1]
    next_bytes = data[1:]
    same_text = ~is_split[1:-1]
    is_last_space = IS_WHITE_SPACE[prev_bytes] & _STARTS_VISIBLE[next_bytes] & same_text
    is_split[:-2] |= is_last_space
    is_split[1:-1] |= (
        is_last_space & (prev_bytes != ord(" "))
        | _IS_ALPHANUMERIC[prev_bytes] & _ENDS_WORD[next_bytes]
    )
    return np.flatnonzero(is_split)


class _CachingEncoder:
    """Per-task encoder that caches the token ids of each piece."""

    def __init__(self, tokenizer: Tokenizer, token_lengths: np.ndarray):
        self._tokenizer = tokenizer
        self._widths = token_lengths
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def _learn(self, pieces: list[bytes]) -> None:
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        words = [piece.decode() for piece in pieces]
        ids = []
        for chunk in split_by_size(sizes, _CALL_BYTES):
            ids += self._tokenizer.encode_batch_fast(
                [words[chunk]], is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(ids, np.int32)
        bounds = np.searchsorted(
            lengths_to_offsets(self._widths[ids]), lengths_to_offsets(sizes)
        )
        packed_ids = unflatten_bytes(ids.view(np.uint8), bounds * ids.itemsize)
        self._known.update(zip(pieces, packed_ids.to_numpy(zero_copy_only=False)))
        self._known_bytes += sizes.sum()

    def encode(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets that delimit each text."""
        if len(self._known) > KNOWN_PIECES or self._known_bytes > KNOWN_BYTES:
            self._known, self._known_bytes = {}, 0
        split_offsets = _safe_split_offsets(data, bounds)
        pieces = unflatten_bytes(data, split_offsets).dictionary_encode()
        unique_pieces = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([piece for piece in unique_pieces if piece not in self._known])
        packed_ids = pa.array(
            map(self._known.get, unique_pieces),
            pa.large_binary(),
            size=len(unique_pieces),
        )
        id_bytes, id_bounds = flatten_bytes(packed_ids.take(pieces.indices))
        ids = id_bytes.view(np.int32)
        return ids, id_bounds[np.searchsorted(split_offsets, bounds)] // ids.itemsize


def _token_char_offsets(
    data: np.ndarray, token_lengths: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert token byte lengths to start and end character offsets within each text."""
    char_counts = np.zeros(len(data) + 1, np.int32)
    np.cumsum(data & 0xC0 != 0x80, out=char_counts[1:])
    byte_offsets = lengths_to_offsets(token_lengths)
    text_starts = np.repeat(char_counts[byte_offsets[bounds[:-1]]], np.diff(bounds))
    return (
        char_counts[1:][byte_offsets[:-1]] - 1 - text_starts,
        char_counts[byte_offsets[1:]] - text_starts,
    )


def _concat_token_bytes(
    token_bytes: pa.Array, ids: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Concatenate the bytes of each row of token ids, using a `_token_bytes_table` lookup."""
    unknown_id = len(token_bytes) - 1
    data, byte_offsets = flatten_bytes(
        token_bytes.take(np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id))
    )
    return unflatten_bytes(data, byte_offsets[bounds]).cast(pa.binary())


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    offsets: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Encode each text in full, without special tokens, using a `load_tiktoken_tokenizer` result.

    Returns `doc_id`, `n_tokens` and `token_ids`. With `offsets`, `token_starts` and `token_ends`
    give each token's half-open character range; tokens that share a character both include it.
    `round_trip` adds a `decoded` column with the ids decoded to bytes, which uses far less memory
    than chaining `decode_bytes` in the same task. Each input row produces one output row regardless
    of its id. Null and empty texts have no tokens, and other columns are ignored.
    """
    token_bytes = _token_bytes_table(tokenizer)
    token_lengths = np.diff(flatten_bytes(token_bytes)[1])

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark allocates one core per task, but the library would use every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = _CachingEncoder(tokenizer, token_lengths)
        for batch in slice_text_batches(batches, _TEXT_BYTES):
            data, text_bounds = flatten_bytes(batch["text"])
            ids, bounds = encoder.encode(data, text_bounds)
            columns = {
                "n_tokens": np.diff(bounds),
                "token_ids": to_list_array(ids, bounds),
            }
            if offsets:
                starts, ends = (
                    to_list_array(pos, bounds)
                    for pos in _token_char_offsets(data, token_lengths[ids], bounds)
                )
                columns |= {"token_starts": starts, "token_ends": ends}
            if round_trip:
                columns["decoded"] = _concat_token_bytes(token_bytes, ids, bounds)
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})
        del encoder
        release_memory()

    schema = "doc_id bigint, n_tokens bigint, token_ids array<int>"
    schema += ", token_starts array<int>, token_ends array<int>" if offsets else ""
    schema += ", decoded binary" if round_trip else ""
    return select_texts(docs).mapInArrow(tokenize, schema)


def decode_bytes(token_ids: Column | str, tokenizer: Tokenizer) -> Column:
    """Decode token ids to bytes. A null array gives empty bytes; a null or unknown id, U+FFFD."""
    token_bytes = _token_bytes_table(tokenizer)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        token_counts = id_lists.value_lengths().fill_null(0).to_numpy()
        decoded_chunks = [
            _concat_token_bytes(
                token_bytes,
                id_lists[chunk].flatten().fill_null(-1).to_numpy(),
                lengths_to_offsets(token_counts[chunk]),
            )
            for chunk in split_by_size(token_counts, SLICE_BYTES)
        ]
        return pa.chunked_array(decoded_chunks, pa.binary()).combine_chunks()

    return F.arrow_udf(decode_batch, "binary")(token_ids)


def decode(token_ids: Column | str, tokenizer: Tokenizer) -> Column:
    """Decode an array of token ids to text.

    The bytes are concatenated first, which restores characters that span several tokens. A partial
    character at either end of a truncated sequence becomes U+FFFD.
    """
    return F.make_valid_utf8(decode_bytes(token_ids, tokenizer).cast("string"))
