"""Encode batches of texts as lists of token ids with any tokenizer from the tokenizers library."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from toposift.llm.batches import lengths_to_offsets, to_list_array, split_by_size

# A `WordEncoder` stops adding to its cache once the cached words and ids reach this size.
KNOWN_BYTES = 64 << 20

_CALL_BYTES = 1 << 14
_TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Sample text that detects tokenizers that preserve whitespace or use context across it.
_PROBE_TEXT = " It's  a\tprobe,\r\nof 12 e \u0301 words .\v\f"


class TextEncoder:
    """Encodes whole texts with the tokenizer, without special tokens or truncation."""

    def __init__(self, tokenizer: Tokenizer):
        if tokenizer.truncation or tokenizer.padding:
            raise ValueError("turn off the tokenizer's truncation and padding")
        self._tokenizer = tokenizer
        self._specials_as_text = tokenizer.encode_special_tokens

    def __call__(self, texts: pa.Array) -> pa.Array:
        # Spark allocates one core per task, but the library would use every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Restore this setting, which is lost when the tokenizer is serialized.
        self._tokenizer.encode_special_tokens = self._specials_as_text
        id_chunks = []
        for chunk in split_by_size(pc.binary_length(texts).to_numpy(), _CALL_BYTES):
            batch = texts[chunk].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.chunked_array(id_chunks, _TOKEN_IDS_TYPE).combine_chunks()


class WordEncoder:
    """Produces the same ids as `TextEncoder`, but caches them so each word is tokenized once.

    Several times faster, but only correct for tokenizers that split on whitespace and discard it.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._encode = TextEncoder(tokenizer)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        probe = pa.array([_PROBE_TEXT])
        if not self(probe).equals(self._encode(probe)):
            raise ValueError(
                "this tokenizer does not drop white space; use a TextEncoder"
            )

    def _look_up(self, unique_words: pa.Array) -> pa.Array:
        # Build the hash table from the few requested words and probe it with the larger cache.
        query_index = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        cache_index = np.full(len(unique_words), -1)
        cache_index[query_index[query_index >= 0]] = np.flatnonzero(query_index >= 0)
        uncached_words = unique_words.filter(cache_index < 0)
        cache_index[cache_index < 0] = len(self._words) + np.arange(len(uncached_words))
        ids = pa.concat_arrays([self._ids, self._encode(uncached_words)])
        if self._words.nbytes + self._ids.nbytes < KNOWN_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids,
            )
        return ids.take(cache_index)

    def __call__(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        word_bounds = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        return to_list_array(ids.values, ids.offsets.to_numpy()[word_bounds])
