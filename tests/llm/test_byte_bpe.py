import base64
import hashlib
import random
import unicodedata
from pathlib import Path

import pytest
import tiktoken
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, documents, random_text
from tests.support import make_df, sample_data_dir, collect_tuples
from toposift.llm import byte_bpe, queries
from toposift.llm.vocabularies import resolve_vocabulary_path

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def reference_encoder(name):
    lines = map(
        bytes.split, Path(resolve_vocabulary_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def edge_case_texts():
    rng = random.Random(1)
    fragments = [*"   \n\n\t\r\v\f\x1c\x85  　''stdma1²é語—.!_́😀", "ll", "the"]
    return [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=30)) for _ in range(3000)),
    ]


@pytest.fixture(scope="module")
def tokenizer():
    return byte_bpe.load_tiktoken_tokenizer(resolve_vocabulary_path(queries.BPE_RANKS))


@pytest.mark.parametrize("name", [queries.BPE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, monkeypatch, name):
    monkeypatch.setattr(byte_bpe, "KNOWN_PIECES", 100)
    assigned_chars = (
        c
        for c in map(chr, range(0x20000))
        if unicodedata.category(c) not in ("Cs", "Cn")
    )
    texts = [
        random_text(1, 400_000),
        *edge_case_texts(),
        "".join(f"a{char}'s " for char in assigned_chars),
    ]
    tokenizer = byte_bpe.load_tiktoken_tokenizer(resolve_vocabulary_path(name))
    reference_encode = reference_encoder(name)
    encoded_df = byte_bpe.encode(documents(spark, texts), tokenizer, offsets=False)
    rows = collect_sorted(
        encoded_df.withColumn("text", byte_bpe.decode("token_ids", tokenizer))
    )
    for row, text in zip(rows, texts, strict=True):
        assert row["token_ids"] == reference_encode(text or "")
        assert (row["n_tokens"], row["text"]) == (len(row["token_ids"]), text or "")


def test_offsets_match_huggingface_tokenizer_on_full_texts(spark, tokenizer):
    hf_tokenizer = Tokenizer.from_file(resolve_vocabulary_path("byte_bpe_50k.json"))
    hf_tokenizer.encode_special_tokens = True
    texts = edge_case_texts()
    for row, text in zip(
        collect_sorted(byte_bpe.encode(documents(spark, texts), tokenizer)), texts
    ):
        offsets = list(zip(row["token_starts"], row["token_ends"]))
        assert (
            offsets == hf_tokenizer.encode(text or "", add_special_tokens=False).offsets
        )


def test_decode_replaces_truncated_characters_and_unknown_ids(spark, tokenizer):
    ids = tokenizer.encode("a語").ids
    cases = [ids, ids[:-1], [], None, [ids[0], None, -1, 10**6]]
    df = make_df(spark, "number int, ids array<int>", enumerate(cases))
    decoded = collect_tuples(df.select("number", byte_bpe.decode("ids", tokenizer)))
    assert [text for _, text in decoded] == ["a語", "a�", "", "", "a���"]


def test_round_trip_query_returns_token_id_and_text_digests(spark):
    sf_dir = sample_data_dir("sf0.01")
    reference_encode = reference_encoder(queries.BPE_RANKS)
    expected = []
    for doc_id, text in collect_tuples(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id", "text"
    ):
        ids = reference_encode(text)
        digests = (
            hashlib.sha256(s.encode()).hexdigest()
            for s in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests, len(text)))
    assert collect_tuples(queries.byte_bpe_round_trip(spark, sf_dir)) == expected
