import random

import pytest
from tokenizers import Tokenizer, models

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, documents, random_text
from toposift.llm.queries import UNIGRAM_PIECES
from toposift.llm.token_counts import (
    FALLBACK_PENALTY,
    UNITS_PER_NAT,
    UnigramModel,
    count_tokens,
    load_sentencepiece_scores,
)
from toposift.llm.vocabularies import resolve_vocabulary_path


@pytest.fixture(scope="module")
def scores():
    return load_sentencepiece_scores(resolve_vocabulary_path(UNIGRAM_PIECES))


def reference_viterbi(texts, scores):
    """Yield the cost and token count of the best byte-level segmentation of each full text."""
    fallback_score = min(scores.values()) - FALLBACK_PENALTY
    pieces = {bytes([byte]): fallback_score for byte in range(256)} | scores
    costs = {piece: round(-score * UNITS_PER_NAT) for piece, score in pieces.items()}
    max_piece_len = max(map(len, costs))
    for data in map(str.encode, texts):
        best = [(0, 0)]
        for end in range(1, len(data) + 1):
            starts = (
                i
                for i in range(max(end - max_piece_len, 0), end)
                if data[i:end] in costs
            )
            best.append(
                min((best[i][0] + costs[data[i:end]], best[i][1] + 1) for i in starts)
            )
        yield best[-1]


def costs_and_token_counts(counts):
    counts = collect_sorted(counts)
    return [
        (round(-row["log_probability"] * UNITS_PER_NAT), row["n_tokens"])
        for row in counts
    ]


def test_counts_match_reference_viterbi(spark, scores):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 10_000),
        *(random_text(seed, 50) for seed in range(30)),
    ]
    result = count_tokens(documents(spark, texts), UnigramModel(scores))
    assert costs_and_token_counts(result) == list(
        reference_viterbi([f" {t}" if t else "" for t in texts], scores)
    )


def test_overlapping_pieces_and_ties(spark):
    scores = {
        b"a": -1.0,
        b"b": -1.0,
        b"ab": -2.0,
        b"bab": -2.5,
        b"aaab": -3.0,
        b"bb": -2.5,
    }
    rng = random.Random(1)
    texts = [
        "ab",
        *("".join(rng.choices("aaabbbc", k=rng.randint(0, 25))) for _ in range(500)),
    ]
    result = count_tokens(
        documents(spark, texts), UnigramModel(scores), leading_space=False
    )
    assert costs_and_token_counts(result) == list(reference_viterbi(texts, scores))
    assert costs_and_token_counts(result)[0] == (2 * UNITS_PER_NAT, 1)


def test_counts_match_huggingface_unigram_tokenizer(spark, scores):
    tokenizer = Tokenizer(
        models.Unigram([(p.decode(), score) for p, score in scores.items()], 0)
    )
    texts = [random_text(seed, 200) for seed in range(20)]
    result = collect_sorted(count_tokens(documents(spark, texts), UnigramModel(scores)))
    assert [row["n_tokens"] for row in result] == [
        len(tokenizer.encode(f" {t}")) for t in texts
    ]


def test_handles_million_byte_pre_token(spark):
    model = UnigramModel({b"a": -1.0, b"aaaa": -1.5})
    result = count_tokens(
        documents(spark, ["a" * 1_000_001]), model, leading_space=False
    )
    assert [
        (row["n_pre_tokens"], row["n_tokens"]) for row in collect_sorted(result)
    ] == [(1, 250_001)]
