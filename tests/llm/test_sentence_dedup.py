import random

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, documents, random_text
from toposift.llm.sentence_dedup import (
    DEFAULT_RULE,
    SpanRule,
    remove_repeated_sentences,
)

BASIC_RULE = SpanRule(sentences=3, min_bytes=0, run_on_bytes=10**9, long_bytes=10**9)


def deduplicate_texts(spark, texts, *args):
    docs = documents(spark, texts).repartition(3)
    return [
        row["text"] for row in collect_sorted(remove_repeated_sentences(docs, *args))
    ]


def brute_force_sentence_dedup(docs, rule):
    seen = set()
    for sentences in docs:
        removed = set()
        for start in range(len(sentences)):
            ends = range(start + 1, len(sentences) + 1)
            spans = {
                end: "".join("".join(sentences[start:end]).split()).encode()
                for end in ends
            }
            regular_ends = [
                end
                for end in ends[rule.sentences - 1 :]
                if len(spans[end]) >= rule.min_bytes
            ]
            long_ends = [end for end in ends if len(spans[end]) >= rule.long_bytes]
            for end in {*regular_ends[:1], *sorted(regular_ends + long_ends)[:1]}:
                removed.update(range(start, end) if spans[end] in seen else ())
                seen.add(spans[end])
        yield "".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed
        )


def test_removes_duplicate_three_sentence_spans_and_keeps_first_occurrence(spark):
    texts = [
        'One. Two! "Three?" Four.',
        'New.  One.\nTwo!   "Three?" Five.',
        "One. Two! Six.",
        "a\nb\nc\nd\na\nb\nc",
        "一。二。三。四。",
        "零。一。二。三。",
    ]
    expected = [texts[0], "New.  Five.", texts[2], "a\nb\nc\nd\n", texts[4], "零。"]
    assert (
        deduplicate_texts(spark, texts, BASIC_RULE)
        == deduplicate_texts(spark, texts)
        == expected
    )


@pytest.mark.parametrize("rule", [DEFAULT_RULE, BASIC_RULE, SpanRule(2, 45, 10**9)])
@pytest.mark.parametrize("broadcast_rows", [0, 10**6])
def test_matches_brute_force(spark, monkeypatch, rule, broadcast_rows):
    monkeypatch.setattr("toposift.llm.documents.BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(1)
    pool = [
        random_text(n, 1 + n % 5) + rng.choice([". ", "é!  ", "\n", "?) "])
        for n in range(12)
    ]
    pool += [
        f"{random_text(20, 14)}, {random_text(n, n)}, {random_text(21, 3)}. "
        for n in (1, 2, 9)
    ]
    docs = [rng.choices(pool, k=rng.randint(0, 14)) for _ in range(300)]
    assert deduplicate_texts(spark, map("".join, docs), rule) == list(
        brute_force_sentence_dedup(docs, rule)
    )


def test_detects_unpunctuated_duplicate_at_end_of_long_text(spark):
    passage = random_text(1, 120)
    long_text = random_text(2, 300_000)
    first, second = deduplicate_texts(
        spark, [f"{random_text(3, 30)} {passage}", f"{long_text} {passage} end"]
    )
    assert (
        first.endswith(passage)
        and second.startswith(long_text)
        and second.endswith("end")
    )
    assert len(second) - len(long_text) < len(passage) / 3


def test_preserves_edge_case_texts_and_removes_minimal_duplicate_span(spark):
    texts = [*EDGE_CASE_TEXTS, "Yes. No.", "Yes. No.", "Yes. No. Yes."]
    assert deduplicate_texts(spark, [*texts, texts[-1]]) == [
        text or "" for text in [*texts, ""]
    ]


def test_shared_clauses_do_not_split_sentences(spark):
    clauses = ", ".join(random_text(n, 12) for n in range(5))
    texts = [f"At first, {clauses}, it agreed.", f"Later. Then, {clauses}, it refused"]
    assert deduplicate_texts(spark, texts) == texts
