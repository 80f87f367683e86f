import random
from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    random_text,
    words,
)
from tests.support import make_df, rows_joined, collect_tuples
from toposift.llm import decontamination
from toposift.llm.decontamination import (
    OverlapRule,
    find_benchmark_overlaps,
    drop_contaminated,
    mark_contaminated,
)


def make_benchmark(spark, texts):
    return make_df(spark, "item_id bigint, text string", enumerate(texts))


def replace_words(original, positions):
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(original)
    )


def brute_force_overlaps(text, item):
    """Yield the start offset and matched word positions of each alignment that overlaps the item.

    An overlap is a 13-word window with at most two substitutions. Shorter items must match exactly.
    """
    window_size, max_substitutions = (13, 2) if len(item) >= 13 else (len(item), 0)
    for start in range(-len(item), len(text)):
        matches = {
            i for i, w in enumerate(item, start) if 0 <= i < len(text) and text[i] == w
        }
        window_starts = range(start, start + len(item) - window_size + 1)
        windows = [
            matches.intersection(range(i, i + window_size)) for i in window_starts
        ]
        if positions := set().union(
            *(
                window
                for window in windows
                if len(window) >= window_size - max_substitutions
            )
        ):
            yield start, positions


def test_detects_overlap_with_any_two_substitutions_but_not_three(spark):
    item = words(1, 13)
    cases = [*combinations(range(13), 2), *combinations(range(13), 3)]
    docs = documents(
        spark,
        [
            f"{random_text(2, 9)} {replace_words(item, positions)} {random_text(3, 9)}"
            for positions in cases
        ],
    )
    result = collect_sorted(
        mark_contaminated(docs, make_benchmark(spark, [" ".join(item)]))
    )
    assert [row["contaminated"] for row in result] == [
        len(positions) == 2 for positions in cases
    ]


@pytest.mark.parametrize(
    ("crowded", "broadcast_rows"), [(64, 10**6), (1, 10**6), (0, 0)]
)
def test_overlaps_match_brute_force(spark, monkeypatch, crowded, broadcast_rows):
    monkeypatch.setattr(decontamination, "CROWDED_CONTEXTS", crowded)
    monkeypatch.setattr("toposift.llm.documents.BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(4)
    items = [rng.choices("ab", k=size) for size in (5, 8, 11, 13, 20, 31, 7)]
    texts = [rng.choices("ab", k=rng.randint(0, 60)) for _ in range(60)]
    expected = []
    positions_by_doc = [set() for _ in texts]
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            for start, positions in brute_force_overlaps(text, item):
                expected.append(
                    (doc_id, item_id, start, len(item) < 13, len(positions))
                )
                positions_by_doc[doc_id] |= positions
    input_dfs = documents(spark, map(" ".join, texts)), make_benchmark(
        spark, map(" ".join, items)
    )
    assert len(expected) > 100
    assert collect_tuples(find_benchmark_overlaps(*input_dfs)) == expected
    overlap_counts = collect_tuples(
        mark_contaminated(*input_dfs), "doc_id", "overlap_words"
    )
    assert overlap_counts == list(enumerate(map(len, positions_by_doc)))


def test_short_items_and_scripts_without_spaces(spark):
    # These benchmark questions are synthetic.
    chinese = "下列关于细胞结构和功能的叙述中，哪一项是正确的？请说明理由"
    benchmark_df = make_benchmark(
        spark, [chinese, "What is the capital of old Zedland?", "Yes", "これは何か"]
    )
    texts = [
        f"前言{chinese[:7]}花{chinese[8:]}后记",
        "so what is the capital of old zedland then",
    ]
    texts += ["What is the capital of new Zedland?", "Well, yes.", "さてこれは何かな"]
    assert collect_tuples(mark_contaminated(documents(spark, texts), benchmark_df)) == [
        (0, True, 0, 26, False),
        (1, True, 1, 7, True),
        (2, False, None, 0, False),
        (3, False, None, 0, True),
        (4, True, 3, 5, True),
    ]
    clean_df = drop_contaminated(
        documents(spark, texts), benchmark_df, OverlapRule(min_words=1)
    )
    assert collect_tuples(clean_df, "doc_id") == [(2,)]


@pytest.mark.parametrize("stem_words", [8, 12])
def test_shared_phrase_does_not_cause_join_explosion(spark, stem_words):
    texts = [random_text(0, stem_words) + f" own{n}" * 9 for n in range(999)]
    result_df = mark_contaminated(
        documents(spark, texts[:500]), make_benchmark(spark, texts[499:])
    )
    assert sum(row.contaminated for row in result_df.collect()) == (
        500 if stem_words >= 11 else 1
    )
    # Joining on the shared phrase's seeds would produce at least 2 * 500 * 500 rows.
    assert 500 < rows_joined(result_df, "doc_id") < 500 * 200


@pytest.mark.parametrize("broadcast_rows", [0, 10**6])
def test_handles_case_punctuation_edge_cases_and_long_texts(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("toposift.llm.documents.BROADCAST_ROWS", broadcast_rows)
    item = random_text(5, 30)
    texts = [
        f"{random_text(6, 100_000)} {item}",
        item.upper().replace(" ", ",\n"),
        *EDGE_CASE_TEXTS,
    ]
    benchmark_df = make_benchmark(spark, [None, "", "x", item, item])
    result = collect_tuples(mark_contaminated(documents(spark, texts), benchmark_df))
    assert result[:2] == [(0, True, 3, 30, False), (1, True, 3, 30, False)]
    assert result[2:] == [
        (i, False, None, 0, texts[i] == "x") for i in range(2, len(texts))
    ]


def test_detects_long_item_in_long_document(spark):
    item = random_text(7, 15_000)
    result_df = mark_contaminated(
        documents(spark, [f"first {item} last"]), make_benchmark(spark, [item])
    )
    assert collect_tuples(result_df) == [(0, True, 0, 15_000, False)]


def test_empty_benchmark_flags_no_documents(spark):
    result_df = mark_contaminated(
        documents(spark, [random_text(1, 40)]), make_benchmark(spark, [])
    )
    assert collect_tuples(result_df) == [(0, False, None, 0, False)]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss substitutions"):
        OverlapRule(masks=("11111",))
