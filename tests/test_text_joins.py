"""Test the fuzzy text joins against brute-force, all-pairs comparison, using synthetic typos."""

from itertools import combinations
from random import Random

import pytest

from tests.support import make_dump, make_df, name, collect_tuples
from toposift.operators.edit_join import edit_distance_join
from toposift.operators.geocoding import fuzzy_geocode
from toposift.operators.names import select_candidates
from toposift.operators.similarity import find_similar_keys


def add_typos(rng: Random, text: str, edits: int, alphabet: str) -> str:
    for _ in range(edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
    return text


def random_typo_clusters(
    rng: Random, lengths: list[int], alphabet: str, edits
) -> list[str]:
    originals = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    typos = [
        add_typos(rng, text, edits(text), alphabet)
        for text in originals
        for _ in range(6)
    ]
    return sorted({*originals, *typos} - {""})


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        curr_row = [i]
        for j, right_char in enumerate(right):
            substitution_cost = prev_row[j] + (left_char != right_char)
            curr_row.append(
                min(substitution_cost, prev_row[j + 1] + 1, curr_row[-1] + 1)
            )
        prev_row = curr_row
    return prev_row[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_edit_distance_join_matches_brute_force(spark, edits):
    rng = Random(edits)
    texts = random_typo_clusters(
        rng, [*range(1, 20), 33, 120], "abc 𠊉", lambda _: rng.randrange(1, 4)
    )
    candidate_pairs = [
        (a, b) for a in texts for b in texts if abs(len(a) - len(b)) <= edits
    ]
    scored_pairs = [(a, b, edit_distance(a, b)) for a, b in candidate_pairs]
    df = make_df(spark, "text string", [(text,) for text in texts])
    input_dfs = df.toDF("typed"), df.toDF("known")
    assert collect_tuples(edit_distance_join(*input_dfs, edits)) == [
        pair for pair in scored_pairs if pair[2] <= edits
    ]


@pytest.mark.parametrize("threshold", [0.7, 0.8])
def test_similar_keys_match_brute_force_jaccard(spark, threshold):
    rng = Random(3)
    lengths = [*range(1, 60), 79, 81, 83, 160, 165, 700]
    alphabet = "abcdefghijklm 𠊉"
    keys = random_typo_clusters(
        rng, lengths, alphabet, lambda text: rng.randint(1, 1 + len(text) // 12)
    )
    keys = sorted({*keys, "a a", "a a a", "bbb", "bbbb", "abab", "ababab"})
    trigrams = {key: {f" {key} "[i : i + 3] for i in range(len(key))} for key in keys}
    pairs = combinations(keys, 2)
    scored_pairs = [
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in pairs
    ]
    expected = [("AAA", *pair) for pair in scored_pairs if pair[2] >= threshold]

    rows = [*[("AAA", key) for key in keys], ("AAA", keys[0]), ("BBB", "bbbbb")]
    assert len(expected) > 100
    result = find_similar_keys(
        make_df(spark, "cc_ft string, key string", rows), threshold
    )
    assert collect_tuples(result) == expected


def test_division_with_multiple_closest_names_is_counted_once(spark):
    spellings = [
        (1, "Marta"),
        (2, "Marta"),
        (3, "Marta"),
        (3, "Marte"),
        (4, "Marte"),
        (4, "Marti"),
    ]
    names = make_df(
        spark, "admin_names", make_dump(*[name(*spelling) for spelling in spellings])
    )
    query_rows = [(1, None, "Marto"), (2, "BBB", "Marta"), (3, "", "Matra")]
    records = make_df(spark, "place_records", query_rows)
    assert collect_tuples(fuzzy_geocode(records, select_candidates(names))) == [
        (1, 1, 4, 1),
        (2, None, 0, None),
        (3, 2, 3, 1),
    ]
