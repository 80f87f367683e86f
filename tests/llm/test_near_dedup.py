import random
from itertools import combinations

import duckdb
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, words
from tests.support import assert_same_table, collect_tuples
from toposift.llm import near_dedup
from toposift.llm.near_dedup import (
    NEAR_DUPLICATES_SQL,
    ChosenPathJoin,
    find_near_duplicates,
)


def run_reference_sql(docs):
    with duckdb.connect() as conn:
        conn.register("documents", docs.toArrow())
        return conn.sql(NEAR_DUPLICATES_SQL).to_arrow_table()


def brute_force_near_duplicates(texts):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens}
        for tokens in tokenized
    ]
    groups = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 85 * len(
            shingles[a] | shingles[b]
        ):
            linked = groups[a], groups[b]
            groups = [min(linked) if group in linked else group for group in groups]
    return [
        (doc_id, len(shingles[doc_id]), group, group == doc_id)
        for doc_id, group in enumerate(groups)
    ]


def apply_random_edits(tokens, n_edits, rng):
    edit_positions = rng.sample(range(len(tokens)), n_edits)
    return " ".join(
        str(rng.random()) if i in edit_positions else w for i, w in enumerate(tokens)
    )


def test_threshold_boundary_transitive_matches_and_edge_case_texts(spark):
    base = words(1, 104)
    chain = words(2, 400)
    long = words(3, 30_000)
    texts = [
        " ".join(part)
        for part in (base, base[:89], base[16:], long, long[900:], long[9000:])
    ]
    texts += [" ".join(chain[start : start + 104]) for start in range(0, 280, 7)]
    texts += ["Two  words", "two WORDS\n", "É", "é", *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    docs = documents(spark, texts)
    result = find_near_duplicates(docs, ChosenPathJoin(threshold=0.85))
    assert collect_tuples(result)[:3] == [
        (0, 100, 0, True),
        (1, 85, 0, False),
        (2, 84, 2, True),
    ]
    assert_same_table(result.toArrow(), run_reference_sql(docs))
    assert collect_tuples(result) == brute_force_near_duplicates(texts)


def test_clusters_with_outliers_and_shared_templates_match_brute_force(spark):
    rng, base = random.Random(1), words(1, 150)
    texts = [
        apply_random_edits(base, rng.choice([1, 1, 2, 2, 3, 4]), rng)
        for _ in range(150)
    ]
    templated = [words(2, 15) + words(seed, 60) for seed in range(10, 130)]
    texts += [apply_random_edits(text, 0, rng) for text in templated]
    texts += [apply_random_edits(text, 1, rng) for text in templated[:40]]
    docs = documents(spark, texts)
    result = find_near_duplicates(docs, ChosenPathJoin(threshold=0.85, small_node=32))
    assert_same_table(result.toArrow(), run_reference_sql(docs))
    assert collect_tuples(result) == brute_force_near_duplicates(texts)


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    candidate_counts = []
    original_connections = near_dedup._connections

    def spy_connections(nodes, *args):
        candidate_counts.append(nodes.count())
        return original_connections(nodes, *args)

    monkeypatch.setattr(near_dedup, "_connections", spy_connections)
    text = random_text(1, 100)
    docs = documents(spark, [f"{text} {i}" for i in range(10_000)])
    assert collect_tuples(
        find_near_duplicates(docs).groupBy("component_id").count()
    ) == [(0, 10_000)]
    assert sum(candidate_counts) < 3 * 10_000


def test_template_with_variable_length_suffixes_matches_brute_force(spark):
    rng, template = random.Random(2), words(1, 100)
    suffixes = [
        words(rng.randrange(10, 200), 30)[: rng.randint(6, 30)] for _ in range(300)
    ]
    texts = [
        " ".join(template[rng.choice([0, 0, 3]) :] + suffix) for suffix in suffixes
    ]
    result = find_near_duplicates(
        documents(spark, texts), ChosenPathJoin(threshold=0.85, small_node=32)
    )
    expected = brute_force_near_duplicates(texts)
    assert (
        50 < sum(kept for *_, kept in expected) < 250
        and collect_tuples(result) == expected
    )


def test_cluster_just_below_threshold_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_count_dfs = []
    original_connections = near_dedup._connections

    def spy_connections(nodes, *args):
        candidate_count_dfs.append(
            nodes.groupBy("node").count().filter("count > 1").groupBy().sum("count")
        )
        return original_connections(nodes, *args)

    monkeypatch.setattr(near_dedup, "_connections", spy_connections)
    template, n_docs = random_text(1, 44), 6000
    texts = [f"{template} {i} a{i} b{i} c{i} d{i} e{i}" for i in range(n_docs)]
    # The texts above have a pairwise similarity of 0.77; each text below matches exactly one at 0.86.
    duplicates = [f"{template} {i} a{i} x y z" for i in range(100)]
    result = find_near_duplicates(
        documents(spark, texts + duplicates), ChosenPathJoin(threshold=0.85)
    )
    assert collect_tuples(result.filter("NOT kept"), "doc_id", "component_id") == [
        (n_docs + i, i) for i in range(100)
    ]
    assert sum(count_df.first()[0] for count_df in candidate_count_dfs) < 3 * n_docs


def test_higher_recall_uses_more_trees_and_threshold_is_validated():
    assert (
        ChosenPathJoin(recall=0.9).trees
        < ChosenPathJoin().trees
        < ChosenPathJoin(threshold=0.6).trees
    )
    with pytest.raises(ValueError, match="threshold"):
        ChosenPathJoin(threshold=0.2)
