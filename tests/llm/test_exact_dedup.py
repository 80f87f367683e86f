import hashlib
import random

import duckdb
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tests.support import assert_same_table, sample_data_dir, collect_tuples
from toposift.llm import exact_dedup, queries
from toposift.llm.exact_dedup import (
    EXACT_DUPLICATES_SQL,
    drop_exact_duplicates,
    find_exact_duplicates,
)


def run_reference_sql(docs):
    with duckdb.connect() as conn:
        conn.register("documents", docs.toArrow())
        return conn.sql(EXACT_DUPLICATES_SQL).to_arrow_table()


def brute_force_exact_duplicates(texts):
    texts = [text or "" for text in texts]
    normalized_texts = [b"".join(text.encode().split()) for text in texts]
    for doc_id, content in enumerate(normalized_texts):
        group_ids = [
            other_id
            for other_id, other in enumerate(normalized_texts)
            if other == content
        ]
        keep_id = min(group_ids, key=lambda other_id: -len(texts[other_id]))
        yield doc_id, keep_id, len(group_ids), keep_id == doc_id, hashlib.sha256(
            content
        ).hexdigest()


def test_matches_brute_force_on_random_and_edge_case_texts(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("aaé \v", k=rng.randint(0, 12))) for _ in range(400)
    ] + EDGE_CASE_TEXTS
    result_df = find_exact_duplicates(documents(spark, texts), block_bytes=4)
    assert collect_tuples(result_df) == list(brute_force_exact_duplicates(texts))


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    docs = documents(spark, ["ab c", "a b\tc", "a\nb c", "abC", None, "", " ", "ab c"])
    assert collect_tuples(
        find_exact_duplicates(docs), "doc_id", "keep_id", "group_size"
    ) == [
        (0, 1, 3),
        (1, 1, 3),
        (2, 1, 3),
        (3, 3, 1),
        (4, 6, 3),
        (5, 6, 3),
        (6, 6, 3),
        (7, 7, 1),
    ]
    assert collect_tuples(drop_exact_duplicates(docs), "doc_id") == [
        (1,),
        (3,),
        (6,),
        (7,),
    ]


@pytest.mark.parametrize("hot_copies", [3, 10**6])
def test_distinct_texts_sharing_blocks_or_prefixes_are_not_merged(
    spark, monkeypatch, hot_copies
):
    monkeypatch.setattr(exact_dedup, "HOT_BLOCK_COPIES", hot_copies)
    rng = random.Random(1)
    texts = ["".join(rng.choices("aaaé ", k=rng.randint(0, 14))) for _ in range(600)]
    docs = documents(spark, texts)
    assert_same_table(
        find_exact_duplicates(docs, block_bytes=3).toArrow(), run_reference_sql(docs)
    )


def test_handles_edge_cases_long_texts_and_large_duplicate_group(spark):
    long_text = random_text(1, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + " ",
        long_text + "x",
        *[random_text(2, 300)] * 1000,
    ]
    docs = documents(spark, texts)
    assert_same_table(find_exact_duplicates(docs).toArrow(), run_reference_sql(docs))


def test_query_matches_reference_sql(spark):
    sf_dir = sample_data_dir("sf0.01")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    assert_same_table(
        queries.exact_duplicate_groups(spark, sf_dir).toArrow(), run_reference_sql(docs)
    )
