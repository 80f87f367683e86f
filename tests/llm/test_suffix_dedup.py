import hashlib
import random
import re

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, documents, random_text
from tests.support import make_df, rows_shuffled, sample_data_dir, collect_tuples
from toposift.llm import queries, string_merge
from toposift.llm.batches import lengths_to_offsets
from toposift.llm.string_merge import (
    front_encode,
    front_decode,
    merge_runs,
    compute_lcp_array,
)
from toposift.llm.suffix_dedup import TaskSizes, remove_repeated_strings

SMALL_SIZES = TaskSizes(
    block_bytes=3000, run_suffixes=200, bucket_suffixes=500, hot_seed_uses=10**6
)
HOT_SEED_SIZES = TaskSizes(
    block_bytes=3000, run_suffixes=200, bucket_suffixes=500, hot_seed_uses=4
)
MULTI_HOP_SIZES = TaskSizes(
    block_bytes=2000, bucket_suffixes=100, hot_seed_uses=9, fan_out=3
)


def brute_force_substring_dedup(docs, min_length):
    seen = set()
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        substrings = [
            data[i : i + min_length] for i in range(len(data) - min_length + 1)
        ]
        removed_mask = bytearray(len(data))
        for i, substring in enumerate(substrings):
            if substring in seen:
                removed_mask[i : i + min_length] = b"\1" * min_length
        seen.update(substrings)
        yield {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "n_removed": sum(removed_mask),
            "removed": [
                {"start": m.start(), "end": m.end()}
                for m in re.finditer(b"\1+", removed_mask)
            ],
            "remainder": bytes(
                byte for byte, is_removed in zip(data, removed_mask) if not is_removed
            ),
        }


def assert_matches_brute_force(spark, texts, min_length, sizes):
    ids = random.Random(0).sample(range(-1000, 1000), len(texts))
    docs = list(zip(ids, texts))
    result = remove_repeated_strings(
        make_df(spark, "doc_id long, text string", docs), min_length, sizes
    )
    assert collect_sorted(result) == list(brute_force_substring_dedup(docs, min_length))


@pytest.mark.parametrize(
    ("n_runs", "fan_in"), [(1, 4), (2, 4), (7, 128), (40, 4), (300, 128)]
)
def test_merging_front_coded_runs_returns_sorted_order_and_lcp_array(
    monkeypatch, n_runs, fan_in
):
    monkeypatch.setattr(string_merge, "FAN_IN", fan_in)
    rng = np.random.default_rng(n_runs)
    unsorted = (
        rng.choice([0, 0, 0, 7, 255], (rng.integers(1, 90), 9)) for _ in range(n_runs)
    )
    runs = [np.array(sorted(run.tolist()), np.uint8) for run in unsorted]
    lcps = np.concatenate([compute_lcp_array(run) for run in runs])
    encoded = front_encode(np.vstack(runs), lcps)
    keys = front_decode(encoded, lcps, 9)
    assert len(encoded) == keys.size - lcps.sum() and (keys == np.vstack(runs)).all()
    order, merged_lcps = merge_runs(
        keys, lcps, lengths_to_offsets([len(run) for run in runs])
    )
    assert sorted(order) == list(range(len(keys)))
    assert keys[order].tolist() == sorted(keys.tolist())
    assert (merged_lcps == compute_lcp_array(keys[order])).all()


@pytest.mark.parametrize(
    "sizes", [TaskSizes(), SMALL_SIZES, HOT_SEED_SIZES, MULTI_HOP_SIZES]
)
def test_texts_with_shared_passages_match_brute_force(spark, sizes):
    rng = random.Random(1)
    source = random_text(1, 600).replace("u", "ü")

    def sample_passage():
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([30, 44, 49, 50, 51, 70, 200])]

    texts = [
        "#".join(sample_passage() for _ in range(rng.randint(0, 6))) for _ in range(120)
    ]
    assert_matches_brute_force(
        spark, [*texts, *texts[:10], *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS], 50, sizes
    )


@pytest.mark.parametrize("sizes", [SMALL_SIZES, HOT_SEED_SIZES, MULTI_HOP_SIZES])
def test_binary_alphabet_with_null_byte_matches_brute_force(spark, sizes):
    rng = random.Random(2)
    texts = ["".join(rng.choices("\0\0a", k=rng.randint(0, 150))) for _ in range(200)]
    assert_matches_brute_force(spark, texts, 20, sizes)


def test_long_and_periodic_texts_match_brute_force(spark):
    long = random_text(3, 40_000)
    texts = [
        long,
        long[1000:] + long[:1000],
        long[::-1],
        "ab" * 90_000,
        "ab" * 25,
        "b" + "ab" * 24,
    ]
    assert_matches_brute_force(spark, texts, 50, TaskSizes())


def test_shuffled_rows_scale_linearly_with_block_count(spark):
    n_blocks = 200
    sizes = TaskSizes(block_bytes=1, bucket_suffixes=300, fan_out=6)
    docs = documents(spark, [random_text(i // 2, 600) for i in range(n_blocks)])
    result = remove_repeated_strings(docs, sizes=sizes)
    assert all(
        (row.n_removed == row.n_bytes) == row.doc_id % 2 for row in result.collect()
    )
    # Allow for three exchanges of three hops each, plus a few rows for blocks and resolved spans.
    assert (
        rows_shuffled(result, "stop") < 10 * sizes.fan_out * n_blocks < n_blocks**2 / 3
    )
    assert (
        "hashpartitioning" not in result._jdf.queryExecution().executedPlan().toString()
    )


def test_query_matches_brute_force_on_sample_data(spark):
    data_dir = sample_data_dir("sf0.001")
    docs = collect_tuples(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    assert collect_tuples(queries.repeated_string_removal(spark, data_dir)) == [
        (
            doc_id,
            n_bytes,
            n_removed,
            len(removed),
            hashlib.sha256(remainder).hexdigest(),
        )
        for doc_id, n_bytes, n_removed, removed, remainder in map(
            dict.values, brute_force_substring_dedup(docs, 50)
        )
    ]
