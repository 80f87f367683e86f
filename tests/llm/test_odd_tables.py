"""Test all operators and stages on null or duplicate ids, column name conflicts and empty input."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from tests.llm.corpus import random_text
from tests.support import make_df, run_params_concurrently
from toposift.llm import queries

TEXT = random_text(1, 60)
LONG = random_text(2, 50_000)
ROWS = [
    (1, TEXT, "aa"),
    (1, TEXT, "aa"),
    (2, None, None),
    (2, LONG, "bb"),
    (3, None, "aa"),
    (4, "", None),
    (5, TEXT, "aa"),
    (None, random_text(3, 60), "aa"),
]
VECTORS = [
    (100, [1.0, 0.0], 1),
    (100, [1.0, 0.0], 1),
    (1, [0.5, 0.0], 1),
    (2, [0.25, 0.0], 2),
    (3, [0.25, 0.0], None),
    (4, None, 2),
    (5, [0.25, None], 2),
    (6, [0.25, float("nan")], 2),
    (8, [], 2),
    (None, [0.25, 0.0], 2),
]

# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMNS = [
    *"block content count fold kept label name node position row score spans value words".split(),
    *"anchor_id at deviation is_anchor n offset part shard start whitened windows".split(),
    "with.dot",
    "with space",
]

EVERY_ROW = [1, 1, 2, 2, 3, 4, 5, None]
EVERY_ID = [1, 2, 3, 4, 5]
EXPECTED_IDS = {
    "unigram_token_counts": EVERY_ROW,
    "repeated_string_removal": EVERY_ID,
    "document_languages": EVERY_ROW,
    "benchmark_contamination": EVERY_ID,
    "toxicity_scores": EVERY_ROW,
    "near_duplicate_groups": EVERY_ID,
    "repeated_sentence_removal": EVERY_ID,
    "exact_duplicate_groups": EVERY_ID,
    "byte_bpe_round_trip": EVERY_ROW,
    "whitened_embeddings": [1, 2, 3, 100, 100, None],
    "hard_negative_triples": [100],
    "token_store_round_trip": EVERY_ID,
    "toxicity": EVERY_ROW,
    "exact_dedup": [1, 2, 3],
    "near_dedup": [1, 2, 3, 4],
    "decontamination": [2, 3, 4],
    "tokenization": EVERY_ROW,
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    docs = make_df(spark, "doc_id bigint, text string, lang string", ROWS)
    tables = {
        "documents": docs,
        "labels": make_df(
            spark, "doc_id bigint, toxic int", [(1, 0), (1, 0), (3, None), (None, 1)]
        ),
        "benchmark": make_df(
            spark, "item_id bigint, text string", [(None, TEXT), (1, None)]
        ),
        "embeddings": make_df(
            spark, "vec_id bigint, embedding array<float>, label int", VECTORS
        ),
    }
    root = tmp_path_factory.mktemp("odd")
    for name, df in tables.items():
        extra_names = [
            column for column in CONFLICTING_COLUMNS if column not in df.columns
        ]
        extra_columns = [
            F.create_map(F.lit(column), F.lit(1)).alias(column)
            for column in extra_names
        ]
        df.select("*", *extra_columns).write.parquet(f"{root}/odd/{name}.parquet")
        df.select("*", *extra_columns).limit(0).write.parquet(
            f"{root}/empty/{name}.parquet"
        )
    return root


@pytest.fixture(scope="module")
def outputs(request, spark, folders):
    def run_case(name: str, tables: str):
        data_dir = f"{folders}/{tables}"
        stages = dict(STAGES)
        if name not in stages:
            return getattr(queries, name)(spark, data_dir).toArrow()
        docs = spark.read.parquet(f"{data_dir}/documents.parquet")
        return stages[name](spark, docs, data_dir).toArrow()

    yield from run_params_concurrently(request, run_case)


@pytest.mark.parametrize("tables", ["odd", "empty"])
@pytest.mark.parametrize("name", EXPECTED_IDS)
def test_handles_edge_case_and_empty_tables(name, tables, outputs):
    result = outputs[name, tables].result()
    ids = result.column(0).sort().to_pylist()
    assert ids == (EXPECTED_IDS[name] if tables == "odd" else [])
    if name in dict(STAGES[:-1]):
        assert result.column_names == ["doc_id", "text", "lang", *CONFLICTING_COLUMNS]
        for row in result.to_pylist():
            assert (row["doc_id"], row["text"], row["lang"]) in ROWS
            assert all(row[column] == [(column, 1)] for column in CONFLICTING_COLUMNS)
        assert tables == "empty" or LONG in result["text"].to_pylist()
