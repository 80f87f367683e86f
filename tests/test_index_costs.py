"""Test the cost of building the name index and of searches without a name filter."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.costs import measured
from tests.support import make_df, collect_tuples
from tests.test_index_upkeep import master
from toposift import Store
from toposift.functions import postings
from toposift.operators import division_search
from toposift.operators.pattern_join import (
    distinct_texts,
    build_posting_lists,
    build_gram_postings,
)
from toposift.plans.division_report import (
    GRAM_COUNTS_TABLE,
    POSTINGS_TABLE,
    write_master,
)
from toposift.plans.lookups import write_name_index

EDGE_CASE_NAMES = [
    None,
    "",
    "a",
    "Straße",
    "Strasse",
    "İzmir 7",
    "𠊉𠂬𠊉",
    "a\n\0b.",
    "ab" * 200,
]


@pytest.mark.parametrize("names", [EDGE_CASE_NAMES, [""], ["a", "b"]])
def test_posting_lists_match_postings_and_respect_max_length(
    spark, configure, monkeypatch, names
):
    configure({"spark.sql.shuffle.partitions": 1})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    monkeypatch.setattr(postings, "LIST_LENGTH", 2)
    monkeypatch.setattr(postings, "GATHERED_BYTES", 100)
    df = make_df(spark, "name string", zip(names))
    posting_lists = build_posting_lists(distinct_texts(df, "name"))
    exploded = posting_lists.select("anchor", F.explode("text_id"))
    assert collect_tuples(exploded) == collect_tuples(build_gram_postings(df, "name"))
    assert posting_lists.filter("size(text_id) > 2").isEmpty()


def test_index_build_does_not_shuffle_one_row_per_posting(spark, output):
    rng = Random(1)
    names = [(i, "AAA", "".join(rng.choices("abcd", k=16))) for i in range(5_000)]
    write_master(master(spark, names), output)
    with measured(spark) as costs:
        write_name_index(spark, output)
    snapshot = Store(spark, output).current()
    postings_df = snapshot.read(POSTINGS_TABLE)
    assert collect_tuples(snapshot.read(GRAM_COUNTS_TABLE)) == collect_tuples(
        postings_df.groupBy("anchor").count()
    )
    assert costs.shuffled_rows < postings_df.count() / 4


@pytest.mark.parametrize("pattern, tried", [(None, 12), (r"^\w+$", 400)])
def test_searches_without_name_filter_evaluate_only_first_rows_per_scope(
    spark, monkeypatch, pattern, tried
):
    master_df = master(spark, [(i, f"C{i % 2}", f"Town{i:03}") for i in range(200)])
    pair_counts = []
    original_decide = division_search.decide

    def decide_spy(candidate_pairs, *args):
        pair_counts.append(candidate_pairs.count())
        return original_decide(candidate_pairs, *args)

    monkeypatch.setattr(division_search, "decide", decide_spy)
    request_rows = [(1, None, 7, "c0", None, None), (2, None, 7, "C1", None, "")]
    requests = make_df(
        spark, "division_requests", [*request_rows, (3, None, 7, None, None, pattern)]
    )
    hits = division_search.lookup_divisions(master_df, requests, 3).orderBy(
        "request_id", "hit_no"
    )
    assert [hit.unique_feature_id for hit in hits.collect()] == [
        0,
        2,
        4,
        1,
        3,
        5,
        0,
        1,
        2,
    ]
    assert pair_counts == [tried]
