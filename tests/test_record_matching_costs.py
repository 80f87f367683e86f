"""Tests for the shuffle cost of record linkage. The names and the typo are synthetic."""

from tests.costs import measured
from tests.support import make_dump, make_df, name, collect_tuples
from tests.test_text_tiles import NUM_NAMES, random_names
from toposift.learning.record_matching import match_records
from toposift.operators.names import select_candidates


def test_matching_misspelt_record_shuffles_bounded_rows_per_name(spark):
    texts = random_names()
    names_df = make_df(
        spark,
        "admin_names",
        make_dump(*[name(*id_and_text) for id_and_text in enumerate(texts)]),
    )
    records_df = make_df(
        spark, "place_records", [(1, "AAA", f"z{texts[7][1:]}z", 10.0, 20.0, None)]
    )
    with measured(spark) as metrics:
        assert collect_tuples(
            match_records(records_df, select_candidates(names_df)), "predicted_ufi"
        ) == [(7,)]
    assert NUM_NAMES < metrics.shuffled_rows < 25 * NUM_NAMES
