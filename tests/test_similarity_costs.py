"""Shuffle cost of the similarity join, measured on synthetic names."""

from tests.costs import measured
from tests.support import make_df, collect_tuples
from tests.test_text_tiles import random_names
from toposift.operators.similarity import find_similar_keys

# Large enough that the bounded number of n-gram count rows is a small fraction of the total.
NUM_ROWS = 20_000


def test_typical_name_is_shuffled_once_per_prefix_ngram(spark):
    names = random_names(NUM_ROWS)
    keys = make_df(
        spark,
        "cc_ft string, key string",
        [("AAA", n) for n in [*names, f"{names[7]}z"]],
    )
    with measured(spark) as costs:
        assert collect_tuples(find_similar_keys(keys), "key_a", "key_b") == [
            (names[7], f"{names[7]}z")
        ]
    assert NUM_ROWS < costs.shuffled_rows < 20 * NUM_ROWS
