"""Test tiling in the fuzzy text joins, using synthetic names and typos."""

from random import Random

from tests.costs import measured
from tests.support import make_df, collect_tuples
from tests.test_text_joins import edit_distance
from toposift.operators import tiles
from toposift.operators.edit_join import edit_distance_join
from toposift.operators.geocoding import find_closest_keys

NUM_NAMES = 3_000


def random_names(count: int = NUM_NAMES) -> list[str]:
    rng = Random(1)
    return ["".join(rng.choices("abcdefghijklmnop", k=20)) for _ in range(count)]


def test_closest_keys_bounds_shuffle_and_matches_only_within_scope(spark):
    names = random_names()
    reference_df = make_df(
        spark, "scope string, key string", [("AAA", name) for name in names]
    )
    query_rows = [
        (scope, f"z{names[7][1:]}z") for scope in ["AAA", *map(str, range(200))]
    ]
    with measured(spark) as costs:
        result = find_closest_keys(
            make_df(spark, "scope string, typed string", query_rows), reference_df
        )
        assert collect_tuples(result, "scope", "key", "edits") == [("AAA", names[7], 2)]
    assert NUM_NAMES < costs.shuffled_rows < 18 * NUM_NAMES


def test_names_with_long_common_prefix_are_split_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_CHARS", 3_000)
    texts = sorted(f"census tract {i * 7}" for i in range(120))
    df = make_df(spark, "typed string", [(text,) for text in texts])
    pairs = [(a, b, edit_distance(a[12:], b[12:])) for a in texts for b in texts]
    assert collect_tuples(edit_distance_join(df, df.toDF("known"), 1)) == [
        p for p in pairs if p[2] <= 1
    ]
