import statistics
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df, collect_tuples
from toposift.operators import ranking
from toposift.operators.ranking import HOT_GROUP_SETTING, Groups

MANY_SLICES_CONF = {
    HOT_GROUP_SETTING: 50,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture(scope="module")
def values() -> list[tuple]:
    rng = Random(2)
    keys = [*["hot"] * 400, *["warm"] * 91, *rng.choices("abcdefgh", k=100), "single"]
    return [
        (key, float(rng.choice([1, 1, 1, *range(9)])), row_id)
        for row_id, key in enumerate(keys)
    ]


@pytest.fixture
def rows(spark, values, configure):
    configure(MANY_SLICES_CONF)
    return make_df(spark, "key string, value double, id bigint", values)


@pytest.mark.parametrize("most_hot_groups", [1, 10])
def test_sliced_groups_match_single_window(rows, monkeypatch, most_hot_groups):
    monkeypatch.setattr(ranking, "MAX_HOT_GROUPS", most_hot_groups)
    groups = Groups.of(rows, "key")
    assert collect_tuples(groups.hot_keys) == [("hot",), ("warm",)][:most_hot_groups]
    order_by = [F.desc("value"), "id"]
    is_odd = F.col("id") % 2 == 1
    sliced_df = groups.number(
        groups.number(rows, order_by, "no"), order_by, "odd_no", is_odd
    )
    sliced_df = groups.least_so_far(sliced_df, order_by, "least", F.col("id"))

    window = Window.partitionBy("key").orderBy(*order_by)
    expected_df = rows.withColumns(
        {
            "no": F.count("*").over(window),
            "odd_no": F.when(is_odd, F.count_if(is_odd).over(window)),
            "least": F.min("id").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    assert_same_rows(sliced_df, expected_df)


def test_rows_are_numbered_across_partitions(rows, values):
    numbered_df = ranking.number_rows(rows, ["value", "id"], "no")
    sorted_rows = sorted(values, key=lambda row: row[1:])
    assert collect_tuples(numbered_df, "no", "id") == [
        (i, row[2]) for i, row in enumerate(sorted_rows, 1)
    ]
    assert len(numbered_df.inputFiles()) > 1


def test_medians_are_exact(rows, values):
    values_by_key = {
        key: [value for row_key, value, _ in values if row_key == key]
        for key, _, _ in values
    }
    expected = sorted(
        (key, len(group), statistics.median(group))
        for key, group in values_by_key.items()
    )
    assert (
        collect_tuples(ranking.compute_exact_medians(rows, ["key"], "value", "id"))
        == expected
    )
