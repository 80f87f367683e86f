"""Compare the default history code path with the one used for heavily edited features."""

from tests.costs import measured
from tests.support import assert_same_table, sample_data_dir
from toposift.operators import history
from toposift.queries.inputs import QueryInputs


def test_default_path_matches_hot_key_path_and_shuffles_few_rows(spark, monkeypatch):
    inputs = QueryInputs(spark, sample_data_dir("sf0.001"))
    names = inputs.stored_names
    changes = inputs.table("name_changes")
    with measured(spark) as costs:
        versions = history.build_division_history(names, changes).toArrow()
    assert 0 < costs.shuffled_rows < 2 * (names.count() + changes.count())
    monkeypatch.setattr(history, "ORDINARY_NAMES", 0)
    assert_same_table(
        versions, history.build_division_history(names, changes).toArrow()
    )
