"""Test the shuffle cost of inferring parent divisions in a single dense region."""

from tests.costs import measured
from tests.support import collect_tuples
from tests.test_nearest_blocks import NUM_POINTS, make_uniform_points
from toposift.operators.hierarchy import infer_hierarchy


def test_parent_inference_shuffles_few_rows_per_division(spark):
    attribute_exprs = (
        "concat('ADM', 2 + id % 2) AS desig_cd",
        "'AAA' AS cc_ft",
        "'AAA-01' AS adm1",
    )
    divisions = make_uniform_points(spark).selectExpr(
        "id AS ufi", "latitude", "longitude", *attribute_exprs
    )
    with measured(spark) as costs:
        assert (
            infer_hierarchy(divisions).filter("parent_ufi % 2 = 0").count()
            == NUM_POINTS // 2
        )
    assert NUM_POINTS < costs.shuffled_rows < 4.5 * NUM_POINTS


def test_ancestor_paths_shuffle_few_rows_with_auto_broadcast_disabled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    attribute_exprs = (
        "concat('ADM', 1 + id % 4) AS desig_cd",
        "'AAA' AS cc_ft",
        "'AAA-01' AS adm1",
    )
    divisions = make_uniform_points(spark).selectExpr(
        "id AS ufi", "latitude", "longitude", *attribute_exprs
    )
    with measured(spark) as costs:
        rows = collect_tuples(infer_hierarchy(divisions))
    paths_by_ufi = {None: []} | {ufi: list(path) for ufi, _, _, path in rows}
    assert len(rows) == NUM_POINTS
    for ufi, parent, root, path in rows:
        assert list(path) == [*paths_by_ufi[parent], ufi] and root == path[0]
        assert [ancestor % 4 for ancestor in path] == list(range(ufi % 4 + 1))
    assert NUM_POINTS < costs.shuffled_rows < 5.5 * NUM_POINTS
