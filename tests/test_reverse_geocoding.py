"""Tests for reverse geocoding when every division is within the search radius of every record."""

from pyspark.sql import functions as F

from tests.costs import measured
from tests.test_nearest_blocks import NUM_POINTS, make_uniform_points
from tests.support import collect_tuples
from toposift.operators import nearest
from toposift.operators.geocoding import reverse_geocode


def test_dense_cluster_shuffles_few_rows_per_record(spark):
    cluster_df = make_uniform_points(spark).withColumns(
        {c: F.col(c) / 10 for c in ("latitude", "longitude")}
    )
    placeholder_cols = dict.fromkeys(("full_name", "desig_cd", "cc_ft"), F.lit(""))
    divisions_df = cluster_df.withColumnRenamed("id", "ufi").withColumns(
        placeholder_cols
    )
    with measured(spark) as metrics:
        geocoded_df = reverse_geocode(
            cluster_df.withColumnRenamed("id", "record_id"), divisions_df
        )
        assert (
            geocoded_df.filter("rank_no = 1 AND distance_m = 0 OR rank_no > 1").count()
            == 3 * NUM_POINTS
        )
    assert NUM_POINTS < metrics.shuffled_rows < 12 * NUM_POINTS


def test_search_partition_size_stays_bounded_on_large_input(
    spark, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": 2})
    placeholder_cols = dict.fromkeys(("full_name", "desig_cd", "cc_ft"), F.lit(""))
    divisions_df = (
        make_uniform_points(spark)
        .withColumnRenamed("id", "ufi")
        .withColumns(placeholder_cols)
    )
    partition_sizes = []
    original_spread = nearest.spread

    def spy_spread(*args, **kwargs):
        partitioned_df = original_spread(*args, **kwargs)
        partition_sizes.extend(
            size
            for _, size in partitioned_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        return partitioned_df

    monkeypatch.setattr(nearest, "spread", spy_spread)
    monkeypatch.setattr(nearest, "BLOCK_TARGETS", 200)
    monkeypatch.setattr(nearest, "TASK_ROWS", 4_000, raising=False)
    geocoded_df = reverse_geocode(
        make_uniform_points(spark).withColumnRenamed("id", "record_id"),
        divisions_df,
        k=1,
    )
    assert collect_tuples(geocoded_df, "record_id", "ufi") == [
        (i, i) for i in range(NUM_POINTS)
    ]
    # Blocks are hash-partitioned, so a task may get more rows than the average.
    assert max(partition_sizes) <= 1.5 * nearest.TASK_ROWS
