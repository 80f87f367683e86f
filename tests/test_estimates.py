from bisect import bisect_left, bisect_right
from collections import Counter

from pyspark.sql import functions as F

from tests.support import assert_same_rows, run_sql, sample_data_dir
from toposift.operators import estimates
from toposift.queries import audits, geography, sql


def exact(data_dir: str, query: str) -> list[tuple]:
    rows = run_sql(data_dir, sql.prepend_shared_tables(query)).to_pylist()
    return [tuple(row.values()) for row in rows]


def test_approx_distinct_counts_are_within_tolerance(spark):
    data_dir = sample_data_dir("sf0.1")
    result = audits.approx_country_cardinality(spark, data_dir)
    approx_counts = {row.cc_ft: row[2:] for row in result.collect()}
    exact_counts = exact(
        data_dir,
        "SELECT coalesce(cc_ft, ''), count(*), count(DISTINCT ufi), count(DISTINCT full_name) "
        "FROM names WHERE cc_ft IS NOT NULL GROUP BY ROLLUP (cc_ft)",
    )
    assert len(approx_counts) == len(exact_counts)
    for country, row_count, *distinct_counts in exact_counts:
        assert approx_counts[country][0] == row_count
        for estimate, expected in zip(approx_counts[country][1:], distinct_counts):
            assert abs(estimate - expected) <= max(0.05 * expected, 2)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark):
    data_dir = sample_data_dir("sf0.1")
    coordinate_rows = exact(
        data_dir,
        "SELECT cc_ft, list_sort(list(latitude)), list_sort(list(longitude)) "
        "FROM placed WHERE cc_ft IS NOT NULL GROUP BY cc_ft",
    )
    values = {
        code: {"latitude": lats, "longitude": lons}
        for code, lats, lons in coordinate_rows
    }
    quantiles = geography.approx_coordinate_quantiles(spark, data_dir).collect()
    assert len(quantiles) == len(values) * 2 * len(estimates.PERCENTILES)
    for country, axis, percentile, size, degrees in quantiles:
        axis_values = values[country][axis]
        tolerance = 0.005 * size + 1
        min_rank = bisect_left(axis_values, degrees) + 1
        max_rank = bisect_right(axis_values, degrees)
        assert size == len(axis_values) and min_rank <= max_rank
        assert min_rank - tolerance <= size * percentile / 100 <= max_rank + tolerance


def test_stratified_sample_is_complete_uniform_and_deterministic(spark):
    num_strata, stratum_size = 400, 20
    divisions = spark.range(num_strata * stratum_size + 3).select(
        F.col("id").alias("ufi"),
        F.expr(f"string(nullif(id DIV {stratum_size}, {num_strata}))").alias("cc_ft"),
        F.lit("ADM2").alias("desig_cd"),
        F.lit(None).cast("string").alias("full_name"),
    )
    sample = estimates.stratified_sample(divisions)
    rows = sample.collect()
    assert Counter((row.stratum_size, row.pick_no) for row in rows) == {
        **{(stratum_size, pick_no): num_strata for pick_no in range(1, 6)},
        **{(3, pick_no): 1 for pick_no in range(1, 4)},
    }
    position_counts = Counter(row.ufi % stratum_size for row in rows if row.cc_ft)
    assert all(
        65 <= position_counts[position] <= 135 for position in range(stratum_size)
    )
    assert_same_rows(
        estimates.stratified_sample(divisions.repartition(5, "ufi")), sample
    )
    assert set(estimates.stratified_sample(divisions, seed=1).collect()) != set(rows)
