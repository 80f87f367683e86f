"""Test skewed groups so large that processing all of their billions of pairs would not finish."""

import pytest
from pyspark.sql import functions as F

from tests.support import make_dump, make_df, name, collect_tuples
from toposift.operators import clusters, geocoding, selection, timeline
from toposift.operators.history import build_division_history
from toposift.operators.names import coalesce_best_name, select_candidates
from toposift.operators.nearest import find_k_nearest

NUM_ROWS = 60_000


@pytest.fixture
def crowd(spark):
    """Return a factory that replicates one candidate, overriding columns with SQL on `line_no`."""

    def make_candidates(**overrides: str):
        template = make_df(
            spark, "admin_names", make_dump(name(1, "Santa Maria"))
        ).drop("line_no")
        literals = [
            F.lit(template.first()[c]).cast(dtype).alias(c)
            for c, dtype in template.dtypes
        ]
        copies = spark.range(NUM_ROWS).select(F.col("id").alias("line_no"), *literals)
        return select_candidates(
            copies.withColumns({c: F.expr(e) for c, e in overrides.items()})
        )

    return make_candidates


def test_heavily_duplicated_place_forms_one_cluster(crowd):
    result = clusters.cluster_duplicates(coalesce_best_name(crowd(ufi="line_no")))
    assert collect_tuples(result.groupBy("cluster_ufi", "cluster_size").count()) == [
        (0, NUM_ROWS, NUM_ROWS)
    ]


def test_dense_grid_of_localities_forms_one_settlement(crowd):
    grid_candidates = crowd(
        ufi="line_no",
        lat_dd="string(10 + line_no % 250 / 1e4)",
        long_dd="string(20 + (line_no DIV 250) / 1e4)",
    )
    result = clusters.cluster_settlements(coalesce_best_name(grid_candidates))
    assert collect_tuples(result.drop("ufi").distinct()) == [("core", 0, NUM_ROWS)]


def test_fuzzy_geocode_handles_many_typos_of_common_name(spark, crowd):
    # Synthetic typos: replace the last letter with each of 20,000 other characters.
    typos = [(i, None, "Santa Mari" + chr(0x4E00 + i)) for i in range(20_000)]
    result = geocoding.fuzzy_geocode(
        make_df(spark, "place_records", typos), crowd(ufi="line_no")
    )
    assert collect_tuples(result.groupBy("edits", "matches", "ufi").count()) == [
        (1, NUM_ROWS, 0, len(typos))
    ]


def test_rename_timeline_handles_daily_renames(crowd):
    daily_names = crowd(
        full_name="string(line_no)",
        efctv_dt="string(date_add(DATE '1800-01-01', int(line_no)))",
        term_dt_n="string(date_add(DATE '1800-01-02', int(line_no)))",
    )
    by_delta = timeline.build_rename_timeline(daily_names).groupBy(
        F.expr("int(new_name) - int(old_name)")
    )
    assert collect_tuples(by_delta.count()) == [(1, NUM_ROWS - 1), (None, 1)]


def test_hot_feature_names_are_ranked_in_slices(crowd):
    ranked = selection.rank_candidates(crowd(display="IF(line_no % 2 = 0, 'Y', 'N')"))
    strict_rank_check = "strict_no <=> IF(line_no % 2 = 0, line_no / 2 + 1, NULL)"
    assert (
        ranked.filter(f"lenient_no = line_no + 1 AND {strict_rank_check}").count()
        == NUM_ROWS
    )
    assert any("slices" in file for file in ranked.inputFiles())


def test_k_nearest_handles_distinct_points_tied_within_one_metre(spark):
    points = spark.range(NUM_ROWS).select(
        "id",
        (10 + F.pmod(F.xxhash64("id"), F.lit(10**6)) * 6e-12).alias("latitude"),
        (20 + F.pmod(F.hash("id"), F.lit(10**6)) * 6e-12).alias("longitude"),
    )
    stats = find_k_nearest(points, points, 3).agg(
        F.count("*"), F.max("distance_m"), F.max("target")
    )
    row_count, max_distance, max_target = stats.first()
    assert (row_count, max_distance) == (3 * NUM_ROWS, 0) and max_target < 30


def test_history_handles_new_best_name_every_second(spark):
    names = make_df(
        spark, "admin_names", make_dump(name(1, "First", name_rank=str(NUM_ROWS + 1)))
    )
    row = names.first()
    literals = [
        F.lit(row[column]).cast(dtype).alias(column) for column, dtype in names.dtypes
    ]
    overrides = {
        "op": "'insert'",
        "uni": "-id",
        "name_rank": f"string({NUM_ROWS} - id)",
    }
    overrides |= {"change_id": "id", "changed_at": "timestamp_seconds(id)"}
    changes = spark.range(NUM_ROWS).select("id", *literals)
    changes = changes.withColumns(
        {column: F.expr(sql) for column, sql in overrides.items()}
    )
    versions = build_division_history(names, changes)
    is_correct = "version_no = 2 - uni AND unix_seconds(valid_from) = -uni"
    assert versions.agg(F.count("*"), F.count_if(F.expr(is_correct))).first() == (
        NUM_ROWS + 1,
        NUM_ROWS,
    )
