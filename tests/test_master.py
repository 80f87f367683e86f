"""Tests for the master table build and its summaries, using the hand-computed example."""

import pytest

from tests.support import (
    assert_same_rows,
    make_dump,
    make_df,
    name,
    sample_data_dir,
    collect_tuples,
)
from toposift import LENIENT, STRICT, read_countries, read_names, read_subdivisions
from toposift.operators import master as masters
from toposift.operators import names as naming
from toposift.operators import quality, summaries
from toposift.operators import subdivisions as listing
from toposift.queries import reports
from toposift.queries.inputs import QueryInputs
from toposift.schemas import MASTER_TYPES


@pytest.fixture(scope="module")
def names(spark, example):
    return read_names(spark, example.names)


@pytest.fixture(scope="module")
def countries(spark, example):
    return read_countries(spark, example.countries)


@pytest.fixture(scope="module")
def master(names, countries):
    return masters.build_divisions(names, countries)


def name_ids_by_feature(master_df) -> dict:
    return dict(collect_tuples(master_df, "unique_feature_id", "unique_name_id"))


def test_lenient_build_selects_best_names(master):
    assert dict(master.dtypes) == MASTER_TYPES
    assert name_ids_by_feature(master) == {
        1: 12,
        2: 21,
        3: 31,
        4: 42,
        -5: 51,
        6: 61,
        9: 93,
        10: 101,
    }


def test_strict_build_selects_best_names(names, countries):
    strict_df = masters.build_divisions_strict(names, countries)
    assert name_ids_by_feature(strict_df) == {1: 12, 2: 22, 4: 42, -5: 51, 6: 61, 9: 93}


def test_coalesce_fills_nulls_and_row_selection_preserves_them(names):
    candidates = naming.select_candidates(names).filter("ufi = 1")
    columns = ("full_name", "lang_cd", "generic")
    assert collect_tuples(naming.coalesce_best_name(candidates), *columns) == [
        ("Alpha", "eng", "Province")
    ]
    assert collect_tuples(naming.select_best_name_row(candidates), *columns) == [
        ("Alpha", None, None)
    ]


def test_name_id_breaks_ties_without_line_numbers(spark):
    names_df = make_df(
        spark, "admin_names", make_dump(name(1, "Late", uni=9), name(1, "Early", uni=8))
    )
    for df, expected in ((names_df, "Late"), (names_df.drop("line_no"), "Early")):
        assert (
            naming.coalesce_best_name(naming.select_candidates(df)).first().full_name
            == expected
        )


def test_individual_filters(names):
    admin_df = naming.filter_administrative(names)
    assert admin_df.count() == 14
    assert naming.filter_display_present(admin_df).count() == 13
    assert naming.filter_display_present(admin_df.drop("display")).count() == 14
    assert naming.filter_display_flag(admin_df).count() == 11
    assert naming.filter_coordinates(admin_df).count() == 13


def test_unmatched_code_leaves_country_columns_null(master):
    unmatched_df = master.filter("unique_feature_id = 6")
    assert collect_tuples(
        unmatched_df, "country_code", "country_name", "country_full_name"
    ) == [(None,) * 3]


def test_country_join_is_null_safe_and_fans_out_on_duplicate_codes(spark):
    names = make_df(
        spark, "admin_names", make_dump(name(1, "A", cc_ft=None), name(2, "B"))
    )
    countries = make_df(
        spark, "country_codes", [(None, "Void"), ("AAA", "One"), ("AAA", "Two")]
    )
    master_df = masters.build_divisions(names, countries)
    actual = collect_tuples(master_df, "unique_feature_id", "country_name")
    assert actual == [(1, "Void"), (2, "One"), (2, "Two")]


def test_sort_preview_and_filter_divisions(master):
    sorted_names = [
        row.administrative_name for row in masters.sort_divisions(master).collect()
    ]
    assert (
        ", ".join(sorted_names)
        == "Alpha, Beta Tr, Gamma, Kappa, Delta Alt, Epsilon, Iota, Zeta"
    )
    preview = masters.preview_divisions(master, 2)
    assert collect_tuples(preview, "sort_no", "administrative_name") == [
        (1, "Alpha"),
        (2, "Beta Tr"),
    ]
    assert set(name_ids_by_feature(masters.filter_by_level(master, "ADM1"))) == {1, 4}
    assert set(name_ids_by_feature(masters.filter_by_country(master, "Guinea"))) == {
        1,
        2,
        3,
        10,
    }


def test_pivot_has_one_column_per_distinct_level(master):
    counts = summaries.country_level_counts(master)
    pivot = summaries.pivot_country_levels(counts)
    assert pivot.columns[2:] == ["ADM1", "ADM1H", "ADM2", "ADM3", "ADM4", "total"]
    assert pivot.collect() == [
        ("AAA", "Guinea", 1, 0, 2, 0, 1, 4),
        ("BBB", "Guinea-Bissau", 1, 1, 0, 1, 0, 3),
    ]
    assert summaries.pivot_country_levels(counts, ["ADMD"]).first() == (
        "AAA",
        "Guinea",
        0,
        4,
    )


def test_pivot_raises_on_too_many_levels(master, configure):
    configure({"spark.sql.pivotMaxValues": 2})
    with pytest.raises(ValueError, match="over 2 levels"):
        summaries.pivot_country_levels(summaries.country_level_counts(master))


def test_quality_funnel_and_coverage_ratio(names, countries):
    assert collect_tuples(
        quality.compute_quality_funnel(names, countries).drop("retained_pct")
    ) == [
        ("lenient", 4, 15, 14, 13, 12, 8, 8),
        ("strict", 4, 15, 14, 11, 10, 6, 6),
    ]
    assert quality.compute_coverage_ratio(names, countries, STRICT).collect() == [
        ("strict", 60.0)
    ]


def test_subdivisions(spark, example, countries):
    codes = read_subdivisions(spark, example.codes)
    subdivisions_df = listing.build_subdivisions(codes, countries)
    assert listing.subdivision_stats(codes, countries).collect() == [(6, 6, 4, 2, 4)]
    assert collect_tuples(
        listing.subdivision_counts(subdivisions_df),
        "country_code",
        "number_of_subdivisions",
    ) == [
        ("AAA", 2),
        ("BBB", 1),
    ]
    general_df = listing.filter_general_subdivisions(subdivisions_df)
    assert collect_tuples(general_df, "subdivision_code") == [("AA-000",), ("CC-000",)]


def test_best_name_is_independent_of_partitioning_and_row_order(spark):
    names = QueryInputs(spark, sample_data_dir("sf0.001")).names
    for profile in (LENIENT, STRICT):
        shuffled_df = names.repartition(7, "full_name").sortWithinPartitions(
            "nt", ascending=False
        )
        assert_same_rows(
            naming.coalesce_best_name(naming.select_candidates(shuffled_df, profile)),
            naming.coalesce_best_name(naming.select_candidates(names, profile)),
        )


def test_pivot_matches_long_format_counts_on_sample_data(spark):
    data_dir = sample_data_dir("sf0.001")
    pivot = reports.country_level_pivot(spark, data_dir)
    levels = pivot.columns[2:-1]
    cells = [
        (*row[:2], level, row[level]) for row in pivot.collect() for level in levels
    ]
    assert levels == sorted(levels)
    assert sorted(cell for cell in cells if cell[3]) == collect_tuples(
        reports.country_level_counts(spark, data_dir)
    )
