"""Test that incrementally maintained indexes match a full rebuild from the master table."""

import pytest

from tests.support import (
    assert_same_rows,
    make_df,
    name,
    sample_data_dir,
    collect_tuples,
    write_tables,
)
from toposift import Store
from toposift.plans import ingest
from toposift.plans.division_report import (
    INDEX_TABLES,
    MASTER_TABLE,
    POSTINGS_TABLE,
    write_lookup_table,
    write_master,
)
from toposift.plans.index_upkeep import add_divisions, replace_divisions
from toposift.plans.lookups import search_report, write_name_index
from toposift.queries.inputs import QueryInputs
from toposift.schemas import MASTER_SCHEMA
from toposift.sources import store as stores

FEATURE_ID_COLUMN = "unique_feature_id"
DIVISIONS = [
    (1, "AAA", "Twin Falls"),
    (2, "AAA", "TWIN FALLS"),
    (3, "AAA", "Straße"),
    (4, "BBB", "Strasse"),
    (5, "BBB", "Zone 7"),
    (6, None, None),
    (7, "BBB", "Harbour"),
]


def master(spark, rows):
    columns = (FEATURE_ID_COLUMN, "country_code", "administrative_name")
    return make_df(spark, MASTER_SCHEMA, [dict(zip(columns, row)) for row in rows])


def add_indexes(store):
    write_lookup_table(store.spark, store.root)
    write_name_index(store.spark, store.root)


def replace(store, feature_ids, rows):
    with store.release() as release:
        changed_ids = make_df(
            store.spark, f"{FEATURE_ID_COLUMN} bigint", zip(feature_ids)
        )
        replace_divisions(release, changed_ids, master(store.spark, rows))


def search_feature_ids(store, **filters):
    return [
        ufi
        for (ufi,) in collect_tuples(
            search_report(store.spark, store.root, **filters), FEATURE_ID_COLUMN
        )
    ]


def assert_matches_full_rebuild(store):
    patched_snapshot = store.current()
    add_indexes(store)
    for table in INDEX_TABLES:
        assert_same_rows(patched_snapshot.read(table), store.read(table))


@pytest.fixture
def indexed(spark, output):
    write_master(master(spark, DIVISIONS), output)
    add_indexes(Store(spark, output))
    return Store(spark, output)


def test_updates_and_deletes_propagate_to_all_indexes_across_compaction(
    indexed, monkeypatch
):
    monkeypatch.setattr(stores, "MAX_PATCHES", 2)
    updated_rows = [(5, "BBB", None), (6, "AAA", "Zone 9"), (7, "AAA", "Harbour")]
    replace(indexed, [1, 3, 5, 6, 7], updated_rows)
    assert search_feature_ids(indexed, name_filter=r"twin|stra|\d") == [2, 4, 6]
    assert search_feature_ids(indexed, country_code="bbb") == [4, 5]

    with indexed.release() as release:
        add_divisions(release, master(indexed.spark, [(8, "AAA", "Zone 7")] * 2))
    replace(indexed, [2, 3], [(3, "AAA", "Straße")])
    assert_matches_full_rebuild(indexed)


def test_name_swap_writes_no_postings_and_aborted_commit_changes_nothing(
    indexed, stop_at_release
):
    replace(indexed, [5, 7], [(5, "BBB", "Harbour"), (7, "BBB", "Zone 7")])
    (patch,) = indexed.current().tables[POSTINGS_TABLE].patches
    assert indexed.spark.read.parquet(indexed.resolve(patch)).isEmpty()

    stop_at_release(indexed.current().number + 1)
    with pytest.raises(InterruptedError):
        replace(indexed, [5], [])
    assert search_feature_ids(indexed, name_filter="harbour") == [5]


def test_merge_drops_stale_indexes_and_updates_current_ones(spark, tmp_path, indexed):
    inputs = QueryInputs(spark, sample_data_dir("sf0.001"))
    names, lines, countries = map(
        inputs.path, ("admin_names", "dump_lines", "country_codes")
    )
    empty_delivery = QueryInputs(spark, write_tables(tmp_path / "empty")).path(
        "dump_lines"
    )
    ingest.run_delivery_merge(spark, names, empty_delivery, countries, indexed.root)
    assert indexed.current().tables.keys() & {MASTER_TABLE, *INDEX_TABLES} == {
        MASTER_TABLE
    }

    add_indexes(indexed)
    outcomes = ingest.run_delivery_merge(spark, names, lines, countries, indexed.root)
    assert not outcomes.filter("outcome = 'added'").isEmpty()
    assert_matches_full_rebuild(indexed)
