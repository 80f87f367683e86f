"""Tests for searches that use the persisted name index."""

import pytest

from tests.support import assert_same_rows, sample_data_dir
from toposift.errors import InvalidPatternError
from toposift.operators.division_search import search_divisions
from toposift.plans.division_report import INDEX_TABLES, MASTER_TABLE, read_report
from toposift.plans.lookups import search_report, write_name_index
from toposift.queries.inputs import QueryInputs
from toposift.sources.store import BUCKETS_SETTING, FILE_ROWS_SETTING, Snapshot


@pytest.fixture(scope="module")
def report(spark):
    session = spark.newSession()
    session.conf.set(BUCKETS_SETTING, 4)
    session.conf.set(FILE_ROWS_SETTING, 300)
    root = QueryInputs(session, sample_data_dir("sf0.001")).store_master()
    write_name_index(session, root)
    return root


@pytest.mark.parametrize(
    "fields",
    [
        (None, None, "^(upper|lower) |é"),
        ("xva", "adm2", r"(\w+ ?)+a"),
        (None, None, r"\d"),
        (None, None, r"[^\x00-\x7f]{3}|.{40}"),
        (None, None, r"^\w+$"),
    ],
)
def test_indexed_search_matches_full_scan(spark, report, fields):
    expected_df = search_divisions(read_report(spark, report), *fields)
    assert_same_rows(search_report(spark, report, *fields), expected_df)
    assert not expected_df.isEmpty()


def test_name_search_prunes_index_files_and_skips_master(spark, report, monkeypatch):
    master_df = read_report(spark, report)
    ascii_names_df = master_df.filter(
        "administrative_name RLIKE '^[A-Za-z]{9}$'"
    ).orderBy("unique_feature_id")
    name = ascii_names_df.first().administrative_name
    scan_fractions = {}
    original_read = Snapshot.read

    def spy_read(snapshot, table, near=None):
        df = original_read(snapshot, table, near)
        scan_fractions[table] = df.count() / original_read(snapshot, table).count()
        return df

    monkeypatch.setattr(Snapshot, "read", spy_read)
    hits = search_report(spark, report, name_filter=name.upper())
    assert_same_rows(hits, search_divisions(master_df, name_filter=name))
    assert scan_fractions.keys() == set(INDEX_TABLES[1:])
    assert scan_fractions["Name_Grams"] < 0.03 and max(scan_fractions.values()) < 0.35


def test_search_without_literal_skips_master(spark, report, monkeypatch):
    tables_read, original_read = set(), Snapshot.read

    def spy_read(snapshot, table, near=None):
        tables_read.add(table)
        return original_read(snapshot, table, near)

    monkeypatch.setattr(Snapshot, "read", spy_read)
    assert not search_report(spark, report, name_filter=r"\d").isEmpty()
    assert tables_read == set(INDEX_TABLES[1:])


def test_unknown_ngrams_return_no_rows_and_invalid_pattern_raises(spark, report):
    assert search_report(spark, report, name_filter="☃☃☃").isEmpty()
    with pytest.raises(InvalidPatternError):
        search_report(spark, report, name_filter="(old")
