"""End-to-end tests of the batch jobs, including reruns and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.example import example_names, write_dump
from tests.support import (
    assert_same_rows,
    make_df,
    name,
    sample_data_dir,
    collect_tuples,
)
from toposift import STRICT, Store
from toposift.errors import MalformedDumpError, MissingColumnsError, MissingInputError
from toposift.operators.master import SORT_COLUMNS
from toposift.plans import division_report as report
from toposift.plans import exports, ingest
from toposift.plans.subdivision_report import run_subdivision_report
from toposift.queries.inputs import QueryInputs
from toposift.schemas import DUMP_COLUMNS, ESSENTIAL_COLUMNS, MASTER_SCHEMA
from toposift.sources.files import HadoopFileSystem
from toposift.sources.store import FORMATS

SUMMARY_TABLES = {"Country_Summary", "Top_30_Countries"}


def table_names(spark, output) -> set[str]:
    return set(Store(spark, output).current().tables)


def make_master(spark, *rows: tuple):
    columns = ("country_name", "administrative_name", "generic_term")
    return make_df(spark, MASTER_SCHEMA, [dict(zip(columns, row)) for row in rows])


@pytest.mark.parametrize("format", FORMATS)
def test_division_report(spark, example, output, format):
    paths = example.names, example.countries, output
    metrics = report.run_division_report(spark, *paths, format=format)
    level_tables = {f"ADM{level}_Divisions" for level in "1234D"}
    assert table_names(spark, output) == {
        "All_Admin_Divisions",
        *level_tables,
        *SUMMARY_TABLES,
    }
    assert metrics["stages"]["with_coordinates"] == 12
    assert metrics["statistics"] == {"total_divisions": 8, "countries": 2, "levels": 6}
    assert metrics["levels"]["ADM2"] == 2
    assert [
        (row["country_code"], row["total"]) for row in metrics["top_countries"]
    ] == [
        ("AAA", 4),
        ("BBB", 3),
    ]
    adm1_df = report.read_report(spark, output, "ADM1_Divisions")
    assert adm1_df.columns == report.read_report(spark, output).columns
    assert collect_tuples(adm1_df, "administrative_name") == [
        ("Alpha",),
        ("Delta Alt",),
    ]
    assert collect_tuples(
        report.read_report(spark, output, "Top_30_Countries"), "ADM1H"
    ) == [(0,), (1,)]


def test_only_lenient_job_accepts_dump_without_display_column(
    spark, example, tmp_path, output
):
    names_path = write_dump(tmp_path / "names.txt", example_names(), ESSENTIAL_COLUMNS)
    with pytest.raises(MissingColumnsError):
        exports.run_full_refresh(spark, names_path, example.countries, output)
    assert not Path(output).exists()
    metrics = report.run_division_report(spark, names_path, example.countries, output)
    assert metrics["statistics"]["total_divisions"] == 9


def test_output_is_globally_sorted_across_part_files(spark, output, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    master = QueryInputs(spark, sample_data_dir("sf0.001")).master.filter(
        "country_code IS NULL OR country_code IN ('XVA', 'QUD', 'QUZ')"
    )
    report.write_division_report(master, output)
    exports.run_country_exports(spark, output, output)
    snapshot = Store(spark, output).current()
    for table in snapshot.tables.keys() - SUMMARY_TABLES:
        files = sorted(Path(snapshot.path(table)).glob("*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        sort_keys = [
            [(row[column] is None, row[column]) for column in SORT_COLUMNS]
            for row in rows
        ]
        assert sort_keys == sorted(sort_keys)
        assert len(files) > 1 or len(rows) < 30


def test_subdivision_report(spark, example, output):
    for _ in range(2):
        metrics = run_subdivision_report(
            spark, example.codes, example.countries, output, "csv"
        )
    snapshot = Store(spark, output).current()
    assert {table: snapshot.read(table).count() for table in snapshot.tables} == {
        "All_Subdivisions": 6,
        "Specific_Subdivisions": 4,
        "Country_Summary": 2,
        "Top_20_Countries": 2,
    }
    assert metrics["statistics"]["general_entries"] == 2
    assert metrics["top_countries"][0]["country_short_name"] == "Guinea"


def test_exports_require_master_table(spark, tmp_path, output):
    with pytest.raises(MissingInputError, match="All_Admin_Divisions"):
        exports.run_country_exports(spark, str(tmp_path / "no_report"), output)


@pytest.mark.parametrize(
    "format, ascii_only", [("parquet", False), ("csv", False), ("csv", True)]
)
def test_exports_round_trip_and_overwrite_previous_output(
    spark, output, monkeypatch, format, ascii_only
):
    if ascii_only:
        monkeypatch.setattr(HadoopFileSystem, "takes_unicode_names", lambda _: False)
    exports.write_by_country(make_master(spark, ("Gone", "x")), output, format)
    countries = ["A-B", "A/B", "A-B", "???", "007", " Côte\td'Or ", "../up"]
    master = make_master(
        spark, *[(country, ' "a",\tb ') for country in [*countries, None]]
    )
    exports.write_by_country(master, output, format)
    exported = exports.read_exports(spark, output)
    assert {row.export_name for row in exported.collect()} == {
        "AB",
        "_",
        "007",
        " Côte\tdOr",
        "up",
    }
    assert_same_rows(exported.drop("export_name"), master.dropna(subset="country_name"))


def test_level_table_is_dropped_when_level_becomes_empty(spark, output):
    for level in ("ADM1", "ADM2"):
        master = make_df(spark, MASTER_SCHEMA, [{"administrative_level": level}])
        report.write_by_level(master, output)
    assert table_names(spark, output) == {"ADM2_Divisions"}


def test_refresh_rewrites_only_changed_exports(spark, output, stop_at_release):
    shared_rows = [("Kept", "a"), ("Kept", "b")]
    shared_rows += [("Copies", "e"), ("Copies", "f")]
    old_master = make_master(
        spark, *shared_rows, ("Gone", "c"), ("Shifted", "d", None), ("Copies", "e")
    )
    new_master = make_master(
        spark, *shared_rows, ("New", "c"), ("Shifted", None, "d"), ("Copies", "f")
    )
    exports.write_by_country(old_master, output)
    old_snapshot = Store(spark, output).current()

    stop_at_release(2)
    with pytest.raises(InterruptedError):
        exports.refresh_exports(new_master, output)
    assert collect_tuples(exports.refresh_exports(new_master, output)) == [
        ("Copies", "rewritten", 3, 3),
        ("Gone", "removed", 1, 0),
        ("Kept", "kept", 2, 2),
        ("New", "created", 0, 1),
        ("Shifted", "rewritten", 1, 1),
    ]
    unchanged_table = exports.EXPORTS_PREFIX + "Kept"
    assert Store(spark, output).current().path(unchanged_table) == old_snapshot.path(
        unchanged_table
    )
    assert_same_rows(
        exports.read_exports(spark, output).drop("export_name"), new_master
    )

    store = Store(spark, output)
    current_dirs = {
        Path(store.current().path(table)) for table in store.current().tables
    }
    unused_dirs = set(map(Path, store.unused_folders()))
    assert Path(old_snapshot.path(exports.EXPORTS_PREFIX + "Gone")) in unused_dirs
    for file in Path(output).rglob("*.parquet"):
        assert current_dirs.isdisjoint(file.parents) != unused_dirs.isdisjoint(
            file.parents
        )


def test_retry_of_interrupted_refresh_over_stale_output_matches_clean_run(
    spark, example, output, stop_at_release
):
    exports.write_by_country(make_master(spark, ("Stale", "x")), output)
    stop_at_release(2)
    with pytest.raises(InterruptedError):
        exports.run_full_refresh(
            spark, example.names, example.countries, output, STRICT
        )
    assert table_names(spark, output) == {exports.EXPORTS_PREFIX + "Stale"}

    exports.run_full_refresh(spark, example.names, example.countries, output, STRICT)
    assert collect_tuples(exports.build_table_inventory(spark, output)) == [
        ("export", "Guinea", 2, 2),
        ("export", "GuineaBissau", 3, 3),
        ("report", "ADM1_Divisions", 2, 2),
        ("report", "ADM2_Divisions", 1, 1),
        ("report", "ADM3_Divisions", 1, 1),
        ("report", "ADMD_Divisions", 1, 1),
        ("report", "All_Admin_Divisions", 6, 6),
        ("report", "Country_Summary", 2, None),
        ("report", "Top_30_Countries", 2, None),
    ]


def test_each_delivery_is_parsed_with_its_own_header(spark, example, tmp_path, output):
    delivery_dir = tmp_path / "deliveries"
    delivery_dir.mkdir()
    write_dump(
        delivery_dir / "1.txt",
        [name(1, "Variant", nt="V"), name(2, "First"), name("x", "Bad")],
    )
    no_display_row = name(3, "Shown anyway", display=None)
    second_delivery = [name(1, "A\tB"), name(2, "Second"), no_display_row]
    write_dump(delivery_dir / "2.txt", second_delivery, ESSENTIAL_COLUMNS[::-1])
    write_dump(
        delivery_dir / "3.txt",
        [name(4, "Unusable")],
        [c for c in DUMP_COLUMNS if c != "nt"],
    )

    ingest.run_ingest(spark, str(delivery_dir), output)
    ingest.run_master_from_deliveries(
        spark, str(delivery_dir), example.countries, output
    )
    snapshot = Store(spark, output).current()
    names = collect_tuples(
        snapshot.read(report.MASTER_TABLE), "unique_feature_id", "administrative_name"
    )
    assert names == [(1, "A\tB"), (2, "First"), (3, "Shown anyway")]
    assert snapshot.read(ingest.NAMES_TABLE).count() == 5
    rejected_lines = collect_tuples(
        snapshot.read(ingest.REJECTED_LINES_TABLE), "status", "line_text"
    )
    assert [status for status, _ in rejected_lines] == ["bad_header", "bad_id"]
    assert "\tx\t\tBad\t" in rejected_lines[1][1]
    rejected_files = snapshot.read(ingest.REJECTED_FILES_TABLE)
    assert collect_tuples(rejected_files, "file_name", "missing_columns") == [
        ("3.txt", "nt")
    ]


def test_delivery_merge_inserts_only_new_places_and_is_idempotent(
    spark, example, tmp_path, output
):
    def make_gamma_row(ufi: int, latitude: str) -> dict:
        return name(ufi, "GÁMMA!", lat_dd=latitude, long_dd="22")

    rows = [
        name(1, "Renamed"),
        make_gamma_row(20, "12.02698"),
        make_gamma_row(21, "12.02699"),
        make_gamma_row(22, "12.02699"),
    ]
    paths = (
        example.names,
        write_dump(tmp_path / "new.txt", rows),
        example.countries,
        output,
    )
    columns = ("ufi", "outcome", "stored_ufi", "distance_m")
    skipped = [(1, "known_id", 1, None), (20, "duplicate", 3, 3000)]
    added = [(21, "added", None, None), (22, "added", None, None)]
    assert (
        collect_tuples(ingest.run_delivery_merge(spark, *paths), *columns)
        == skipped + added
    )
    assert (
        collect_tuples(
            report.read_report(spark, output, ingest.HELD_BACK_TABLE), *columns
        )
        == skipped
    )

    assert (
        ingest.run_delivery_merge(spark, *paths).filter("outcome = 'added'").isEmpty()
    )
    master = collect_tuples(
        report.read_report(spark, output), "unique_feature_id", "administrative_name"
    )
    assert len(master) == 10 and {(1, "Alpha"), (21, "GÁMMA!")} <= set(master)


def test_multiline_records_preserve_record_and_line_numbers(spark, tmp_path, output):
    rows = [name(1, "A,\n\nB"), name("x", "Bad id"), name(2, 'C\r"D"'), name(2, "NA")]
    path = write_dump(tmp_path / "names.txt", rows, DUMP_COLUMNS[::-1])
    ingest.run_dump_ingest(spark, path, output)
    snapshot = Store(spark, output).current()
    position_cols = ("record_no", "first_line")
    names = collect_tuples(
        snapshot.read(ingest.NAMES_TABLE), *position_cols, "full_name"
    )
    assert names == [(1, 2, "A,\n\nB"), (3, 6, 'C\r"D"'), (4, 7, None)]
    assert collect_tuples(
        snapshot.read(ingest.REJECTED_LINES_TABLE), *position_cols, "status"
    ) == [(2, 5, "bad_id")]


def test_unclosed_quote_spanning_next_record_fails_ingest(spark, tmp_path, output):
    path = Path(
        write_dump(tmp_path / "names.txt", [name(1, "Open"), name(2, "Quoted\tname")])
    )
    path.write_text(path.read_text().replace("Open", '"Open'))
    with pytest.raises(MalformedDumpError, match="line 2"):
        ingest.run_dump_ingest(spark, str(path), output)
