"""Test the read and shuffle cost of ingesting a dump with quoted line breaks."""

from pathlib import Path

from tests.costs import measured
from tests.example import write_dump
from tests.support import name, collect_tuples
from tests.test_records import small_splits_conf
from toposift import Store
from toposift.plans import ingest
from toposift.schemas import DUMP_COLUMNS


def test_headers_and_split_boundaries_need_no_full_scan(
    spark, tmp_path, output, configure
):
    configure(small_splits_conf(60_000, 100))
    configure(
        {"parquet.page.row.count.limit": 20, "parquet.page.size.row.check.min": 1}
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    full_names = [f"Upper\nTown {i}" for i in range(4000)]
    path = write_dump(
        tmp_path / "names.txt", [name(1, full_name) for full_name in full_names]
    )
    with measured(spark) as costs:
        ingest.run_dump_ingest(spark, path, output)
    names = Store(spark, output).read(ingest.NAMES_TABLE)
    expected = [(i, 2 * i, full_name) for i, full_name in enumerate(full_names, 1)]
    assert collect_tuples(names, "record_no", "first_line", "full_name") == expected
    # Reads per record: two input lines, one pass to parse it and two passes to sort it.
    assert costs.rows_read < 6 * len(full_names)
    assert costs.shuffled_rows < 1.1 * len(full_names)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, output, configure):
    configure(small_splits_conf(64, 2))
    dump_dir = tmp_path / "dumps"
    dump_dir.mkdir()
    rows = [name(1, "Upper\nTown"), name(1, "Upper\nTown"), name(None, None)]
    write_dump(dump_dir / "a.txt", rows, DUMP_COLUMNS[::-1])
    write_dump(dump_dir / "b.txt", [])
    # Synthetic cases: a header that spans lines and input splits, and one after a blank line.
    multiline_path = Path(write_dump(dump_dir / "c.txt", [name(2, "Two")]))
    multiline_path.write_text(
        multiline_path.read_text().replace("generic", 'generic\t"a\nb"', 1)
    )
    leading_blank_path = Path(write_dump(dump_dir / "d.txt", []))
    leading_blank_path.write_text("\n" + leading_blank_path.read_text())
    ingest.run_dump_ingest(spark, str(dump_dir), output)
    snapshot = Store(spark, output).current()
    position_cols = ("record_no", "first_line")
    assert collect_tuples(
        snapshot.read(ingest.NAMES_TABLE), *position_cols, "ufi", "full_name"
    ) == [
        (1, 2, 1, "Upper\nTown"),
        (2, 4, 1, "Upper\nTown"),
        (3, 6, None, None),
        (6, 3, 2, "Two"),
    ]
    rejected = collect_tuples(
        snapshot.read(ingest.REJECTED_LINES_TABLE), *position_cols, "status"
    )
    assert rejected == [(8, 2, "bad_header")]
