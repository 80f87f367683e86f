"""Tests for reassembling multiline records (quoted line breaks) within their scan tasks."""

import csv
from pathlib import Path
from random import Random
from urllib.parse import unquote

import pytest

from tests.example import write_dump
from tests.support import name, rows_shuffled, collect_tuples
from toposift.operators import joins
from toposift.schemas import ESSENTIAL_COLUMNS
from toposift.sources import readers, records


def small_splits_conf(split_bytes: int, batch_rows: int) -> dict:
    return {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": 0,
        "spark.sql.files.minPartitionNum": 1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
    }


def read_sequentially(lines: list[str]):
    """Yield each record's first line number and text, parsing the file sequentially from the start."""
    reader = csv.reader((f"{line}\n" for line in lines), delimiter="\t")
    start = 0
    for _ in reader:
        yield start + 1, "\n".join(lines[start : reader.line_num])
        start = reader.line_num


@pytest.mark.parametrize("roomy", [True, False])
def test_random_quotes_and_line_breaks_match_sequential_read(
    spark, tmp_path, configure, monkeypatch, roomy
):
    configure(small_splits_conf(300, 4))
    if not roomy:
        configure({"spark.sql.autoBroadcastJoinThreshold": -1})
        monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
        monkeypatch.setattr(records, "HELD_BYTES", 0)
    rng, expected = Random(roomy), []
    fields = ["", "x", '5" x', '"a\nb"', '"a\n"', '"\n\n"', '"""\n""\t"']
    fields.append('"' + "long\n" * 150 + '"')
    for filename, num_rows in (
        ("a.txt", 200),
        ("b.txt", 1),
        ("c.txt", 2),
        ("d.txt", 80),
    ):
        rows = [
            "\t".join(rng.choices(fields, [30] * 7 + [1], k=2)) for _ in range(num_rows)
        ]
        (tmp_path / filename).write_text("\n".join(rows) + "\n")
        expected += read_sequentially("\n".join(rows).split("\n"))
    actual = collect_tuples(
        readers.read_records(spark, str(tmp_path)), "record_id", "first_line", "text"
    )
    assert actual == [(record_id, *record) for record_id, record in enumerate(expected)]


@pytest.mark.parametrize("read", [readers.read_names, readers.read_names_strict])
def test_only_records_spanning_split_boundaries_are_shuffled(
    spark, tmp_path, configure, read
):
    configure(small_splits_conf(9_973, 25))
    full_names = [f"Upper\nTown {i}" for i in range(2000)]
    path = write_dump(
        tmp_path / "names.txt", [name(1, full_name) for full_name in full_names]
    )
    content = (tmp_path / "names.txt").read_bytes()
    # A split starts at the first line that begins after its byte offset.
    split_starts = [
        content[content.index(b"\n", offset) + 1 :]
        for offset in range(0, len(content), 9_973)
    ]
    num_spanning = sum(split_start.startswith(b"Town") for split_start in split_starts)

    names_df = read(spark, path)
    assert [row.full_name for row in sorted(names_df.collect())] == full_names
    assert num_spanning > 0 and rows_shuffled(names_df, "record_id") == 2 * num_spanning
    assert rows_shuffled(names_df, "text") == 0


def names_in_line_order(names_df) -> list[str]:
    return [row.full_name for row in names_df.orderBy("line_no").collect()]


def test_quoted_carriage_return_is_treated_as_line_break(spark, tmp_path):
    lines = ["\t".join(ESSENTIAL_COLUMNS)]
    for field in ("One", '"Upper\rTown"', "Three"):
        lines.append(
            "\t".join(field if c == "full_name" else "1" for c in ESSENTIAL_COLUMNS)
        )
    (tmp_path / "names.txt").write_bytes("\r\n".join(lines).encode())
    names_df = readers.read_names(spark, str(tmp_path))
    assert names_in_line_order(names_df) == ["One", "Upper\rTown", "Three"]


@pytest.mark.parametrize("opening", ["\n\n", "\ufeff"])
def test_allows_blank_lines_or_bom_before_header(spark, tmp_path, opening):
    path = Path(
        write_dump(tmp_path / "names.txt", [name(1, "Upper\nTown"), name(2, "Two")])
    )
    path.write_bytes(opening.encode() + path.read_bytes())
    assert names_in_line_order(readers.read_names_strict(spark, str(path))) == [
        "Upper\nTown",
        "Two",
    ]


@pytest.mark.parametrize("broken", ["b %1.txt", "a.txt,b %1.txt,d.txt"])
def test_only_files_with_multiline_records_are_reassembled(
    spark, tmp_path, configure, monkeypatch, broken
):
    configure(small_splits_conf(1_000, 7))
    full_names, reassembled_files = [], set()
    for filename in ("a.txt", "b %1.txt", "c.txt", "d.txt"):
        separator = "\n" if filename in broken else '"\t'
        names_in_file = [f"Upper{separator}Town {i} of {filename}" for i in range(60)]
        write_dump(
            tmp_path / filename, [name(1, full_name) for full_name in names_in_file]
        )
        full_names += names_in_file

    def spy_join_records(lines_df):
        reassembled_files.update(
            unquote(uri).rsplit("/")[-1] for (uri,) in collect_tuples(lines_df, "file")
        )
        return records.join_records(lines_df)

    monkeypatch.setattr(readers, "join_records", spy_join_records)
    assert (
        names_in_line_order(readers.read_names_strict(spark, str(tmp_path)))
        == full_names
    )
    assert reassembled_files == set(broken.split(","))


@pytest.mark.parametrize("plain_rows", [1, 50])
def test_multiline_file_with_mismatched_header_raises(spark, tmp_path, plain_rows):
    write_dump(tmp_path / "a.txt", [name(1, "Plain")] * plain_rows)
    multiline_path = Path(write_dump(tmp_path / "b.txt", [name(2, "Upper\nTown")] * 10))
    multiline_path.write_text(
        multiline_path.read_text().replace("ufi\tuni", "uni\tufi")
    )
    with pytest.raises(Exception, match="different headers|header does not conform"):
        readers.read_names(spark, str(tmp_path)).collect()
