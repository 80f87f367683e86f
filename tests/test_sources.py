from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.example import write_dump
from tests.support import assert_same_rows, make_df, name, collect_tuples
from toposift.concurrency import run_concurrently
from toposift.errors import (
    ConcurrentReleaseError,
    MalformedDumpError,
    MissingColumnsError,
    MissingInputError,
    NoSharedDirectoryError,
)
from toposift.schemas import DUMP_COLUMNS, ESSENTIAL_COLUMNS
from toposift.sources import readers, scratch
from toposift.sources import store as stores
from toposift.sources.files import HadoopFileSystem
from toposift.sources.store import FORMATS, Store

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": 700,
    "spark.sql.files.openCostInBytes": 0,
}


def test_columns_are_read_by_header_name(spark, tmp_path):
    rows = [
        name(1, ' x "q"\ty\\ ', adm1="01", lang_cd="nan", uni="1.5", extra="ignored")
    ]
    path = write_dump(tmp_path / "names.txt", rows, ["extra", *reversed(DUMP_COLUMNS)])
    columns = ("ufi", "uni", "full_name", "adm1", "lang_cd")
    (row,) = collect_tuples(readers.read_names(spark, path), *columns)
    assert row == (1, None, ' x "q"\ty\\ ', "01", None)
    assert readers.read_names(spark, path, markers=[""]).first().lang_cd == "nan"


def test_row_order_is_preserved_across_input_splits(spark, tmp_path, configure):
    configure(SMALL_SPLITS_CONF)
    for file, ids in (("a.txt", range(200, 100, -1)), ("b.txt", range(100, 0, -1))):
        write_dump(tmp_path / file, [name(1, "Same", uni=uni) for uni in ids])
    names = readers.read_names(spark, str(tmp_path))
    assert names.rdd.getNumPartitions() > 8
    assert [row.uni for row in names.orderBy("line_no").collect()] == list(
        range(200, 0, -1)
    )


def test_only_strict_reader_requires_all_columns(spark, tmp_path):
    path = write_dump(tmp_path / "names.txt", [name(1, "A")], ESSENTIAL_COLUMNS)
    assert "display" not in readers.read_names(spark, path).columns
    missing_columns = "rk, efctv_dt, term_dt_f, term_dt_n, fc, display"
    with pytest.raises(MissingColumnsError, match=missing_columns):
        readers.read_names_strict(spark, path)


@pytest.mark.parametrize("read", [readers.read_names, readers.read_countries])
@pytest.mark.parametrize("file", ["absent.txt", "absent.parquet"])
def test_missing_input_error_includes_file_name(spark, tmp_path, read, file):
    with pytest.raises(MissingInputError, match=file):
        read(spark, str(tmp_path / file))


def test_code_list_reader_handles_bom_and_quoted_newlines(spark, tmp_path):
    path = tmp_path / "countries.csv"
    text = 'Full_Name,Country_Code,Short_Name\r\n"Two\nLines, ""x""",007,NA\r\n'
    path.write_bytes(text.encode("utf-8-sig"))
    assert collect_tuples(readers.read_countries(spark, str(path))) == [
        ("007", None, 'Two\nLines, "x"')
    ]


@pytest.mark.parametrize("format", FORMATS)
def test_table_write_read_round_trip(spark, output, format):
    texts = [
        ' a,"b"\t ',
        "two\nlines",
        "cr\r\nlf",
        "back\\",
        '\\"',
        "𠊉é",
        "#note",
        "",
        None,
    ]
    numbers = [0.1 + 0.2, float("inf"), float("-inf"), -1e-300, None]
    df = make_df(
        spark, "text string, number double", [(t, n) for t in texts for n in numbers]
    )
    with Store(spark, output).release() as release:
        release.write("T", df, format)
    assert_same_rows(Store(spark, output).read("T"), df)


def test_failed_release_is_not_committed(spark, output):
    store = Store(spark, output)
    with store.release() as release:
        release.write("T", spark.range(3))
    with pytest.raises(InterruptedError), store.release() as failed_release:
        failed_release.write("T", spark.range(9))
        failed_release.notes["half"] = "done"
        raise InterruptedError
    assert store.read("T").count() == 3 and store.current().notes == {}
    assert store.unused_folders() == [store.resolve(failed_release.folder)]


def test_fresh_release_hides_previous_tables_without_deleting_files(spark, output):
    store = Store(spark, output)
    with store.release() as release:
        release.write("Old", spark.range(3))
    files = set(Path(output).rglob("*"))
    with store.release(fresh=True) as release:
        release.write("New", spark.range(1))
    with pytest.raises(MissingInputError, match="no table Old"):
        store.read("Old")
    assert files <= set(Path(output).rglob("*"))


def test_second_concurrent_commit_fails(spark, output):
    store = Store(spark, output)
    with pytest.raises(
        ConcurrentReleaseError
    ), store.release(), store.release() as first:
        first.notes["winner"] = "first"
    assert store.current().notes == {"winner": "first"}


def test_upserts_replace_all_rows_per_key_and_are_compacted(spark, output, monkeypatch):
    monkeypatch.setattr(stores, "MAX_PATCHES", 2)
    store, expected = Store(spark, output), []
    batches = [
        ([(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")], []),
        ([(1, "f")], [2]),
        ([(4, "g"), (4, "h")], [1]),
        ([(2, "i")], [2, 9]),
        ([], [4]),
    ]
    for rows, affected_keys in batches:
        with store.release() as release:
            affected_keys_df = make_df(
                spark, "id bigint", [(key,) for key in affected_keys]
            )
            release.upsert(
                "T",
                make_df(spark, "id bigint, value string", rows),
                ["id"],
                affected_keys_df,
            )
        replaced_keys = {*affected_keys, *(key for key, _ in rows)}
        expected = [row for row in expected if row[0] not in replaced_keys] + rows
        assert set(collect_tuples(store.read("T"))) == set(expected)
        assert len(store.current().tables["T"].patches) <= 2
    store.compact()
    assert set(collect_tuples(spark.read.parquet(store.current().path("T")))) == set(
        expected
    )


def test_scratch_files_are_written_to_shared_folder(spark):
    shared_folder = scratch.get_shared_folder(spark).removeprefix("file:")
    assert all(
        shared_folder in file
        for file in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_configured_shared_folder():
    def mock_cluster_session(conf: dict):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.get_shared_folder(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:/work/"})
        )
        == "hdfs:/work"
    )
    with pytest.raises(NoSharedDirectoryError):
        scratch.get_shared_folder(mock_cluster_session({}))


@pytest.mark.parametrize("multi_line", [None, True])
def test_quoted_newlines_are_preserved_across_input_splits(
    spark, tmp_path, configure, multi_line
):
    configure(SMALL_SPLITS_CONF)
    spellings = [
        "Two\nlines",
        'a\t"b"\r\n\n"',
        "Plain",
        "\n".join(["long"] * 400),
        '\n"\t"\n',
    ] * 8
    path = write_dump(
        tmp_path / "names.txt", [name(1, spelling) for spelling in spellings]
    )
    with open(path, "a") as file:
        file.write('\t2\t\tStray 5" quote\n\t3\t\t"Last\none"\n')
    names = (
        readers.read_names(spark, path, multi_line=multi_line)
        .orderBy("line_no")
        .collect()
    )
    assert [row.full_name for row in names] == [
        *spellings,
        'Stray 5" quote',
        "Last\none",
    ]


def test_unterminated_quoted_field_raises(spark, tmp_path):
    path = write_dump(tmp_path / "names.txt", [name(1, "Fine")])
    with open(path, "a") as file:
        file.write('\t2\t\t"Open\n\t3\t\tNext\n')
    with pytest.raises(MalformedDumpError, match="never closed"):
        readers.read_names(spark, path)


def test_repeated_appends_keep_folder_count_bounded(spark, output):
    store = Store(spark, output)
    for i in range(100):
        with store.release() as release:
            release.append("T", spark.range(i, i + 1, numPartitions=1))
        assert len(release.tables["T"].additions) <= stores.MAX_PATCHES
    assert store.current().number == 100
    assert collect_tuples(store.read("T")) == [(i,) for i in range(100)]


@pytest.mark.parametrize("key", ["id", "home"])
def test_bucket_pruned_read_applies_patches_that_move_rows(spark, output, key):
    def to_df(rows):
        return make_df(spark, "id bigint, home bigint", rows)

    store = Store(spark, output)
    for rows in ([(i, i) for i in range(200)], [(1, 2)], [(2, 3), (200, 1)]):
        with store.release() as release:
            release.upsert("T", to_df(rows), [key], bucket_by="home")
    for home in (1, 2, 3):
        pruned_df = store.current().read("T", near=to_df([(0, home)]))
        assert pruned_df.count() < 40
        assert_same_rows(
            pruned_df.filter(f"home = {home}"), store.read("T").filter(f"home = {home}")
        )


def test_reading_few_keys_prunes_most_of_large_table(
    spark, output, configure, monkeypatch
):
    configure({stores.BUCKETS_SETTING: 2, stores.FILE_ROWS_SETTING: 1_000})
    store = Store(spark, output)
    with store.release() as release:
        df = spark.range(150_000).selectExpr(
            "id", "IF(id % 3 = 0, 0, id div 2) AS home"
        )
        release.write("T", df, bucket_by="home")
        release.upsert(
            "T", make_df(spark, "id bigint, home bigint", [(7, 10_001)]), ["id"]
        )
    lookup_keys = spark.range(100).selectExpr("10000 * (1 + id % 5) + id AS home")
    pruned_df = store.current().read("T", near=lookup_keys)
    full_df = store.read("T")
    assert pruned_df.count() < 0.15 * 150_000
    assert_same_rows(
        pruned_df.join(lookup_keys, "home"), full_df.join(lookup_keys, "home")
    )
    monkeypatch.setattr(stores, "MAX_SOUGHT_KEYS", 99)
    assert store.current().read("T", near=lookup_keys).count() == 150_000


@pytest.mark.parametrize("base_rows, rewritten", [(10, True), (100_000, False)])
def test_patches_larger_than_base_are_compacted_into_it(
    spark, output, monkeypatch, base_rows, rewritten
):
    monkeypatch.setattr(stores, "MAX_PATCHES", 2)
    store, base_paths = Store(spark, output), set()
    for df in (
        spark.range(base_rows),
        spark.range(-1, 1),
        spark.range(-2, 0),
        spark.range(1),
    ):
        with store.release() as release:
            release.upsert("T", df, ["id"])
        base_paths.add(release.path("T"))
    assert len(base_paths) == 1 + rewritten and store.read("T").count() == base_rows + 2


def test_short_lived_scratch_is_deleted_on_context_exit(spark):
    long_lived_df = scratch.materialize(spark.range(3))
    with scratch.short_lived_scratch(spark):
        (short_lived_df,) = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(3))
        )
        files = short_lived_df.inputFiles()
    assert (
        not any(HadoopFileSystem(spark, file).exists(file) for file in files)
        and long_lived_df.count() == 3
    )
