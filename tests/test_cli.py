import json

import pytest

from tests.support import sample_data_dir, collect_tuples
from toposift import Store
from toposift.cli import main


@pytest.fixture
def run(spark, capsys):
    def run_command(*argv: str) -> str:
        assert main(argv, spark) == 0
        return capsys.readouterr().out

    return run_command


def test_report_lookup_and_export_commands(spark, run, example, tmp_path, output):
    stdout = run(
        "report", example.names, example.countries, output, "--profile", "strict"
    )
    metrics = json.loads(stdout)
    assert metrics["statistics"] == json.loads(run("stats", output))["statistics"]
    lookup_lines = run(
        "lookup", output, "--country", "aaa", "--level", "adm2"
    ).splitlines()
    assert lookup_lines[1:] == ["2\tGuinea\tADM2\tBeta Es\t11.0\t21.0"]

    requests_path = tmp_path / "requests.csv"
    requests_path.write_text(
        "request_id,req_country,req_level,req_name\n1,bbb,,\n2,,,(\n"
    )
    run("index", output)
    assert run("lookup", output, "--name", "^beta").splitlines() == lookup_lines
    status_counts = run("lookups", output, str(requests_path), output, "--first", "2")
    assert json.loads(status_counts) == {"invalid_pattern": 1, "ok": 1}
    assert Store(spark, output).read("Hits").count() == 2
    assert collect_tuples(Store(spark, output).read("Invalid_Requests")) == [("2", "(")]

    run("export", output, output, "--format", "csv")
    assert "exports/GuineaBissau" in json.loads(run("contents", output))["tables"]
    refresh_lines = run("export", output, output, "--changed-only").splitlines()
    assert sorted(refresh_lines[1:]) == [
        "Guinea\tkept\t2\t2",
        "GuineaBissau\tkept\t3\t3",
    ]


def test_country_command_lists_subdivisions(run, example):
    lines = run(
        "country", example.codes, example.countries, "of", "guinea-bissau"
    ).splitlines()
    assert [line.split("\t")[3:5] for line in lines[1:]] == [["BB-01", "Coast"]]


def test_subdivision_report_and_batch_country_lookup(
    spark, run, example, tmp_path, output
):
    metrics = json.loads(run("subdivisions", example.codes, example.countries, output))
    assert metrics["statistics"]["specific_entries"] == 4

    queries_path = tmp_path / "queries.csv"
    queries_path.write_text("request_id,query_text\n1,guinea\n2,bbb\n")
    run("countries", example.codes, example.countries, str(queries_path), output)
    run("compact", output)
    snapshot = Store(spark, output).current()
    assert collect_tuples(snapshot.read("Resolved_Countries"), "status") == [
        ("ambiguous",),
        ("ok",),
    ]
    assert snapshot.read("Listed_Subdivisions").count() == 3 + 1


def test_clean_and_diff_commands(run, example, output):
    clean_counts = json.loads(run("clean", example.names, example.countries, output))
    assert clean_counts == {"kept": 7, "merged": 0, "quarantined": 1, "repaired": 0}
    assert (
        run("diff", example.names, example.names, output, "--made-at", "2025-06-01")
        == "{}\n"
    )


def test_query_command_runs_predefined_query(spark, run, output):
    run("query", sample_data_dir("sf0.001"), output, "top_designations")
    assert Store(spark, output).read("top_designations").count() == 10


def test_invalid_pattern_is_reported_without_traceback(spark, capsys, example):
    assert main(["country", example.codes, example.countries, "(east"], spark) == 1
    assert "no valid regular expression" in capsys.readouterr().err


def test_missing_input_is_reported_without_traceback(spark, capsys, output):
    assert main(["lookup", output], spark) == 1
    assert "holds no table All_Admin_Divisions" in capsys.readouterr().err
