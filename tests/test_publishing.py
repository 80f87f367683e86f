"""Tests that exports and releases are either written to the exact reported path or rejected."""

import os
import subprocess
import sys
from pathlib import Path

import pandas as pd
import pytest

from tests.support import make_df, name
from toposift.plans.division_report import write_master
from toposift.schemas import MASTER_SCHEMA

PUBLISH_SCRIPT = """
import sys
from toposift.cli import main
from toposift.session import build_session

spark = build_session({"spark.master": "local[2]", "spark.sql.shuffle.partitions": "2"})
for report in sys.argv[1:]:
    main(["export", report, f"{report}-exports", "--plain-paths"], spark)
"""


def store_report(spark, report_dir: Path, *rows: tuple) -> str:
    columns = ("country_name", "administrative_name", "unique_feature_id")
    master_df = make_df(spark, MASTER_SCHEMA, [dict(zip(columns, row)) for row in rows])
    write_master(master_df, str(report_dir))
    return str(report_dir)


def test_ascii_locale_exports_ascii_paths_and_rejects_non_ascii(spark, tmp_path):
    ascii_report = store_report(spark, tmp_path / "plain", ("New Guinea", "Alpha", 1))
    accented_report = store_report(spark, tmp_path / "accented", ("Côte", "Alpha", 1))
    result = subprocess.run(
        [sys.executable, "-c", PUBLISH_SCRIPT, ascii_report, accented_report],
        env=os.environ | {"LC_ALL": "C"},
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert (
        "Country_Exports/New Guinea\t1" in result.stdout
        and "UTF-8 locale" in result.stderr
    )
    assert list(
        Path(f"{ascii_report}-exports/Country_Exports/New Guinea").glob("*.csv")
    )
    assert not Path(f"{accented_report}-exports").exists()
