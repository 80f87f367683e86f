"""Ingest a folder of delivered files into names, quarantine and master tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toposift.concurrency import run_concurrently
from toposift.errors import MalformedDumpError
from toposift.operators.clusters import match_delivered_divisions
from toposift.operators.deliveries import (
    BAD_QUOTE,
    OK,
    get_accepted_names,
    check_headers,
    parse_lines,
    get_rejected_lines,
)
from toposift.operators.master import attach_countries, build_divisions, sort_divisions
from toposift.operators.names import coalesce_best_name, select_candidates
from toposift.plans.division_report import INDEX_TABLES, MASTER_TABLE
from toposift.plans.index_upkeep import add_divisions
from toposift.schemas import DUMP_COLUMNS, ESSENTIAL_COLUMNS
from toposift.sources import readers
from toposift.sources.lines import read_lines
from toposift.sources.scratch import materialize
from toposift.sources.store import Release, Store

NAMES_TABLE = "Delivered_Names"
REJECTED_LINES_TABLE = "Rejected_Lines"
REJECTED_FILES_TABLE = "Rejected_Files"
DIVISIONS_TABLE = "Divisions"
HELD_BACK_TABLE = "Held_Back_Divisions"


def _add_deliveries(release: Release, deliveries_path: str) -> None:
    spark = release.store.spark
    lines = read_lines(spark, deliveries_path)
    parsed = materialize(parse_lines(lines), "lines")
    run_concurrently(
        spark,
        lambda: release.write(NAMES_TABLE, get_accepted_names(parsed)),
        lambda: release.write(REJECTED_LINES_TABLE, get_rejected_lines(parsed)),
        lambda: release.write(
            REJECTED_FILES_TABLE, check_headers(lines).filter("NOT lenient_ok")
        ),
    )


def run_ingest(spark: SparkSession, deliveries_path: str, output: str) -> None:
    """Publish valid lines to the names table and quarantine the rest with a rejection reason.

    Each run reloads the whole folder and overwrites the tables, so reruns are idempotent.
    """
    with Store(spark, output).release() as release:
        _add_deliveries(release, deliveries_path)


def run_master_from_deliveries(
    spark: SparkSession, deliveries_path: str, countries_path: str, output: str
) -> None:
    """Ingest the files and publish a lenient master, ranking names across all files."""
    countries = readers.read_countries(spark, countries_path)
    with Store(spark, output).release(fresh=True) as release:
        _add_deliveries(release, deliveries_path)
        master = build_divisions(release.read(NAMES_TABLE), countries)
        release.write(MASTER_TABLE, sort_divisions(master))


def run_delivery_merge(
    spark: SparkSession,
    names_path: str,
    deliveries_path: str,
    countries_path: str,
    output: str,
) -> DataFrame:
    """Insert new delivered divisions into the master and write the rest to `HELD_BACK_TABLE`.

    The first run bootstraps the divisions and master tables from the dump. The merge is
    insert-only, and each run also matches against rows inserted by earlier runs. Returns the
    `match_delivered_divisions` outcome for each delivered division.
    """
    countries = readers.read_countries(spark, countries_path)
    with Store(spark, output).release() as release:
        _add_deliveries(release, deliveries_path)
        if DIVISIONS_TABLE not in release.tables:
            release.retire(*INDEX_TABLES)
            names = readers.read_names(spark, names_path)
            release.write(DIVISIONS_TABLE, coalesce_best_name(select_candidates(names)))
            release.write(
                MASTER_TABLE, attach_countries(release.read(DIVISIONS_TABLE), countries)
            )
        delivered = materialize(
            coalesce_best_name(select_candidates(release.read(NAMES_TABLE)))
        )
        outcomes = materialize(
            match_delivered_divisions(delivered, release.read(DIVISIONS_TABLE))
        )
        new_divisions = delivered.join(
            outcomes.filter("outcome = 'added'"), "ufi", "left_semi"
        )
        run_concurrently(
            spark,
            lambda: release.append(DIVISIONS_TABLE, new_divisions),
            lambda: add_divisions(release, attach_countries(new_divisions, countries)),
            lambda: release.write(
                HELD_BACK_TABLE, outcomes.filter("outcome != 'added'")
            ),
        )
    return outcomes


def run_dump_ingest(spark: SparkSession, dump_path: str, output: str) -> None:
    """Ingest a TSV dump that may have multiline quoted fields, mapping columns by header name.

    Each record keeps its `record_no` and starting line number (`first_line`). Records with too
    many fields or an invalid ID are quarantined. A malformed quote fails the job, because it may
    absorb subsequent records.
    """
    raw_df = readers.read_table(spark, dump_path, "\t")
    readers.require_columns(raw_df, ESSENTIAL_COLUMNS, dump_path)
    records = readers.read_records(spark, dump_path).withColumnsRenamed(
        {"record_id": "line_id", "file": "file_name", "text": "line_text"}
    )
    # Broadcast the headers (one per file), or Spark would shuffle each file into one partition.
    headers = F.broadcast(records.filter("opens_file"))
    parsed = parse_lines(records, "first_line", heads=headers)
    parsed = parsed.withColumnRenamed("line_id", "record_no")
    parsed = materialize(parsed, "records")
    status = F.col("status")
    if line := parsed.filter(status == BAD_QUOTE).agg(F.min("first_line")).first()[0]:
        raise MalformedDumpError(
            f"a quoted field on line {line} of {dump_path} is never closed"
        )
    position_cols = ("record_no", "first_line")
    tables = {
        NAMES_TABLE: parsed.filter(status == OK)
        .select(*position_cols, *DUMP_COLUMNS)
        .orderBy("record_no"),
        REJECTED_LINES_TABLE: parsed.filter(status != OK).select(
            *position_cols, "status", "line_text"
        ),
    }
    with Store(spark, output).release() as release:
        release.write_all(tables)
