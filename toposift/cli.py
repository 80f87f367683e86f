"""The command line: `python -m toposift <command>`."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from toposift.errors import ToposiftError
from toposift.functions.patterns import require_valid_pattern
from toposift.operators import country_search, division_search
from toposift.operators.master import sort_divisions
from toposift.operators.subdivisions import (
    build_subdivisions,
    filter_specific_subdivisions,
)
from toposift.plans import (
    cleaning,
    division_report,
    exports,
    ingest,
    releases,
    subdivision_report,
    updates,
)
from toposift.plans.lookups import run_division_lookups, search_report, write_name_index
from toposift.profiles import LENIENT, PROFILES, STRICT
from toposift.queries.catalog import all_queries
from toposift.session import build_session
from toposift.sources.readers import read_countries, read_subdivisions, read_table
from toposift.sources.store import FORMATS, Store

Arguments = argparse.Namespace

_PROFILES = {profile.name: profile for profile in PROFILES}

_PATH_ARG_HELP = {
    "names": "the names dump: tab-separated text, or a path ending in .parquet",
    "earlier": "an earlier names dump",
    "countries": "the list of country codes",
    "codes": "the list of first-order subdivision codes",
    "changes": "the feed of edits, as Parquet",
    "deliveries": "a folder of tab-separated files",
    "requests": "a table of requests",
    "report": "the output folder of an earlier report",
    "tables": "a folder with the raw tables as Parquet",
    "output": "the folder to publish to",
}


def _print_metrics(figures: dict | list) -> None:
    print(json.dumps(figures, indent=2, ensure_ascii=False))


def _print_rows(rows: DataFrame) -> None:
    """Print tab-separated rows, fetching one partition at a time."""
    print(*rows.columns, sep="\t")
    for row in rows.toLocalIterator():
        print(*("" if value is None else value for value in row), sep="\t")


def _publish(
    spark: SparkSession, args: Arguments, tables: dict[str, DataFrame]
) -> None:
    with Store(spark, args.output).release() as release:
        release.write_all(tables, args.format)
    _print_metrics({name: release.path(name) for name in tables})


def report(spark: SparkSession, args: Arguments) -> None:
    """Build the master table and its reports from a names dump."""
    paths = (args.names, args.countries, args.output)
    options = _PROFILES[args.profile], args.format, args.multi_line
    _print_metrics(division_report.run_division_report(spark, *paths, *options))


def subdivisions(spark: SparkSession, args: Arguments) -> None:
    """Build the report on first-order subdivision codes."""
    paths = (args.codes, args.countries, args.output)
    _print_metrics(
        subdivision_report.run_subdivision_report(spark, *paths, args.format)
    )


def export(spark: SparkSession, args: Arguments) -> None:
    """Split a stored master into one export per country."""
    if args.plain_paths:
        releases.publish_exports(spark, args.report, args.output)
        _print_rows(releases.list_exports(spark, args.output).orderBy("path"))
    elif args.changed_only:
        master = division_report.read_report(spark, args.report)
        _print_rows(exports.refresh_exports(master, args.output, args.format))
    else:
        exports.run_country_exports(spark, args.report, args.output, args.format)


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the report and the country exports from the raw inputs."""
    paths = (args.names, args.countries, args.output)
    options = _PROFILES[args.profile], args.format, args.multi_line
    _print_metrics(exports.run_full_refresh(spark, *paths, *options))


def clean(spark: SparkSession, args: Arguments) -> None:
    """Build a master with repaired positions and without duplicates or unplaced divisions."""
    paths = (args.names, args.countries, args.output)
    _print_metrics(cleaning.run_cleaning(spark, *paths, args.format))


def load(spark: SparkSession, args: Arguments) -> None:
    """Build a master from delivered files whose layouts differ."""
    ingest.run_master_from_deliveries(
        spark, args.deliveries, args.countries, args.output
    )


def store(spark: SparkSession, args: Arguments) -> None:
    """Store a text dump, whose quoted names may span lines, as a numbered names table."""
    ingest.run_dump_ingest(spark, args.names, args.output)


def merge(spark: SparkSession, args: Arguments) -> None:
    """Add delivered divisions to a stored master, unless it has them under any id."""
    paths = (args.names, args.deliveries, args.countries, args.output)
    _print_rows(ingest.run_delivery_merge(spark, *paths).groupBy("outcome").count())


def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish the master and its exports as plain CSV, once for the dump and once per month."""
    paths = (args.names, args.changes, args.countries, args.output)
    _print_metrics(releases.run_monthly_releases(spark, *paths))


def update(spark: SparkSession, args: Arguments) -> None:
    """Apply the months of a change feed that a stored master has not seen yet."""
    paths = (args.names, args.changes, args.countries, args.output)
    _print_metrics(updates.run_incremental_refresh(spark, *paths))


def diff(spark: SparkSession, args: Arguments) -> None:
    """Turn two whole dumps into a feed of the edits between them."""
    paths = (args.earlier, args.names, args.output)
    _print_metrics(
        updates.run_change_derivation(spark, *paths, args.made_at, args.first_id)
    )


def index(spark: SparkSession, args: Arguments) -> None:
    """Index a stored master by country and by name, so that a lookup reads only a part of it."""
    division_report.write_lookup_table(spark, args.report)
    write_name_index(spark, args.report)


def lookup(spark: SparkSession, args: Arguments) -> None:
    """List the divisions of a stored master by country, level and name."""
    hits = search_report(spark, args.report, args.country, args.level, args.name)
    shown = (
        division_search.get_first_matches(hits, args.first)
        if args.first
        else sort_divisions(hits)
    )
    _print_rows(shown.select(*division_search.HIT_COLUMNS))


def lookups(spark: SparkSession, args: Arguments) -> None:
    """Answer a table of division searches, and say of each how it ended."""
    paths = (args.report, args.requests, args.output)
    _print_metrics(run_division_lookups(spark, *paths, args.first, args.format))


def stats(spark: SparkSession, args: Arguments) -> None:
    """Show the size of a stored master, by level and for the largest countries."""
    _print_metrics(
        division_report.compute_summary_stats(
            division_report.read_report(spark, args.report)
        )
    )


def _load_subdivisions(spark: SparkSession, args: Arguments) -> DataFrame:
    codes = read_subdivisions(spark, args.codes)
    return build_subdivisions(codes, read_countries(spark, args.countries))


def country(spark: SparkSession, args: Arguments) -> None:
    """List the first-order subdivisions for a country code or name."""
    asked = " ".join(args.query)
    matches = country_search.search_country(_load_subdivisions(spark, args), asked)
    listed = filter_specific_subdivisions(matches)
    order = country_search.LISTING_ORDER
    _print_rows(listed.orderBy(*order))
    heading, total = division_search.summarize_matches(
        listed, "country_short_name", order
    ).first()
    matched = country_search.get_matched_countries(matches).count()
    if not matched:
        require_valid_pattern(spark, asked.strip().upper())
    owner = heading if matched == 1 and heading else f"{matched} matching countries"
    print(f"{total} subdivisions of {owner}", file=sys.stderr)


def countries(spark: SparkSession, args: Arguments) -> None:
    """Resolve a table of country queries and list the subdivisions for each."""
    inputs = (_load_subdivisions(spark, args), read_table(spark, args.requests))
    tables = {
        "Resolved_Countries": country_search.resolve_countries(*inputs),
        "Country_Choices": country_search.list_ambiguous_candidates(*inputs),
        "Listed_Subdivisions": country_search.list_subdivisions(*inputs),
    }
    _publish(spark, args, tables)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query and publish its result."""
    _publish(spark, args, {args.name: all_queries()[args.name](spark, args.tables)})


def compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite the tables that updates or streams have patched as plain folders."""
    Store(spark, args.output).compact()


def contents(spark: SparkSession, args: Arguments) -> None:
    """Show where the current tables of an output folder lie, and which folders are unused."""
    store = Store(spark, args.output)
    tables = store.current().tables
    current = {
        name: list(map(store.resolve, table.folders)) for name, table in tables.items()
    }
    _print_metrics({"tables": current, "unused": store.unused_folders()})


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "toposift", description="Build and query gazetteers."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *paths: str, formats: bool = False
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for path in paths:
            options.add_argument(path, help=_PATH_ARG_HELP[path])
        if formats:
            options.add_argument("--format", choices=FORMATS, default="parquet")
        return options

    for run, default in ((report, LENIENT), (refresh, STRICT)):
        options = command(run, "names", "countries", "output", formats=True)
        options.add_argument("--profile", choices=_PROFILES, default=default.name)
        options.add_argument(
            "--multi-line",
            action=argparse.BooleanOptionalAction,
            help="whether quoted fields hold line breaks; by default the dump is checked for them",
        )
    command(subdivisions, "codes", "countries", "output", formats=True)
    options = command(
        export, "report", "output", formats=True
    ).add_mutually_exclusive_group()
    options.add_argument(
        "--changed-only", action="store_true", help="keep unchanged exports"
    )
    options.add_argument(
        "--plain-paths", action="store_true", help="write CSV to Country_Exports/<name>"
    )
    command(clean, "names", "countries", "output", formats=True)
    command(load, "deliveries", "countries", "output")
    command(store, "names", "output")
    command(merge, "names", "deliveries", "countries", "output")
    for run in (update, publish):
        command(run, "names", "changes", "countries", "output")
    options = command(diff, "earlier", "names", "output")
    options.add_argument(
        "--made-at", type=datetime.fromisoformat, help="the time of the edits"
    )
    options.add_argument(
        "--first-id", type=int, default=1, help="the first change_id to give"
    )

    command(index, "report")
    single = command(lookup, "report")
    single.add_argument("--country", help="a country code, in any case")
    single.add_argument("--level", help="a level such as ADM2, in any case")
    single.add_argument("--name", help="a regular expression to find in the name")
    for options in (
        single,
        command(lookups, "report", "requests", "output", formats=True),
    ):
        options.add_argument(
            "--first", type=int, metavar="N", help="only the first N hits"
        )
    command(stats, "report")
    command(country, "codes", "countries").add_argument(
        "query", nargs="+", help="a code or name"
    )
    command(countries, "codes", "countries", "requests", "output", formats=True)

    options = command(query, "tables", "output", formats=True)
    options.add_argument(
        "name", choices=all_queries(), metavar="name", help="%(choices)s"
    )
    command(compact, "output")
    command(contents, "output")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("toposift.learning").setLevel(logging.INFO)
    try:
        args.run(spark or build_session(), args)
    except ToposiftError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
