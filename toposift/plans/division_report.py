"""Main job: build the master table and its reports from a names dump and the country list."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toposift.concurrency import run_concurrently
from toposift.operators import summaries
from toposift.operators.master import (
    attach_countries,
    master_sort_order,
    filter_by_level,
    sort_divisions,
)
from toposift.operators.quality import count_stages, build_divisions_with_drop_counts
from toposift.profiles import LENIENT, Profile
from toposift.schemas import LEVELS, MASTER_SCHEMA
from toposift.sources.readers import read_countries, read_names
from toposift.sources.scratch import materialize
from toposift.sources.store import Release, Store

logger = logging.getLogger(__name__)

# Report table names.
MASTER_TABLE = "All_Admin_Divisions"
LEVEL_TABLE = "%s_Divisions"
SUMMARY_TABLE = "Country_Summary"
TOP_TABLE = "Top_30_Countries"

# Index tables that speed up lookups. Jobs that update the master also update these.
LOOKUP_TABLE = "Divisions_By_Country"
NAMED_TABLE = "Divisions_By_Name"
POSTINGS_TABLE = "Name_Grams"
GRAM_COUNTS_TABLE = "Gram_Counts"
INDEX_TABLES = (LOOKUP_TABLE, NAMED_TABLE, POSTINGS_TABLE, GRAM_COUNTS_TABLE)

HEADLINE_COUNTRY_LIMIT = 10


def read_report(spark: SparkSession, root: str, table: str = MASTER_TABLE) -> DataFrame:
    """Read a stored report table, regardless of its file format."""
    return Store(spark, root).read(table)


def with_country_key(master: DataFrame) -> DataFrame:
    return master.withColumn("country_key", F.upper("country_code"))


def write_lookup_table(spark: SparkSession, root: str) -> None:
    """Publish a copy of the stored master, bucketed by uppercase country code."""
    with Store(spark, root).release() as release:
        keyed = with_country_key(release.read(MASTER_TABLE))
        release.write(LOOKUP_TABLE, keyed, bucket_by="country_key")


def read_for_lookup(
    spark: SparkSession, root: str, country_code: str | None
) -> DataFrame:
    """Read the lookup table bucket containing a country, falling back to the full master."""
    snapshot = Store(spark, root).current()
    if not country_code or LOOKUP_TABLE not in snapshot.tables:
        return snapshot.read(MASTER_TABLE)
    lookup_keys = spark.range(1).select(
        F.lit(country_code.upper()).alias("country_key")
    )
    return snapshot.read(LOOKUP_TABLE, near=lookup_keys).drop("country_key")


def read_level_tables(spark: SparkSession, root: str) -> DataFrame:
    """Read all existing level tables into one DataFrame with a leading `table_name` column."""
    snapshot = Store(spark, root).current()
    table_names = [
        LEVEL_TABLE % level
        for level in LEVELS
        if LEVEL_TABLE % level in snapshot.tables
    ]
    return snapshot.read_each(table_names, "table_name", MASTER_SCHEMA)


def _add_level_tables(release: Release, master: DataFrame, format: str) -> None:
    table_name = F.format_string(LEVEL_TABLE, "administrative_level")
    rows = filter_by_level(master, *LEVELS).withColumn("table_name", table_name)
    release.write_each(rows, "table_name", master_sort_order(), format=format)


def _add_summaries(release: Release, counts: DataFrame, format: str) -> None:
    release.write(SUMMARY_TABLE, summaries.pivot_country_levels(counts), format)
    sorted_summary = release.read(SUMMARY_TABLE).orderBy(
        *summaries.order_by_total_desc()
    )
    release.write(TOP_TABLE, sorted_summary.limit(summaries.TOP_COUNTRIES), format)


def _add_tables(release: Release, master: DataFrame, format: str) -> None:
    run_concurrently(
        master.sparkSession,
        lambda: release.write(MASTER_TABLE, sort_divisions(master), format),
        lambda: _add_level_tables(release, master, format),
        lambda: _add_summaries(release, summaries.country_level_counts(master), format),
    )


def write_master(master: DataFrame, root: str, format: str = "parquet") -> None:
    """Publish only the unsorted master, which is sufficient for lookups and exports."""
    with Store(master.sparkSession, root).release(fresh=True) as release:
        release.write(MASTER_TABLE, master, format)


def write_by_level(master: DataFrame, root: str, format: str = "parquet") -> None:
    """Publish one table per non-empty standard level, in master sort order."""
    with Store(master.sparkSession, root).release() as release:
        release.retire(*[LEVEL_TABLE % level for level in LEVELS])
        _add_level_tables(release, master, format)


def write_country_summary(
    counts: DataFrame, root: str, format: str = "parquet"
) -> None:
    """Publish a pivot table of counts by country and level, plus the top 30 countries."""
    with Store(counts.sparkSession, root).release() as release:
        _add_summaries(release, counts, format)


def write_division_report(
    master: DataFrame, root: str, format: str = "parquet"
) -> None:
    """Publish the master, level tables and summaries, replacing any existing report."""
    with Store(master.sparkSession, root).release(fresh=True) as release:
        _add_tables(release, materialize(master, "master"), format)


def compute_summary_stats(master: DataFrame) -> dict:
    """Return the master's totals, row counts per level and top 10 countries by division count."""
    counts = summaries.country_level_counts(master)
    stats, levels, top_countries = run_concurrently(
        master.sparkSession,
        summaries.division_stats(master).first,
        lambda: summaries.collect_levels(
            master.groupBy("administrative_level").count()
        ),
        summaries.top_countries(counts, HEADLINE_COUNTRY_LIMIT).collect,
    )
    return {
        "statistics": stats.asDict(),
        "levels": dict(levels),
        "top_countries": [row.asDict() for row in top_countries],
    }


def add_division_report(
    release: Release,
    names_path: str,
    countries_path: str,
    profile: Profile,
    format: str,
    multi_line: bool | None = None,
) -> dict:
    """Validate the inputs, then write the report and its metrics to a release."""
    spark = release.store.spark
    countries = read_countries(spark, countries_path)
    names = read_names(
        spark, names_path, required=profile.required_columns, multi_line=multi_line
    )

    # Scan the dump only once; all tables and metrics derive from this materialized result.
    aggregated = materialize(
        build_divisions_with_drop_counts(names, [profile]), "divisions"
    )
    master = attach_countries(aggregated.dropna(subset="ufi"), countries)
    _, summary_stats, stage_counts = run_concurrently(
        spark,
        lambda: _add_tables(release, master, format),
        lambda: compute_summary_stats(master),
        lambda: count_stages(aggregated, countries, [profile]).first().asDict(),
    )
    metrics = release.notes["figures"] = {"stages": stage_counts, **summary_stats}
    logger.info("division report in %s: %s", release.store.root, metrics)
    return metrics


def run_division_report(
    spark: SparkSession,
    names_path: str,
    countries_path: str,
    output: str,
    profile: Profile = LENIENT,
    format: str = "parquet",
    multi_line: bool | None = None,
) -> dict:
    """Build and publish the report, replacing any existing one.

    Returns the row count after each stage, summary statistics and the top 10 countries.
    """
    with Store(spark, output).release(fresh=True) as release:
        return add_division_report(
            release, names_path, countries_path, profile, format, multi_line
        )
