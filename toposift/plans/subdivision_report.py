"""Build the first-order subdivision report from the subdivision and country code lists."""

import logging

from pyspark.sql import DataFrame, SparkSession

from toposift.concurrency import run_concurrently
from toposift.operators.subdivisions import (
    build_subdivisions,
    filter_specific_subdivisions,
    subdivision_stats,
    subdivision_summary,
    top_subdivision_countries,
)
from toposift.plans.division_report import HEADLINE_COUNTRY_LIMIT
from toposift.sources.readers import read_countries, read_subdivisions
from toposift.sources.store import Store

logger = logging.getLogger(__name__)

# Report table names.
ALL_TABLE = "All_Subdivisions"
SPECIFIC_TABLE = "Specific_Subdivisions"
SUMMARY_TABLE = "Country_Summary"
TOP_TABLE = "Top_20_Countries"


def write_subdivision_report(
    subdivisions: DataFrame, root: str, format: str = "parquet"
) -> None:
    """Publish the four report tables, replacing any existing report."""
    tables = {
        ALL_TABLE: subdivisions,
        SPECIFIC_TABLE: filter_specific_subdivisions(subdivisions),
        SUMMARY_TABLE: subdivision_summary(subdivisions)
        .orderBy("rank_no")
        .drop("rank_no"),
        TOP_TABLE: top_subdivision_countries(subdivisions)
        .orderBy("rank_no")
        .drop("rank_no"),
    }
    with Store(subdivisions.sparkSession, root).release(fresh=True) as release:
        release.write_all(tables, format)


def run_subdivision_report(
    spark: SparkSession,
    codes_path: str,
    countries_path: str,
    output: str,
    format: str = "parquet",
) -> dict:
    """Build and publish the report, returning its entry counts and the top 10 countries."""
    codes = read_subdivisions(spark, codes_path)
    countries = read_countries(spark, countries_path)
    subdivisions = build_subdivisions(codes, countries)
    stats, top_countries, _ = run_concurrently(
        spark,
        subdivision_stats(codes, countries).first,
        top_subdivision_countries(subdivisions, HEADLINE_COUNTRY_LIMIT).collect,
        lambda: write_subdivision_report(subdivisions, output, format),
    )
    metrics = {
        "statistics": stats.asDict(),
        "top_countries": [row.asDict() for row in top_countries],
    }
    logger.info("subdivision report in %s: %s", output, metrics)
    return metrics
