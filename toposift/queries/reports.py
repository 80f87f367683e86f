"""Queries for the master and subdivision tables, including their reports and exports."""

from pyspark.sql import DataFrame, SparkSession

from toposift.operators import master, names, subdivisions, summaries
from toposift.plans import division_report as report
from toposift.plans import exports, releases
from toposift.plans.subdivision_report import ALL_TABLE, run_subdivision_report
from toposift.profiles import LENIENT, STRICT, Profile
from toposift.queries.inputs import QueryInputs
from toposift.sources.scratch import materialize


def _run_division_report(data: QueryInputs, profile: Profile) -> DataFrame:
    output = data.new_output()
    report.run_division_report(
        data.spark,
        data.path("admin_names"),
        data.path("country_codes"),
        output,
        profile,
    )
    return report.read_report(data.spark, output)


def division_report_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Run the division report on names flagged for display and return the master table."""
    return _run_division_report(QueryInputs(spark, folder), STRICT)


def division_report_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Run the division report on all names with a display value and return the master table."""
    return _run_division_report(QueryInputs(spark, folder), LENIENT)


def subdivision_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the subdivision report and return all entries, each labelled with its kind."""
    inputs = QueryInputs(spark, folder)
    output = inputs.new_output()
    run_subdivision_report(
        spark, inputs.path("subdivision_codes"), inputs.path("country_codes"), output
    )
    return subdivisions.with_entry_kind(report.read_report(spark, output, ALL_TABLE))


def export_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Split the stored master into one export per country, and read them all back."""
    inputs = QueryInputs(spark, folder)
    output = inputs.new_output()
    exports.run_country_exports(spark, inputs.store_master(), output)
    return exports.read_exports(spark, output)


def publish_stored_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the stored strict master's exports to plain paths and list the published exports."""
    inputs = QueryInputs(spark, folder)
    output = inputs.new_output()
    releases.publish_exports(spark, inputs.store_master(STRICT), output)
    return releases.list_exports(spark, output)


def export_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Split the master into one table per level, and read them back by name."""
    inputs = QueryInputs(spark, folder)
    output = inputs.new_output()
    report.write_by_level(inputs.master, output)
    return report.read_level_tables(spark, output)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the strict report and the country exports, and list the published tables."""
    inputs = QueryInputs(spark, folder)
    output = inputs.new_output()
    exports.run_full_refresh(
        spark, inputs.path("admin_names"), inputs.path("country_codes"), output
    )
    return exports.build_table_inventory(spark, output)


def best_name_per_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Return one record per administrative feature, filling nulls from lower-ranked names."""
    return QueryInputs(spark, folder).divisions


def best_name_whole_row(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top-ranked row per administrative feature without filling nulls."""
    return names.select_best_name_row(QueryInputs(spark, folder).candidates)


def combined_gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    """Publish divisions and localities as one table, deduplicated by the same rules."""
    inputs = QueryInputs(spark, folder)
    return inputs.publish("Gazetteer", inputs.gazetteer)


def sorted_master(spark: SparkSession, folder: str) -> DataFrame:
    """Number the master rows in their published sort order."""
    master_df = QueryInputs(spark, folder).master.select(
        *master.SORT_COLUMNS, "latitude", "longitude"
    )
    return master.number_divisions(master_df)


def preview_master(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five master rows."""
    return master.preview_divisions(QueryInputs(spark, folder).master)


def country_export_names(spark: SparkSession, folder: str) -> DataFrame:
    """List the master's country names with their export names, flagging export name collisions."""
    return master.distinct_countries(QueryInputs(spark, folder).master)


def level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count features and master rows per administrative level."""
    return summaries.level_counts(QueryInputs(spark, folder).master)


def country_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count divisions grouped by country and level."""
    return summaries.country_level_counts(QueryInputs(spark, folder).master)


def country_level_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot per-country division counts on every observed level, including historical ones."""
    counts = summaries.country_level_counts(QueryInputs(spark, folder).master)
    return summaries.pivot_country_levels(materialize(counts, "counts"))


def country_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the country-by-level summary and return it ranked, with a fixed schema."""
    inputs = QueryInputs(spark, folder)
    counts = materialize(summaries.country_level_counts(inputs.master), "counts")
    report.write_country_summary(counts, inputs.new_output())
    return summaries.country_summary(counts)


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 30 countries by division count, with their counts by level."""
    return summaries.top_countries(
        summaries.country_level_counts(QueryInputs(spark, folder).master)
    )


def division_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows, countries and levels in the master table."""
    return summaries.division_stats(QueryInputs(spark, folder).master)


def subdivision_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all countries by their number of actual first-order subdivisions."""
    return subdivisions.subdivision_summary(QueryInputs(spark, folder).subdivisions)


def top_subdivision_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 countries by first-order subdivision count."""
    return subdivisions.top_subdivision_countries(
        QueryInputs(spark, folder).subdivisions
    )


def subdivision_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count the countries and the entries of each kind in the subdivision table."""
    inputs = QueryInputs(spark, folder)
    return subdivisions.subdivision_stats(inputs.codes, inputs.countries)
