"""Queries that validate and ingest files delivered as raw text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toposift.operators.deliveries import OK, check_headers
from toposift.plans import ingest
from toposift.plans.division_report import read_report
from toposift.queries.inputs import QueryInputs
from toposift.schemas import DUMP_COLUMNS


def check_dump_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Report each delivered file's missing and extra columns and its compatible profiles."""
    return check_headers(QueryInputs(spark, folder).table("dump_lines"))


def ingest_dump_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the delivered files and return all accepted and rejected lines with their status."""
    inputs = QueryInputs(spark, folder)
    output = inputs.new_output()
    ingest.run_ingest(spark, inputs.path("dump_lines"), output)
    accepted = read_report(spark, output, ingest.NAMES_TABLE).select(
        F.col("line_no").alias("line_id"),
        "file_name",
        F.lit(OK).alias("status"),
        *DUMP_COLUMNS
    )
    rejected = read_report(spark, output, ingest.REJECTED_LINES_TABLE).drop("line_text")
    return accepted.unionByName(rejected, allowMissingColumns=True)


def master_from_dump_files(spark: SparkSession, folder: str) -> DataFrame:
    """Build the lenient master directly from the delivered files and return the stored table."""
    inputs = QueryInputs(spark, folder)
    output = inputs.new_output()
    ingest.run_master_from_deliveries(
        spark, inputs.path("dump_lines"), inputs.path("country_codes"), output
    )
    return read_report(spark, output)


def merge_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Merge new divisions into the master and return the outcome for each delivered division."""
    inputs = QueryInputs(spark, folder)
    output = inputs.new_output()
    input_paths = map(inputs.path, ("admin_names", "dump_lines", "country_codes"))
    outcomes = ingest.run_delivery_merge(spark, *input_paths, output)
    by_feature = read_report(spark, output).groupBy(
        F.col("unique_feature_id").alias("ufi")
    )
    counts = by_feature.agg(F.count("*").alias("master_rows"))
    return outcomes.join(counts, "ufi", "left").fillna({"master_rows": 0})
